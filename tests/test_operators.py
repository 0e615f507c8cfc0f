import random

import pytest
from pyspark.sql import functions as F

from casebook.operators.numbering import dense_number
from casebook.operators.skew import hot_keys, split_hot_join


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_dense_number_matches_sorted_order(spark, buckets):
    rnd = random.Random(7)
    # Clustered, negative and far-apart keys, all distinct.
    keys = rnd.sample(range(-10**6, 10**6), 500) + [10**15 + i for i in range(300)] + [-(2**62)]
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, payload string").repartition(5)
    got = {r.k: r.n for r in dense_number(df, "k", "n", buckets=buckets).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_dense_number_start_and_empty(spark):
    df = spark.createDataFrame([(5,), (1,), (9,)], "k long")
    assert sorted((r.k, r.n) for r in dense_number(df, "k", "n", start=100, buckets=4).collect()) == [
        (1, 101), (5, 102), (9, 103)
    ]
    empty = spark.createDataFrame([], "k long")
    assert dense_number(empty, "k", "n").count() == 0


def test_dense_number_ties_broken(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (0, "z"), (2, "a")], "k long, t string")
    got = [(r.k, r.t, r.n) for r in dense_number(df, "k", "n", tiebreak=["t"], buckets=2).orderBy("n").collect()]
    assert got == [(0, "z", 1), (1, "a", 2), (1, "b", 3), (2, "a", 4)]


def skewed(spark):
    # One key holds a third of the rows; NULL keys and unmatched keys included.
    rows = [(i, "hot") for i in range(300)] + [(1000 + i, f"k{i % 50}") for i in range(500)]
    rows += [(2000 + i, None) for i in range(50)] + [(3000 + i, "nomatch") for i in range(100)]
    large = spark.createDataFrame(rows, "rid long, key string")
    small = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(40)], "key string, v int")
    return large, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_hot_join_equals_plain_join(spark, how):
    large, small = skewed(spark)
    assert "hot" in hot_keys(large, "key")
    got = sorted(map(tuple, split_hot_join(large, small, "key", how).collect()), key=repr)
    want = sorted(map(tuple, large.join(small, "key", how).collect()), key=repr)
    assert got == want


def test_hot_keys_are_bounded(spark):
    large, _ = skewed(spark)
    assert hot_keys(large, "key", share=0.2) == ["hot"]
    assert sorted(hot_keys(large, "key", share=0.1)) == ["hot", "nomatch"]
    assert len(hot_keys(large, "key", share=1 / 256)) <= 256


def test_hot_and_null_keys_are_spread(spark):
    large, small = skewed(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = split_hot_join(large, small, "key", "left", share=0.2).withColumn("part", F.spark_partition_id())
        parts = {r.key: r.parts for r in joined.groupBy("key").agg(F.count_distinct("part").alias("parts")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts["hot"] > 1 and parts[None] > 1 and parts["k1"] == 1


def test_large_side_is_scanned_once(spark, sf0001):
    from casebook.plans.feed import join_cases_ongs

    plan = join_cases_ongs(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [id#") == 2
