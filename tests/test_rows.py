import pytest
from pyspark.sql import functions as F

from casebook.operators import rows
from casebook.operators.constraints import check_primary_key


@pytest.mark.parametrize("page,want", [(1, [0, 2, 4]), (0, [0, 2, 4]), (3, [12, 14, 16]), (34, [198]), (35, [])])
def test_paginate(spark, page, want):
    df = spark.range(0, 200, 2).repartition(4)
    assert [r.id for r in rows.paginate(df, "id", page, 3).collect()] == want


def test_paginate_sparse_repeated_and_missing_keys(spark):
    keys = [-7, 3, 3, 3, 5000, 10**15, 10**15 + 1]
    df = spark.createDataFrame([(k,) for k in [None, *keys, None]], "id long").repartition(3)
    for page in range(1, 5):
        assert [r.id for r in rows.paginate(df, "id", page, 2).collect()] == keys[page * 2 - 2 : page * 2]
    assert rows.paginate(df, "id", 5, 2).collect() == rows.paginate(df.limit(0), "id", 1, 2).collect() == []


def test_first_match_and_exclude(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id long, k string")
    assert rows.first_match(df, F.col("k") == "b").count() == 1
    assert rows.first_match(df, F.col("k") == "z").count() == 0
    ids = spark.createDataFrame([(2,), (9,)], "id long")
    assert sorted(r.id for r in rows.exclude_ids(df, ids).collect()) == [1, 3]


def test_project_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id long, ong_id string").alias("i")
    b = spark.createDataFrame([("x", "N")], "id string, name string").alias("o")
    joined = a.join(b, F.col("o.id") == F.col("i.ong_id"))
    out = rows.project_columns(joined, "i.*", "o.name")
    assert out.columns == ["id", "ong_id", "name"] and out.first().name == "N"


def test_check_primary_key(spark):
    batch = spark.createDataFrame(
        [(5, "k1"), (3, "k1"), (4, "k2"), (6, "stored"), (7, None), (8, "k1")], "request_id long, id string"
    )
    stored = spark.createDataFrame([("stored",)], "id string")
    got = {r.request_id: r.duplicate_key for r in check_primary_key(batch, stored, "id").collect()}
    assert got == {3: False, 5: True, 8: True, 4: False, 6: True, 7: False}
