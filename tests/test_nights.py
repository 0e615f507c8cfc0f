import os

import pytest
from pyspark.sql import functions as F

from casebook.operators import writes
from casebook.plans import nights
from casebook.plans.feed import join_cases_ongs
from casebook.schemas import CASE_FIELDS, ONG_FIELDS
from casebook.sources.requests import distinct_requests, land_log
from tests.conftest import assert_matches_sql, data_root, duck_for, rows_of


def replay(spark, folder):
    """Apply the requests one by one, night after night, to plain Python
    collections; the bodies are judged by the rules of single posts."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    ongs, incidents = read("ongs"), read("incidents")
    day = F.floor(F.unix_seconds("received_at") / 86400).cast("int").alias("day")
    signups = writes.judge_signups(land_log(read("ong_signups"), ONG_FIELDS)).select(day, "request_id", "status").collect()
    posts = writes.judge_posts(land_log(read("case_posts"), CASE_FIELDS), ongs).select(day, "request_id", "status", "caller_id").collect()
    deletes = distinct_requests(read("case_deletes")).select(day, "request_id", "incident_id", "caller_id").collect()
    stored = {r.id: r.ong_id for r in incidents.select("id", "ong_id").collect()}
    last = max([0, *stored, *(r.id for r in read("case_post_receipts").collect())])
    ong_count, report = ongs.count(), []
    for date in sorted({r.day for r in signups + posts + deletes}):
        added_ongs = sum(r.day == date and r.status == "accepted" for r in signups)
        ong_count += added_ongs
        new = {}
        for r in sorted((r for r in posts if r.day == date and r.status == "accepted"), key=lambda r: r.request_id):
            last += 1
            new[last] = r.caller_id
        deleted = 0
        for r in sorted((r for r in deletes if r.day == date), key=lambda r: r.request_id):
            text = r.incident_id
            case = int(text) if text.lstrip("-").isdigit() and text.isascii() else None
            if r.caller_id is not None and stored.get(case) == r.caller_id:
                del stored[case]
                deleted += 1
        stored |= new
        report.append((date, added_ongs, len(new), deleted, ong_count, len(stored), last))
    return report, stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nights_equal_one_by_one_replay(spark, scratch, folder):
    tables = os.path.join(data_root(), folder)
    got = nights.run_registry_nights(spark, tables, scratch)
    report, stored = replay(spark, tables)
    assert rows_of(got.withColumn("night", F.unix_date("night"))) == sorted(report, key=repr)
    final = spark.read.parquet(f"{scratch}/incidents.parquet")
    assert {r.id: r.ong_id for r in final.select("id", "ong_id").collect()} == stored and final.count() == len(stored)
    ongs = spark.read.parquet(f"{scratch}/ongs.parquet")
    assert ongs.count() == ongs.select("id").distinct().count() == report[-1][4]
    for log in ["ong_signups", "case_posts", "case_deletes"]:
        receipts = spark.read.parquet(f"{scratch}/night_receipts/{log}.parquet")
        assert receipts.count() == spark.read.parquet(f"{tables}/{log}.parquet").select("request_id").distinct().count()


def test_cases_can_be_deleted_from_the_next_night_on(spark):
    # Made-up requests: case 1 is old, case 2 is posted on the first night.
    cases = spark.createDataFrame([(1, "a", None), (2, "b", "2024-01-01")], "id long, owner string, posted string")
    cases = cases.withColumn("posted", F.col("posted").cast("date"))
    rows = [(1, "2", "b", 1), (2, "1", "b", 1), (3, "2", "b", 2), (4, "1", "a", 2), (5, "1", "a", 3), (6, "x", None, 1)]
    deletes = spark.createDataFrame(rows, "request_id long, incident_id string, caller_id string, day int")
    deletes = deletes.withColumn("night", F.make_date(F.lit(2024), F.lit(1), "day"))
    got = {r.request_id: r.status for r in nights.judge_deletes(deletes, cases).collect()}
    assert got == {1: "not_found", 2: "forbidden", 3: "deleted", 4: "deleted", 5: "not_found", 6: "not_found"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_changes_match_sql(spark, folder, scratch):
    path = os.path.join(data_root(), folder)
    changes = nights.publish_feed_changes(spark, path, scratch)
    assert_matches_sql(changes, duck_for(path), nights.FEED_CHANGES_SQL)


def test_the_feed_is_carried_from_run_to_run(spark, sf001, scratch):
    days = [r.d for r in spark.read.parquet(f"{sf001}/case_deletes.parquet").select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    registry, feed, changes = sf001, None, []
    for i, (low, high) in enumerate([(0, 9), (10, 19), (20, len(days) - 1)]):
        tables, after = f"{scratch}/{i}/tables", f"{scratch}/{i}/after"
        for name in ("ongs", "incidents", "case_post_receipts"):
            spark.read.parquet(f"{registry}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
        for name in ("ong_signups", "case_posts", "case_deletes"):
            log = spark.read.parquet(f"{sf001}/{name}.parquet")
            log.where(F.to_date("received_at").between(days[low], days[high])).write.parquet(f"{tables}/{name}.parquet")
        changes.append(nights.publish_feed_changes(spark, tables, f"{scratch}/{i}", feed))
        nights.run_registry_nights(spark, tables, after)
        registry, feed = after, f"{scratch}/{i}/feed.parquet"
    assert rows_of(spark.read.parquet(feed)) == rows_of(join_cases_ongs(spark, registry))
    together = changes[0].union(changes[1]).union(changes[2])
    assert rows_of(together) == rows_of(nights.publish_feed_changes(spark, sf001))
