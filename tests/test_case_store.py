import os

import pytest
from pyspark.sql import functions as F

from casebook.operators.feed import feed_page
from casebook.plans import feed, ingest
from casebook.sources import case_store
from casebook.sources.case_store import CaseStore
from casebook.sources.tables import Registry
from tests.conftest import assert_matches_sql, rows_of
from tests.test_feed import edge_tables

CASES = ["id", "title", "description", "value", "ong_id"]


def files(store):
    """The table's data files with the time each was written."""
    found = [os.path.join(d, f) for d, _, names in os.walk(store.path) for f in names if f.startswith("part-")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def requests(spark, rows):
    fields = "request_id long, received_at timestamp, incident_id string, caller_id string"
    return spark.createDataFrame(rows, "request_id long, at string, incident_id string, caller_id string").select(
        "request_id", F.col("at").cast("timestamp").alias("received_at"), "incident_id", "caller_id"
    ).to(spark.createDataFrame([], fields).schema)


def test_deletes_in_place_match_sql(spark, sf001, duck001, scratch):
    deleted = ingest.delete_cases_in_place(spark, sf001, scratch)
    assert_matches_sql(deleted, duck001, ingest.CASES_DELETED_SQL)
    store = CaseStore(spark, scratch)
    together = store.cases().select(*CASES).unionByName(deleted.select(*CASES))
    assert rows_of(together) == rows_of(Registry(spark, sf001).incidents())
    before = files(store)
    assert ingest.delete_cases_in_place(spark, sf001, scratch).count() == 0
    assert files(store) == before


def test_only_parts_with_deleted_cases_are_rewritten(spark, scratch):
    incidents, ongs = edge_tables(spark)
    store = CaseStore(spark, scratch)
    store.create(incidents, ongs, width=3)  # parts: 1-2, 3-5, 6-8, 9
    before = files(store)
    log = [(7, "2026-03-01", "9", "00001234"), (7, "2026-03-01", "9", "00001234"), (5, "2026-03-02", "0009", "00001234"),
           (1, "2026-03-01", "9", "0a1b2c3d"), (8, "2026-03-01", "7", "00001234"), (9, "2026-03-01", "1", None), (3, "2026-03-01", "x", "x")]
    gone = store.delete(requests(spark, log), ongs).orderBy("id").collect()
    assert [(r.id, r.request_id, r.deleted_at.day, r.title) for r in gone] == [(7, 8, 1, "Estorno"), (9, 5, 2, "Luvas")]
    assert [r.id for r in store.cases().orderBy("id").collect()] == [1, 2, 3, 5, 6, 8]
    after = files(store)
    untouched = {f for f in before if "id_range=0" in f or "id_range=1" in f}
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    assert {r.id_range: (r.cases, r.shown) for r in store.ranges().collect()} == {0: (2, 2), 1: (2, 1), 2: (2, 2)}
    assert store.delete(requests(spark, log), ongs).count() == 0
    with pytest.raises(ValueError):
        store.create(incidents, ongs)


def test_a_large_part_is_shared_among_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(case_store, "CASES_PER_TASK", 100)
    _, ongs = edge_tables(spark)
    # Made up for the test.
    cases = spark.range(1, 1001).select("id", F.lit("t").alias("title"), F.lit("d").alias("description"), F.lit(1).cast("decimal(8,2)").alias("value"), F.lit("00001234").alias("ong_id"))
    store = CaseStore(spark, scratch)
    store.create(cases, ongs, width=5000)
    most = lambda: store.cases().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert most() <= 200
    assert [r.id for r in store.delete(requests(spark, [(1, "2026-03-01", "7", "00001234")]), ongs).collect()] == [7]
    assert most() <= 200 and store.cases().count() == 999


def test_a_run_that_broke_off_is_finished_by_the_next(spark, scratch, monkeypatch):
    incidents, ongs = edge_tables(spark)
    store = CaseStore(spark, scratch)
    store.create(incidents, ongs, width=4)
    replace = store._replace

    def half_done(rows):
        replace(rows.where("id_range = 0"))
        raise OSError("lost")

    monkeypatch.setattr(store, "_replace", half_done)
    log = requests(spark, [(1, "2026-03-01", "1", "0a1b2c3d"), (2, "2026-03-01", "8", "0a1b2c3d"), (3, "2026-03-01", "9", "00001234")])
    with pytest.raises(OSError):
        store.delete(log, ongs)
    found = CaseStore(spark, scratch)
    assert {r.id for r in found.delete(requests(spark, []), ongs).collect()} == {1, 8, 9}
    assert [r.id for r in found.cases().orderBy("id").collect()] == [2, 3, 5, 6, 7]
    assert {r.id_range: r.cases for r in found.ranges().collect()} == {0: 2, 1: 3}


def test_pages_from_the_range_counts(spark, sf001, scratch):
    reg, store = Registry(spark, sf001), CaseStore(spark, scratch)
    reg.ongs().write.parquet(f"{scratch}/ongs.parquet")
    store.create(reg.incidents(), reg.ongs(), width=400)
    store.delete(reg.table("case_deletes"), reg.ongs())
    left = store.cases().select(*CASES)
    last = feed.assign_feed_pages(spark, scratch).agg(F.max("page")).first()[0]
    for page in (-1, last // 2, last, last + 1):
        found = feed.incident_feed_page(spark, scratch, page)
        assert [tuple(r) for r in found.collect()] == [tuple(r) for r in feed_page(left, reg.ongs(), page).collect()]
    assert feed.incident_feed_page(spark, scratch, last).count() > 0
    # An NGO that is registered under an orphan case's id makes the case visible.
    orphan = left.join(reg.ongs().select(F.col("id").alias("ong_id")), "ong_id", "left_anti").first().ong_id
    ongs = reg.ongs().unionByName(reg.ongs().limit(1).withColumn("id", F.lit(orphan)))
    store.recount(ongs)
    assert store.ranges().agg(F.sum("shown")).first()[0] > 5 * (last - 1)


def test_empty_table(spark, scratch):
    incidents, ongs = edge_tables(spark)
    store = CaseStore(spark, scratch)
    store.create(incidents.where("false"), ongs)
    assert store.exists() and store.delete(requests(spark, [(1, "2026-03-01", "1", "x")]), ongs).count() == 0
    assert store.feed_page(ongs).count() == 0
