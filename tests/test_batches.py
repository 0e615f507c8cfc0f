import os

from pyspark.sql import functions as F

from casebook.operators.rows import within_ranges
from casebook.plans import ingest
from casebook.sources.tables import Registry
from casebook.streaming import batches, jobs
from casebook.streaming.batches import SEEN_AT, BatchTable, unseen
from tests.conftest import rows_of
from tests.test_streaming import feed_files, split_log


def test_a_batch_lists_few_folders_after_many(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "FAN", 4)
    lowest = lambda rows: rows.groupBy("id").agg(F.min("n").alias("n"))
    table = BatchTable(spark, f"{scratch}/t", "id long, n long", merge=lowest)
    filed = BatchTable(spark, f"{scratch}/f", "id long, part int", partition_by="part")
    for i in range(23):
        table.write(spark.createDataFrame([(i % 3, 100 - i)], "id long, n long"), i)
        filed.write(spark.createDataFrame([(i, i % 2)] * (i != 7), "id long, part int"), i)
        if i in (0, 4, 16, 22):
            want = {k: min(100 - j for j in range(i) if j % 3 == k) for k in range(min(i, 3))}
            assert {r.id: r.n for r in lowest(table.before(i)).collect()} == want
            assert sorted(r.id for r in filed.before(i).where("part = 1").collect()) == [j for j in range(i) if j % 2 and j != 7]
    assert sum(map(len, table.folders_before(22).values())) == 4  # 0-15, 16-19, 20, 21
    # A restarted stream finds the merged folders; the table itself stays whole.
    again = BatchTable(spark, f"{scratch}/t", "id long, n long", merge=lowest)
    assert rows_of(again.before(22)) == rows_of(table.before(22)) and again.rows().count() == 23


def test_a_month_old_copy_is_dropped(spark, scratch):
    ids = BatchTable(spark, f"{scratch}/ids", "request_id long, day date", partition_by="day")
    rows = "select {} request_id, timestamp'{}' received_at, timestamp'2026-05-02 12:00' " + SEEN_AT
    first = spark.sql(rows.format(1, "2026-04-01 10:00"))
    ids.write(first.select("request_id", F.lit("2026-04-01").cast("date").alias("day")), 0)
    batch = first.union(spark.sql(rows.format(2, "2026-04-01 11:00"))).union(spark.sql(rows.format(3, "2026-05-02 11:59")))
    assert sorted(r.request_id for r in unseen(batch, ids, 1).collect()) == [2, 3]
    # The same micro-batch once more finds its own requests new.
    ids.write(batch.select("request_id", F.lit("2026-04-01").cast("date").alias("day")), 1)
    assert sorted(r.request_id for r in unseen(batch, ids, 1).collect()) == [2, 3]


def test_deletes_are_judged_by_the_cases_at_the_first_start(spark, sf001, scratch):
    parts = split_log(spark, sf001, "case_deletes", f"{scratch}/parts", parts=2)
    source, tables, out = f"{scratch}/source", f"{scratch}/tables", f"{scratch}/out"
    os.makedirs(source)
    Registry(spark, sf001).incidents().write.parquet(f"{tables}/incidents.parquet")
    feed_files(parts[:1], source)
    jobs.stream_delete_cases(spark, tables, out, source=source)
    # The nightly run meanwhile replaces the table by the cases that are left.
    ingest.cases_after_deletes(spark, sf001).write.mode("overwrite").parquet(f"{tables}/incidents.parquet")
    feed_files(parts[1:], source)
    final = jobs.stream_delete_cases(spark, tables, out, source=source)
    assert rows_of(final) == rows_of(ingest.delete_cases(spark, sf001, f"{scratch}/batch"))


def test_few_ids_reach_the_scan_as_ranges(spark, sf001, capsys):
    incidents = Registry(spark, sf001).incidents()
    ids = [r.id for r in incidents.orderBy("id").select("id").limit(12).collect()]
    last = incidents.agg(F.max("id")).first()[0]
    wanted = spark.createDataFrame([(i,) for i in [*ids, last]], "id long")
    near = within_ranges(incidents, wanted)
    assert near.join(wanted, "id", "left_semi").count() == 13 and near.count() < 0.1 * incidents.count()
    near.explain()
    assert f"LessThanOrEqual(id,{ids[-1]})" in capsys.readouterr().out
    assert within_ranges(incidents, wanted.where("false")).count() == 0
