import os

import pytest
from pyspark.sql import functions as F

from casebook.plans import ingest, sessions
from casebook.streaming import jobs
from tests.conftest import rows_of


def split_log(spark, tables_dir, name, folder, parts=4):
    """Write a log as several files in an order unrelated to request ids,
    repeating a few rows in a later file, to feed a stream."""
    log = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    bucket = F.abs(F.xxhash64("request_id")) % parts
    paths = []
    for i in range(parts):
        part = log.where(bucket == i)
        if i == parts - 1:
            part = part.unionByName(log.where(bucket == 0).limit(5))
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed_files(paths, folder):
    """Move written part files into the stream's source folder."""
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(folder, f"{i:03d}-{f}"))


def test_stream_deletes_restart_equals_batch(spark, sf001, scratch):
    parts = split_log(spark, sf001, "case_deletes", f"{scratch}/parts", parts=4)
    source = f"{scratch}/source"
    os.makedirs(source)
    out = f"{scratch}/out"
    feed_files(parts[:2], source)
    first = jobs.stream_delete_cases(spark, sf001, out, source=source, max_files_per_trigger=1)
    assert first.count() > 0
    feed_files(parts[2:], source)
    final = jobs.stream_delete_cases(spark, sf001, out, source=source, max_files_per_trigger=1)
    assert rows_of(final) == rows_of(ingest.delete_cases(spark, sf001, f"{scratch}/batch"))
    # Running again over the same checkpoint adds nothing.
    assert rows_of(jobs.stream_delete_cases(spark, sf001, out, source=source)) == rows_of(final)


def test_stream_register_ids_never_change(spark, sf001, scratch):
    parts = split_log(spark, sf001, "ong_signups", f"{scratch}/parts", parts=3)
    source = f"{scratch}/source"
    os.makedirs(source)
    out = f"{scratch}/out"
    feed_files(parts[:1], source)
    first = {r.request_id: r.id for r in jobs.stream_register_ongs(spark, sf001, out, source=source).collect()}
    feed_files(parts[1:], source)
    final = jobs.stream_register_ongs(spark, sf001, out, source=source, max_files_per_trigger=1).collect()
    ids = {r.request_id: r.id for r in final}
    assert all(ids[k] == v for k, v in first.items())
    issued = [r.id for r in final if r.id is not None]
    stored = {r.id for r in spark.read.parquet(f"{sf001}/ongs.parquet").select("id").collect()}
    assert len(issued) == len(set(issued)) and not set(issued) & stored
    assert len(ids) == len(final)
    batch = {r.request_id: r.status for r in ingest.register_ongs(spark, sf001, f"{scratch}/batch").collect()}
    assert {r.request_id: r.status for r in final} == batch


def test_stream_logons_restart(spark, sf001, scratch):
    parts = split_log(spark, sf001, "logons", f"{scratch}/parts", parts=3)
    source = f"{scratch}/source"
    os.makedirs(source)
    out = f"{scratch}/out"
    feed_files(parts[:2], source)
    jobs.stream_answer_logons(spark, sf001, out, source=source, max_files_per_trigger=1)
    feed_files(parts[2:], source)
    final = jobs.stream_answer_logons(spark, sf001, out, source=source)
    assert rows_of(final) == rows_of(sessions.answer_logons(spark, sf001))


def test_stream_jobs_over_whole_logs(spark, sf0001, scratch):
    from casebook.plans import feed, profiles

    pairs = [
        (jobs.stream_answer_feed_reads, feed.answer_feed_reads),
        (jobs.stream_profile_read_summary, profiles.profile_read_summary),
    ]
    for i, (stream, batch) in enumerate(pairs):
        assert rows_of(stream(spark, sf0001, f"{scratch}/{i}")) == rows_of(batch(spark, sf0001))
    staged = jobs.stream_post_cases(spark, sf0001, f"{scratch}/posts")
    posted = ingest.post_cases(spark, sf0001, f"{scratch}/posted").drop("id")
    assert rows_of(staged) == rows_of(posted)


def test_publish_staged_posts_equals_batch_posting(spark, sf0001, scratch):
    published = jobs.publish_staged_posts(spark, sf0001, f"{scratch}/pub")
    posted = ingest.post_cases(spark, sf0001, f"{scratch}/posted")
    accepted = posted.where(F.col("status") == "accepted").select("id", "title", "description", "value", "ong_id")
    assert rows_of(published) == rows_of(accepted)
    # A second run has nothing new to publish.
    again = jobs.publish_staged_posts(spark, sf0001, f"{scratch}/pub")
    assert rows_of(again) == rows_of(published)
    assert spark.read.parquet(f"{scratch}/pub/incidents.parquet").count() == published.count()


@pytest.mark.parametrize(
    "log,stream,batch",
    [
        ("feed_reads", "stream_answer_feed_reads", ("feed", "answer_feed_reads")),
        ("profile_reads", "stream_profile_read_summary", ("profiles", "profile_read_summary")),
        ("case_posts", "stream_post_cases", ("ingest", "post_cases")),
    ],
)
def test_stream_restart_equals_batch(spark, sf0001, scratch, log, stream, batch):
    import importlib

    parts = split_log(spark, sf0001, log, f"{scratch}/parts", parts=3)
    source = f"{scratch}/source"
    os.makedirs(source)
    out = f"{scratch}/out"
    run = getattr(jobs, stream)
    feed_files(parts[:1], source)
    run(spark, sf0001, out, source=source, max_files_per_trigger=1)
    feed_files(parts[1:], source)
    final = run(spark, sf0001, out, source=source, max_files_per_trigger=1)
    module, name = batch
    fn = getattr(importlib.import_module(f"casebook.plans.{module}"), name)
    want = fn(spark, sf0001, f"{scratch}/batch") if module == "ingest" else fn(spark, sf0001)
    if module == "ingest":
        want = want.drop("id")
    assert rows_of(final) == rows_of(want)


def test_stream_over_an_empty_source_folder(spark, sf0001, scratch):
    source = f"{scratch}/empty"
    os.makedirs(source)
    assert jobs.stream_answer_logons(spark, sf0001, f"{scratch}/a", source=source).count() == 0
    assert jobs.stream_delete_cases(spark, sf0001, f"{scratch}/b", source=source).count() == 0


def check_published(spark, tables, published, out):
    """Statuses as in the batch job; ids gapless after the highest ever used;
    every accepted case stored once."""
    want = ingest.post_cases(spark, tables)
    plain = ["request_id", "status", "ong_id", "title", "description", "value"]
    assert rows_of(published.select(*plain)) == rows_of(want.select(*plain))
    ids = sorted(r.id for r in published.where("id is not null").collect())
    assert ids == sorted(r.id for r in want.where("id is not null").collect())
    stored = spark.read.parquet(f"{out}/incidents").select("id", "ong_id", "title")
    assert rows_of(stored) == rows_of(published.where("id is not null").select("id", "ong_id", "title"))


def test_published_ids_survive_restarts(spark, sf001, scratch):
    parts = split_log(spark, sf001, "case_posts", f"{scratch}/parts")
    source, out = f"{scratch}/source", f"{scratch}/out"
    os.makedirs(source)
    feed_files(parts[:2], source)
    first = {r.request_id: r.id for r in jobs.stream_publish_cases(spark, sf001, out, source=source, max_files_per_trigger=1).collect()}
    # The last micro-batch was written but not committed: it runs again.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in [str(last), f".{last}.crc"]:
        if os.path.exists(f"{commits}/{name}"):
            os.rename(f"{commits}/{name}", f"{scratch}/{name}")
    feed_files(parts[2:], source)
    final = jobs.stream_publish_cases(spark, sf001, out, source=source, max_files_per_trigger=1)
    assert first.items() <= {r.request_id: r.id for r in final.collect()}.items()
    check_published(spark, sf001, final, out)


def test_publishing_goes_on_until_stopped(spark, sf0001, scratch):
    parts = split_log(spark, sf0001, "case_posts", f"{scratch}/parts", parts=2)
    source, out = f"{scratch}/source", f"{scratch}/out"
    os.makedirs(source)
    query = jobs.start_publishing_cases(spark, sf0001, out, source=source)
    try:
        for part in parts:
            feed_files([part], source)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    check_published(spark, sf0001, jobs.published_receipts(spark, out).rows(), out)
