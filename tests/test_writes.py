import random

import pytest
from pyspark.sql import functions as F

from casebook.operators import writes
from casebook.plans import ingest
from casebook.sources.requests import land_log
from tests.conftest import assert_matches_sql, rows_of
from tests.test_feed import edge_tables


@pytest.mark.parametrize(
    "query,sql",
    [
        (ingest.post_cases, ingest.POST_CASES_SQL),
        (ingest.post_cases_lenient, ingest.POST_CASES_LENIENT_SQL),
        (ingest.delete_cases, ingest.DELETE_RECEIPTS_SQL),
        (ingest.cases_after_deletes, ingest.CASES_AFTER_DELETES_SQL),
        (ingest.lookup_case_owners, ingest.CASE_OWNERS_SQL),
        (ingest.apply_request_log, ingest.APPLY_REQUEST_LOG_SQL),
    ],
)
def test_ingest_jobs_match_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql)


def post_log(spark):
    # Made-up case posts against the small registry.
    rows = [
        (1, "0a1b2c3d", '{"title":"a","description":"b","value":"120"}'),
        (2, "0a1b2c3d", '{"title":"a","value":5}'),
        (3, "0a1b2c3d", '{"title":"a","description":"b","value":"10,50"}'),
        (4, "deadbeef", '{"title":"a","description":"b","value":1}'),
        (5, "00001234", '{"title":"","description":"","value":-3,"id":99,"ong_id":"ffffffff"}'),
        (6, "0a1b2c3d", "{bad"),
        (7, None, '{"title":"a","description":"b","value":1}'),
        (8, "0a1b2c3d", '{"title":"' + "x" * 256 + '","description":"b","value":1}'),
        (6, "0a1b2c3d", "{bad"),
    ]
    return spark.createDataFrame(rows, "request_id long, caller_id string, body string")


def test_post_receipts(spark):
    # New ids follow the highest stored id (9 here).
    incidents, ongs = edge_tables(spark)
    posts = land_log(post_log(spark), ["title", "description", "value"])
    got = {r.request_id: (r.status, r.id, r.ong_id) for r in writes.post(posts, incidents, ongs).collect()}
    assert got == {
        1: ("accepted", 10, "0a1b2c3d"),
        2: ("missing_field", None, None),
        3: ("bad_amount", None, None),
        4: ("unknown_owner", None, None),
        5: ("accepted", 11, "00001234"),
        6: ("malformed", None, None),
        7: ("missing_field", None, None),
        8: ("too_long", None, None),
    }
    lenient = {r.request_id: (r.status, r.id) for r in writes.post(posts, incidents, None, strict=False).collect()}
    assert lenient[4] == ("accepted", 11) and lenient[5] == ("accepted", 12) and lenient[8] == ("accepted", 13)


def edge_deletes(spark):
    rows = [
        (1, "1", "00001234"), (2, "1", "0a1b2c3d"), (3, "1", "0a1b2c3d"), (4, "4", "0a1b2c3d"),
        (5, "2", None), (6, "5", "0A1B2C3D"), (7, "3", "deadbeef"), (8, "1", "00001234"),
        (9, "abc", "0a1b2c3d"), (10, "0006", "0a1b2c3d"), (11, "-1", "0a1b2c3d"), (9, "abc", "0a1b2c3d"),
    ]
    return spark.createDataFrame(rows, "request_id long, incident_id string, caller_id string")


def sequential_replay(incidents, requests):
    """Apply delete requests one at a time, as the delete route does."""
    table = {r.id: r.ong_id for r in incidents}
    seen, receipts = set(), {}
    for rid, raw, caller in sorted(requests):
        if rid in seen:
            continue
        seen.add(rid)
        case = int(raw) if raw.lstrip("-").isdigit() and raw.count("-") <= 1 and not raw.startswith("+") else None
        if case is None or case not in table:
            receipts[rid] = "not_found"
        elif table[case] != caller:
            receipts[rid] = "forbidden"
        else:
            del table[case]
            receipts[rid] = "deleted"
    return receipts, set(table)


def test_deletes_equal_sequential_replay(spark):
    incidents, _ = edge_tables(spark)
    deletes = edge_deletes(spark)
    targets = writes.delete_targets(deletes.dropDuplicates(["request_id"]), incidents)
    got = {r.request_id: r.status for r in writes.authorize_deletes(targets).collect()}
    want, left = sequential_replay(incidents.collect(), [tuple(r) for r in deletes.collect()])
    assert got == want
    assert {r.id for r in writes.surviving_cases(incidents, targets).collect()} == left == {2, 5, 7, 8, 9}


def test_random_deletes_equal_sequential_replay(spark):
    rnd = random.Random(3)
    incidents, _ = edge_tables(spark)
    owners = ["0a1b2c3d", "00001234", "deadbeef", None, "0A1B2C3D"]
    rows = [(rnd.randrange(10**6), str(rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10])), rnd.choice(owners)) for _ in range(300)]
    rows = list({r[0]: r for r in rows}.values())
    deletes = spark.createDataFrame(rows, "request_id long, incident_id string, caller_id string")
    targets = writes.delete_targets(deletes, incidents)
    got = {r.request_id: r.status for r in writes.authorize_deletes(targets).collect()}
    want, left = sequential_replay(incidents.collect(), rows)
    assert got == want
    assert {r.id for r in writes.surviving_cases(incidents, targets).collect()} == left


def test_register_laws(spark, sf001, scratch):
    receipts = ingest.register_ongs(spark, sf001, scratch)
    stored = {r.id for r in spark.read.parquet(f"{sf001}/ongs.parquet").select("id").collect()}
    accepted = receipts.where(F.col("status") == "accepted").collect()
    ids = [r.id for r in accepted]
    assert ids and len(set(ids)) == len(ids)
    assert all(len(i) == 8 and all(c in "0123456789abcdef" for c in i) for i in ids)
    assert not set(ids) & stored
    assert receipts.select("request_id").distinct().count() == receipts.count()
    appended = spark.read.parquet(f"{scratch}/ongs.parquet")
    assert sorted(r.id for r in appended.collect()) == sorted(ids)
    again = ingest.register_ongs(spark, sf001, scratch + "/again")
    assert rows_of(again) == rows_of(receipts)


def test_register_statuses(spark):
    # Made-up sign-up forms.
    rows = [
        (1, '{"name":"A","email":"a@b","whatsapp":"1","city":"X","uf":"SP"}'),
        (2, '{"name":"A","email":"a@b","whatsapp":"1","city":"X"}'),
        (3, '{"name":"A","email":"a@b","whatsapp":"1","city":"X","uf":"SPX"}'),
        (4, '{"name":"A","email":"not an email","whatsapp":5511,"city":"X","uf":"SP"}'),
        (5, "[]"),
        (6, '{"name":"","email":"","whatsapp":"","city":"","uf":""}'),
        (7, '{"name":"A","email":"a@b","whatsapp":"1","city":"X","uf":"SP"}'),
    ]
    signups = land_log(spark.createDataFrame(rows, "request_id long, body string"), ["name", "email", "whatsapp", "city", "uf"])
    ongs = spark.createDataFrame([("0a1b2c3d", "n", "e", "w", "c", "SP")], "id string, name string, email string, whatsapp string, city string, uf string")
    plain = {r.request_id: r for r in writes.register(signups, ongs, "t").collect()}
    assert {k: v.status for k, v in plain.items()} == {
        1: "accepted", 2: "missing_field", 3: "too_long", 4: "accepted", 5: "malformed", 6: "accepted", 7: "accepted"
    }
    assert plain[4].whatsapp == "5511" and plain[1].id != plain[7].id
    checked = {r.request_id: r.status for r in writes.register(signups, ongs, "t", check_email=True).collect()}
    assert checked[4] == "bad_email" and checked[6] == "accepted"


def test_issue_ids_retries_taken_keys(spark):
    from casebook.functions.keys import hex_id

    reqs = spark.range(1, 201).withColumnRenamed("id", "request_id")
    # Take every first and second candidate so that most requests need a retry round.
    taken = reqs.select(F.explode(F.array(F.lit(0), F.lit(1), F.lit(3))).alias("a"), "request_id").select(
        hex_id("s", F.col("request_id"), F.col("a")).alias("id")
    )
    ids = writes.issue_ids(reqs, taken, "s").collect()
    assert len(ids) == 200 and len({r.id for r in ids}) == 200
    assert not {r.id for r in ids} & {r.id for r in taken.collect()}


def test_landed_logs_match_sql(spark, sf001, duck001, scratch):
    posts = ingest.land_case_posts(spark, sf001, f"{scratch}/p").drop("received_at")
    assert_matches_sql(posts, duck001, ingest.LANDED_POSTS_SQL)
    signups = ingest.land_ong_signups(spark, sf001, f"{scratch}/s").drop("received_at")
    assert_matches_sql(signups, duck001, ingest.LANDED_SIGNUPS_SQL)
    raw = spark.read.parquet(f"{sf001}/case_posts.parquet")
    assert posts.count() == raw.select("request_id").distinct().count()


def copied_registry(spark, source, target):
    for name in ("ongs", "incidents", "ong_signups", "case_posts", "case_deletes", "case_post_receipts"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [ingest.delete_cases, ingest.apply_request_log])
def test_jobs_that_rewrite_cases_refuse_the_registry(spark, sf0001, scratch, job):
    registry = copied_registry(spark, sf0001, f"{scratch}/registry")
    before = rows_of(spark.read.parquet(f"{registry}/incidents.parquet"))
    with pytest.raises(ValueError):
        job(spark, registry, f"{registry}/")
    assert rows_of(spark.read.parquet(f"{registry}/incidents.parquet")) == before


def test_nightly_run_leaves_a_complete_registry(spark, sf0001, scratch):
    ingest.apply_request_log(spark, sf0001, f"{scratch}/night")
    old = spark.read.parquet(f"{sf0001}/ongs.parquet")
    new = spark.read.parquet(f"{scratch}/night/ongs.parquet")
    receipts = spark.read.parquet(f"{scratch}/night/ong_receipts.parquet")
    assert old.join(new, "id", "left_anti").count() == 0
    assert new.count() == old.count() + receipts.where("status = 'accepted'").count()


def test_posting_into_the_registry_never_reuses_an_id(spark, sf0001, scratch):
    registry = copied_registry(spark, sf0001, f"{scratch}/registry")
    stored = spark.read.parquet(f"{registry}/incidents.parquet").count()
    first = ingest.post_cases(spark, registry, registry)
    posted = first.where("id is not null").count()
    # The same log once more: every request keeps its id and is not posted again.
    assert rows_of(ingest.post_cases(spark, registry, registry)) == rows_of(first)
    ids = spark.read.parquet(f"{registry}/incidents.parquet").select("id")
    assert ids.count() == ids.distinct().count() == stored + posted
    # A new log goes on after the highest id, deleted cases included.
    top = first.agg(F.max("id")).first()[0]
    left = spark.read.parquet(f"{registry}/incidents.parquet").where(F.col("id") < top - 3)
    log = spark.read.parquet(f"{registry}/case_posts.parquet").withColumn("request_id", -F.col("request_id"))
    reg = [spark.read.parquet(f"{registry}/{name}.parquet") for name in ("ongs", "case_post_receipts")]
    more = ingest.post_case_log(log, left, reg[0], registry, issued=reg[1])
    assert more.agg(F.min("id"), F.count("id")).first() == (top + 1, posted)


@pytest.mark.parametrize("lost", ["case_post_receipts", "incidents"])
def test_posts_that_broke_off_are_resumed(spark, sf0001, scratch, monkeypatch, lost):
    write = ingest.write_table

    def failing(df, path, mode="overwrite", fmt="parquet"):
        if path.endswith(f"/{lost}.parquet"):
            raise OSError("lost")
        return write(df, path, mode, fmt)

    monkeypatch.setattr(ingest, "write_table", failing)
    with pytest.raises(OSError):
        ingest.post_cases(spark, sf0001, scratch)
    monkeypatch.setattr(ingest, "write_table", write)
    receipts = ingest.post_cases(spark, sf0001, scratch)
    assert rows_of(receipts) == rows_of(ingest.post_cases(spark, sf0001))
    stored = spark.read.parquet(f"{scratch}/incidents.parquet").select("id", "title")
    assert rows_of(stored) == rows_of(receipts.where("id is not null").select("id", "title"))


def test_last_nights_registry_starts_the_next(spark, sf0001, scratch):
    night = f"{scratch}/night"
    ingest.apply_request_log(spark, sf0001, night)
    spark.read.parquet(f"{sf0001}/case_posts.parquet").withColumn("request_id", -F.col("request_id")).write.parquet(f"{night}/case_posts.parquet")
    used = spark.read.parquet(f"{night}/incidents.parquet").select("id").union(spark.read.parquet(f"{night}/case_post_receipts.parquet").select("id"))
    new = ingest.post_cases(spark, night, f"{scratch}/next").where("id is not null").select("id")
    assert new.count() > 0 and new.join(used, "id", "left_semi").isEmpty()
