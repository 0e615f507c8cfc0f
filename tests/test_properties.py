"""Properties over generated registries: small tables with orphans, gaps in
ids, owners differing only in case, and repeated log rows."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.operators import feed as ops
from casebook.operators import writes
from casebook.sources.requests import distinct_requests, land_log
from tests.test_writes import sequential_replay

OWNERS = ["0a1b2c3d", "00001234", "ffffffff", "0A1B2C3D", "deadbeef", " 0a1b2c3d"]
REGISTERED = OWNERS[:3]
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def registry(spark, cases):
    ongs = spark.createDataFrame(
        [(o, f"N{o}", "e", "w", "c", "SP") for o in REGISTERED],
        "id string, name string, email string, whatsapp string, city string, uf string",
    )
    incidents = spark.createDataFrame(
        [(i, f"t{i}", "d", Decimal("1.00"), o) for i, o in cases],
        "id long, title string, description string, value decimal(8,2), ong_id string",
    )
    return incidents, ongs


cases_strategy = st.dictionaries(
    st.integers(min_value=1, max_value=10**9), st.sampled_from(OWNERS), min_size=0, max_size=60
).map(lambda d: sorted(d.items()))


@SLOW
@given(cases=cases_strategy, parts=st.integers(min_value=1, max_value=7))
def test_pages_partition_the_feed(spark, cases, parts):
    incidents, ongs = registry(spark, cases)
    pages = ops.feed_pages(incidents.repartition(parts), ongs).collect()
    joined = sorted(i for i, o in cases if o in REGISTERED)
    assert sorted(r.id for r in pages) == joined
    by_number = sorted(pages, key=lambda r: r.row_number)
    assert [r.id for r in by_number] == joined
    assert [r.row_number for r in by_number] == list(range(1, len(joined) + 1))
    assert all(r.page == (r.row_number - 1) // 5 + 1 and 1 <= r.position <= 5 for r in pages)


@SLOW
@given(cases=cases_strategy, page=st.integers(min_value=-2, max_value=14))
def test_feed_page_and_counts(spark, cases, page):
    incidents, ongs = registry(spark, cases)
    joined = sorted(i for i, o in cases if o in REGISTERED)
    p = max(page, 1)
    rows = ops.feed_page(incidents, ongs, page).collect()
    assert [r.id for r in rows] == joined[(p - 1) * 5 : p * 5]
    assert all(r.total_count == len(cases) for r in rows)
    orphans = len(cases) - len(joined)
    flagged = incidents.join(ongs.select(F.col("id").alias("ong_id")), "ong_id", "left_anti").count()
    assert flagged == orphans


delete_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=400),
        st.sampled_from(["1", "2", "3", "4", "5", "6", "7", "007", "-1", "x", "2.0", ""]),
        st.sampled_from(OWNERS + [None]),
    ),
    max_size=40,
)


@SLOW
@given(cases=cases_strategy.map(lambda c: [(i % 8 + 1, o) for i, o in c][:8]), requests=delete_strategy)
def test_bulk_delete_equals_sequential(spark, cases, requests):
    cases = sorted(dict(cases).items())
    incidents, _ = registry(spark, cases)
    # Copies of a request are identical, as in the shipped logs.
    first = {}
    for rid, raw, caller in requests:
        first.setdefault(rid, (rid, raw, caller))
    rows = [first[rid] for rid, _, _ in requests]
    log = spark.createDataFrame(rows, "request_id long, incident_id string, caller_id string")
    targets = writes.delete_targets(distinct_requests(log), incidents)
    got = {r.request_id: r.status for r in writes.authorize_deletes(targets).collect()}
    want, left = sequential_replay(incidents.collect(), rows)
    assert got == want
    assert {r.id for r in writes.surviving_cases(incidents, targets).collect()} == left


body_strategy = st.one_of(
    st.none(),
    st.sampled_from(["{bad", "[]", "{}", '{"title":"a","description":"b","value":"1"}', '{"title":"a"}}']),
    st.builds(
        lambda t, d, v: '{"title":%s,"description":%s,"value":%s}' % (t, d, v),
        st.sampled_from(['"a"', "null", '""', "1"]),
        st.sampled_from(['"b"', '"' + "x" * 300 + '"']),
        st.sampled_from(['"12.5"', "3", '"10,50"', '"1e7"', "null", '" -2 "']),
    ),
)


@SLOW
@given(
    posts=st.lists(st.tuples(st.integers(min_value=1, max_value=500), st.sampled_from(OWNERS + [None]), body_strategy), max_size=30),
    parts=st.integers(min_value=1, max_value=5),
)
def test_one_receipt_per_post_and_dense_ids(spark, posts, parts):
    incidents, ongs = registry(spark, [(3, OWNERS[0]), (17, OWNERS[1])])
    first = {}
    for p in posts:
        first.setdefault(p[0], p)
    log = spark.createDataFrame([first[p[0]] for p in posts], "request_id long, caller_id string, body string")
    landed = land_log(log.repartition(parts), ["title", "description", "value"])
    receipts = writes.post(landed, incidents, ongs).collect()
    assert sorted(r.request_id for r in receipts) == sorted(first)
    accepted = sorted((r.request_id, r.id) for r in receipts if r.status == "accepted")
    assert [i for _, i in accepted] == list(range(18, 18 + len(accepted)))


@SLOW
@given(n=st.integers(min_value=0, max_value=300), parts=st.integers(min_value=1, max_value=9))
def test_issued_ids_do_not_depend_on_partitioning(spark, n, parts):
    reqs = spark.range(1, n + 1).withColumnRenamed("id", "request_id")
    taken = spark.createDataFrame([("00000000",)], "id string")
    a = {r.request_id: r.id for r in writes.issue_ids(reqs, taken, "p").collect()}
    b = {r.request_id: r.id for r in writes.issue_ids(reqs.repartition(parts), taken, "p").collect()}
    assert a == b and len(a) == n and len(set(a.values())) == n


@SLOW
@given(
    keys=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"])), min_size=0, max_size=200),
    small_keys=st.sets(st.sampled_from(["a", "b", "c", "x"])),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
    share=st.sampled_from([0.01, 0.2, 0.5]),
)
def test_split_hot_join_equals_plain_join(spark, keys, small_keys, how, share):
    from casebook.operators.skew import split_hot_join

    large = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "rid long, key string")
    small = spark.createDataFrame([(k, len(k)) for k in sorted(small_keys)], "key string, v int")
    got = sorted(map(tuple, split_hot_join(large, small, "key", how, share=share).collect()), key=repr)
    want = sorted(map(tuple, large.join(small, "key", how).collect()), key=repr)
    assert got == want
