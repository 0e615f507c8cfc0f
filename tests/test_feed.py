import pytest
from pyspark.sql import functions as F

from casebook.operators import feed as ops
from casebook.plans import feed
from casebook.sources.tables import write_table
from tests.conftest import assert_matches_sql, rows_of


def edge_tables(spark):
    # Small registry made up for the test: ids 4 and 10 were deleted,
    # incident 3 is an orphan.
    ongs = spark.createDataFrame(
        [
            ("0a1b2c3d", "Patas Unidas", "contato@patas.example", "5511000000001", "São Paulo", "SP"),
            ("00001234", "Mar Limpo", "oi@mar.example", "5548000000002", "Florianópolis", "SC"),
            ("ffffffff", "Sem Casos", "a@b", "", "Brasília", "DF"),
        ],
        "id string, name string, email string, whatsapp string, city string, uf string",
    )
    incidents = spark.createDataFrame(
        [
            (1, "Cirurgia", "Cão ferido", "120", "0a1b2c3d"),
            (2, "Redes", "Limpeza", "1234.5", "00001234"),
            (3, "Órfão", "Sem dono", "10", "deadbeef"),
            (5, "Vacinas", "", "0", "0a1b2c3d"),
            (6, "Abrigo", "Obra", "999999.99", "0a1b2c3d"),
            (7, "Estorno", "Ajuste", "-3", "00001234"),
            (8, "Ração", "10 kg", "0.5", "0a1b2c3d"),
            (9, "Luvas", "Mutirão", "45.9", "00001234"),
        ],
        "id long, title string, description string, value string, ong_id string",
    ).withColumn("value", F.col("value").cast("decimal(8,2)"))
    return incidents, ongs


@pytest.mark.parametrize("page,ids", [(1, [1, 2, 5, 6, 7]), (0, [1, 2, 5, 6, 7]), (-4, [1, 2, 5, 6, 7]), (2, [8, 9]), (3, [])])
def test_feed_page_edges(spark, page, ids):
    incidents, ongs = edge_tables(spark)
    rows = ops.feed_page(incidents, ongs, page).collect()
    assert [r.id for r in rows] == ids
    assert all(r.total_count == 8 for r in rows)
    assert [c for c in ops.feed_page(incidents, ongs, page).columns] == ops.FEED_COLUMNS + ["total_count"]


def test_deep_and_last_pages_match_the_numbering(spark, sf001):
    from casebook.sources.tables import Registry

    reg = Registry(spark, sf001)
    pages = feed.assign_feed_pages(spark, sf001).orderBy("id").collect()
    last = pages[-1].page
    for page in (last // 2, last, last + 1):
        found = ops.feed_page(reg.incidents(), reg.ongs(), page).collect()
        assert [r.id for r in found] == [r.id for r in pages if r.page == page]


def test_pages_partition_the_join(spark, sf001):
    pages = feed.assign_feed_pages(spark, sf001)
    joined = feed.join_cases_ongs(spark, sf001)
    stats = pages.agg(F.count("*").alias("n"), F.countDistinct("id").alias("ids"), F.max("row_number").alias("top")).first()
    assert stats.n == stats.ids == stats.top == joined.count()
    sizes = pages.groupBy("page").count().orderBy("page").collect()
    assert all(r["count"] == 5 for r in sizes[:-1]) and 1 <= sizes[-1]["count"] <= 5


def test_pages_do_not_depend_on_storage_order(spark, sf001):
    from casebook.sources.tables import Registry

    reg = Registry(spark, sf001)
    a = rows_of(ops.feed_pages(reg.incidents(), reg.ongs()))
    shuffled = reg.incidents().repartition(13, "title")
    b = rows_of(ops.feed_pages(shuffled, reg.ongs().repartition(3)))
    assert a == b


@pytest.mark.parametrize(
    "query,sql",
    [
        (feed.incident_feed_page, feed.FEED_PAGE_ONE_SQL),
        (feed.join_cases_ongs, feed.FEED_JOIN_SQL),
        (feed.count_cases, feed.CASE_COUNT_SQL),
        (feed.feed_count_reconciliation, feed.FEED_RECONCILIATION_SQL),
        (feed.assign_feed_pages, feed.FEED_PAGES_SQL),
        (feed.answer_feed_reads, feed.FEED_READS_SQL),
    ],
)
def test_feed_jobs_match_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql)


def test_export_feed_pages(spark, sf001, duck001, scratch):
    import json

    out = feed.export_feed_pages_json(spark, sf001, scratch)
    docs = out.collect()
    assert_matches_sql(out.select("page", "row_count", "total_count"), duck001, feed.FEED_PAGE_DOCUMENTS_SQL)
    by_page = {}
    for p in feed.assign_feed_pages(spark, sf001).collect():
        by_page.setdefault(p.page, []).append(p.id)
    for doc in docs[:200]:
        body = json.loads(doc.body)
        assert list(body) == ["incidents"]
        assert [r["id"] for r in body["incidents"]] == sorted(by_page[doc.page])
        assert len(body["incidents"]) == doc.row_count
    written = spark.read.json(f"{scratch}/feed_pages.json")
    assert written.count() == len(docs)


def test_texts_of_exported_pages_move_once(spark, sf001, scratch, monkeypatch):
    plans = []

    def plan_of(lines, path, **options):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return write_table(lines, path, **options)

    monkeypatch.setattr(feed, "write_table", plan_of)
    feed.export_feed_pages_json(spark, sf001, scratch)
    moves = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not any("page" in line for line in moves)


def test_ranges_hold_whole_pages(spark):
    _, ongs = edge_tables(spark)
    # Made up for the test: neighbours among these ids are equal as doubles.
    cases = spark.range(2**53 - 40, 2**53 + 160).select("id", F.lit("t").alias("title"), F.lit("d").alias("description"), F.lit(1).cast("decimal(8,2)").alias("value"), F.lit("00001234").alias("ong_id"))
    pages = ops.feed_pages(cases, ongs)
    rows = ops.detailed_pages(pages, cases, ongs)
    found = rows.groupBy("page").agg(F.count("*").alias("n"), F.countDistinct("id_range").alias("ranges")).collect()
    assert len(found) == 40 and all((r.n, r.ranges) == (5, 1) for r in found)
    assert rows.select("id_range").distinct().count() > 4


def test_pages_when_most_cases_are_orphans(spark):
    _, ongs = edge_tables(spark)
    # Made up for the test: every 40th case has an NGO.
    owner = F.when(F.col("id") % 40 == 0, "00001234").otherwise("gone")
    cases = spark.range(1, 1001).select("id", F.lit("t").alias("title"), F.lit("d").alias("description"), F.lit(1).cast("decimal(8,2)").alias("value"), owner.alias("ong_id"))
    assert [r.id for r in ops.feed_page(cases, ongs, 1).collect()] == [40, 80, 120, 160, 200]
    assert [r.id for r in ops.feed_page(cases, ongs, 5).collect()] == [840, 880, 920, 960, 1000]
    assert ops.feed_page(cases, ongs, 6).collect() == []
