"""Jobs over the public case feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import feed as ops
from casebook.operators.skew import split_hot_join
from casebook.sources.case_store import CaseStore
from casebook.sources.requests import distinct_requests
from casebook.sources.tables import GZIP, Registry, read_back, write_table
from casebook.session import materialize, new_output_dir, scratch, setting
from casebook.sources.export import page_documents
from casebook.functions.parsing import parse_page
from casebook.schemas import PAGE_SIZE


def incident_feed_page(spark: SparkSession, tables_dir: str, page: int = 1) -> DataFrame:
    """One page of the public feed: five cases joined to their NGO in id
    order, each row carrying the count of all stored cases."""
    reg, store = Registry(spark, tables_dir), CaseStore(spark, tables_dir)
    if store.exists():  # its counts tell where the page begins
        return store.feed_page(reg.ongs(), page, PAGE_SIZE)
    return ops.feed_page(reg.incidents(), reg.ongs(), page, PAGE_SIZE)


def count_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored cases, orphans included: the feed's total."""
    incidents = Registry(spark, tables_dir).incidents()
    return incidents.agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))


def join_cases_ongs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole unpaged feed: every case with its NGO's contact details."""
    reg = Registry(spark, tables_dir)
    return ops.join_incidents_ongs(reg.incidents(), reg.ongs())


def assign_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page number and position of every feed row, computed in one job."""
    reg = Registry(spark, tables_dir)
    return ops.feed_pages(reg.incidents(), reg.ongs(), PAGE_SIZE).select("id", "row_number", "page", "position")


def feed_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, joined and orphan case counts; total = joined + orphans."""
    reg = Registry(spark, tables_dir)
    incidents = reg.incidents().select("id", "ong_id")
    owners = reg.ongs().select(F.col("id").alias("ong_id"))
    flagged = split_hot_join(incidents, owners.withColumn("_known", F.lit(True)), "ong_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
        F.count("_known").cast("bigint").alias("joined_count"),
        (F.count(F.lit(1)) - F.count("_known")).cast("bigint").alias("orphan_count"),
    )


def page_requests(feed_reads: DataFrame) -> DataFrame:
    """Distinct feed reads with their effective page; invalid pages dropped."""
    reads = distinct_requests(feed_reads)
    return reads.select("request_id", parse_page(F.col("page")).alias("page")).where(F.col("page").isNotNull())


def answer_page_requests(requests: DataFrame, incidents: DataFrame, ongs: DataFrame) -> DataFrame:
    """The rows of each request's page: one row per request and case.

    The numbered feed and the detailed rows of the requested pages are
    written once to the work folder, since several later steps read them.
    """
    requests = materialize(requests, "feed-requests")
    hot = ops.hot_owners(incidents)
    pages = materialize(ops.feed_pages(incidents, ongs, PAGE_SIZE, hot), "feed-pages")
    wanted = requests.select("page").distinct()
    # Only the pages someone asked for get their details attached.
    on_pages = pages.join(wanted, "page", "left_semi").select("id", "ong_id", "page", "position")
    page_rows = materialize(ops.with_details(on_pages, incidents, ongs, hot), "feed-page-rows")
    # Most reads ask for the first pages: split hot pages off the shuffle.
    answered = split_hot_join(requests, page_rows, "page", "inner")
    return answered.select(
        "request_id",
        "page",
        "position",
        *ops.FEED_COLUMNS,
        ops.count_incidents(incidents).alias("total_count"),
    )


def answer_feed_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged feed read with the rows of its requested page."""
    reg = Registry(spark, tables_dir)
    return answer_page_requests(page_requests(reg.table("feed_reads")), reg.incidents(), reg.ongs())


def export_feed_pages_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every page of the feed as the JSON document the feed route
    returns for it (``{"incidents": [...]}``); returns ``page, row_count,
    total_count, body``.

    The export holds one JSON object per page and line, in gzip files: the page's
    document with its page number and counts in front.  What is returned is cut
    from these lines.
    """
    reg = Registry(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "export-feed-pages")
    incidents, ongs = reg.incidents(), reg.ongs()
    with scratch(spark):
        hot = ops.hot_owners(incidents)
        pages = materialize(ops.feed_pages(incidents, ongs, PAGE_SIZE, hot).select("id", "ong_id", "page"), "feed-pages")
        docs = page_documents(ops.detailed_pages(pages, incidents, ongs, hot), ops.count_incidents(incidents))
        lines = docs.select(F.to_json(F.struct("page", "row_count", "total_count", "incidents")).alias("value"))
        # Else the join would deal the rows out by single ids, and pages be gathered again.
        with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            path = write_table(lines, f"{out}/feed_pages.json", fmt="text", **GZIP)
    front = r'^\{"page":([0-9]+),"row_count":([0-9]+),"total_count":([0-9]+),'
    number = lambda i, kind: F.regexp_extract("value", front, i).cast(kind)
    return read_back(spark, path, "text").select(
        number(1, "bigint").alias("page"), number(2, "int").alias("row_count"), number(3, "bigint").alias("total_count"),
        F.regexp_replace("value", front, "{").alias("body"),
    )


# DuckDB statements stating what the feed jobs return, over tables registered
# as views under their own names.
FEED_JOIN_SQL = """
SELECT i.id, i.title, i.description, i.value, i.ong_id,
       o.name, o.whatsapp, o.email, o.city, o.uf
FROM incidents i JOIN ongs o ON o.id = i.ong_id
"""

FEED_PAGE_ONE_SQL = """
SELECT j.*, (SELECT count(*) FROM incidents)::BIGINT AS total_count
FROM (""" + FEED_JOIN_SQL + """) j
ORDER BY j.id LIMIT 5
"""

FEED_PAGES_SQL = """
SELECT id, row_number, ((row_number - 1) // 5 + 1)::BIGINT AS page,
       (row_number - ((row_number - 1) // 5) * 5)::INTEGER AS position
FROM (SELECT i.id, row_number() OVER (ORDER BY i.id)::BIGINT AS row_number
      FROM incidents i JOIN ongs o ON o.id = i.ong_id)
"""

CASE_COUNT_SQL = "SELECT count(*)::BIGINT AS total_count FROM incidents"

FEED_RECONCILIATION_SQL = """
SELECT count(*)::BIGINT AS total_count,
       count(o.id)::BIGINT AS joined_count,
       (count(*) - count(o.id))::BIGINT AS orphan_count
FROM incidents i LEFT JOIN ongs o ON o.id = i.ong_id
"""

FEED_READS_SQL = """
WITH r AS (SELECT DISTINCT request_id, page FROM feed_reads),
t AS (SELECT request_id, page AS raw, regexp_replace(page, '^\\s+|\\s+$', '', 'g') AS p FROM r),
q AS (
  SELECT request_id,
         CASE WHEN raw IS NULL OR p = '' THEN 1
              WHEN regexp_full_match(p, '[+-]?[0-9]+') AND starts_with(p, '-') THEN 1
              WHEN regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
                   THEN greatest(TRY_CAST(p AS BIGINT), 1)
              ELSE NULL END AS page
  FROM t),
f AS (
  SELECT i.*, o.name, o.whatsapp, o.email, o.city, o.uf,
         row_number() OVER (ORDER BY i.id) AS rn
  FROM incidents i JOIN ongs o ON o.id = i.ong_id)
SELECT q.request_id, q.page::BIGINT AS page, (f.rn - (q.page - 1) * 5)::INTEGER AS position,
       f.id, f.title, f.description, f.value, f.ong_id, f.name, f.whatsapp, f.email, f.city, f.uf,
       (SELECT count(*) FROM incidents)::BIGINT AS total_count
FROM q JOIN f ON f.rn BETWEEN (q.page - 1) * 5 + 1 AND q.page * 5
WHERE q.page IS NOT NULL
"""

FEED_PAGE_DOCUMENTS_SQL = """
SELECT ((row_number - 1) // 5 + 1)::BIGINT AS page, count(*)::INTEGER AS row_count,
       (SELECT count(*) FROM incidents)::BIGINT AS total_count
FROM (SELECT row_number() OVER (ORDER BY i.id) AS row_number
      FROM incidents i JOIN ongs o ON o.id = i.ong_id)
GROUP BY 1
"""
