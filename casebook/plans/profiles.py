"""Jobs behind the NGO profile route (an owner's own case list)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import lookups
from casebook.session import new_output_dir
from casebook.sources.export import owner_document_lines
from casebook.sources.requests import distinct_requests
from casebook.sources.tables import Registry


def profile_of_ong(spark: SparkSession, tables_dir: str, ong_id: str) -> DataFrame:
    """The case list of one NGO.  In a registry that a nightly run wrote, row
    groups without its cases are skipped."""
    return Registry(spark, tables_dir).incidents().where(F.col("ong_id") == ong_id)


def profiles_for_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case owned by an id that called the profile route.  The NGO
    table is not consulted, as the route does not consult it."""
    reg = Registry(spark, tables_dir)
    return lookups.cases_of_callers(reg.incidents(), reg.table("profile_reads"))


def profile_read_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct profile read, how many cases the caller's list holds."""
    reg = Registry(spark, tables_dir)
    reads = distinct_requests(reg.table("profile_reads"))
    return lookups.profile_counts(reads, reg.incidents())


def export_profiles_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each owner's case list as one JSON array (``<out>/profiles``, read
    in file order) and return ``ong_id, case_count`` per distinct owner
    (orphan owners included)."""
    out = out_dir or new_output_dir(spark, "export-profiles")
    incidents = Registry(spark, tables_dir).incidents()
    counts = incidents.groupBy("ong_id").agg(F.count(F.lit(1)).alias("case_count"), F.min("id").alias("lowest"), F.max("id").alias("highest"))
    owner_document_lines(incidents, counts).write.mode("overwrite").text(f"{out}/profiles")
    return counts.select("ong_id", "case_count")


PROFILES_FOR_READERS_SQL = """
SELECT id, title, description, value, ong_id FROM incidents
WHERE ong_id IN (SELECT caller_id FROM profile_reads WHERE caller_id IS NOT NULL)
"""

PROFILE_READ_SUMMARY_SQL = """
SELECT r.request_id, r.caller_id, coalesce(c.n, 0)::BIGINT AS case_count
FROM (SELECT DISTINCT request_id, caller_id FROM profile_reads) r
LEFT JOIN (SELECT ong_id, count(*) AS n FROM incidents GROUP BY ong_id) c ON c.ong_id = r.caller_id
"""

OWNER_CASE_COUNTS_SQL = "SELECT ong_id, count(*)::BIGINT AS case_count FROM incidents GROUP BY ong_id"
