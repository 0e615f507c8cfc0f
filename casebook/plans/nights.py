"""Several nightly runs over the registry at once.

Running one night after another rewrites the whole registry every night.  But
what a night does depends on earlier nights in three ways only: case ids go
on where the last night stopped, a case can be deleted from the night after
its post on, and only once.  All three are a matter of order, so one pass over
the logs judges all nights together and the registry is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.parsing import parse_case_id, utc_date
from casebook.operators import writes
from casebook.operators.feed import FEED_COLUMNS, INCIDENT_COLUMNS, join_incidents_ongs, owner_contacts
from casebook.operators.rows import exclude_ids
from casebook.operators.skew import split_hot_join
from casebook.plans.ingest import POST_CASES_SQL
from casebook.schemas import CASE_FIELDS, DELETED, FORBIDDEN, NOT_FOUND, ONG_FIELDS
from casebook.session import materialize, new_output_dir, scratch
from casebook.sources.requests import distinct_requests, land_log
from casebook.sources.tables import Registry, read_back, refuse_overwrite, write_registry_table, write_table

DEFAULT_SALT = "casebook-nights"


def judge_deletes(deletes: DataFrame, cases: DataFrame) -> DataFrame:
    """Receipts ``request_id, incident_id, status, night`` for delete requests
    of several nights.

    ``cases`` holds every case ever stored: ``id``, ``owner`` and ``posted``,
    the night it was posted (NULL if before all of them).  A case exists from
    the next night on, until the first request of its owner.
    """
    requests = deletes.select("request_id", "caller_id", parse_case_id(F.col("incident_id")).alias("id"), "night")
    looked = split_hot_join(requests, cases, "id", "left")
    exists = F.col("owner").isNotNull() & (F.col("posted").isNull() | (F.col("posted") < F.col("night")))
    targets = materialize(looked.withColumn("exists", exists).withColumn("turn", F.struct("night", "request_id")), "night-deletes")
    by_owner = targets.where(F.col("exists") & (F.col("caller_id") == F.col("owner")))
    first = by_owner.groupBy("id").agg(F.min("turn").alias("first"))
    status = (
        F.when(~F.col("exists") | (F.col("turn") > F.col("first")), NOT_FOUND)
        .when(F.col("turn") == F.col("first"), DELETED)
        .otherwise(FORBIDDEN)
    )
    judged = split_hot_join(targets, first, "id", "left")
    return judged.select("request_id", F.col("id").alias("incident_id"), status.alias("status"), "night")


def judge_nights(reg: Registry, save) -> tuple[DataFrame, DataFrame]:
    """Receipts of all nights' case posts and deletes, each written by
    ``save(receipts, name)``."""
    night = utc_date(F.col("received_at"))
    incidents = reg.incidents()
    posts = land_log(reg.table("case_posts"), CASE_FIELDS).withColumn("night", night)
    posts = save(writes.post(posts, incidents, reg.ongs(), issued=reg.table("case_post_receipts"), night="night"), "case_posts")
    cases = incidents.select("id", F.col("ong_id").alias("owner"), F.lit(None).cast("date").alias("posted"))
    new_cases = posts.where("id is not null").select("id", F.col("ong_id").alias("owner"), F.col("night").alias("posted"))
    deletes = distinct_requests(reg.table("case_deletes")).withColumn("night", night)
    return posts, save(judge_deletes(deletes, cases.unionByName(new_cases)), "case_deletes")


def run_registry_nights(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Carry the registry through all nights of the request logs, each starting
    from what the last one left, and report what every night changed.

    Writes the final registry to ``<out>`` (``ongs``, ``incidents`` and
    ``case_post_receipts``, from which the next night can start) and the
    receipts of every night to ``<out>/night_receipts``, partitioned by night.
    The registry read stays as it is.
    """
    out = (out_dir or new_output_dir(spark, "registry-nights")).rstrip("/")
    refuse_overwrite(spark, tables_dir, out)
    reg = Registry(spark, tables_dir)
    ongs, incidents, issued = reg.ongs(), reg.incidents(), reg.table("case_post_receipts")

    def save(receipts: DataFrame, name: str) -> DataFrame:
        path = f"{out}/night_receipts/{name}.parquet"
        receipts.write.mode("overwrite").partitionBy("night").parquet(path)
        return spark.read.schema(receipts.schema).parquet(path)

    night = utc_date(F.col("received_at"))
    with scratch(spark):
        signups = land_log(reg.table("ong_signups"), ONG_FIELDS).withColumn("night", night)
        signups = save(writes.register(signups, ongs, salt, night="night"), "ong_signups")
        posts, deletes = judge_nights(reg, save)

        write_registry_table(ongs.unionByName(writes.new_ong_rows(signups)), f"{out}/ongs.parquet")
        gone = deletes.where(F.col("status") == DELETED).select(F.col("incident_id").alias("id"))
        write_registry_table(exclude_ids(incidents.unionByName(writes.new_case_rows(posts)), gone), f"{out}/incidents.parquet")
        new_ids = posts.where("id is not null").select("request_id", "id")
        write_table(issued.unionByName(new_ids), f"{out}/case_post_receipts.parquet")

        changes = None
        for log, change in [(signups, "ongs_added"), (posts, "cases_added"), (deletes, "cases_deleted")]:
            done = F.count_if(F.col("status").isin(writes.ACCEPTED, DELETED))
            counts = log.groupBy("night").agg(done.alias("n")).withColumn("change", F.lit(change))
            changes = counts if changes is None else changes.unionByName(counts)
        names = ["ongs_added", "cases_added", "cases_deleted"]
        per_night = changes.groupBy("night").agg(
            *[F.coalesce(F.sum(F.when(F.col("change") == c, F.col("n"))), F.lit(0)).alias(c) for c in names]
        )
        # One row per night: the running totals fit in one task.
        so_far = Window.orderBy("night").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        stored_ongs = ongs.agg(F.count(F.lit(1))).scalar()
        stored_cases = incidents.agg(F.count(F.lit(1))).scalar()
        report = per_night.select(
            "night",
            *names,
            (stored_ongs + F.sum("ongs_added").over(so_far)).alias("ong_count"),
            (stored_cases + F.sum(F.col("cases_added") - F.col("cases_deleted")).over(so_far)).alias("case_count"),
            (writes.max_case_id(incidents, issued) + F.sum("cases_added").over(so_far)).alias("last_id"),
        )
        path = write_table(report, f"{out}/nights.parquet")
    return read_back(spark, path)


def publish_feed_changes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, last_feed: str | None = None
) -> DataFrame:
    """Keep the joined feed up to date through all nights of the logs, and report
    each case that entered (``added``) or left it (``removed``), with the night.

    ``last_feed`` is the feed that the run before left for this registry; only
    without it are all cases joined to their NGOs.  New cases are joined alone, and
    deleted ones dropped, so the feed's old rows stay where they are.  The feed as
    it stands after the last night goes to ``<out>/feed.parquet``, the changes to
    ``<out>/feed_changes.parquet``.
    """
    out = (out_dir or new_output_dir(spark, "feed-changes")).rstrip("/")
    reg = Registry(spark, tables_dir)
    ongs = reg.ongs()
    feed = spark.read.parquet(last_feed) if last_feed else join_incidents_ongs(reg.incidents(), ongs)
    with scratch(spark):
        posts, deletes = judge_nights(reg, materialize)
        new = posts.where("id is not null").select("night", *INCIDENT_COLUMNS)
        added = materialize(split_hot_join(new, owner_contacts(ongs), "ong_id"), "feed-added")
        gone = materialize(deletes.where(F.col("status") == DELETED).select(F.col("incident_id").alias("id"), "night"), "feed-gone")
        if not last_feed:
            feed = materialize(feed, "feed-before")
        few = gone.count() <= writes.BROADCAST_CANDIDATES
        out_now = F.broadcast(gone) if few else gone
        after = feed.unionByName(added.select(*FEED_COLUMNS)).join(out_now.select("id"), "id", "left_anti")
        write_table(after.select(*FEED_COLUMNS), f"{out}/feed.parquet")
        removed = feed.unionByName(added.select(*FEED_COLUMNS)).join(out_now, "id")
        columns = lambda change: ["night", "id", F.lit(change).alias("change"), *FEED_COLUMNS[1:]]
        changes = added.select(*columns("added")).unionByName(removed.select(*columns("removed")))
        path = write_table(changes, f"{out}/feed_changes.parquet")
    return read_back(spark, path)


# The same changes, stated for DuckDB.
FEED_CHANGES_SQL = ("WITH posted AS (" + POST_CASES_SQL + """),
late AS (SELECT DISTINCT request_id, (received_at AT TIME ZONE 'UTC')::DATE AS night FROM case_posts),
top AS (SELECT max(id) AS m FROM (SELECT id FROM incidents UNION ALL SELECT id FROM case_post_receipts)),
new AS (
  SELECT night, (SELECT m FROM top) + row_number() OVER (ORDER BY night, request_id) AS id, title, description, value, ong_id
  FROM posted JOIN late USING (request_id) WHERE status = 'accepted'),
cases AS (SELECT NULL::DATE AS posted, id, title, description, value, ong_id FROM incidents UNION ALL SELECT * FROM new),
asked AS (
  SELECT DISTINCT (received_at AT TIME ZONE 'UTC')::DATE AS night, caller_id,
         CASE WHEN regexp_full_match(incident_id, '-?[0-9]+') THEN TRY_CAST(incident_id AS BIGINT) END AS id
  FROM case_deletes),
gone AS (
  SELECT c.id, min(night) AS night FROM asked a JOIN cases c ON a.id = c.id AND a.caller_id = c.ong_id
  WHERE posted IS NULL OR posted < night GROUP BY c.id),
changes AS (
  SELECT night, id, 'added' AS change FROM new UNION ALL SELECT night, id, 'removed' FROM gone)
SELECT h.night, h.id, h.change, c.title, c.description, c.value, c.ong_id, o.name, o.whatsapp, o.email, o.city, o.uf
FROM changes h JOIN cases c ON c.id = h.id JOIN ongs o ON o.id = c.ong_id
""")
