"""Reports over the registry and its request logs: where help is needed, and
what NGOs do once logged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.text import place_name
from casebook.operators.numbering import default_buckets, split_points, with_bucket
from casebook.operators.skew import split_hot_join
from casebook.schemas import LOGIN_FIELDS
from casebook.session import materialize
from casebook.sources.requests import parse_body
from casebook.sources.tables import Registry

PLACE = ["level", "uf", "city"]
# Amounts in cents are counted by ranges of this width before single amounts are.
CENTS = 1 << 14


def middle_values(counts: DataFrame, group: list[str]) -> DataFrame:
    """The median of ``cents`` per group, from rows ``group, cents, n``.

    Amounts are counted per range first; only the ranges that hold the one or two
    middle amounts are looked at amount by amount.  So no task ever holds all
    amounts of a group, however many there are.
    """
    wide = F.floor(F.col("cents") / CENTS)

    def holding_the_middle(rows: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(by)
        rows = rows.withColumn("upto", F.col("skipped") + F.sum("n").over(order))
        lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
        return rows.where((F.col("upto") >= lower) & (F.col("upto") - F.col("n") < upper))

    by_range = counts.groupBy(*group, wide.alias("range")).agg(F.sum("n").alias("n"))
    by_range = by_range.withColumn("total", F.sum("n").over(Window.partitionBy(*group))).withColumn("skipped", F.lit(0))
    ranges = holding_the_middle(by_range, "range")
    # With two ranges, all amounts between the middle ones lie in neither.
    first = ranges.groupBy(*group).agg(
        F.min(F.col("upto") - F.col("n")).alias("skipped"), F.first("total").alias("total"), F.collect_list("range").alias("ranges")
    )
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in group]
    near = counts.alias("c").join(first.alias("f"), same).where(F.array_contains("ranges", wide))
    near = near.select(*[f"c.{c}" for c in group], "cents", "skipped", "total", "n")
    near = near.groupBy(*group, "cents", "skipped", "total").agg(F.sum("n").alias("n"))
    return holding_the_middle(near, "cents").groupBy(*group).agg((F.avg("cents") / 100).alias("value_median"))


def needs_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NGOs, their cases and the amounts these ask for, by city, by state and for
    the whole country.  Spellings that differ in case, accents' form, white space
    or, in states, dots are one place.  Orphan cases count nowhere."""
    reg = Registry(spark, tables_dir)
    ongs = reg.ongs().select(F.col("id").alias("ong_id"), place_name(F.col("uf"), dots=False).alias("uf"), place_name(F.col("city")).alias("city"))
    ongs = materialize(ongs, "ong-places")
    cases = split_hot_join(reg.incidents().select("ong_id", (F.col("value") * 100).cast("long").alias("cents")), ongs, "ong_id")
    counts = cases.groupBy("uf", "city", "cents").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("city").alias("level"), "uf", "city"),
        F.struct(F.lit("state").alias("level"), "uf", none.alias("city")),
        F.struct(F.lit("country").alias("level"), none.alias("uf"), none.alias("city")),
    )

    def by_level(rows: DataFrame, *kept) -> DataFrame:
        return rows.select(F.explode(levels).alias("place"), *kept).select("place.*", *kept)

    counts = materialize(by_level(counts, "cents", "n"), "case-amounts")
    stored = by_level(ongs.groupBy("uf", "city").agg(F.count(F.lit(1)).alias("n")), "n").groupBy(*PLACE).agg(F.sum("n").alias("ong_count"))
    totals = counts.groupBy(*PLACE).agg(F.sum("n").alias("case_count"), F.sum(F.col("cents").cast("decimal(20,0)") * F.col("n")).alias("cents"))
    # Places are compared by texts that are never NULL.
    key = F.to_json(F.struct(*PLACE)).alias("place")
    joined = stored.select("*", key).join(totals.select(key, "case_count", "cents"), "place", "left")
    joined = joined.join(middle_values(counts, PLACE).select(key, "value_median"), "place", "left")
    return joined.select(
        *PLACE, "ong_count", F.coalesce("case_count", F.lit(0)).cast("long").alias("case_count"),
        (F.coalesce("cents", F.lit(0)) / 100).cast("decimal(18,2)").alias("value_total"), "value_median",
    )


VISITED = {"profile_reads": "profile_read", "case_posts": "case_post", "case_deletes": "case_delete"}


def trace_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every successful login, the requests that the NGO sent until its next
    one.

    Each request belongs to the last login before it.  A few NGOs send a large
    share of all requests, so an NGO's requests are cut into ranges of request ids:
    within a range the last login is a running maximum, and a table of one row per
    NGO and range hands on the last login of the ranges before.
    """
    reg = Registry(spark, tables_dir)
    logins = parse_body(reg.table("logons"), LOGIN_FIELDS, string_only=True).where("login is not null")
    logins = logins.select("request_id", F.col("login").alias("ong_id"), "received_at").dropDuplicates(["request_id"])
    events = split_hot_join(logins, reg.ongs().select(F.col("id").alias("ong_id")), "ong_id", "left_semi").withColumn("kind", F.lit("login"))
    for log, kind in VISITED.items():
        rows = reg.table(log).select("request_id", F.col("caller_id").alias("ong_id"), "received_at").where("ong_id is not null")
        events = events.select("request_id", "ong_id", "received_at", "kind").unionByName(rows.dropDuplicates(["request_id"]).withColumn("kind", F.lit(kind)))
    events = materialize(events, "visit-requests")
    events = with_bucket(events, "request_id", split_points(events, "request_id", default_buckets(events)))
    login = F.when(F.col("kind") == "login", F.col("request_id"))
    before = Window.partitionBy("ong_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("ong_id", "_bucket").orderBy("request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = events.groupBy("ong_id", "_bucket").agg(F.max(login).alias("last")).withColumn("earlier", F.max("last").over(before))
    placed = events.withColumn("visit", F.max(login).over(so_far)).join(ranges.select("ong_id", "_bucket", "earlier"), ["ong_id", "_bucket"])
    placed = placed.withColumn("visit", F.coalesce("visit", "earlier")).where("visit is not null")
    return placed.groupBy(F.col("visit").alias("request_id")).agg(
        F.first("ong_id").alias("ong_id"),
        F.max(F.when(F.col("kind") == "login", F.col("received_at"))).alias("started_at"),
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in VISITED.values()],
        F.max("received_at").alias("last_seen"),
    )


# DuckDB statements stating what these reports return.
NEEDS_BY_PLACE_SQL = r"""
WITH o AS (
  SELECT id, trim(regexp_replace(nfc_normalize(upper(replace(uf, '.', ''))), '[\s\x{85}\p{Z}]+', ' ', 'g')) AS uf,
         trim(regexp_replace(nfc_normalize(upper(city)), '[\s\x{85}\p{Z}]+', ' ', 'g')) AS city
  FROM ongs),
p AS (
  SELECT id, unnest([{'level': 'city', 'uf': uf, 'city': city}, {'level': 'state', 'uf': uf, 'city': NULL},
                     {'level': 'country', 'uf': NULL, 'city': NULL}]) AS place FROM o)
SELECT place.level AS level, place.uf AS uf, place.city AS city, count(DISTINCT p.id)::BIGINT AS ong_count, count(i.id)::BIGINT AS case_count,
       coalesce(sum(i.value), 0)::DECIMAL(18,2) AS value_total, median((i.value * 100)::BIGINT) / 100 AS value_median
FROM p LEFT JOIN incidents i ON i.ong_id = p.id GROUP BY ALL
"""

TRACE_VISITS_SQL = """
WITH l AS (
  SELECT DISTINCT request_id, received_at, CASE WHEN json_type(j, '$.login') = 'VARCHAR' THEN json_extract_string(j, '$.login') END AS ong_id
  FROM (SELECT request_id, received_at, try(json(body)) AS j FROM logons)),
v AS (
  SELECT request_id, received_at, ong_id, lead(request_id) OVER (PARTITION BY ong_id ORDER BY request_id) AS next_id
  FROM l WHERE ong_id IN (SELECT id FROM ongs)),
r AS (
  SELECT DISTINCT 'r' AS kind, request_id, received_at, caller_id FROM profile_reads
  UNION ALL SELECT DISTINCT 'p', request_id, received_at, caller_id FROM case_posts
  UNION ALL SELECT DISTINCT 'd', request_id, received_at, caller_id FROM case_deletes)
SELECT v.request_id, v.ong_id, v.received_at::TIMESTAMP AS started_at,
       count(*) FILTER (kind = 'r')::BIGINT AS profile_read_count, count(*) FILTER (kind = 'p')::BIGINT AS case_post_count,
       count(*) FILTER (kind = 'd')::BIGINT AS case_delete_count,
       greatest(v.received_at, coalesce(max(r.received_at), v.received_at))::TIMESTAMP AS last_seen
FROM v LEFT JOIN r ON r.caller_id = v.ong_id AND r.request_id >= v.request_id AND (v.next_id IS NULL OR r.request_id < v.next_id)
GROUP BY v.request_id, v.ong_id, v.received_at
"""
