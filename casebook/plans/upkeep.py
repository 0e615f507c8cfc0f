"""Jobs that keep the stored registry in order: find NGOs that registered
twice, tell active from dormant ones, and move the registry to a store that
enforces its constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.rules import too_long_columns
from casebook.operators.components import connected_components
from casebook.operators.skew import split_hot_join
from casebook.schemas import ACCEPTED, CASE_LIMITS, LOGIN_FIELDS, ONG_LIMITS, OWNER_REJECTED, TOO_LONG, UNKNOWN_OWNER
from casebook.session import materialize, new_output_dir, scratch
from casebook.sources.requests import parse_body
from casebook.sources.tables import Registry, read_back, refuse_overwrite, write_table


def email_key(email: Column) -> Column:
    """What two spellings of one email address share; NULL without an ``@``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(email.contains("@"), F.translate(F.trim(email), upper, lower))


def phone_key(phone: Column) -> Column:
    """The digits of a phone number without Brazil's country code 55; NULL
    without any digit."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when(F.char_length(digits).isin(12, 13), F.regexp_replace(digits, "^55", "")).otherwise(digits)
    return F.when(national != "", national)


def group_repeat_registrations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group NGOs that share an email address or phone number, directly or
    through others: an NGO that lost its id can only register again.

    Every NGO is linked to the smallest id with the same address or number,
    never to all of them, so a contact shared by very many stays cheap.
    Written to ``<out>/registration_groups.parquet``.
    """
    out = (out_dir or new_output_dir(spark, "group-registrations")).rstrip("/")
    ongs = Registry(spark, tables_dir).ongs()
    # An address holds an @ and a number only digits, so the two never meet.
    contact = F.explode(F.array_compact(F.array(email_key(F.col("email")), phone_key(F.col("whatsapp")))))
    contacts = ongs.select("id", contact.alias("contact"))
    with scratch(spark):
        first = contacts.groupBy("contact").agg(F.min("id").alias("first"))
        links = split_hot_join(contacts, first, "contact").select(F.col("id").alias("a"), F.col("first").alias("b"))
        groups = connected_components(links).withColumnRenamed("node", "id")
        grouped = ongs.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("group_id"))
        sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
        result = split_hot_join(grouped, sizes, "group_id").select("id", "group_id", "group_size")
        path = write_table(result, f"{out}/registration_groups.parquet")
    return read_back(spark, path)


REQUEST_KINDS = {"logons": "logon", "profile_reads": "profile_read", "case_posts": "case_post", "case_deletes": "case_delete"}


def ong_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each NGO its stored cases, the amount they ask for, its requests of
    each kind and when it was last seen.

    Requests count whatever became of them.  Senders match only by exact id;
    a login names its sender only by a JSON string.
    """
    reg = Registry(spark, tables_dir)
    sent = None
    for log, kind in REQUEST_KINDS.items():
        rows = reg.table(log)
        if log == "logons":
            rows = parse_body(rows, LOGIN_FIELDS, string_only=True).withColumnRenamed("login", "caller_id")
        # Without the bodies, copies of a request are cheap to shuffle away.
        rows = rows.select("request_id", F.col("caller_id").alias("id"), "received_at").where("id is not null")
        rows = rows.dropDuplicates(["request_id"]).withColumn("kind", F.lit(kind))
        sent = rows if sent is None else sent.unionByName(rows)
    counts = {f"{kind}_count": F.count_if(F.col("kind") == kind) for kind in REQUEST_KINDS.values()}
    requests = sent.groupBy("id").agg(*[n.alias(c) for c, n in counts.items()], F.max("received_at").alias("last_seen"))
    cases = reg.incidents().groupBy(F.col("ong_id").alias("id")).agg(
        F.count(F.lit(1)).alias("case_count"), F.sum("value").alias("value_total")
    )
    joined = reg.ongs().select("id").join(cases, "id", "left").join(requests, "id", "left")
    return joined.select(
        "id",
        F.coalesce("case_count", F.lit(0)).cast("bigint").alias("case_count"),
        F.coalesce("value_total", F.lit(0)).cast("decimal(18,2)").alias("value_total"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "last_seen",
    )


def migrate_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the registry into what a store that enforces its constraints
    takes and what it would refuse; returns one status per row.

    Accepted rows go to ``<out>/ongs.parquet`` and ``<out>/incidents.parquet``,
    the others, complete and with their status, to the same names under
    ``<out>/quarantine``.  A case goes there with its NGO.  Nothing is repaired.
    """
    out = (out_dir or new_output_dir(spark, "migrate-registry")).rstrip("/")
    refuse_overwrite(spark, tables_dir, out)
    reg = Registry(spark, tables_dir)
    ongs = reg.ongs().withColumn(
        "status", F.when(too_long_columns({"id": 255} | ONG_LIMITS), TOO_LONG).otherwise(ACCEPTED)
    )
    owners = ongs.select(F.col("id").alias("ong_id"), F.col("status").alias("_owner"))
    status = (
        F.when(too_long_columns({"ong_id": 255} | CASE_LIMITS), TOO_LONG)
        .when(F.col("_owner").isNull(), UNKNOWN_OWNER)
        .when(F.col("_owner") != ACCEPTED, OWNER_REJECTED)
        .otherwise(ACCEPTED)
    )
    results = []
    with scratch(spark):
        judged = split_hot_join(reg.incidents(), owners, "ong_id", "left").withColumn("status", status)
        cases = materialize(judged.select(*reg.incidents().columns, "status"), "cases-judged")
        for name, rows in {"ongs": ongs, "incidents": cases}.items():
            accepted = write_table(rows.where(F.col("status") == ACCEPTED).drop("status"), f"{out}/{name}.parquet")
            refused = write_table(rows.where(F.col("status") != ACCEPTED), f"{out}/quarantine/{name}.parquet")
            results.append((name, read_back(spark, accepted).withColumn("status", F.lit(ACCEPTED))))
            results.append((name, read_back(spark, refused)))
    parts = [df.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("id"), "status") for name, df in results]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


# DuckDB statements stating what these jobs return.
REGISTRATION_GROUPS_SQL = """
WITH RECURSIVE k AS (
  SELECT id, 'e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
  FROM ongs WHERE contains(email, '@')
  UNION ALL
  SELECT id, 'p' || CASE WHEN length(d) IN (12, 13) AND d LIKE '55%' THEN substr(d, 3) ELSE d END
  FROM (SELECT id, regexp_replace(whatsapp, '[^0-9]', '', 'g') AS d FROM ongs) WHERE d <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b USING (contact)),
reach AS (SELECT id AS a, id AS b FROM ongs UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""

ONG_ACTIVITY_SQL = """
WITH s AS (
  SELECT DISTINCT 'logon' AS kind, request_id, received_at,
         CASE WHEN json_type(try(json(body))) = 'OBJECT' AND json_type(try(json(body)), '$.login') = 'VARCHAR'
              THEN json_extract_string(try(json(body)), '$.login') END AS id FROM logons
  UNION ALL SELECT DISTINCT 'profile_read', request_id, received_at, caller_id FROM profile_reads
  UNION ALL SELECT DISTINCT 'case_post', request_id, received_at, caller_id FROM case_posts
  UNION ALL SELECT DISTINCT 'case_delete', request_id, received_at, caller_id FROM case_deletes),
r AS (SELECT id, count(*) FILTER (kind = 'logon') AS l, count(*) FILTER (kind = 'profile_read') AS p,
             count(*) FILTER (kind = 'case_post') AS c, count(*) FILTER (kind = 'case_delete') AS d,
             max(received_at) AS last_seen FROM s GROUP BY id),
i AS (SELECT ong_id AS id, count(*) AS n, sum(value) AS v FROM incidents GROUP BY ong_id)
SELECT o.id, coalesce(n, 0), coalesce(v, 0)::DECIMAL(18,2), coalesce(l, 0), coalesce(p, 0), coalesce(c, 0), coalesce(d, 0),
       last_seen::TIMESTAMP
FROM ongs o LEFT JOIN r ON r.id = o.id LEFT JOIN i ON i.id = o.id
"""

MIGRATION_SQL = """
WITH o AS (SELECT id, CASE WHEN greatest(length(id), length(name), length(email), length(whatsapp), length(city)) > 255
                             OR length(uf) > 2 THEN 'too_long' ELSE 'accepted' END AS status FROM ongs)
SELECT 'ongs' AS table_name, id, status FROM o
UNION ALL
SELECT 'incidents', i.id::VARCHAR,
       CASE WHEN greatest(length(title), length(description), length(ong_id)) > 255 THEN 'too_long'
            WHEN o.id IS NULL THEN 'unknown_owner' WHEN o.status = 'too_long' THEN 'owner_rejected' ELSE 'accepted' END
FROM incidents i LEFT JOIN o ON o.id = i.ong_id
"""
