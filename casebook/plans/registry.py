"""Jobs that list, audit and format the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.money import format_brl
from casebook.operators.constraints import email_rule, length_rules, orphans, violations
from casebook.schemas import CASE_LIMITS, ONG_LIMITS, ONGS
from casebook.session import new_output_dir
from casebook.sources.export import write_json_lines
from casebook.sources.tables import Registry, read_back


def list_ongs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every registered NGO with its six columns, unfiltered and unordered,
    written as JSON objects one per line (the public NGO list)."""
    out = out_dir or new_output_dir(spark, "list-ongs")
    ongs = Registry(spark, tables_dir).ongs()
    path = write_json_lines(ongs, f"{out}/ongs.json")
    return read_back(spark, path, "json", ONGS)


def case_values_brl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case amount as Brazilian currency text."""
    incidents = Registry(spark, tables_dir).incidents()
    return incidents.select("id", "value", format_brl(F.col("value")).alias("value_brl"))


def find_orphan_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose owner is not a registered NGO (exact id comparison)."""
    reg = Registry(spark, tables_dir)
    keys = reg.ongs().select(F.col("id").alias("ong_id"))
    return orphans(reg.incidents().select("id", "ong_id"), keys, "ong_id").select("id", "ong_id")


def audit_ong_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored NGOs breaking the declared column limits or the sign-up form's
    email rule: one row per NGO, column and reason."""
    ongs = Registry(spark, tables_dir).ongs()
    rules = length_rules(ONG_LIMITS) + [email_rule("email")]
    return violations(ongs, "id", rules)


def audit_case_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases whose title or description exceeds 255 code points, with
    the offending length."""
    incidents = Registry(spark, tables_dir).incidents()
    found = violations(
        incidents, "id", length_rules(CASE_LIMITS), {"length": lambda c: F.char_length(F.col(c)).cast("int")}
    )
    return found.select("id", "column", "length")


# DuckDB statements stating what these jobs return.
ONG_LIST_SQL = "SELECT id, name, email, whatsapp, city, uf FROM ongs"

CASE_VALUES_BRL_SQL = """
SELECT id, value,
       (CASE WHEN value < 0 THEN '-' ELSE '' END) || 'R$' || chr(160) ||
       translate(format('{:,.2f}', abs(value)::DOUBLE), ',.', '.,') AS value_brl
FROM incidents
"""

ORPHAN_CASES_SQL = """
SELECT i.id, i.ong_id FROM incidents i
WHERE NOT EXISTS (SELECT 1 FROM ongs o WHERE o.id = i.ong_id)
"""

ONG_AUDIT_SQL = """
SELECT id, c AS "column", 'too_long' AS reason
FROM (SELECT id, unnest(['name', 'email', 'whatsapp', 'city', 'uf']) AS c,
             unnest([length(name) > 255, length(email) > 255, length(whatsapp) > 255,
                     length(city) > 255, length(uf) > 2]) AS broken FROM ongs)
WHERE broken
UNION ALL
SELECT id, 'email', 'bad_email' FROM ongs
WHERE email <> '' AND NOT regexp_full_match(email,
  '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*')
"""

CASE_AUDIT_SQL = """
SELECT id, 'title' AS "column", length(title)::INTEGER AS length FROM incidents WHERE length(title) > 255
UNION ALL
SELECT id, 'description', length(description)::INTEGER FROM incidents WHERE length(description) > 255
"""
