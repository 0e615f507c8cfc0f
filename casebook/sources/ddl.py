"""Catalog tables of the registry: create both (parent first) and drop both
(child first).

Parquet tables accept but do not enforce NOT NULL, keys or lengths, so the
jobs check those rules themselves before writing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CREATE_ONGS = """
CREATE TABLE IF NOT EXISTS {db}ongs (
  id STRING, name STRING, email STRING, whatsapp STRING, city STRING, uf STRING
) USING parquet LOCATION '{location}/ongs.parquet'
"""

CREATE_INCIDENTS = """
CREATE TABLE IF NOT EXISTS {db}incidents (
  id BIGINT, title STRING, description STRING, value DECIMAL(8,2), ong_id STRING
) USING parquet LOCATION '{location}/incidents.parquet'
"""


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> None:
    """Register ``ongs`` and ``incidents`` over a registry folder."""
    db = f"{database}." if database else ""
    for statement in (CREATE_ONGS, CREATE_INCIDENTS):
        spark.sql(statement.format(db=db, location=location.rstrip("/")))


def drop_tables(spark: SparkSession, database: str | None = None) -> None:
    """Drop the catalog entries, child table first.  The files stay."""
    db = f"{database}." if database else ""
    for name in ("incidents", "ongs"):
        spark.sql(f"DROP TABLE IF EXISTS {db}{name}")
