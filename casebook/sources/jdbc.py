"""Relational databases reached by JDBC URL: parallel reads in id slices and
appends of the registry tables.

Reads apply the registry schema through ``customSchema`` so that an
all-digit NGO id stays text with its leading zeros and amounts keep two
decimals.  Slice reads split the key range into ``slices`` ranges between
the table's lowest and highest key; Spark's range predicates send rows below
the lowest bound (and NULL keys) to the first slice and rows above the
highest to the last, so every row is read exactly once however the bounds
fall.  ``slices`` also caps the number of open connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.schemas import INCIDENTS, ONGS

_SQL_TYPES = {T.StringType: "STRING", T.LongType: "BIGINT", T.IntegerType: "INT"}


def _ddl(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            kind = f"DECIMAL({f.dataType.precision},{f.dataType.scale})"
        else:
            kind = _SQL_TYPES[type(f.dataType)]
        parts.append(f"{f.name} {kind}")
    return ", ".join(parts)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """Lowest and highest ``key`` in the database table (one small query)."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return row[0], row[1]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict | None = None,
    key: str | None = None,
    slices: int = 1,
) -> DataFrame:
    """Read a database table with the given schema, in ``slices`` parallel
    range reads of the numeric ``key`` when one is given."""
    props = {**(properties or {}), "customSchema": _ddl(schema)}
    if key and slices > 1:
        lo, hi = key_bounds(spark, url, table, key, properties or {})
        if lo is not None:
            df = spark.read.jdbc(
                url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=slices, properties=props
            )
            return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None, connections: int = 8) -> int:
    """Append every row of ``df`` to the database table; return the number of
    rows appended.  ``connections`` caps concurrent writers."""
    rows = df.count()
    df.coalesce(connections).write.jdbc(url, table, mode="append", properties=properties or {})
    return rows


def export_registry(spark: SparkSession, ongs: DataFrame, incidents: DataFrame, url: str, properties: dict | None = None) -> DataFrame:
    """Append ``ongs``, then ``incidents``, to same-named database tables;
    return ``table_name, rows_written``."""
    written = [
        ("ongs", append_table(ongs.select(*ONGS.fieldNames()), url, "ongs", properties)),
        ("incidents", append_table(incidents.select(*INCIDENTS.fieldNames()), url, "incidents", properties)),
    ]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def import_incidents(spark: SparkSession, url: str, slices: int = 8, properties: dict | None = None) -> DataFrame:
    """The incidents table read in ``slices`` parallel id ranges."""
    return read_table(spark, url, "incidents", INCIDENTS, properties, key="id", slices=slices)


def import_ongs(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """The ongs table with every column as text."""
    return read_table(spark, url, "ongs", ONGS, properties)
