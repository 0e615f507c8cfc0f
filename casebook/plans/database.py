"""Jobs that move the registry to and from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.sources import jdbc
from casebook.sources.tables import Registry


def export_registry_to_database(spark: SparkSession, tables_dir: str, url: str, properties: dict | None = None) -> DataFrame:
    """Append both registry tables to same-named database tables."""
    reg = Registry(spark, tables_dir)
    return jdbc.export_registry(spark, reg.ongs(), reg.incidents(), url, properties)


def import_cases_from_database(spark: SparkSession, url: str, slices: int = 8, properties: dict | None = None) -> DataFrame:
    """Read the incidents table from a database in parallel id slices."""
    return jdbc.import_incidents(spark, url, slices, properties)


def import_ongs_from_database(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Read the ongs table from a database into the registry's schema."""
    return jdbc.import_ongs(spark, url, properties)
