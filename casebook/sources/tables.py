"""Scans of the registry tables and request logs, and table writes.

A registry is a folder holding one Parquet table per name
(``<root>/<name>.parquet``).  Every scan applies the declared schema, so an
all-digit NGO id stays text and amounts stay DECIMAL(8,2) whatever a writer
inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.schemas import TABLES


class Registry:
    """The tables of one registry folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLES:
            reader = reader.schema(TABLES[name])
        return reader.parquet(self.path(name))

    def ongs(self) -> DataFrame:
        """All six columns of every registered NGO, unordered and unpaged."""
        return self.table("ongs")

    def incidents(self) -> DataFrame:
        return self.table("incidents")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """A request log read as a stream of Parquet files."""
        return stream_files(self.spark, self.path(name), name, max_files_per_trigger)


def folder_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in the folder ``path``; none if it does not exist."""
    if not folder_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to the folder ``path`` ran to its end."""
    return folder_exists(spark, f"{path}/_SUCCESS")


def table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written yet."""
    if folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def refuse_overwrite(spark: SparkSession, root: str, out: str) -> None:
    """Raise if ``out`` is the registry folder ``root``, whose tables a job
    reads while it writes new ones of the same names."""
    context = spark.sparkContext

    def resolved(folder: str) -> str:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        return files.resolvePath(path).toString() if files.exists(path) else files.makeQualified(path).toString()

    if resolved(root) == resolved(out):
        raise ValueError(f"{out} is the registry being read; write its new tables to another folder")


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile()


def stream_files(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of a log folder as a stream with the log's
    schema.  A log stored as a single file is read through a glob that
    matches just that file, since a file stream source lists folders."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


# Row groups that hold no case of an owner can be told by a small filter, so that
# a lookup by owner skips them although cases lie in the order of their own ids.
OWNER_FILTER = {"parquet.bloom.filter.enabled#ong_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def write_registry_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``ongs`` or ``incidents`` in order of ``id``, for lookups of single
    NGOs, cases and owners: files and row groups hold ranges of ids."""
    options = OWNER_FILTER if "ong_id" in df.columns else {}
    df.repartitionByRange("id").sortWithinPartitions("id").write.mode(mode).options(**options).parquet(path)
    return path


# Text of many alike lines shrinks to about a third even at the fastest level.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a table at ``path`` and return the path."""
    df.write.mode(mode).format(fmt).options(**options).save(path)
    return path


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table this library wrote."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
