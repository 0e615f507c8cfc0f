"""What the micro-batches of a stream share: the tables they write, read back
at a bounded cost, and the removal of repeated requests.

**Tables.**  Micro-batch n writes to a folder of its own (``<table>/batch_id=n``),
overwritten when it is repeated, so a restart neither loses nor repeats rows.  A
later micro-batch that needs what earlier ones wrote would soon list thousands of
small folders.  Every ``FAN`` of them are therefore merged into one, and every
``FAN`` of the merged ones again, beside the table (``<table>_merged``): whatever
the number of micro-batches, a read lists fewer than ``FAN`` folders a level.

**Repeated requests.**  Logs are shipped at least once, and a copy may come a
month late.  The stream's state remembers request ids only for ``REMEMBERED_DAYS``
after they were first seen, so that it stays bounded.  A row that arrived at the
service longer ago than that may be a copy of a forgotten request; it is looked
up among the ids of its day, which are kept in a table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casebook.functions.parsing import utc_date
from casebook.session import scratch, setting
from casebook.sources.tables import folder_exists, is_complete

BATCH = "batch_id"
FAN = 32
REMEMBERED_DAYS = 4
SEEN_AT = "_seen_at"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH}={batch_id}"


class BatchTable:
    """A table that every micro-batch of a stream writes to.

    ``merge`` turns the rows of several folders into fewer rows that tell later
    micro-batches the same (a minimum per key, say).  With ``partition_by`` the rows
    of each folder are filed by that column, so that readers can skip most.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: str | None = None,
    ):
        self.spark, self.path, self.schema = spark, path, StructType.fromDDL(schema)
        self.merge, self.partition_by = merge, partition_by
        self.merged: set[str] = set()

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition_by:
            # One file per partition value rather than one per task and value.
            rows.repartition(self.partition_by).write.mode("overwrite").partitionBy(self.partition_by).parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, batch_path(self.path, batch_id))

    def folders_before(self, batch_id: int) -> dict[str, list[str]]:
        """The folders that together hold what micro-batches before ``batch_id``
        wrote, by the folder they lie in; missing merged ones are made first."""
        level = 0
        while FAN ** (level + 1) <= batch_id:
            level += 1
        found, at = {}, 0
        for level in range(level, -1, -1):
            while at + FAN**level <= batch_id:
                found.setdefault(self._level(level), []).append(self._folder(level, at // FAN**level))
                at += FAN**level
        return found

    def _level(self, level: int) -> str:
        return f"{self.path}_merged/{level}" if level else self.path

    def _folder(self, level: int, number: int) -> str:
        path = batch_path(self._level(level), number)
        if level and path not in self.merged:
            if not is_complete(self.spark, path):
                parts = [self._folder(level - 1, number * FAN + i) for i in range(FAN)]
                self._write(self.merge(self._read({self._level(level - 1): parts})), path)
            self.merged.add(path)
        return path

    def _read(self, folders: dict[str, list[str]]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema.fields, StructField(BATCH, LongType())]))
        parts = [reader.option("basePath", base).parquet(*paths).select(*self.schema.names) for base, paths in folders.items()]
        return reduce(DataFrame.unionByName, parts)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of the micro-batches before ``batch_id``, as merged so far.  A
        repeated micro-batch sees exactly what its first attempt saw."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self._read(self.folders_before(batch_id))

    def rows(self) -> DataFrame:
        """Everything written so far."""
        return read_table(self.spark, self.path, self.schema)


def read_table(spark: SparkSession, table: str, schema: StructType | str, keep_batch: bool = False) -> DataFrame:
    """Everything a stream wrote to ``table`` (nothing if no micro-batch ran yet)."""
    known = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = StructType([*known.fields, StructField(BATCH, LongType())])
    rows = spark.read.schema(fields).parquet(table) if folder_exists(spark, table) else spark.createDataFrame([], fields)
    return rows if keep_batch else rows.drop(BATCH)


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written by the stream's first start and read by all
    later ones, however the tables it came from have changed since."""
    if not is_complete(spark, path):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unseen(batch: DataFrame, ids: BatchTable, batch_id: int) -> DataFrame:
    """The micro-batch without copies of requests that the state has forgotten."""
    day = utc_date(F.col("received_at"))
    # Half the time, so that clocks may differ by as much.
    late = F.col("received_at") < F.col(SEEN_AT) - F.expr(f"INTERVAL {REMEMBERED_DAYS * 12} HOURS")
    days = [r.day for r in batch.where(late).select(day.alias("day")).distinct().collect()]
    if not days or batch_id == 0:
        return batch
    return batch.join(ids.before(batch_id).where(F.col("day").isin(days)), "request_id", "left_anti")


def run_stream(source: DataFrame, process: Callable[[DataFrame, int], None], out: str, checkpoint: str, available_now: bool = True):
    """Hand every request of ``source`` once to ``process(batch, batch_id)``.

    ``source`` has ``request_id`` and ``received_at``; request ids are kept under
    ``out``.  With ``available_now`` the stream stops once everything present has
    been processed; otherwise it keeps running and the caller gets the query.
    """
    spark = source.sparkSession
    ids = BatchTable(spark, f"{out}/request_ids", "request_id long, day date", partition_by="day")
    recent = (
        source.withColumn(SEEN_AT, F.current_timestamp())
        .withWatermark(SEEN_AT, f"{REMEMBERED_DAYS} days")
        .dropDuplicatesWithinWatermark(["request_id"])
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        # Intermediate tables of a micro-batch are removed once it is written.
        # The cache only saves work: a lost block is computed again.
        with scratch(spark):
            batch = batch.persist()
            new = unseen(batch, ids, batch_id).drop(SEEN_AT)
            process(new, batch_id)
            ids.write(new.select("request_id", utc_date(F.col("received_at")).alias("day")), batch_id)
            batch.unpersist()

    writer = recent.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    # A micro-batch without rows would only clean up the state a little earlier.
    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query
