"""A stored case table that is changed where it lies.

Cases lie in parts by ranges of ids (``<folder>/incidents.parquet``, partitioned
by ``id_range``), so removing a few cases rewrites the few parts that hold them
and leaves all other files as they are.  Beside the table, one row per range
(``ranges``) counts its cases and those the public feed shows, which tells where
in the table a page of the feed begins without reading the pages before it.

Every change is a numbered run with a folder of its own under
``<folder>/case_runs``.  It first writes what it takes out and what stays of the
parts it touches, then replaces the parts, and writes the new counts last.  A run
that broke off after its first half is finished by the next one; one that broke
off earlier has changed nothing.  One run at a time may change a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casebook.functions.parsing import parse_case_id
from casebook.operators.feed import detailed_page, feed_ids
from casebook.operators.rows import rows_from
from casebook.schemas import INCIDENTS, PAGE_SIZE
from casebook.session import materialize, remove_made, scratch
from casebook.sources.tables import OWNER_FILTER, folder_names, is_complete

# Cases that one part holds at most, unless told otherwise; small tables get
# ``LEAST_RANGES`` parts.
CASES_PER_RANGE = 1_000_000
LEAST_RANGES = 32
# Cases that one task writes, about.
CASES_PER_TASK = 250_000

CASE_COLUMNS = INCIDENTS.fieldNames()
STORED_CASES = StructType([*INCIDENTS.fields, StructField("id_range", LongType())])
RANGE_COUNTS = "id_range long, width long, cases long, shown long"


def range_of(case_id, width: int):
    """The range of ids that a case belongs to."""
    return F.floor(case_id / F.lit(width)).cast("long")


def count_ranges(cases: DataFrame, ongs: DataFrame) -> DataFrame:
    """``id_range, cases, shown`` of rows that have an ``id_range``."""
    shown = feed_ids(cases, ongs, keep=["id_range"]).groupBy("id_range").agg(F.count(F.lit(1)).alias("shown"))
    counts = cases.groupBy("id_range").agg(F.count(F.lit(1)).alias("cases")).join(shown, "id_range", "left")
    return counts.select("id_range", "cases", F.coalesce("shown", F.lit(0)).alias("shown"))


class CaseStore:
    """The case table, its range counts and its runs in one registry folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.path, self.runs = f"{self.folder}/incidents.parquet", f"{self.folder}/case_runs"

    def _run_numbers(self) -> list[int]:
        return sorted(int(name) for name in folder_names(self.spark, self.runs))

    def _run(self, number: int, part: str) -> str:
        return f"{self.runs}/{number:08d}/{part}"

    def _last_finished(self) -> int | None:
        return next((n for n in reversed(self._run_numbers()) if is_complete(self.spark, self._run(n, "ranges"))), None)

    def exists(self) -> bool:
        return self._last_finished() is not None

    def create(self, incidents: DataFrame, ongs: DataFrame, width: int | None = None) -> None:
        """Store a copy of ``incidents``, in ranges of ``width`` ids."""
        if self.exists():
            raise ValueError(f"{self.folder} already holds a stored case table")
        low, high, n = incidents.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
        parts = max(LEAST_RANGES, n // CASES_PER_RANGE + 1)
        width = width or ((high - low) // parts + 1 if n else CASES_PER_RANGE)
        self._replace(incidents.select(*CASE_COLUMNS, range_of(F.col("id"), width).alias("id_range")))
        counts = count_ranges(self.cases(), ongs).withColumn("width", F.lit(width).cast("long"))
        self._write_ranges(0, counts)

    def cases(self) -> DataFrame:
        """All stored cases, with their ``id_range``."""
        return self.spark.read.schema(STORED_CASES).parquet(self.path)

    def ranges(self) -> DataFrame:
        """``id_range, width, cases, shown``: one row per range that has cases."""
        return self.spark.read.schema(RANGE_COUNTS).parquet(self._run(self._last_finished(), "ranges"))

    def _write_ranges(self, number: int, counts: DataFrame) -> None:
        columns = [F.col(c.split()[0]).cast("long") for c in RANGE_COUNTS.split(", ")]
        counts.where("cases > 0").select(*columns).coalesce(1).write.mode("overwrite").parquet(self._run(number, "ranges"))

    def _replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all parts that they belong to.  Tasks take
        stretches of ids, so a large part is shared among several."""
        tasks = rows.count() // CASES_PER_TASK + 1
        few = tasks <= int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        # Without a number, Spark joins small stretches.
        ranged = rows.repartitionByRange("id") if few else rows.repartitionByRange(tasks, "id")
        ordered = ranged.sortWithinPartitions("id_range", "id")
        ordered.write.mode("overwrite").options(**OWNER_FILTER).option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(self.path)

    def _finish(self, number: int, ongs: DataFrame) -> DataFrame:
        """Second half of a run: replace the parts it touches and count anew."""
        removed = self.spark.read.parquet(self._run(number, "removed"))
        kept = self.spark.read.parquet(self._run(number, "kept"))
        lost = count_ranges(removed, ongs).withColumnsRenamed({"cases": "gone", "shown": "hidden"})
        touched = {r.id_range for r in lost.collect()}
        if touched:
            self._replace(kept)
        # Nothing is written to the part of a range that lost all its cases.
        for emptied in sorted(touched - {r.id_range for r in kept.select("id_range").distinct().collect()}):
            self.spark.createDataFrame([], INCIDENTS).write.mode("overwrite").parquet(f"{self.path}/id_range={emptied}")
        left = self.ranges().join(F.broadcast(lost), "id_range", "left")
        less = {a: F.col(a) - F.coalesce(b, F.lit(0)) for a, b in (("cases", "gone"), ("shown", "hidden"))}
        self._write_ranges(number, left.withColumns(less))
        return removed.drop("id_range")

    def delete(self, requests: DataFrame, ongs: DataFrame) -> DataFrame:
        """Delete the cases whose owners ask for it; returns them as they were
        stored, with the ``request_id`` of the first such request and its arrival
        (``deleted_at``).  Cases of an earlier run that broke off come along.
        """
        numbers, finished = self._run_numbers(), self._last_finished()
        if finished is None:
            raise ValueError(f"{self.folder} holds no stored case table yet")
        caught_up = None
        if numbers[-1] > finished and is_complete(self.spark, self._run(numbers[-1], "kept")):
            caught_up = self._finish(numbers[-1], ongs)
        number, width = numbers[-1] + 1, self.ranges().select(F.max("width")).first()[0]
        with scratch(self.spark):
            # Copies of a request change no minimum.
            first = F.min(F.struct("request_id", "received_at")).alias("first")
            asked = requests.select(parse_case_id(F.col("incident_id")).alias("id"), F.col("caller_id").alias("ong_id"), "request_id", "received_at")
            asked = materialize(asked.where("id is not null and ong_id is not null").groupBy("id", "ong_id").agg(first), "asked-deletes")
            removed = self._within(asked.select(range_of(F.col("id"), width or 1).alias("id_range"))).join(asked, ["id", "ong_id"])
            removed = removed.select(*CASE_COLUMNS, "first.request_id", F.col("first.received_at").alias("deleted_at"), "id_range")
            removed.write.parquet(self._run(number, "removed"))
            removed = self.spark.read.parquet(self._run(number, "removed"))
            kept = self._within(removed).join(removed.select("id"), "id", "left_anti")
            kept.write.parquet(self._run(number, "kept"))
            removed = self._finish(number, ongs)
        remove_made(self.spark, self._run(number, "kept"))
        return removed if caught_up is None else caught_up.unionByName(removed)

    def recount(self, ongs: DataFrame) -> None:
        """Count all ranges anew."""
        width = self.ranges().select(F.max("width")).first()[0]
        self._write_ranges(self._run_numbers()[-1] + 1, count_ranges(self.cases(), ongs).withColumn("width", F.lit(width)))

    def _within(self, rows: DataFrame) -> DataFrame:
        """Stored cases of the ranges that occur in ``rows``.  Their numbers reach
        the scan as a filter on its folders, of which the driver has a list anyway."""
        named = rows.select("id_range").distinct().join(F.broadcast(self.ranges()), "id_range", "left_semi")
        return self.cases().where(F.col("id_range").isin([r.id_range for r in named.collect()]))

    def feed_page(self, ongs: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
        """One page of the public feed, as ``operators.feed.feed_page`` returns it.

        The range counts tell which ranges hold the page, and only these are
        read.  Should an NGO be registered under an id that orphan cases carry,
        ``recount`` first.
        """
        # One row per range: the running total fits in one task.
        order = Window.orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = self.ranges().withColumn("before", F.coalesce(F.sum("shown").over(order), F.lit(0)))
        skipped = (max(1, int(page)) - 1) * size
        holds = (F.col("before") < skipped + size) & (F.col("before") + F.col("shown") > skipped) & (F.col("shown") > 0)
        found = sorted(ranges.where(holds).select("id_range", "before").collect())
        near = self.cases().where(F.col("id_range").isin([r.id_range for r in found]))
        ids = []
        if found:
            with scratch(self.spark):
                shown = materialize(feed_ids(near, ongs), "feed-ids")
                ids = [r.id for r in rows_from(shown, "id", skipped - found[0].before + 1, size).collect()]
        total = self.ranges().agg(F.coalesce(F.sum("cases"), F.lit(0))).scalar()
        return detailed_page(near, ongs, ids, total)
