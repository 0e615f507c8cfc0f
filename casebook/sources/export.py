"""JSON exports: whole tables as JSON Lines, feed pages and owner case lists
as JSON documents.

Page documents hold at most five rows, and owner lists are written one case
per line, so no single row ever holds an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.feed import FEED_COLUMNS, INCIDENT_COLUMNS
from casebook.operators.skew import split_hot_join


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write rows as JSON objects, one per line, keeping NULL fields."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def page_documents(page_rows: DataFrame, total_count) -> DataFrame:
    """One row per non-empty feed page: ``page, row_count, total_count,
    incidents`` where ``incidents`` is the page's rows in id order.

    ``page_rows`` come from ``detailed_pages``: as they lie by ``id_range``, which
    holds whole pages, they need not move again."""
    row = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    grouped = page_rows.groupBy("id_range", "page").agg(
        F.count(F.lit(1)).cast("int").alias("row_count"),
        F.sort_array(F.collect_list(F.struct(F.col("id").alias("_order"), row.alias("_row")))).alias("_rows"),
    )
    return grouped.select(
        "page",
        "row_count",
        total_count.alias("total_count"),
        F.transform("_rows", lambda r: r["_row"]).alias("incidents"),
    )


def owner_document_lines(incidents: DataFrame, counts: DataFrame) -> DataFrame:
    """Each owner's case list as a bare JSON array, one case per line.

    An array opens on the line of the owner's lowest case id and closes on the
    line of the highest, so a list of any length needs no row longer than one
    case.  ``counts`` holds ``ong_id, lowest, highest``.  The lines are sorted
    by owner and id over all partitions; written as text, a long array runs on
    into the next part file.
    """
    listed = split_hot_join(incidents.select(*INCIDENT_COLUMNS), counts.select("ong_id", "lowest", "highest"), "ong_id", "inner")
    case = F.to_json(F.struct(*INCIDENT_COLUMNS), {"ignoreNullFields": "false"})
    opens = F.when(F.col("id") == F.col("lowest"), "[").otherwise("")
    closes = F.when(F.col("id") == F.col("highest"), "]").otherwise(",")
    lines = listed.select("ong_id", "id", F.concat(opens, case, closes).alias("value"))
    return lines.repartitionByRange("ong_id", "id").sortWithinPartitions("ong_id", "id").select("value")
