"""Spread documents over shards by consistent hashing with bounded loads.

Every shard owns many points (virtual nodes) on a hash ring.  A document goes
to the owner of the next point clockwise; when that shard is full it goes on
clockwise to the next shard with room.  A shard is full when it holds its
equal share of the rows, so counts differ by at most one, while only the
overflow moves away from where plain consistent hashing puts it.

The ring is divided into a fixed number of cells.  Spark counts the documents
of each cell; where a cell's documents go depends on these counts alone, a
table of fixed size, so the walk round the ring runs over cells, not rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.session import materialize

RING_BITS = 14
NODES_PER_SHARD = 128
_SPANS = "array<struct<cell:int,low:bigint,high:bigint,shard:int,base:bigint>>"


def ring_cell(*keys: str):
    """The ring cell of a row: the top bits of its keys' hash."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - RING_BITS).cast("int")


def ring_points(spark: SparkSession, shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    nodes = spark.range(shards * NODES_PER_SHARD).select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("replica"))
    rows = nodes.select(ring_cell("replica", "shard").alias("cell"), "shard").collect()
    return sorted({cell: shard for cell, shard in sorted(((r.cell, r.shard) for r in rows), reverse=True)}.items())


def walk_ring(points: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Divide the rows of every cell among the shards.

    Returns (cell, first rank, end rank, shard, slot of the first rank).
    Shards take their own cells' rows first; what overflows continues
    clockwise from its cell to the next point of a shard with room.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, spans, overflow = [0] * shards, [], []

    def take(cell: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - filled[shard])
        if n:
            spans.append((cell, low, low + n, shard, filled[shard]))
            filled[shard] += n
        return low + n

    cells = [cell for cell, _ in points]
    for cell, count in sorted(counts.items()):
        shard = points[bisect_left(cells, cell) % len(points)][1]
        if (rest := take(cell, 0, count, shard)) < count:
            overflow.append((cell, rest, count))
    spare = [s for s in range(shards) if not any(s == owner for _, owner in points)]
    for cell, low, high in overflow:
        while low < high:
            if any(filled[s] == room[s] for _, s in points):
                points = [p for p in points if filled[p[1]] < room[p[1]]]
                cells = [c for c, _ in points]
            shard = points[bisect_left(cells, cell) % len(points)][1] if points else next(s for s in spare if filled[s] < room[s])
            low = take(cell, low, high, shard)
    return spans


def assign_shards(keys: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``keys``.

    ``keys`` has doc_id, size and text_crc32; the first and last place a row
    on the ring, so rows equal in both share a cell, and NULL ids are spread
    by their text.  Rows equal in all columns are interchangeable.  An empty
    table gives no rows.
    """
    spark = keys.sparkSession
    placed = keys.withColumn("_cell", ring_cell("doc_id", "text_crc32"))
    counts = {r[0]: r[1] for r in placed.groupBy("_cell").count().collect()}
    spans = walk_ring(ring_points(spark, shards), counts, shards)
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(("cell", "low", "high", "shard", "base"), s)) for s in spans])), _SPANS)))
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("doc_id", "text_crc32", "size")) - 1)
    here = (F.col("_cell") == F.col("cell")) & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    # At most one span per cell and one more per shard filled: a fixed bound.
    joined = ranked.join(F.broadcast(table), here)
    return joined.withColumn("slot", F.col("base") + F.col("_rank") - F.col("low")).drop("_cell", "_rank", "cell", "low", "high", "base")


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Shard all documents so that row counts differ by at most one.

    ``size`` is the text's UTF-8 length plus 1 (1 for NULL); NULL texts have
    the checksum of empty ones.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    sharded = assign_shards(materialize(keys, "shard-keys"), shards)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
