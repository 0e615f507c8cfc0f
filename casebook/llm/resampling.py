"""Draw the documents that look most like a target collection of texts.

Every run of words is a feature, and features share hash buckets.  A bucket that
the target fills more than the corpus does speaks for a document, by the
logarithm of the two shares; a document's weight is the mean over its features.
Adding Gumbel noise to the weights and keeping the highest sums is a draw
without replacement in proportion to the weights.

The highest sums are found by parallel sorting by regular sampling.  Each
partition sorts its own scores and hands in evenly spaced ones; these give
splitters that cut the whole order into segments of about equal size.  The
segments are exchanged and sorted, and the segments' sizes, added up, turn places
within a segment into exact ranks.  Segments beyond the last drawn rank are
never exchanged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.labelled import LOWER
from casebook.llm.text_arrays import text_slices, token_spans
from casebook.session import materialize

BUCKETS = 10_000
SEED = 2024
# Documents with fewer words are never drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 10
# Regular samples that the driver gets for each segment, besides one a partition.
SAMPLES_PER_SEGMENT = 32

# A word is a run of ASCII letters and digits and of all other characters.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_SHORT = 48  # bytes up to which words are summed together, byte by byte
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ 0xEDB88320, _CRC >> 1).astype(np.uint32)


def extended_crc32(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 checksums ``sums``, each carried on over one span of ``data``."""
    lengths, out = ends - starts, sums.copy()
    for i in np.flatnonzero(lengths > _SHORT).tolist():
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(sums[i]))
    short = np.flatnonzero(lengths <= _SHORT)
    order = short[np.argsort(-lengths[short], kind="stable")]
    at, state, falling = starts[order], ~sums[order], -lengths[order]
    for i in range(-int(falling[0]) if len(order) else 0):
        longer = np.searchsorted(falling, -i, "left")
        part = state[:longer]
        state[:longer] = _CRC[(part ^ data[at[:longer] + i]) & 0xFF] ^ part >> 8
    out[order] = ~state
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, run: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``run`` words: their buckets, and each text's first."""
    data = LOWER[data]
    starts, ends, first = token_spans(data, offsets, IN_WORD)
    begins = np.arange(len(starts))
    text_end = np.repeat(first[1:], np.diff(first))
    sums = extended_crc32(np.zeros(len(starts), np.uint32), data, starts, ends)
    yield (sums % BUCKETS).astype(np.int64), first
    for more in range(1, run):
        goes_on = begins + more < text_end[begins]
        begins = begins[goes_on]
        zeros = np.zeros(len(begins), np.int64)
        sums = extended_crc32(sums[goes_on], np.frombuffer(b" ", np.uint8), zeros, zeros + 1)
        sums = extended_crc32(sums, data, starts[begins + more], ends[begins + more])
        yield (sums % BUCKETS).astype(np.int64), np.searchsorted(begins, first)


def count_features(texts: DataFrame, run: int) -> np.ndarray:
    """How often each bucket's features occur in all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                for buckets, _ in feature_buckets(data, offsets, run):
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket speaks for the target."""
    s, t = int(corpus.sum()), int(target.sum())
    gains = [
        math.floor(1000 * math.log((float(b) + 1) * (s + BUCKETS) / ((float(a) + 1) * (t + BUCKETS))))
        for a, b in zip(corpus.tolist(), target.tolist())
    ]
    return np.array(gains, np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, run: int = 1, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                features, total, words = np.zeros(high - low, np.int64), np.zeros(high - low, np.int64), None
                for buckets, first in feature_buckets(data, offsets, run):
                    summed = np.concatenate([[0], np.cumsum(shared.value[buckets])])
                    total += summed[first[1:]] - summed[first[:-1]]
                    features += np.diff(first)
                    words = np.diff(first) if words is None else words
                weight = total // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], batch.column(2)[low:high], pa.array(words), pa.array(features), pa.array(weight)],
                    ["doc_id", "noise", "n_words", "n_features", "weight"],
                )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(drawn)))
    rows = docs.select(F.col("doc_id").cast("long"), "text", noise.alias("noise")).mapInArrow(
        weigh, "doc_id long, noise long, n_words long, n_features long, weight long"
    )
    return rows.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))


def sorted_run(columns: list[np.ndarray], splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of a run's keys, and the segment of each key."""
    order = np.lexsort([np.concatenate([own, splitters[:, i]]) for i, own in enumerate(columns)][::-1])
    n = len(columns[0])
    is_splitter = order >= n
    segment = np.zeros(n, np.int64)
    segment[order[~is_splitter]] = np.cumsum(is_splitter)[~is_splitter]
    return order[~is_splitter], segment


def draw_highest(scored: DataFrame, percent: int = DRAWN_PERCENT, segments: int | None = None) -> DataFrame:
    """Rank the drawn rows: ``scored`` with a column rank, 1 for the highest
    score, NULL for rows not drawn.  Ties go to the smaller doc_id.

    ``scored`` has the columns of ``score_documents``; of the rows with at least
    ``MIN_WORDS`` words, ``percent`` in a hundred are drawn.
    """
    spark = scored.sparkSession
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The row number settles ties between repeated ids, so that any group of equal
    # keys can be split.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    candidates = scored.where(F.col("n_words") >= MIN_WORDS)
    n = candidates.count()
    draw = n * percent // 100
    stride = max(1, n // (segments * SAMPLES_PER_SEGMENT))
    key = [(-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("b"), F.col("row").alias("c")]

    def run_of(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
        table = [b for b in batches if b.num_rows]
        return pa.Table.from_batches(table).combine_chunks() if table else None

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = run_of(batches)
        if run is not None:
            columns = [run[c].to_numpy() for c in "abc"]
            chosen = sorted_run(columns, np.zeros((0, 3), np.int64))[0][stride // 2 :: stride]
            yield pa.RecordBatch.from_arrays([pa.array(c[chosen]) for c in columns], list("abc"))

    found = np.array(candidates.select(*key).mapInArrow(samples, "a long, b long, c long").collect(), np.int64).reshape(-1, 3)
    found = found[np.lexsort(found.T[::-1])]
    splitters = found[np.unique(np.arange(1, segments) * len(found) // segments)] if len(found) else found

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = run_of(batches)
        if run is not None:
            segment = sorted_run([run[c].to_numpy() for c in "abc"], splitters)[1]
            segment[run["n_words"].to_numpy() < MIN_WORDS] = -1
            yield from run.drop_columns(list("abc")).append_column("segment", pa.array(segment)).to_batches(1 << 16)

    fields = "doc_id long, n_words long, n_features long, weight long, score long, row long, segment long"
    dealt = materialize(scored.select("*", *key).mapInArrow(deal, fields), "segments")
    sizes = sorted(dealt.where("segment >= 0").groupBy("segment").count().collect())
    before = np.concatenate([[0], np.cumsum([size for _, size in sizes])]).astype(int).tolist()
    opened = [(segment, start) for (segment, _), start in zip(sizes, before) if start < draw]
    last = opened[-1][0] if opened else -1
    starts = F.broadcast(spark.createDataFrame(opened, "segment long, start long"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row"))
    in_order = dealt.where(F.col("segment").between(0, last)).withColumn("place", place).join(starts, "segment")
    rank = F.col("start") + F.col("place")
    kept = ["doc_id", "n_words", "n_features", "weight", "score"]
    return in_order.select(*kept, F.when(rank <= draw, rank).alias("rank")).unionByName(
        dealt.where((F.col("segment") < 0) | (F.col("segment") > last)).select(*kept, F.lit(None).cast("long").alias("rank"))
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, run: int = 1, seed: int = SEED) -> DataFrame:
    """Draw rows of ``docs`` (doc_id, text) that resemble ``target`` (text).

    Every row comes back with n_words, n_features, weight, score and rank (NULL if
    not drawn).  NULL and empty texts have no features, weigh 0 and are not drawn.
    Rows that repeat an id get the same noise and are drawn each; without a doc_id a
    row loses ties.  Equal scores go by doc_id.  An empty corpus gives no rows; an
    empty target weighs all buckets by the corpus alone.  Other columns are ignored.
    """
    gains = bucket_gains(count_features(docs, run), count_features(target, run))
    return draw_highest(score_documents(docs, gains, run, seed), percent)


def resample_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank a tenth of the documents by likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
