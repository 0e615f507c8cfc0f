"""Score texts for quality with pooled word vectors and a small network.

Word vectors come from random indexing: every term has a fixed, sparse random
index vector, and a term's own vector is the sum of its neighbours' index
vectors over the whole corpus.  Terms share a fixed number of hash buckets, so
the table of vectors has the same size for any corpus.  A document is the mean
and the spread of its terms' vectors.  A network with one hidden layer, fitted
on a bounded sample of labelled documents, turns these into a probability; a
temperature fitted on documents it has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.labelled import held_out, terms, training_rows
from casebook.llm.text_arrays import text_slices

BUCKETS = 4096
DIMENSIONS = 32
NONZEROS = 2
MAX_EXAMPLES = 16384
HIDDEN = 32
EPOCHS = 60
BATCH = 128
VALIDATION = 5  # every fifth example calibrates

_rng = np.random.default_rng(17)
# The sparse index vectors: positions of the non-zeros and their signs.
INDEX_AT = _rng.integers(0, DIMENSIONS, (BUCKETS, NONZEROS))
INDEX_SIGN = _rng.choice([-1.0, 1.0], (BUCKETS, NONZEROS))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = terms(data, offsets, fold_case=False)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), first


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all term buckets, over all texts."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                bucket, first = _buckets(data, offsets)
                inner = np.ones(max(len(bucket) - 1, 0), dtype=bool)
                inner[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(bucket))] - 1] = False
                left, right = bucket[:-1][inner], bucket[1:][inner]
                for a, b in ((left, right), (right, left)):
                    for z in range(NONZEROS):
                        total += np.bincount(a * DIMENSIONS + INDEX_AT[b, z], INDEX_SIGN[b, z], len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    vectors = np.zeros(BUCKETS * DIMENSIONS)
    # As many rows as the table has cells, whatever the corpus.
    sums = docs.select("text").mapInArrow(contexts, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    for at, value in sums.collect():
        vectors[at] = value
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def _pool(column: pa.Array, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Mean and spread of the term vectors of each text; zeros without terms."""
    for low, high, data, offsets in text_slices(column):
        bucket, first = _buckets(data, offsets)
        n = np.diff(first)
        out = np.zeros((high - low, 2 * DIMENSIONS + 1))
        full = np.flatnonzero(n)
        if len(full):
            own = vectors[bucket].astype(np.float64)
            mean = np.add.reduceat(own, first[full]) / n[full, None]
            square = np.add.reduceat(own**2, first[full]) / n[full, None]
            out[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log(n[full, None])])
        yield out


class Network:
    """One hidden layer, fitted with Adam; probabilities by temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.centre, self.scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(2 * DIMENSIONS + 1), 1.0)
        rng = np.random.default_rng(5)
        width = len(self.centre)
        self.weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        apart = np.arange(len(x)) % VALIDATION == 0
        if (~apart).any():
            self._fit(self._scaled(x[~apart]), y[~apart], rng)
            logits = self.logits(x[apart])
            choices = np.geomspace(0.25, 8, 61)
            loss = [np.logaddexp(0, np.where(y[apart] > 0.5, -logits, logits) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])
        else:
            self.weights[2][:] = 0  # nothing learnt: 0.5 for every text

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8)

    def _fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(max(EPOCHS, 2000 * BATCH // max(len(x), 1))):
            order = rng.permutation(len(x))
            for i in range(0, len(x), BATCH):
                a, b = x[order[i : i + BATCH]], y[order[i : i + BATCH]]
                w1, b1, w2, b2 = self.weights
                hidden = np.maximum(a @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - b) / len(a)
                back = np.outer(error, w2) * (hidden > 0)
                slopes = [a.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                step += 1
                for j, g in enumerate(slopes):
                    first[j] = 0.9 * first[j] + 0.1 * g
                    second[j] = 0.999 * second[j] + 0.001 * g * g
                    self.weights[j] = self.weights[j] - 0.003 * (first[j] / (1 - 0.9**step)) / (np.sqrt(second[j] / (1 - 0.999**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(self._scaled(x) @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[np.ndarray, Network]:
    """Word vectors over all of ``docs`` and a network fitted on at most
    ``MAX_EXAMPLES`` labelled ones."""
    vectors = word_vectors(docs)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.concatenate([*_pool(batch.column(1), vectors), np.zeros((0, 2 * DIMENSIONS + 1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([row.tobytes() for row in x], pa.binary())], ["doc_id", "label", "x"])

    rows = training_rows(docs, labels, label, MAX_EXAMPLES).mapInArrow(pooled, "doc_id long, label double, x binary").collect()
    rows.sort(key=lambda r: (hash(r.doc_id * 2654435761 % 2**32), bytes(r.x)))
    x = np.array([np.frombuffer(r.x) for r in rows]).reshape(len(rows), 2 * DIMENSIONS + 1)
    return vectors, Network(x, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """Probability of high quality for every row: doc_id, quality.

    NULL and empty texts are scored as texts without any terms; repeated rows
    are scored each; an empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            scores = [network.probabilities(x) for x in _pool(batch.column(1), vectors)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "quality"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, quality double")


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, learning from labelled documents
    outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, *fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
