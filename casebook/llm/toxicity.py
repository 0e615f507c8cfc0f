"""Score texts for toxicity by their nearest labelled examples.

A bounded number of labelled documents serve as examples.  The terms whose
presence tells toxic from other examples span a TF-IDF space, with document
frequencies counted over the whole corpus.  Every text is compared with the
examples by exact cosine: an inverted index lists each term's examples, block
by block, with the highest weight in each block, so blocks that cannot hold a
near enough example are skipped.  The nearest examples vote, weighted by their
closeness, and a logistic curve fitted on the examples themselves turns
votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.llm.labelled import held_out, terms, training_rows
from casebook.llm.text_arrays import ranges, text_slices

MAX_EXAMPLES = 8192
MAX_TERMS = 4096
# A term is kept when chi-squared between its presence and the label is above.
MIN_CHI2 = 15.0
NEIGHBOURS = 15
BLOCK = 64
GROUP = 32  # blocks looked into at a time
PRIOR_WEIGHT = 0.5


class BlockMaxIndex:
    """Inverted index over unit vectors with each term's maximum per block."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int, n_terms: int):
        order = np.lexsort((rows, columns))
        self.rows, self.weights = rows[order], weights[order]
        self.n_rows, self.blocks = n_rows, -(-n_rows // BLOCK)
        place = columns[order] * self.blocks + self.rows // BLOCK
        self.at = np.searchsorted(place, np.arange(n_terms * self.blocks + 1))
        self.highest = np.zeros(n_terms * self.blocks, np.float64)
        np.maximum.at(self.highest, place, self.weights)
        self.highest = self.highest.reshape(n_terms, self.blocks)

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows of highest cosine (above 0), nearest first, and their
        cosines; of equally near ones any."""
        bounds = weights @ self.highest[columns]
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bounds, kind="stable")
        for i in range(0, self.blocks, GROUP):
            group = order[i : i + GROUP]
            enough = scores[-1] if len(scores) == k else 0.0
            group = group[bounds[group] > enough]
            if not len(group):
                break
            cells = (columns[:, None] * self.blocks + group).ravel()
            length = self.at[cells + 1] - self.at[cells]
            hits = ranges(self.at[cells], length)
            cosine = np.bincount(self.rows[hits], self.weights[hits] * np.repeat(np.repeat(weights, len(group)), length), self.n_rows)
            if skip >= 0:
                cosine[skip] = 0
            rows = np.flatnonzero(cosine > enough)
            if len(rows) > k:
                rows = rows[np.argpartition(-cosine[rows], k)[:k]]
            found, scores = np.concatenate([found, rows]), np.concatenate([scores, cosine[rows]])
            best = np.argsort(-scores, kind="stable")[:k]
            found, scores = found[best], scores[best]
        return found, scores


class ToxicityModel:
    """Examples, their index and the curve from votes to probabilities."""

    def __init__(self, vocabulary, idf, doc_ids, labels, rows, columns, counts):
        self.vocabulary, self.idf = vocabulary, idf
        self.doc_ids, self.labels = doc_ids, labels
        self.prior = (labels.sum() + 1) / (len(labels) + 2)
        self.curve = (0.0, 1.0)
        weights = counts * idf[columns] if len(columns) else np.zeros(0)
        norms = np.sqrt(np.bincount(rows, weights**2, len(labels)))
        self.index = BlockMaxIndex(rows, columns, weights / norms[rows], len(labels), len(vocabulary)) if len(columns) else None
        if self.index:
            self._calibrate(rows, columns, counts)

    def _vote(self, columns, counts, skip=-1) -> tuple[float, np.ndarray]:
        weights = counts * self.idf[columns]
        found, closeness = self.index.nearest(columns, weights / np.sqrt((weights**2).sum()), NEIGHBOURS, skip)
        vote = (closeness @ self.labels[found] + PRIOR_WEIGHT * self.prior) / (closeness.sum() + PRIOR_WEIGHT)
        return float(np.log(vote / (1 - vote))), found

    def _calibrate(self, rows, columns, counts) -> None:
        """Logistic fit of labels on votes, each example left out of its own."""
        first = np.searchsorted(rows, np.arange(len(self.labels) + 1))
        base = float(np.log(self.prior / (1 - self.prior)))
        votes = np.array([self._vote(columns[a:b], counts[a:b], i)[0] if b > a else base for i, (a, b) in enumerate(zip(first, first[1:]))])
        x, w = np.stack([np.ones_like(votes), votes], 1), np.array([0.0, 1.0])
        for _ in range(25):  # Newton steps, held near the plain vote
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - self.labels) + (w - [0.0, 1.0])
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        self.curve = (float(w[0]), float(w[1]))

    def score(self, columns, counts) -> tuple[float, list[int]]:
        """Probability of a text's being toxic and the nearest examples' ids."""
        vote, found = float(np.log(self.prior / (1 - self.prior))), []
        if len(columns) and self.index:
            vote, found = self._vote(columns, counts)
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * vote))), [int(self.doc_ids[i]) for i in found[:3]]


def _known_terms(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a text column: the first row, and the texts' (row, term,
    count) triples over the sorted ``vocabulary``."""
    for low, high, data, offsets in text_slices(column):
        hashes, first = terms(data, offsets, fold_case=True)
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        hit = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
        row = np.searchsorted(first, hit, "right") - 1
        pairs, counts = np.unique(row * max(len(vocabulary), 1) + at[hit], return_counts=True)
        yield low, high, *np.divmod(pairs, max(len(vocabulary), 1)), counts


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``MAX_EXAMPLES`` labelled documents; document
    frequencies cover all of ``docs``."""

    def example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for low, high, data, offsets in text_slices(batch.column(1)):
                hashes, first = terms(data, offsets, fold_case=True)
                for i in range(high - low):
                    found, counts = np.unique(hashes[first[i] : first[i + 1]], return_counts=True)
                    out.append((found.tobytes(), counts.astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.binary())], ["doc_id", "label", "terms", "counts"])

    chosen = training_rows(docs, labels, label, MAX_EXAMPLES)
    found = sorted(chosen.mapInArrow(example_terms, "doc_id long, label double, terms binary, counts binary").collect(), key=lambda r: (r.doc_id, bytes(r.terms)))
    y = np.array([r.label for r in found])
    each = [np.frombuffer(r.terms, np.uint64) for r in found]
    flat = np.concatenate([*each, np.zeros(0, np.uint64)])
    rows = np.repeat(np.arange(len(each)), [len(x) for x in each])
    seen, column, total = np.unique(flat, return_inverse=True, return_counts=True)
    toxic = np.bincount(column, y[rows], len(seen)) if len(seen) else np.zeros(0)
    # Chi-squared of the two-by-two table of presence and label.
    n, positive = len(y), y.sum()
    spread = total * (n - total) * positive * (n - positive)
    chi2 = np.where(spread > 0, n * (toxic * n - total * positive) ** 2 / np.maximum(spread, 1), 0)
    kept = np.sort(np.argsort(-chi2, kind="stable")[:MAX_TERMS])
    kept = kept[chi2[kept] >= MIN_CHI2]
    vocabulary = seen[kept]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for _, _, _, column, _ in _known_terms(batch.column(0), vocabulary):
                counts[:-1] += np.bincount(column, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["term", "n"])

    df = np.zeros(len(vocabulary) + 1)
    for r in docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        df[r[0]] = r[1]
    idf = np.log((df[-1] + 1) / (df[:-1] + 1)) + 0.1
    mine = np.isin(column, kept)
    counts = np.concatenate([*(np.frombuffer(r.counts, np.int64) for r in found), np.zeros(0, np.int64)])
    return ToxicityModel(vocabulary, idf, [r.doc_id for r in found], y, rows[mine], np.searchsorted(kept, column[mine]), counts[mine])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` (ids of the nearest examples)
    to every row of ``docs``, which has a text column and any others.

    NULL and empty texts, and texts without a telling term, get the share of
    toxic examples as the curve maps it.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c not in ("toxicity", "evidence")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            scores, evidence = [], []
            for low, high, rows, column, counts in _known_terms(batch.column(batch.num_columns - 1), model.vocabulary):
                first = np.searchsorted(rows, np.arange(high - low + 1))
                for a, b in zip(first, first[1:]):
                    key = (column[a:b].tobytes(), counts[a:b].tobytes())
                    if key not in known:
                        known[key] = model.score(column[a:b], counts[a:b])
                    scores.append(known[key][0])
                    evidence.append(known[key][1])
            known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], [*batch.schema.names[:-1], "toxicity", "evidence"])

    schema = StructType([*docs.select(*columns).schema, *StructType.fromDDL("toxicity double, evidence array<bigint>")])
    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(score, schema)


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from labelled documents
    outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")
