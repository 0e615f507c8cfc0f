"""Find training documents that contain benchmark items, edited or not.

All word n-grams of an item are its seeds, however often the corpus has them:
a passage that was copied a thousand times is as much a leak as a single one.
Where a document holds a seed, the passage around it is aligned with the item by
Smith-Waterman over words, which tolerates changed, missing and added words.  The
score is the share of the item that the alignment matches, less its errors.

Seeds that are common phrases ask for many passages.  Before the alignment, a
bound that needs only one pass over a passage tells which of them have too few
of the item's words to reach the wanted score.

Items are sent to the documents in blocks of bounded size, so documents are
never shuffled and a large benchmark only means more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casebook.llm.labelled import LOWER, TERM_CLASSES
from casebook.llm.text_arrays import BYTE_VALUES, SpanHasher, mix, ranges, text_slices, token_spans

SEED_WORDS = 4
MIN_SCORE = 0.5
MISMATCH, GAP = -0.5, -0.5
# Benchmark text sent to the workers at once.
BLOCK_CHARS = 4_000_000
# Seeds, and words of passages, looked at together.
SEEDS, CELLS = 1 << 20, 1 << 19
_LETTERS = np.where(TERM_CLASSES == 1, 1, 0).astype(np.uint8)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in lower case without punctuation, as hashes."""
    starts, ends, first = token_spans(data, offsets, _LETTERS)
    return SpanHasher(BYTE_VALUES[LOWER[data]]).spans(starts, ends), first


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    at = np.arange(max(len(words) - n + 1, 0))
    return SpanHasher(words).spans(at, at + n)


class Items:
    """The words of some benchmark items and an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words = [], []
        for item, text in zip(ids, texts):
            raw = np.frombuffer(text.encode(), np.uint8)
            words, _ = _words(raw, np.array([0, len(raw)]))
            if len(words):
                self.ids.append(item)
                self.words.append(words)
        # Items shorter than a seed are one gram of their own length.
        self.sizes = np.array([min(len(w), SEED_WORDS) for w in self.words], np.int64)
        grams = [_grams(w, n) for w, n in zip(self.words, self.sizes)]
        self.gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.item, self.place = self.gram[order], self.item[order], self.place[order]
        self.keys, self.first, self.count = np.unique(self.gram, return_index=True, return_counts=True)
        self.length = np.array([len(w) for w in self.words], np.int64)
        # Marks of all (item, word) pairs, in a table with room for eight times as many.
        self.marks = np.zeros(1 << int(8 * self.length.sum()).bit_length(), bool)
        self.marks[self._mark(np.repeat(np.arange(len(self.words)), self.length), np.concatenate([*self.words, np.zeros(0, np.uint64)]))] = True

    def _mark(self, item: np.ndarray, words: np.ndarray) -> np.ndarray:
        return ((words ^ mix(item.astype(np.uint64) + np.uint64(1))) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def bound(self, item: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """A score that the alignment of each passage with its item cannot
        exceed: every word of the item matches, wherever it stands.  Pairs
        with equal marks can only raise it."""
        known = self.marks[self._mark(item[:, None], passages)]
        total = np.cumsum(np.where(known, np.float32(1), np.float32(max(MISMATCH, GAP))), axis=1)
        lowest = np.minimum(np.minimum.accumulate(total, axis=1), 0)  # where the best stretch may begin
        return (total - lowest).max(axis=1) / self.length[item]

    def hits(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words``, gram) of all grams that lie in one text."""
        found, which = [], []
        for n in np.unique(self.sizes):
            grams = _grams(words, int(n))
            if not len(self.keys) or not len(grams):
                continue
            at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == grams)
            hit = hit[hit + n <= first[np.searchsorted(first, hit, "right")]]
            found.append(hit)
            which.append(at[hit])
        empty = np.zeros(0, np.int64)
        return np.concatenate([*found, empty]), np.concatenate([*which, empty])


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of ``item`` with each row of ``passages``,
    as a share of the item's length."""
    width = passages.shape[1]
    slope = -GAP * np.arange(width + 1)
    above = np.zeros((len(passages), width + 1))
    best = np.zeros(len(passages))
    for word in item:
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == word, 1.0, MISMATCH), above[:, 1:] + GAP)
        # Gaps along the passage: the best earlier cell less the way from it.
        here = np.maximum(np.maximum.accumulate(here + slope, axis=1) - slope, 0)
        best = np.maximum(best, here.max(axis=1))
        above = here
    return best / len(item)


def _matches(items: Items, data: np.ndarray, offsets: np.ndarray, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, score) of all passages in a slice of texts that reach
    ``min_score``."""
    words, first = _words(data, offsets)

    def passages(item: np.ndarray, begin: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text and words of the passages where items would begin, with the
        rows they stand for; the items' lengths are in ascending order."""
        low = 0
        while low < len(item):
            ahead = items.length[item[low : low + CELLS // items.length[item[low]] + 1]]
            width = 2 * ahead + ahead // 4 + 2
            high = low + max(int(np.searchsorted(width * np.arange(1, len(width) + 1), CELLS, "right")), 1)
            rows = np.arange(low, high)
            text = np.searchsorted(first, begin[rows], "right") - 1
            reach = (begin[rows] - items.length[item[rows]] // 2)[:, None] + np.arange(width[high - low - 1])
            inside = (reach >= first[text][:, None]) & (reach < first[text + 1][:, None])
            # No word has the hash 0, which fills up short passages.
            yield rows, text, np.where(inside, words[np.clip(reach, 0, len(words) - 1)], np.uint64(0))
            low = high

    out = []
    at, gram = items.hits(words, first)
    done = np.cumsum(items.count[gram])
    low = 0
    while low < len(at):
        high = max(int(np.searchsorted(done, done[low] + SEEDS)), low + 1)
        count = items.count[gram[low:high]]
        rows = ranges(items.first[gram[low:high]], count)
        seed, item = np.repeat(at[low:high], count), items.item[rows]
        # Where the item would begin; nearby seeds ask for the same passage.
        start = first[np.searchsorted(first, seed, "right") - 1]
        step = np.maximum(items.length[item] // 4, 1)
        begin = start + np.maximum(seed - items.place[rows] - start, 0) // step * step
        item, begin = np.divmod(np.unique(item * len(words) + begin), len(words))
        order = np.argsort(items.length[item], kind="stable")
        item, begin = item[order], begin[order]
        near = np.concatenate([rows[items.bound(item[rows], passage) >= min_score] for rows, _, passage in passages(item, begin)])
        item, begin = item[near], begin[near]
        order = np.argsort(item, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else []:
            i = item[own[0]]
            for _, text, passage in passages(item[own], begin[own]):
                out.append(np.stack([text, np.full(len(text), i), align(items.words[i], passage)]))
        low = high
    found = np.concatenate([*out, np.zeros((3, 0))], axis=1)
    found = found[:, found[2] >= min_score]
    return found[0].astype(np.int64), found[1].astype(np.int64), found[2]


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Benchmark items with their seeds, a bounded block at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score) of all documents that contain an item.

    NULL and empty texts and items match nothing.  Repeated rows are reported
    each; a document is reported once per item, with its best passage.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for items in item_blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_scanner(items, min_score), "doc_id long, item_id long, score double"))
    return found


def _scanner(items: Items, min_score: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_slices(batch.column(1)):
                text, item, score = _matches(items, data, offsets, min_score)
                order = np.lexsort((-score, item, text))
                once = order[np.concatenate([[True], (np.diff(text[order]) != 0) | (np.diff(item[order]) != 0)])[: len(order)]]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text[once] + low)), pa.array([items.ids[i] for i in item[once]], pa.int64()), pa.array(score[once])], ["doc_id", "item_id", "score"])

    return scan


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    kept = docs
    for items in item_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(batch.num_rows, bool)
                for low, _, data, offsets in text_slices(batch.column(batch.schema.get_field_index("text"))):
                    text, _, _ = _matches(items, data, offsets, min_score)
                    stays[text + low] = False
                yield batch.filter(pa.array(stays))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept


def check_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
