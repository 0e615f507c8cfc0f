"""Remove word passages that occurred earlier in the corpus.

The contents that must be compared are indexed shard by shard: an FM-index
keeps the last column of the sorted suffixes (the Burrows-Wheeler transform) in
a wavelet tree of packed bits.  Backward search narrows a range of suffixes
word by word, for all windows of the streamed documents at once, and says
how far each matches; windows that match in full are reported with their
earliest occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.llm.repeats import Repeats, removed_tokens, with_repeats
from casebook.llm.suffixes import suffix_ranks
from casebook.llm.text_arrays import ranges, text_slices, token_spans

WINDOW = 20
GRAM = 7
# Windows searched at a time.
SEARCH_BLOCK = 1 << 16


class BitVector:
    """Packed bits with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(counts, dtype=np.int32) - counts

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Backward search over the suffixes of a sequence of small integers that
    ends with its only 0."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = np.argsort(suffix_ranks(text, depth), kind="stable")
        last = text[self.suffixes - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (last >> bit) & 1
            self.levels.append((bit, BitVector(bits), int(len(bits) - bits.sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])

    def _extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that put ``symbol`` before those given."""
        start = np.zeros(len(symbol), np.int64)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            moved = [np.where(up, zeros + (n := ones.ones(at)), at - n) for at in (start, low, high)]
            start, low, high = moved
        base = self.smaller[symbol]
        return base + low - start, base + high - start

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the windows of ``text`` at ``starts``."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes))
        for i in range(length - 1, -1, -1):
            low, high = self._extend(text[starts + i], low, high)
        return low, high


def find_in_index(tokens: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, whether an equal one starts earlier, and later."""
    text = np.append(np.unique(tokens, return_inverse=True)[1] + 1, 0)  # 0 marks the end
    index = FMIndex(text, window)
    valid = np.zeros(len(text), dtype=bool)
    valid[starts] = True  # other suffixes run over into the next content
    order = index.suffixes
    place = np.where(valid[order], order, len(text))
    last = np.where(valid[order], order, -1)
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    for i in range(0, len(starts), SEARCH_BLOCK):
        own = starts[i : i + SEARCH_BLOCK]
        low, high = index.search(text, own, window)
        # Ranges of equal length are the same or apart: reduce each once.
        begin, which = np.unique(low, return_inverse=True)
        end = np.zeros(len(begin), np.int64)
        end[which] = high
        edges = np.stack([begin, end], 1).ravel()
        firsts = np.minimum.reduceat(np.append(place, len(text)), edges)[::2]
        lasts = np.maximum.reduceat(np.append(last, -1), edges)[::2]
        earlier[i : i + SEARCH_BLOCK], later[i : i + SEARCH_BLOCK] = firsts[which] < own, lasts[which] > own
    return earlier, later


EARLIER_WORDS = Repeats(words=True, window=WINDOW, gram=GRAM, index=find_in_index, keep_first=True)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space."""
    length = ends - starts + 1
    joined = np.append(data, np.uint8(32))[ranges(starts, length)]
    stops = np.cumsum(length)
    joined[stops - 1] = 32
    raw, at = joined.tobytes(), np.concatenate([[0], stops])[first].tolist()
    return [raw[a : max(a, b - 1)] for a, b in zip(at, at[1:])]


def drop_earlier_passages(docs: DataFrame, rule: Repeats = EARLIER_WORDS) -> DataFrame:
    """Remove each word covered by a window that starts earlier elsewhere.

    "Earlier" is a smaller doc_id, or an earlier place in the same document;
    NULL ids come first.  Adds ``kept`` (the words left, joined by one space),
    ``n_words`` and ``n_removed`` to every row.  NULL and empty texts have no
    words.  Rows equal in id and text count as one document and are all
    treated as it is.  An empty table gives no rows.
    """
    columns = [c for c in docs.columns if c not in ("kept", "n_words", "n_removed")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for low, high, data, offsets in text_slices(batch.column(batch.num_columns - 2)):
                starts, ends, first = token_spans(data, offsets)
                stays = ~removed_tokens(batch.column(batch.num_columns - 1), low, high, first, rule.window)
                left = np.concatenate([[0], np.cumsum(stays)])[first]
                kept += join_words(data, starts[stays], ends[stays], left)
                n_words.append(np.diff(first))
                n_removed.append(np.diff(first) - np.diff(left))
            counts = [pa.array(np.concatenate([*n, np.zeros(0, np.int64)])) for n in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(kept, pa.binary()).cast(pa.string()), *counts], [*batch.schema.names[:-2], "kept", "n_words", "n_removed"])

    schema = StructType([*docs.select(*columns).schema, *StructType.fromDDL("kept string, n_words long, n_removed long")])
    return with_repeats(docs.select(*columns), rule).select(*columns, F.col("text").alias("_text"), "repeats").mapInArrow(clean, schema)


def dedup_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 20 words from all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_earlier_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
