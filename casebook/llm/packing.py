"""Pack tokenized documents, in order, into training sequences.

Documents are laid end to end in ``doc_id`` order and cut into sequences of at
most ``window`` tokens.  Where to cut is chosen by dynamic programming: every
document end and sentence end is a possible cut, a cut costs the padding it
leaves plus a penalty for splitting a document or a sentence, and the
cheapest chain of cuts wins.  As padding is linear in the cut position, the
best predecessor of a cut is a sliding-window minimum, kept in a monotone
queue, so the work is linear in the number of possible cuts.

Spark range-partitions the documents; each task packs its range as a stream,
holding about ``CHUNK_WINDOWS`` windows of tokens, whatever the input's size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.text_arrays import BYTE_VALUES, SpanHasher, ranges, text_slices, token_spans

WINDOW = 2048
END_ID = 1
# Cut penalties, in padding tokens they are worth.
SENTENCE_END = 4
MID_SENTENCE = 24
# Where no sentence ends for long, a cut is possible every so many tokens.
FORCED_STEP = 32
CHUNK_WINDOWS = 128
# Words, and pieces of words, whose ids a worker remembers at most; then it starts afresh.
CACHED_WORDS = 2_000_000
CACHED_PIECES = 100_000

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


# Words of ASCII and Latin letters, digits and punctuation.  The tokenizer cuts
# them into runs of letters, single digits and runs of punctuation, which occur in
# many words.  Words with an apostrophe (English endings are pieces of their own),
# a "<" (special tokens) or any other character go through the tokenizer whole.
PLAIN_WORD = re.compile(r"[!-&(-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
PIECE = re.compile(r"[a-z\u00df-\u017f]+|[0-9]|[^a-z0-9\u00df-\u017f]+")
# Byte-level vocabularies write a byte that is no printable Latin-1 character as
# one of the characters from 256 on, in the order of the bytes.
_unprintable = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b != 173)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_unprintable)}


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that drop white space and never join words across it, so
    a text's ids are its words' ids one after the other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        # Two sorted runs of word hashes (a large old and a small new one),
        # each with the words' places in the pool of ids.
        self.runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))] * 2
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.pieces: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= CACHED_PIECES:
                self.pieces.clear()
            written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = self.pieces[piece] = [t.id for t in self.tokenizer.model.tokenize(written)]
        return ids

    def _encode(self, words: list[str]) -> list[list[int]]:
        out, rest = [], []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():
                out.append(self._piece(word.lower()))
            elif PLAIN_WORD.fullmatch(word):
                pieces = PIECE.findall(word.lower())
                out.append(self._piece(pieces[0]) if len(pieces) == 1 else [x for piece in pieces for x in self._piece(piece)])
            else:
                out.append(None)
                rest.append(i)
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.runs[0][0]) + len(self.runs[1][0]) > CACHED_WORDS:
            self._forget()
        ids = self._encode(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for word in ids for x in word), np.uint32, int(lengths.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(max(len(flat), self.used), np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        self.runs[1] = _merged(self.runs[1], (hashes, starts, lengths))
        if len(self.runs[1][0]) > len(self.runs[0][0]) // 4:
            self.runs = [_merged(*self.runs), tuple(x[:0] for x in self.runs[0])]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, length = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for keys, starts, lengths in self.runs:
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[at] == hashes
                start[hit], length[hit] = starts[at[hit]], lengths[at[hit]]
        return start, length

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a slice, each text ended by ``END_ID``; the
        texts' token offsets; and, as token offsets, where sentences end."""
        starts, ends, first = token_spans(data, offsets)
        hashes = SpanHasher(BYTE_VALUES[data]).spans(starts, ends)
        keys, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(keys) > CACHED_WORDS:
            self._forget()
        place, length = self._places(keys)
        if (new := np.flatnonzero(place < 0)).size:
            raw, at = data.tobytes(), example[new]
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            place, length = self._places(keys)
            if (place < 0).any():  # the cache was emptied to make room
                again = np.flatnonzero(place < 0)
                at = example[again]
                self._learn(keys[again], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                place, length = self._places(keys)
        length_of = length[which]
        ids = self.pool[ranges(place[which], length_of)]
        before = np.concatenate([[0], np.cumsum(length_of)])
        text_ends = before[first[1:]]
        ids = np.insert(ids, text_ends, END_ID)
        token_offsets = np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])
        closing = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8)) if len(ends) else np.zeros(0, bool)
        texts_before = np.searchsorted(first, np.flatnonzero(closing), "right") - 1
        return ids, token_offsets, before[1:][closing] + texts_before, first


def _merged(a, b):
    keys = np.concatenate([a[0], b[0]])
    order = np.argsort(keys, kind="stable")
    return keys[order], np.concatenate([a[1], b[1]])[order], np.concatenate([a[2], b[2]])[order]


def choose_cuts(points: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cheapest cuts of the tokens from 0 to about the last point.

    ``points`` are increasing possible cuts, none more than ``window`` after
    the one before (or after 0).  The chain may end at any point in the last
    window; the caller keeps the tokens after it for the next call.
    """
    at = [0, *points.tolist()]
    # What a predecessor adds to the cost of any cut: its own cost and its place.
    rank, origin = [0], [-1]
    queue, head = [0], 0
    for j, penalty in enumerate(penalties.tolist(), 1):
        first = at[j] - window
        while at[queue[head]] < first:
            head += 1
        best = queue[head]
        value = rank[best] + window + penalty
        rank.append(value)
        origin.append(best)
        # Never empties the queue, as the best predecessor ranks below its cuts.
        while rank[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    tail = np.searchsorted(at, at[-1] - window, "right") if at[-1] > window else 0
    last = int(tail + np.argmin(np.subtract(rank[tail:], at[tail:]))) if at[-1] >= window else 0
    cuts = []
    while last > 0:
        cuts.append(at[last])
        last = origin[last]
    return cuts[::-1]


def powers_of_two(length: int) -> list[int]:
    """Sizes, largest first, that add up to ``length``."""
    return [1 << i for i in range(length.bit_length() - 1, -1, -1) if length >> i & 1]


class Packer:
    """Packs one stream of documents; ``flush`` yields what is settled."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.ids, self.ends, self.sentences = [], [], []  # waiting tokens and cut points
        self.docs: list[tuple] = []  # (doc_id, tokens in all, tokens already packed)
        self.waiting = 0

    def add(self, doc_ids: list, ids: np.ndarray, offsets: np.ndarray, sentences: np.ndarray) -> None:
        self.ids.append(ids)
        self.ends.append(offsets[1:] + self.waiting)
        self.sentences.append(sentences + self.waiting)
        self.docs += [(d, n, 0) for d, n in zip(doc_ids, np.diff(offsets).tolist())]
        self.waiting += len(ids)

    def _points(self, ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.union1d(ends, sentences)
        penalties = np.where(np.isin(points, ends, assume_unique=False), 0, SENTENCE_END)
        step = min(FORCED_STEP, self.window)
        before = np.concatenate([[0], points[:-1]])
        extra = np.maximum(0, (points - before - 1) // step)
        forced = np.repeat(before, extra) + step * (1 + ranges(np.zeros(len(extra), np.int64), extra))
        points = np.concatenate([points, forced])
        order = np.argsort(points, kind="stable")
        return points[order], np.concatenate([penalties, np.full(len(forced), MID_SENTENCE)])[order]

    def flush(self, final: bool = False) -> pd.DataFrame | None:
        if not self.waiting:
            return None
        ids, ends, sentences = (np.concatenate(x) for x in (self.ids, self.ends, self.sentences))
        cuts = choose_cuts(*self._points(ends, sentences), self.window)
        if final and (left := len(ids) - (cuts[-1] if cuts else 0)):
            # A short rest is padded when nearly full; otherwise it becomes
            # sequences of power-of-two lengths, which need no padding.
            sizes = [left] if self.window - left <= MID_SENTENCE else powers_of_two(left)
            cuts += (np.cumsum(sizes) + (cuts[-1] if cuts else 0)).tolist()
        done = cuts[-1] if cuts else 0
        n_docs = int(np.searchsorted(ends, done, "left")) + 1 if done else 0
        begins = np.concatenate([[0], ends[:-1]])
        edges = np.union1d(np.concatenate([[0], cuts]).astype(np.int64), ends[ends < done])
        a, b = edges[:-1], edges[1:]
        doc = np.searchsorted(ends, a, "right")
        sequence = np.searchsorted(cuts, a, "right") if cuts else a
        opened = np.concatenate([[0], cuts]).astype(np.int64)
        packed = np.array([d[2] for d in self.docs[:n_docs]], np.int64)
        raw = ids.astype("<u4").tobytes()
        out = pd.DataFrame({
            "doc_id": pd.array([self.docs[i][0] for i in doc.tolist()], "Int64"),
            "start": a - begins[doc] + packed[doc],
            "length": b - a,
            "doc_tokens": [self.docs[i][1] for i in doc.tolist()],
            "sequence_id": self.next_id + sequence,
            "offset": a - opened[sequence],
            "ids": [raw[4 * x : 4 * y] for x, y in zip(a.tolist(), b.tolist())],
        }) if done else None
        self.next_id += len(cuts)
        keep = int(np.searchsorted(ends, done, "right"))
        rest = self.docs[keep:]
        if rest and done > begins[keep]:
            d, n, gone = rest[0]
            rest[0] = (d, n, gone + int(done - begins[keep]))
        self.docs, self.waiting = rest, len(ids) - done
        self.ids, self.ends, self.sentences = [ids[done:]], [ends[keep:] - done], [sentences[sentences > done] - done]
        return out


_tokenizers: dict[str, WordTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences.

    ``tokenizer`` is the path of a word-level BPE file that every worker can
    read.  One row per piece of a document: its place in the document
    (``start``, ``length``, of ``doc_tokens``) and in its sequence
    (``sequence_id``, ``offset``), and its token ids as little-endian 32-bit
    integers.  Each document's tokens end with ``END_ID``.

    NULL and empty texts are one token long.  Rows that repeat an id, or
    lack one, are documents of their own, in text order.  Longer texts than a
    window are cut up; an empty table gives no rows; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (x.split()[0] for x in PIECES.split(", "))])
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for low, high, data, offsets in text_slices(batch.column(1)):
                ids, token_offsets, sentences, _ = _tokenizers[tokenizer].encode(data, offsets)
                packer.add(doc_ids[low:high], ids, token_offsets, sentences)
                if packer.waiting >= CHUNK_WINDOWS * window and (out := packer.flush()) is not None:
                    yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)
        if (out := packer.flush(final=True)) is not None:
            yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, PIECES)


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents with the vocabulary in ``$TOKENIZER_DIR``; each
    piece's ids are reported by their checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
