"""Turn documents into fill-in-the-middle training examples.

A document is counted in units: a run of ASCII letters is one, any other
character is one.  Two of its unit boundaries cut it into a prefix, a middle
and a suffix, and the parts are put in an order in which a model that reads
from left to right learns to fill the gap.

Corpora repeat themselves, so units are not counted text by text.  A rolling
hash cuts each text into content-defined chunks: the same passage gives the
same chunks wherever it stands.  What a chunk adds to a count, and whether it
opens or closes amid letters, is remembered under the chunk's own bytes.  A
text's cuts are found by adding up its chunks' counts, one less where a run of
letters goes on across an edge, and only the chunk that holds a cut is
looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.text_arrays import ranges, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Of a hundred documents, so many stay plain, and so many of the others have
# their suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

HASHED_BYTES = 16
CHUNK_BITS = 9  # chunks of 512 bytes on average
MAX_CHUNK = 8192
# Bytes of chunks that a worker remembers at most; then it starts afresh.
CACHED_BYTES = 64 << 20

_rng = np.random.default_rng(11)
_BYTE_HASH = _rng.integers(1, 1 << 32, 256, dtype=np.uint32)
_MULTIPLIER = 0x2C9277B5

LETTERS = bytes([*range(65, 91), *range(97, 123)])
IS_LETTER = np.isin(np.arange(256), np.frombuffer(LETTERS, np.uint8))
# Bytes that continue a character begun by an earlier one.
CONTINUES = bytes(range(0x80, 0xC0))
_KINDS = bytes(97 if IS_LETTER[b] else 46 for b in range(256))


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of a slice of texts begin, and where the last one ends.

    A text's edges depend on nothing but the ``HASHED_BYTES`` bytes before each.
    """
    hashes, power, width = _BYTE_HASH[data], _MULTIPLIER, 1
    while width < HASHED_BYTES and len(hashes) > width:
        hashes = hashes[width:] + hashes[:-width] * np.uint32(power)
        power, width = power * power & 0xFFFFFFFF, 2 * width
    cuts = np.flatnonzero(hashes >> np.uint32(32 - CHUNK_BITS) == 0) + width if width == HASHED_BYTES else np.zeros(0, np.int64)
    text = np.searchsorted(offsets, cuts - 1, "right") - 1
    edges = np.union1d(offsets, cuts[cuts - offsets[text] >= HASHED_BYTES])
    extra = (np.diff(edges) - 1) // MAX_CHUNK
    return np.union1d(edges, np.repeat(edges[:-1], extra) + MAX_CHUNK * (1 + ranges(np.zeros(len(extra), np.int64), extra)))


class ChunkCounts:
    """What chunks add to a text's counts, remembered by their content."""

    def __init__(self, limit: int = CACHED_BYTES):
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.limit, self.held = limit, 0

    def __call__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """Units, characters, and whether the first and last byte are letters."""
        found = self.known.get(chunk)
        if found is None:
            kinds = chunk.translate(_KINDS, CONTINUES)
            units = kinds.count(b".") + kinds.count(b".a") + kinds.startswith(b"a")
            found = units, len(kinds), bool(IS_LETTER[chunk[0]]), bool(IS_LETTER[chunk[-1]])
            self.held += len(chunk)
            if self.held > self.limit:
                self.known.clear()
                self.held = len(chunk)
            self.known[chunk] = found
        return found


class UnitIndex:
    """Counts of a slice of texts, and the places of any of their units."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, counts: ChunkCounts):
        self.data, self.offsets, self.edges = data, offsets, chunk_edges(data, offsets)
        raw, at = data.tobytes(), self.edges.tolist()
        found = np.array([counts(raw[a:b]) for a, b in zip(at, at[1:])], np.int64).reshape(-1, 4)
        self.joined = np.zeros(len(found), bool)
        self.joined[1:] = (found[1:, 2] & found[:-1, 3]).astype(bool) & ~np.isin(self.edges[1:-1], offsets)
        self.units = np.concatenate([[0], np.cumsum(found[:, 0] - self.joined)])
        self.chars = np.concatenate([[0], np.cumsum(found[:, 1])])
        self.first = np.searchsorted(self.edges, offsets)
        self.n = np.diff(self.units[self.first])

    def place(self, text: int, unit: int) -> tuple[int, int]:
        """Bytes and characters of a text before its unit number ``unit``."""
        start = self.first[text]
        if unit >= self.n[text]:
            chunk, inside = self.first[text + 1], 0
            chars = self.chars[chunk]
        else:
            wanted = self.units[start] + unit
            chunk = np.searchsorted(self.units, wanted, "right") - 1
            piece = self.data[self.edges[chunk] : self.edges[chunk + 1]]
            letter, opens = IS_LETTER[piece], (piece & 0xC0) != 0x80
            chars = self.chars[chunk]
            begins = opens.copy()
            begins[1:] &= ~(letter[1:] & letter[:-1])
            begins[0] &= not self.joined[chunk]
            inside = int(np.flatnonzero(begins)[wanted - self.units[chunk]])
            chars += np.count_nonzero(opens[:inside])
        return int(self.edges[chunk] + inside - self.offsets[text]), int(chars - self.chars[start])


def rearrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """The text's parts, cut at two byte positions, each behind its mark."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if suffix_first:
        return b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def restored_text(output: Column, form: Column) -> Column:
    """The document that an example was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .otherwise(F.concat(part[2], part[3], part[1]))
    )


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One training example per row of ``docs`` (doc_id, text): doc_id, n (units
    of the text), form (``plain``, ``psm`` or ``spm``), prefix_chars,
    middle_chars and output.

    The seed and ``doc_id`` decide form and cuts, so a rerun gives the same
    examples.  NULL texts count as empty; empty texts, and texts that hold one
    of the marks, stay plain and have NULL in prefix_chars and middle_chars.  Rows
    that repeat an id are cut by the same draws; a missing id counts as one of its
    own.  An empty table gives no rows; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            drawn = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]).reshape(4, -1).T
            for low, high, data, offsets in text_slices(batch.column(1)):
                index, raw = UnitIndex(data, offsets, counts), data.tobytes()
                rows = []
                for i, (n, (a, b, plain, turned)) in enumerate(zip(index.n.tolist(), drawn[low:high].tolist())):
                    text = raw[offsets[i] : offsets[i + 1]]
                    if not text or plain % 100 >= 100 - PLAIN_PERCENT or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        rows.append(("plain", None, None, text))
                        continue
                    (first, before), (second, until) = (index.place(i, unit) for unit in sorted((a % (n + 1), b % (n + 1))))
                    suffix_first = turned % 100 < SUFFIX_FIRST_PERCENT
                    rows.append(("spm" if suffix_first else "psm", before, until - before, rearrange(text, first, second, suffix_first)))
                form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(index.n), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def transform_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Make an example of every document; outputs, and the documents rebuilt
    from them, are reported by their SHA-256."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
