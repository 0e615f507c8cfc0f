"""Group near-duplicate texts by SimHash fingerprints.

Fingerprints of 64 bits link when few bits differ.  They are cut into three
segments.  Of three differing bits, either one segment has none and another at
most one, or all segments have one; so linked fingerprints agree on a whole
segment (or half a segment) and nearly agree on others.  Nearly equal segments
are matched through the binary Golay code, in which every 23-bit word lies
within three bits of exactly one codeword: a segment's keys are the codewords
nearest to it and to its one-bit neighbours.  Fingerprints that share a key
meet in one task, where their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.substring_dedup import join_words
from casebook.llm.text_arrays import mix, text_slices, token_spans
from casebook.operators.components import connected_components
from casebook.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3  # the keys below find all links up to this distance
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
GOLAY = 0b110001110101  # generator polynomial of the (23, 12) code
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY << (bit - 11)
    return word


def _codeword_table() -> np.ndarray:
    """Index of the nearest codeword for every 23-bit word."""
    unit = np.array([_remainder(1 << i) for i in range(23)])
    remainders = np.zeros(1, np.int32)
    for r in unit:
        remainders = np.concatenate([remainders, remainders ^ r])
    errors = np.zeros(2048, np.int32)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            errors[int(np.bitwise_xor.reduce(unit[list(bits)])) if bits else 0] = sum(1 << b for b in bits)
    return ((np.arange(1 << 23) ^ errors[remainders]) >> 11).astype(np.int16)


_table: list[np.ndarray] = []


def nearest_codewords(segment: np.ndarray, bits: int) -> np.ndarray:
    """Codeword indices of each segment and of its one-bit neighbours: one
    row per segment, repeats marked -1."""
    if not _table:
        _table.append(_codeword_table())
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    found = np.sort(_table[0][segment[:, None] ^ flips], axis=1).astype(np.int64)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of all keys of some fingerprints."""
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    near = [nearest_codewords(p, bits) for p, (_, bits) in zip(parts, SEGMENTS)]
    rows, keys = [], []

    def add(tag: int, exact: np.ndarray, code: np.ndarray, used: np.ndarray) -> None:
        row, column = np.nonzero(used)
        rows.append(row)
        keys.append(((np.int64(tag) << 55) | (exact[row] << 24)) | code[row, column])

    for tag, (same, close) in enumerate(permutations(range(3), 2)):
        add(tag, parts[same], near[close], near[close] >= 0)
    pair = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(fingerprints), -1)
    used = ((near[0] >= 0)[:, :, None] & (near[1] >= 0)[:, None, :]).reshape(len(fingerprints), -1)
    add(6, parts[2] & 0x7FF, pair, used)
    add(7, parts[2] >> 11, pair, used)
    return np.concatenate(rows), mix(np.concatenate(keys).view(np.uint64))


def simhash(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """Fingerprints of a slice of texts: a bit is set if it is set in more
    than half of the hashes of the text's word shingles."""
    data = _LOWER[data]
    starts, ends, first = token_spans(data, offsets)
    joined = b" ".join(join_words(data, starts, ends, np.array([0, len(starts)])))
    stop = np.cumsum(ends - starts + 1) - 1
    begin = stop - (ends - starts)
    n = np.diff(first)
    shingles = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    at = np.cumsum(shingles) - shingles
    head = np.repeat(first[:-1] - at, shingles) + np.arange(int(shingles.sum()))
    tail = np.minimum(head + words, np.repeat(first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begin[head].tolist(), stop[tail].tolist())), np.uint64, len(head))
    out = np.zeros(len(n), np.uint64)
    full = np.flatnonzero(n)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, at[full], axis=0, dtype=np.int32)
        packed = np.packbits(2 * counts > shingles[full, None], axis=1, bitorder="little")
        out[full] = np.ascontiguousarray(packed).view(np.uint64).ravel()
    return out


def fingerprint_texts(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (a long) of every text; the fingerprint
    is 0 without words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(data, offsets, words) for _, _, data, offsets in text_slices(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text"), "text").mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``distance`` connect: one less
    than the members of each connected group."""
    left, links = values, []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            close = np.bitwise_count(left ^ node) <= distance
            found, left = left[close], left[~close]
            links += [(node, x) for x in found]
            frontier += list(found)
    return links


def link_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within
    ``distance`` bits, directly or through others."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"the keys find links of at most {MAX_DISTANCE} bits")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                own = batch.column(0).slice(low, 2048).to_numpy().view(np.uint64)
                rows, keys = _keys(own)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own[rows].view(np.int64))], ["key", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            links = [x for a, b in zip(edges, edges[1:]) if b - a > 1 for x in spanning_links(values[a:b], distance)]
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys) and (whole := int(np.searchsorted(keys, keys[-1]))):  # the last key may go on
                yield linked(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield linked(keys, values)

    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = fingerprints.select("fingerprint").distinct().mapInArrow(emit, "key long, fingerprint long")
    return keyed.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long").distinct()


def _with_first(prints: DataFrame, row: Column, distance: int) -> DataFrame:
    """Add ``first``, the smallest ``row`` of the component, to all fingerprints."""
    classes = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    roots = connected_components(link_fingerprints(prints, distance))
    classes = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    classes = materialize(classes, "fingerprint-classes")
    # Written, so that the classes of a very large component can be split.
    lowest = materialize(classes.groupBy("component").agg(F.min("first").alias("first")), "components")
    return prints.join(classes.drop("first").join(lowest, "component").select("fingerprint", "first"), "fingerprint")


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are in one component when their fingerprints are linked by
    steps of at most ``distance`` bits; its id is the smallest doc_id in it.
    NULL texts and texts without words share the fingerprint 0.  Repeated rows
    are all returned; a component without any id has a NULL one; an empty
    table gives no rows.
    """
    prints = materialize(fingerprint_texts(docs, words).drop("text_hash"), "fingerprints")
    return _with_first(prints, F.col("doc_id"), distance).select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component, unchanged.

    It is the row with the smallest doc_id, rows without one last, and of those
    the one with the smallest hash of its text.  Ids may repeat or be missing:
    rows are told apart by id and text together.
    """
    prints = materialize(fingerprint_texts(docs, words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    found = _with_first(prints, row, distance).select("doc_id", "text_hash", row.eqNullSafe(F.col("first")).alias("is_first"))
    # Rows that are not the only one of their id and text, or not the first of their component.
    keys = found.groupBy("doc_id", "text_hash").agg(F.first("is_first").alias("is_first"), F.count("*").alias("n"))
    surplus = materialize(keys.where("n > 1 or not is_first"), "surplus-rows")
    hashed = docs.withColumn("_text_hash", F.xxhash64("text")).alias("d")

    def rows(of: DataFrame, how: str) -> DataFrame:
        return hashed.join(of.alias("s"), F.expr("d.doc_id <=> s.doc_id and d._text_hash = s.text_hash"), how)

    kept = rows(surplus, "left_anti")
    repeated = surplus.where("is_first")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows(repeated, "left_semi").dropDuplicates(["doc_id", "_text_hash"]))
    return kept.select(docs.columns)


def group_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents into near-duplicate components."""
    found = group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
