"""Find passages that repeat anywhere in a corpus, exactly and without pairs.

A repeat is a window of a fixed number of tokens (words or bytes) that occurs
more than once.  Every window has an anchor, its smallest hashed gram; equal
windows have equal anchors.  Consecutive windows with one anchor form a run, so
a text is described by few runs, each with the hash of its anchor and of its
content:

* an anchor seen once has no repeats;
* runs with equal content are repeats of each other as a whole;
* only where one anchor occurs in different contents, at the edges of
  repeated passages, are the contents themselves needed.  One example of
  each is sent to the task of its anchor, which indexes them and finds the
  repeated windows.

Anchors with very many different contents, such as a line that a third of all
documents contain, are not gathered in one task: their windows are counted
one by one in an aggregation instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.text_arrays import BYTE_VALUES, SLICE_BYTES, SpanHasher, ranges, sliding_min, text_slices, token_spans
from casebook.session import materialize

_LOW = np.uint64(0xFFFFFFFF)
# Contents of one anchor that a task may gather.
CROWDED = 20_000
# Tokens indexed together; only one anchor's contents may be more.
INDEX_TOKENS = 1 << 19


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat and how contents are searched.

    ``index`` takes the tokens of many contents, one after the other, and the
    starts of all windows in them; it returns for each window whether an equal
    one starts earlier, and whether one starts later.
    """

    words: bool
    window: int
    gram: int
    index: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    keep_first: bool


def tokens_of(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per token, and each text's first token."""
    if not words:
        return BYTE_VALUES[data], offsets
    starts, ends, first = token_spans(data, offsets)
    return SpanHasher(BYTE_VALUES[data]).spans(starts, ends), first


def anchored_runs(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: text, start token, number of windows,
    hash of the anchor, hash of the content."""
    for low in range(0, len(values) - window + 1, 4 * SLICE_BYTES):
        part = values[low : low + 4 * SLICE_BYTES + window - 1]
        hasher, at = SpanHasher(part), np.arange(len(part) - gram + 1)
        grams = hasher.spans(at, at + gram)
        # Smallest hash of the window, the rightmost of equal ones.
        least = sliding_min((grams & ~_LOW) | (_LOW - at.astype(np.uint64)), window - gram + 1)
        anchor = (_LOW - (least & _LOW)).astype(np.int64)
        begin = low + np.arange(len(anchor))
        text = np.searchsorted(first, begin, "right") - 1
        valid = np.flatnonzero(begin + window <= first[text + 1])
        if not len(valid):
            continue
        anchor = anchor[valid]
        head = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(valid) != 1)]))
        count, start = np.diff(np.append(head, len(valid))), valid[head]
        yield text[start], start + low - first[text[start]], count, grams[anchor[head]], hasher.spans(start, start + count + window - 1)


def covered(starts: np.ndarray, windows: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` tokens lie in any of the windows of some runs."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + windows + window - 1, n), -1)
    return np.cumsum(change[:-1]) > 0


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    names = [c.split() for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, names)], [n for n, _ in names])


RUNS = "doc_id long, doc_key long, start int, windows int, anchor long, content long"
CONTENTS = "anchor long, doc_id long, doc_key long, start int, windows int, tokens binary"
PLACES = "doc_id long, doc_key long, start int, windows int"


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return (a["doc_key"] == b["doc_key"]) & a["doc_id"].eqNullSafe(b["doc_id"])


def repeated_windows(docs: DataFrame, rule: Repeats) -> DataFrame:
    """Runs of repeated windows in ``docs`` (doc_id, doc_key, text).

    One row per run, as in ``PLACES``; runs may overlap.  With ``keep_first``
    the first of equal windows, by doc_id and place, is not reported.
    """
    window = rule.window

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for low, _, data, offsets in text_slices(batch.column(2)):
                values, first = tokens_of(data, offsets, rule.words)
                for text, start, count, anchor, content in anchored_runs(values, first, window, rule.gram):
                    rows = pa.array(text + low)
                    yield _batch(RUNS, [ids.take(rows), keys.take(rows), start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), content.view(np.int64)])

    place = F.struct("doc_id", "doc_key", "start")
    found = materialize(docs.select("doc_id", "doc_key", "text").mapInArrow(runs, RUNS), "repeat-runs")
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("least"), F.max("content").alias("most"), F.min(place).alias("first"))
    # Written first, the counts join as a table of their own, and Spark can
    # split the runs of a very common anchor over several tasks.
    anchors = materialize(anchors.where("n > 1"), "repeat-anchors")
    shared = materialize(found.join(anchors, "anchor"), "repeat-members")

    whole = shared.where("least = most")
    if rule.keep_first:
        whole = whole.where(~place.eqNullSafe(F.col("first")))
    mixed = shared.where("least != most").drop("n", "least", "most", "first")
    contents = materialize(mixed.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "doc_key", "start", "windows")).alias("example")), "repeat-contents")
    copies = mixed.join(contents.where("n > 1"), ["anchor", "content"])
    if rule.keep_first:
        copies = copies.where(~place.eqNullSafe(F.struct("example.doc_id", "example.doc_key", "example.start")))

    crowded = contents.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    crowded = materialize(crowded, "repeat-crowded")
    asked = contents.join(crowded, "anchor", "left").select("anchor", "example.*", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    asked = asked.groupBy("doc_id", "doc_key").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("asked"))
    texts = materialize(docs.join(asked, _same_document(docs, asked)).select(docs["doc_id"], docs["doc_key"], "text", "asked").mapInArrow(_extractor(rule), CONTENTS), "repeat-texts")

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gathered = texts.where("tokens is not null").repartition(parts, "anchor").sortWithinPartitions("anchor", "doc_id", "doc_key", "start")
    edges = gathered.mapInArrow(_searcher(rule), PLACES)

    single = texts.where("tokens is null").select(F.col("anchor").alias("same"), "doc_id", "doc_key", "start", "windows").distinct()
    counted = single.groupBy("same").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    alone = single.join(materialize(counted, "repeat-single"), "same")
    if rule.keep_first:
        alone = alone.where(~place.eqNullSafe(F.col("first")))
    columns = ["doc_id", "doc_key", "start", "windows"]
    return whole.select(columns).unionByName(copies.select(columns)).unionByName(edges).unionByName(alone.select(columns))


def _extractor(rule: Repeats):
    """Fetch the tokens of the asked runs; for crowded anchors, the hash of
    every single window in place of the anchor, and no tokens."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(3)
            at, runs = np.concatenate([[0], np.cumsum(asked.value_lengths().to_numpy(zero_copy_only=False))]), asked.flatten()
            anchor, start, windows, crowded = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            for low, high, data, offsets in text_slices(batch.column(2)):
                values, first = tokens_of(data, offsets, rule.words)
                mine = slice(at[low], at[high])
                row = np.repeat(np.arange(low, high), np.diff(at[low : high + 1]))
                begin = first[row - low] + start[mine]
                end = begin + windows[mine] + rule.window - 1
                raw = (values if rule.words else data).tobytes()
                size = 8 if rule.words else 1
                plain = np.flatnonzero(~crowded[mine].astype(bool))
                take = lambda column, rows: column.take(pa.array(rows))
                yield _batch(CONTENTS, [
                    anchor[mine][plain], take(batch.column(0), row[plain]), take(batch.column(1), row[plain]), start[mine][plain], windows[mine][plain],
                    [raw[size * a : size * b] for a, b in zip(begin[plain].tolist(), end[plain].tolist())],
                ])
                if len(plain) < len(row):
                    many = np.flatnonzero(crowded[mine].astype(bool))
                    each, length = ranges(begin[many], windows[mine][many]), windows[mine][many]
                    rows = np.repeat(row[many], length)
                    hashes = SpanHasher(values).spans(each, each + rule.window).view(np.int64)
                    yield _batch(CONTENTS, [hashes, take(batch.column(0), rows), take(batch.column(1), rows), (each - first[rows - low]).astype(np.int32), np.ones(len(rows), np.int32), pa.nulls(len(rows), pa.binary())])

    return extract


def _searcher(rule: Repeats):
    """Index the gathered contents of whole anchors and report repeats."""

    def report(rows: list[tuple]) -> pa.RecordBatch:
        kind = np.uint64 if rule.words else np.uint8
        tokens = np.frombuffer(b"".join(r[5] for r in rows), kind)
        windows = np.array([r[4] for r in rows], np.int64)
        before = np.cumsum(windows + rule.window - 1) - (windows + rule.window - 1)
        starts = ranges(before, windows)
        earlier, later = rule.index(tokens, starts, rule.window)
        hit = np.flatnonzero(earlier if rule.keep_first else earlier | later)
        row = np.repeat(np.arange(len(rows)), windows)[hit]
        head = np.flatnonzero(np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(row) != 0)])) if len(hit) else hit
        length = np.diff(np.append(head, len(hit)))
        row, shift = row[head], starts[hit[head]] - before[row[head]]
        return _batch(PLACES, [[rows[i][1] for i in row], [rows[i][2] for i in row], [rows[i][3] + s for i, s in zip(row, shift.tolist())], length.astype(np.int32)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:4] == held[-1][:4]:
                    continue  # a repeated row of the input
                if size >= INDEX_TOKENS and row[0] != held[-1][0]:
                    yield report(held)
                    held, size = [], 0
                held.append(row)
                size += row[4] + rule.window - 1
        if held:
            yield report(held)

    return search


def with_repeats(docs: DataFrame, rule: Repeats) -> DataFrame:
    """Add ``repeats``, the distinct (start, windows) runs of repeated
    windows, to every row of ``docs``; NULL where there are none."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(row.alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    places = repeated_windows(keyed, rule).groupBy("doc_id", "doc_key").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    return keyed.join(places, _same_document(keyed, places), "left").select("row.*", "repeats")


def removed_tokens(repeats: pa.Array, low: int, high: int, first: np.ndarray, window: int) -> np.ndarray:
    """Which tokens of the texts in rows ``low`` to ``high`` are repeats."""
    some = repeats.slice(low, high - low)
    length = some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    runs = some.flatten()
    start, windows = (runs.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
    return covered(first[:-1].repeat(length) + start, windows, window, int(first[-1]))
