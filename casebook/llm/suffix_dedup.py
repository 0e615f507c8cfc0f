"""Remove byte passages that repeat, by longest-previous-factor arrays.

The contents that must be compared are laid end to end and their suffixes
sorted.  A position's longest previous factor is the longest string that
starts there and also starts earlier.  It is shared with one of two neighbours
in suffix order: the nearest one before it, or after it, whose position is
smaller.  Where the factor is as long as the window, the window is a later
copy.  Run the other way, with larger positions, the same neighbours show which
windows are copied later on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.repeats import Repeats, removed_tokens, with_repeats
from casebook.llm.suffixes import suffix_ranks
from casebook.llm.text_arrays import text_slices

WINDOW = 200
GRAM = 32


def previous_factors(tokens: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, whether its longest previous factor, and its longest
    following one, are as long as the window.

    Suffixes are ordered by their first ``window`` tokens and then by place.
    So the nearest smaller position that shares a whole window stands right
    before a suffix, and the nearest larger one right after it.
    """
    rank = suffix_ranks(tokens, window)[starts]
    order = np.lexsort((starts, rank))
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


LATER_COPIES = Repeats(words=False, window=WINDOW, gram=GRAM, index=previous_factors, keep_first=True)
ALL_COPIES = Repeats(words=False, window=WINDOW, gram=GRAM, index=previous_factors, keep_first=False)


def drop_repeated_bytes(docs: DataFrame, rule: Repeats = LATER_COPIES) -> DataFrame:
    """Remove each byte covered by a repeated window of UTF-8 bytes.

    ``LATER_COPIES`` keeps the first of equal windows (by doc_id, NULL first,
    and place); ``ALL_COPIES`` keeps none.  Returns doc_id, kept (the bytes
    left, which may split characters), n_bytes, n_removed and n_spans, the
    number of separate cuts.  NULL texts are empty.  Rows equal in id and text
    are copies of each other for ``ALL_COPIES``, and one document otherwise.
    An empty table gives no rows.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for low, high, data, offsets in text_slices(batch.column(1)):
                gone = removed_tokens(batch.column(2), low, high, offsets, rule.window)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(gone)]
                opens[inner] = gone[inner]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, opens))
                raw, at = data[~gone].tobytes(), (offsets - np.concatenate([[0], np.cumsum(removed)])).tolist()
                kept += [raw[a:b] for a, b in zip(at, at[1:])]
                counts.append(np.stack([np.diff(offsets), removed, spans]))
            totals = np.concatenate([*counts, np.zeros((3, 0), np.int64)], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, totals)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_repeats(docs.select("doc_id", "text"), rule).mapInArrow(clean, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def dedup_corpus_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from all documents every byte of a 200-byte string that occurs
    more than once."""
    cleaned = drop_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"), ALL_COPIES)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
