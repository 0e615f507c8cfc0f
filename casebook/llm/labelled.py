"""Labelled training rows and terms, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.text_arrays import BYTE_VALUES, IS_WORD, SpanHasher, token_spans

# Byte classes: white space, letters and digits (with all non-ASCII bytes),
# punctuation.  A term is a run of one class.
TERM_CLASSES = IS_WORD.astype(np.uint8)
_ascii = np.array([chr(i).isalnum() for i in range(128)])
TERM_CLASSES[:128][~_ascii & (TERM_CLASSES[:128] == 1)] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` documents that may be learnt from: doc_id, text, label.

    A fixed pseudo-random choice among all labelled, not held-out documents.
    The chosen ids, bounded by ``limit``, are broadcast to find the texts.
    Rows without a label or an id are not learnt from.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def terms(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice of texts, and each text's first term."""
    starts, ends, first = token_spans(data, offsets, TERM_CLASSES)
    return SpanHasher(BYTE_VALUES[LOWER[data] if fold_case else data]).spans(starts, ends), first
