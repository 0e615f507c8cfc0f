"""Fingerprint texts by winnowing.

Every three words in a row are hashed.  Of each window of consecutive hashes
the smallest is kept, the rightmost one on ties, with its position.  Two texts
that share a passage spanning a whole window (ten words) share a kept hash,
wherever the passage stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators.numbering import default_buckets, split_points, with_bucket

WINDOW = 8  # hashes; a power of two
_LOW = 0xFFFFFFFF


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, even inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _beside(values: Column, step: int, combine) -> Column:
    """``combine`` of every value with the one ``step`` places on; values
    near the end, which have none, meet NULL."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, F.lit(step + 1), F.size(v)), combine))


def winnow(text: Column, window: int = WINDOW) -> Column:
    """The kept hashes of a text in text order, as an array of longs.

    The upper 32 bits of an entry are the hash, the lower ones count down with
    the position, so that the smallest entry of a window is its smallest hash,
    rightmost first.  Texts of one or two words have one hash; texts without
    words, and NULL, have none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # Three words in a row: a pair's hash with the next pair's.
    pairs = _beside(hashes, 1, lambda a, b: F.xxhash64(a, b))
    grams = _beside(pairs, 1, lambda a, b: F.xxhash64(a, b))
    full = _let(grams, lambda g: F.slice(g, F.lit(1), F.greatest(F.size(g) - 2, F.lit(1))))

    def entry(gram: Column, i: Column) -> Column:
        return gram.bitwiseAND(F.lit(-1 - _LOW)).bitwiseOR(F.lit(_LOW) - i)

    def kept(entries: Column) -> Column:
        # Minima over 2, 4, 8 ... entries in a row: each is the smaller of two
        # minima over half as many.
        minima, width = entries, 1
        while width < window:
            minima = _beside(minima, width, lambda a, b: F.least(a, b))
            width *= 2
        windows = F.greatest(F.size(entries) - (window - 1), F.lit(1))
        return F.array_distinct(F.slice(minima, F.lit(1), windows))

    return _let(F.transform(full, entry), kept)


def kept_hashes(entries: Column) -> Column:
    return F.transform(entries, lambda e: F.shiftrightunsigned(e, 32))


def kept_positions(entries: Column) -> Column:
    """Positions of the kept hashes, counted in words from 0."""
    return F.transform(entries, lambda e: F.lit(_LOW) - e.bitwiseAND(F.lit(_LOW)))


def fingerprint_text(entries: Column) -> Column:
    """The kept hashes as eight hex digits each."""
    return F.array_join(F.transform(kept_hashes(entries), lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two winnowed texts that both have; 1 if both
    have none."""
    a, b = kept_hashes(a), kept_hashes(b)
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def with_next(docs: DataFrame, values: list[str]) -> DataFrame:
    """Add ``next_<value>`` of the next row by descending doc_id, the last
    row being followed by the first.

    Rows are sorted within ranges of ids.  The first row of each range is
    copied to the end of the range before it, so no sort sees all rows.  NULL
    ids come last; rows with equal ids follow each other by their text.
    """
    keyed = docs.withColumn("_order", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    parts = default_buckets(docs)
    ranged = with_bucket(keyed, "_order", split_points(keyed, "_order", parts), "_range").withColumn("_copy", F.lit(0))
    tops = sorted(ranged.groupBy("_range").agg(F.max("_order")).collect(), reverse=True)
    if not tops:
        return docs.select("*", *(F.col(v).alias(f"next_{v}") for v in values))
    before = {low[0]: high[0] for high, low in zip(tops, tops[1:])} | {tops[0][0]: tops[-1][0]}
    row = F.struct("_order", *values)
    first = ranged.where(F.col("_order").isin([t[1] for t in tops])).groupBy("_range").agg(F.max(row).alias("_row"))
    target = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("_range"))
    copies = first.select("_row.*", target.alias("_range"), F.lit(1).alias("_copy"))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_order"), *(F.desc(v) for v in values))
    both = ranged.unionByName(copies, allowMissingColumns=True)
    led = both.select("*", *(F.lead(v).over(order).alias(f"next_{v}") for v in values))
    return led.where("_copy = 0").drop("_order", "_range", "_copy")


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose second
    half is the beginning of the next document, and compare them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("kept", winnow(F.col("text"))), ["text", "kept"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    compared = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "kept", "next_kept")
    compared = compared.withColumn("edited_kept", winnow(F.col("edited")))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("kept")).alias("fingerprint"),
        fingerprint_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )
