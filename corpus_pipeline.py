"""Turn a crawl of documents into packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the
folder of the corpus (which also holds labels and benchmark items).  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.decontamination import drop_leaks
from casebook.llm.near_duplicates import drop_near_duplicates
from casebook.llm.packing import pack_documents
from casebook.llm.substring_dedup import drop_earlier_passages
from casebook.llm.toxicity import fit_toxicity, score_toxicity
from casebook.session import materialize


def folded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that none of their names
    can clash with those an operator uses."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def unfolded(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Folded rows with the columns of ``docs`` again, some of them ``changed``."""
    column = lambda i, c: F.col(c) if c in ("doc_id", "text") else F.col("others")[f"c{i}"]
    return rows.select(*[changed.get(c, column(i, c)).alias(c) for i, c in enumerate(docs.columns)])


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.  Those that resemble
    no labelled example stay, as nothing speaks against them."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unfolded(score_toxicity(folded(docs), model).where("toxicity < 0.5 or size(evidence) = 0"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return unfolded(drop_near_duplicates(folded(docs)), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; documents of which nothing is left
    go, and texts without repeats stay as they are."""
    cut = drop_earlier_passages(folded(docs)).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return unfolded(cut, docs, text=text, n_chars=F.char_length(text).cast("long"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited or not."""
    return unfolded(drop_leaks(folded(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus in ``sf_dir``, each written as Parquet
    in the shared work folder before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
