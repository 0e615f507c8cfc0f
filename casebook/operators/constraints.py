"""Data-quality checks for the declared constraints of the registry.

The web service's store declares these constraints but never enforces them, so
stored rows can break them.  Each check labels violating rows rather than
failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.rules import email_ok
from casebook.operators.skew import split_hot_join


def missing_any(columns: list[str]) -> Column:
    """True when any of the columns is NULL (a missing required field)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def violations(df: DataFrame, key: str, rules: list[tuple[str, str, Column]], extra: dict | None = None) -> DataFrame:
    """One row per ``key``, column and broken rule.

    ``rules`` holds ``(column, reason, broken)`` triples; ``extra`` maps
    output names to expressions evaluated per broken rule (the length of the
    offending value, say).  All rules are checked in one projection and the
    broken ones exploded, so the table is read once and never shuffled.
    """
    extra = extra or {}
    entries = []
    for column, reason, broken in rules:
        fields = [F.lit(column).alias("column"), F.lit(reason).alias("reason")]
        fields += [expr(column).alias(name) for name, expr in extra.items()]
        entries.append(F.when(F.coalesce(broken, F.lit(False)), F.struct(*fields)))
    found = df.select(F.col(key), F.explode(F.array_compact(F.array(*entries))).alias("_v"))
    return found.select(key, "_v.*")


def length_rules(limits: dict[str, int], reason: str = "too_long") -> list[tuple[str, str, Column]]:
    """Rules for columns longer than their limit, in Unicode code points."""
    return [(c, reason, F.char_length(F.col(c)) > limit) for c, limit in limits.items()]


def email_rule(column: str = "email", reason: str = "bad_email") -> tuple[str, str, Column]:
    """Rule for an email that is neither '' nor a valid address."""
    return (column, reason, ~email_ok(F.col(column)))


def orphans(child: DataFrame, parent_keys: DataFrame, fk: str) -> DataFrame:
    """Rows of ``child`` whose ``fk`` matches no parent key (exact string
    equality).  ``parent_keys`` has the single column ``fk``."""
    return split_hot_join(child, parent_keys, fk, "left_anti")


def check_primary_key(
    batch: DataFrame, existing: DataFrame | None, key: str, order: str = "request_id", hot: list | None = None
) -> DataFrame:
    """Add ``duplicate_key``: true when ``key`` is already stored in
    ``existing`` or an earlier row of ``batch`` (by ``order``) has it.  The
    earliest request wins.  The per-key minimum is an aggregation combined on
    the map side, so one key repeated by many rows stays cheap.  ``hot``
    passes known hot keys to the join back (``[]`` when keys are hashes)."""
    facts = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    if existing is not None:
        stored = existing.select(key).distinct().withColumn("_stored", F.lit(True))
        facts = facts.join(stored, key, "left")
    else:
        facts = facts.withColumn("_stored", F.lit(None).cast("boolean"))
    flagged = split_hot_join(batch, facts, key, "left", hot=hot)
    dup = F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(F.col(order) != F.col("_first"), F.lit(False))
    return flagged.withColumn("duplicate_key", dup).drop("_first", "_stored")
