"""Joins that stay balanced when a few keys carry a large share of rows.

Request logs and case lists are heavily skewed: a handful of NGOs own a large
share of the cases and send a large share of the requests, most feed reads
ask for the first pages, and many requests carry no key at all.  A plain
shuffle join sends every row of such a key to one task.  ``split_hot_join``
finds the hot keys of the large side with a map-side-combined count, spreads
the rows of hot and NULL keys over all shuffle partitions by a salt, and
repeats the few matching rows of the small side once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the large side's rows.
# There can be at most 1/HOT_SHARE such keys, which bounds both the list the
# driver receives and the rows repeated for them.
HOT_SHARE = 1.0 / 256


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys of ``df`` holding at least ``share`` of its rows.

    One aggregation job: ``rollup`` counts every key and, in the same pass,
    all rows together (the grand-total row, marked by ``grouping_id``).
    Counts are combined on the map side.  At most ``1/share`` keys can reach
    the threshold and the total is at least every key's count, so the
    ``1/share + 1`` largest counts hold both; no more rows reach the driver.
    """
    limit = int(1 / share) + 1
    counts = df.rollup(key).agg(F.count(F.lit(1)).alias("_hits"), F.grouping_id().alias("_total"))
    top = counts.orderBy(F.col("_hits").desc(), F.col("_total").desc()).limit(limit).collect()
    total = next((r["_hits"] for r in top if r["_total"] == 1), 0)
    return [r[key] for r in top if r["_total"] == 0 and r[key] is not None and r["_hits"] >= total * share]


def _salt(large: DataFrame, key: str, salts: int) -> Column:
    """A number below ``salts`` taken from the row itself, so that a recomputed
    task sends each row where it went before: from its BIGINT columns (request
    and case ids) if it has any besides the key, else from all simple columns."""
    others = [(c, t) for c, t in large.dtypes if c != key]
    ids = [c for c, t in others if t == "bigint"]
    simple = [c for c, t in others if not t.startswith(("map", "array", "struct", "variant"))]
    return F.pmod(F.xxhash64(*(ids or simple or [key])), F.lit(salts)).cast("int")


def split_hot_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    share: float = HOT_SHARE,
    hot: list | None = None,
) -> DataFrame:
    """Join ``large`` to ``small`` on the column ``key`` present in both.

    ``small`` must hold a bounded number of rows per key (a unique key, or a
    page of at most five rows): the rows repeated for the hot keys then number
    at most ``rows_per_key / share`` per shuffle partition.  ``how`` is any
    join type that keeps ``large`` on the left: inner, left, left_semi or
    left_anti.  NULL keys match nothing, as in a plain join.  ``hot``
    overrides the measured hot keys.  ``large`` is read once by the join, and
    its key column once more to measure the hot keys.
    """
    keys = hot_keys(large, key, share) if hot is None else hot
    salts = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread, copies = F.col(key).isNull(), F.array(F.lit(0))
    if keys:
        spread = spread | F.col(key).isin(keys)
        copies = F.when(F.col(key).isin(keys), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(copies)
    salted = large.withColumn("_salt", F.when(spread, _salt(large, key, salts)).otherwise(F.lit(0)))
    return salted.join(small.withColumn("_salt", F.explode(copies)), [key, "_salt"], how).drop("_salt")
