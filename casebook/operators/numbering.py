"""Dense, gap-free row numbers over a global order without a single-partition
sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the key range is cut into buckets of about equal row count at
approximate quantiles; rows are numbered inside their bucket by a window
partitioned on the bucket, and each bucket's offset is the running total of
the bucket sizes before it.  Only the table of bucket sizes - one row per
bucket - is ever gathered in one place, and it is broadcast back.

The bucket of a row is a fixed, monotone function of its key (literal split
points), so a recomputed task assigns the same numbers, and numbering does
not depend on how the input is split into files or partitions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition: enough to spread the windows."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 4 * parts)


def split_points(df: DataFrame, key: str, buckets: int, accuracy: int = DEFAULT_ACCURACY) -> list[float]:
    """Approximate quantiles of ``key`` cutting ``df`` into ``buckets`` parts.

    One aggregation job; the driver receives ``buckets - 1`` numbers.
    """
    if buckets <= 1:
        return []
    fractions = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(key).cast("double"), fractions, accuracy).alias("q")).first()
    values = row["q"] if row is not None and row["q"] is not None else []
    return sorted({float(v) for v in values})


def with_bucket(df: DataFrame, key: str, points: list[float], out: str = "_bucket") -> DataFrame:
    """Add the bucket index of ``key`` given sorted split points."""
    if not points:
        return df.withColumn(out, F.lit(0).cast("int"))
    splits = [float("-inf")] + points + [float("inf")]
    tmp = "_bucket_key"
    staged = df.withColumn(tmp, F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out).transform(staged)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def dense_number(
    df: DataFrame,
    key: str,
    out: str = "row_number",
    start=0,
    tiebreak: list[str] | None = None,
    buckets: int | None = None,
    first: str | None = None,
) -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3, ... (plus ``start``) by ``key``, or
    by ``first`` (a column of few values, a date say) and then ``key``.

    ``key`` is numeric; rows equal in ``key`` are ordered by ``tiebreak``
    columns, which should make the order total for the numbers to be
    repeatable.  ``start`` is a number or a column (a scalar subquery, say)
    added to every row number.
    """
    n = buckets if buckets is not None else default_buckets(df)
    # Rank error of the quantiles stays well under one bucket's share.
    points = split_points(df, key, n, max(DEFAULT_ACCURACY, 20 * n))
    staged = with_bucket(df, key, points)
    order = [F.col(key)] + [F.col(c) for c in (tiebreak or [])]
    cells = [first, "_bucket"] if first else ["_bucket"]
    local = staged.withColumn("_local", F.row_number().over(Window.partitionBy(*cells).orderBy(*order)))
    sizes = staged.groupBy(*cells).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*cells, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = local.join(F.broadcast(offsets), cells).withColumn(
        out, (F.col("_offset") + F.col("_local") + base).cast("bigint")
    )
    return numbered.drop("_bucket", "_local", "_offset")
