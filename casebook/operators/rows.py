"""Generic row operators: projection, paging, first match and exclusion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key ranges counted at once while looking for a row by its place.
RANGES = 1024


def project_columns(df: DataFrame, *columns) -> DataFrame:
    """Select ``*``, single columns or a qualified star plus named columns of
    aliased inputs (``"i.*", "o.name"``)."""
    return df.select(*columns)


def key_at(df: DataFrame, key: str, place: int) -> tuple[int, int] | None:
    """The whole-number ``key`` of the row at ``place`` (from 1) in key order,
    and that row's place among rows of the same key; None past the end.

    Rows are counted per range of keys, then within the range that holds the
    place, until the range is one key.  Nothing is sorted, and each pass reads
    only the range the one before it left.  NULL keys have no place.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    while low is not None:
        width = (high - low) // RANGES + 1
        within = df.where(F.col(key).between(low, high))
        sizes = within.groupBy(F.expr(f"(`{key}` - {low}L) div {width}L").alias("part")).agg(F.count(F.lit(1)).alias("size"))
        for part, size in sorted(sizes.collect()):
            if place <= size:
                break
            place -= size
        else:
            return None
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
        if low == high:
            return low, place
    return None


def paginate(df: DataFrame, order_by: str, page: int = 1, size: int = 5) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``df`` ordered by the
    whole-number column ``order_by``.  Pages below 1 mean page 1; past the end
    is empty.  Deep pages cost no more than the first."""
    return rows_from(df, order_by, (max(1, int(page)) - 1) * size + 1, size)


def rows_from(df: DataFrame, order_by: str, place: int, size: int) -> DataFrame:
    """``size`` rows from the one at ``place`` (from 1) on, in key order."""
    found = key_at(df, order_by, place)
    if found is None:
        return df.limit(0)
    first, place = found
    return df.where(F.col(order_by) >= first).orderBy(order_by).offset(place - 1).limit(size)


def within_ranges(df: DataFrame, rows: DataFrame, key: str = "id", ranges: int = 64) -> DataFrame:
    """The part of ``df`` whose whole-number ``key`` lies in one of at most
    ``ranges`` ranges that hold all keys of ``rows``.  The ranges reach the scan, so
    a few rows close together cost little, however large ``df`` is."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return df.limit(0)
    part = F.expr(f"(`{key}` - {low}L) div {(high - low) // ranges + 1}L")
    found = rows.groupBy(part.alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return df.where(reduce(lambda a, b: a | b, [F.col(key).between(r.low, r.high) for r in found]))


def first_match(df: DataFrame, predicate: Column) -> DataFrame:
    """At most one row satisfying ``predicate`` (the filter is pushed to the
    scan and the scan stops after the first hit)."""
    return df.where(predicate).limit(1)


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``ids`` (an anti-join, so it
    works for any number of ids)."""
    return df.join(ids.select(key), key, "left_anti")
