"""The public case feed: incidents joined to their NGO, five per page in id
order, each page carrying the count of all stored incidents.

Orphan incidents (whose ``ong_id`` names no NGO) are counted in the total
but never shown, exactly as the feed route behaves.  Ownership is exact,
case-sensitive string equality.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.numbering import default_buckets, dense_number, with_bucket
from casebook.operators.rows import key_at, paginate
from casebook.operators.skew import hot_keys, split_hot_join
from casebook.schemas import PAGE_SIZE
from casebook.session import materialize, scratch

INCIDENT_COLUMNS = ["id", "title", "description", "value", "ong_id"]
CONTACT_COLUMNS = ["name", "whatsapp", "email", "city", "uf"]
FEED_COLUMNS = INCIDENT_COLUMNS + CONTACT_COLUMNS


def owner_contacts(ongs: DataFrame) -> DataFrame:
    """NGO contact columns keyed by ``ong_id``."""
    return ongs.select(F.col("id").alias("ong_id"), *CONTACT_COLUMNS)


def count_incidents(incidents: DataFrame) -> Column:
    """``count(*)`` of the incidents table, orphans included, as a scalar
    subquery column (0 for an empty table)."""
    return incidents.agg(F.count(F.lit(1)).cast("bigint")).scalar()


def hot_owners(incidents: DataFrame) -> list:
    """Owners holding a large share of all incidents.

    Any subset of incidents holds at most as many rows per owner as the whole
    table, so this one list, measured on a single column of the table, also
    bounds the per-owner load of joins over subsets of it.
    """
    return hot_keys(incidents.select("ong_id"), "ong_id")


def join_incidents_ongs(incidents: DataFrame, ongs: DataFrame) -> DataFrame:
    """Every incident next to its NGO's contact columns (inner join)."""
    joined = split_hot_join(incidents.select(*INCIDENT_COLUMNS), owner_contacts(ongs), "ong_id", "inner")
    return joined.select(*FEED_COLUMNS)


def feed_ids(incidents: DataFrame, ongs: DataFrame, hot: list | None = None, keep: list[str] | None = None) -> DataFrame:
    """Ids of the incidents the feed can show (those with an existing NGO), and
    the columns ``keep``."""
    columns = ["id", *(keep or [])]
    owned = split_hot_join(
        incidents.select("ong_id", *columns), ongs.select(F.col("id").alias("ong_id")), "ong_id", "left_semi", hot=hot
    )
    return owned.select(*columns)


def assign_pages(df: DataFrame, key: str = "id", size: int = PAGE_SIZE) -> DataFrame:
    """Give every row its dense ``row_number`` by ``key``, its ``page`` and its
    ``position`` within the page, in one job."""
    numbered = dense_number(df, key, "row_number")
    page = F.floor((F.col("row_number") - 1) / size) + 1
    return numbered.withColumn("page", page.cast("bigint")).withColumn(
        "position", (F.col("row_number") - (F.col("page") - 1) * size).cast("int")
    )


def feed_pages(incidents: DataFrame, ongs: DataFrame, size: int = PAGE_SIZE, hot: list | None = None) -> DataFrame:
    """``id, ong_id, row_number, page, position`` for every row of the feed.

    The narrow list of feed ids is written once, since numbering reads it
    three times (quantiles, the numbering window and the bucket sizes).
    """
    return assign_pages(materialize(feed_ids(incidents, ongs, hot, ["ong_id"]), "feed-ids"), "id", size)


def with_details(rows: DataFrame, incidents: DataFrame, ongs: DataFrame, hot: list | None = None) -> DataFrame:
    """Attach incident and NGO columns to rows of incidents (``id``, ``ong_id``).

    The wide text columns are joined last, so long descriptions cross the
    network once.
    The NGO join is split on hot owners (measured on the whole incidents
    table unless given): one NGO can own a large share of the selected cases.
    """
    keys = hot_owners(incidents) if hot is None else hot
    contacts = split_hot_join(rows, owner_contacts(ongs), "ong_id", "inner", hot=keys)
    return contacts.join(incidents.select("id", "title", "description", "value"), "id")


def page_bounds(pages: DataFrame) -> list[float]:
    """Ids that cut the feed (``id, page``) into ranges of whole pages, about as
    many as numbering uses.  The driver receives two ids per range."""
    ranges = default_buckets(pages)
    last = pages.agg(F.max("page")).first()[0] or 0
    part = F.expr(f"(page - 1) div {last // ranges + 1}L")
    ends = pages.groupBy(part.alias("part")).agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("part").collect()
    # Ids are told apart as doubles: no cut between two that are equal as such.
    return [float(b.low) for a, b in pairwise(ends) if float(a.high) < float(b.low)]


def detailed_pages(pages: DataFrame, incidents: DataFrame, ongs: DataFrame, hot: list | None = None) -> DataFrame:
    """The feed's columns of all its rows (``id, ong_id, page``), with ``page``
    and the range of ids that holds the whole page (``id_range``).

    Cases and contacts meet by these ranges instead of by single ids, so the rows
    of a page lie together afterwards and the long texts cross the network once.
    """
    keys, bounds = hot_owners(incidents) if hot is None else hot, page_bounds(pages)
    ranged = lambda df: with_bucket(df, "id", bounds, "id_range").repartition("id_range")
    contacts = split_hot_join(pages.select("id", "ong_id", "page"), owner_contacts(ongs), "ong_id", "inner", hot=keys)
    texts = incidents.select("id", "title", "description", "value")
    return ranged(contacts).join(ranged(texts), ["id_range", "id"]).select("id_range", "page", *FEED_COLUMNS)


def page_ids(incidents: DataFrame, ongs: DataFrame, page: int, size: int) -> list[int]:
    """The at most ``size`` incident ids on one page of the feed.

    Only the incidents up to the id that covers the page are joined to their
    NGOs.  While orphans among them leave too few, four times as many are.
    """
    wanted = page * size
    while True:
        with scratch(incidents.sparkSession):
            last = key_at(incidents.select("id"), "id", wanted)
            covering = incidents if last is None else incidents.where(F.col("id") <= last[0])
            ids = materialize(feed_ids(covering, ongs), "feed-ids")
            if last is None or ids.count() >= page * size:
                return [r.id for r in paginate(ids, "id", page, size).collect()]
        wanted *= 4


def feed_page(incidents: DataFrame, ongs: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """One feed page: rows ``(page-1)*size+1 .. page*size`` of the joined feed
    by incident id, with ``total_count``.  Pages below 1 mean page 1; a page
    past the end is empty.

    The at most ``size`` ids of the page reach the scans as pushed-down ``IN``
    filters, so only the row groups holding them are read.
    """
    ids = page_ids(incidents, ongs, max(1, int(page)), size)
    return detailed_page(incidents, ongs, ids, count_incidents(incidents))


def detailed_page(incidents: DataFrame, ongs: DataFrame, ids: list[int], total: Column) -> DataFrame:
    """The feed's columns of a page's few incidents, in id order, and ``total``."""
    rows = incidents.select(*INCIDENT_COLUMNS).where(F.col("id").isin(ids))
    owners = [r.ong_id for r in rows.select("ong_id").distinct().collect()]
    contacts = owner_contacts(ongs).where(F.col("ong_id").isin(owners))
    detailed = rows.join(F.broadcast(contacts), "ong_id")
    return detailed.select(*FEED_COLUMNS, total.cast("bigint").alias("total_count")).orderBy("id")
