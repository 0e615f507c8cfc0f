"""Key lookups behind the login, profile and delete routes, run for a whole
log of requests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.skew import split_hot_join
from casebook.schemas import MALFORMED, NOT_FOUND, OK


def lookup_ong_names(logins: DataFrame, ongs: DataFrame) -> DataFrame:
    """Resolve each login to its NGO's name.

    ``logins`` has ``request_id``, ``malformed`` and ``login``.  Status is
    ``malformed`` for a bad body, ``ok`` when ``login`` equals an NGO id
    exactly, else ``not_found``; ``name`` is set only when ``ok``.
    """
    names = ongs.select(F.col("id").alias("login"), "name", F.lit(True).alias("_found"))
    joined = split_hot_join(logins, names, "login", "left")
    status = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(F.col("_found"), F.lit(OK))
        .otherwise(F.lit(NOT_FOUND))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(status == OK, F.col("name")).alias("name"),
    )


def lookup_case_owner(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Attach ``owner`` (the case's ``ong_id``) and ``_found`` to requests
    carrying a parsed case ``id``; NULL when no stored case has that id."""
    owners = incidents.select("id", F.col("ong_id").alias("owner"), F.lit(True).alias("_found"))
    return split_hot_join(requests, owners, "id", "left")


def owner_case_counts(incidents: DataFrame) -> DataFrame:
    """``ong_id, case_count``: the length of each owner's case list.  Counts
    are combined on the map side, so a hot owner costs nothing extra."""
    return incidents.groupBy("ong_id").agg(F.count(F.lit(1)).cast("bigint").alias("case_count"))


def cases_of_callers(incidents: DataFrame, callers: DataFrame) -> DataFrame:
    """Every incident owned by one of ``callers`` (column ``caller_id``)."""
    keys = callers.where(F.col("caller_id").isNotNull()).select(F.col("caller_id").alias("ong_id")).distinct()
    return split_hot_join(incidents, keys, "ong_id", "left_semi").select(*incidents.columns)


def profile_counts(reads: DataFrame, incidents: DataFrame) -> DataFrame:
    """``request_id, caller_id, case_count`` for each profile read; 0 when the
    caller is NULL or owns nothing."""
    counts = owner_case_counts(incidents).withColumnRenamed("ong_id", "caller_id")
    joined = split_hot_join(reads.select("request_id", "caller_id"), counts, "caller_id", "left")
    return joined.select(
        "request_id", "caller_id", F.coalesce(F.col("case_count"), F.lit(0)).cast("bigint").alias("case_count")
    )
