"""Inserts and deletes of the registry, applied to whole logs of requests.

Each operator returns receipts (one row per request) and the rows to write.
Results equal applying the requests one at a time in ``request_id`` order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.keys import hex_id
from casebook.functions.parsing import parse_amount, parse_case_id
from casebook.functions.rules import email_ok, too_long_columns
from casebook.operators.constraints import check_primary_key, missing_any
from casebook.operators.lookups import lookup_case_owner
from casebook.operators.numbering import dense_number
from casebook.operators.rows import exclude_ids
from casebook.operators.skew import split_hot_join
from casebook.schemas import (
    ACCEPTED,
    BAD_AMOUNT,
    BAD_EMAIL,
    CASE_LIMITS,
    DELETED,
    FORBIDDEN,
    MALFORMED,
    MISSING_FIELD,
    NOT_FOUND,
    ONG_FIELDS,
    ONG_LIMITS,
    TOO_LONG,
    UNKNOWN_OWNER,
)
from casebook.session import materialize

# Candidate keys tried per request and round when issuing NGO ids.
ATTEMPTS_PER_ROUND = 3
# Requests left without a key after this many rounds signal a broken key
# space (every candidate taken), never bad luck: the job stops with an error.
MAX_ID_ROUNDS = 64
# Candidate sets up to this many rows are broadcast against the stored keys.
BROADCAST_CANDIDATES = 1_000_000


# ---------------------------------------------------------------- NGOs


def judge_signups(signups: DataFrame, check_email: bool = False) -> DataFrame:
    """Add ``status`` to landed sign-ups (``malformed`` and the five fields).

    The first rule that applies wins: malformed, missing_field (a field absent
    or JSON null; '' is allowed), too_long (uf over 2 code points, others over
    255), bad_email (only with ``check_email``), else accepted.
    """
    status = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(missing_any(ONG_FIELDS), F.lit(MISSING_FIELD))
        .when(too_long_columns(ONG_LIMITS), F.lit(TOO_LONG))
    )
    if check_email:
        status = status.when(~email_ok(F.col("email")), F.lit(BAD_EMAIL))
    return signups.withColumn("status", status.otherwise(F.lit(ACCEPTED)))


def issue_ids(requests: DataFrame, taken: DataFrame, salt: str) -> DataFrame:
    """Give every ``request_id`` of ``requests`` a new 8-hex key.

    Keys are distinct from each other and from the ``id`` column of
    ``taken``.  Each round tries a few hashed candidates per request, drops
    those already taken, lets each request take its first free one, and
    gives a key chosen twice to the lower request id; the other requests try
    again with the next candidates.  Only the first round handles every
    request; later ones handle the few collisions.  Returns
    ``request_id, id``.
    """
    pending = requests.select("request_id")
    assigned = None
    first_attempt = 0
    for _ in range(MAX_ID_ROUNDS):
        attempts = F.array(*[F.lit(first_attempt + k) for k in range(ATTEMPTS_PER_ROUND)])
        cands = pending.select("request_id", F.explode(attempts).alias("attempt"))
        cands = cands.withColumn("id", hex_id(salt, F.col("request_id"), F.col("attempt")))
        used = taken.select("id")
        if assigned is not None:
            used = used.unionByName(assigned.select("id"))
        # A measured, small candidate set is broadcast and the stored keys
        # are scanned in place; a large one meets them in a shuffle join.
        if pending.count() * ATTEMPTS_PER_ROUND <= BROADCAST_CANDIDATES:
            hit = used.join(F.broadcast(cands.select("id")), "id", "left_semi")
            free = cands.join(hit, "id", "left_anti")
        else:
            free = cands.join(used, "id", "left_anti")
        choice = free.groupBy("request_id").agg(F.min(F.struct("attempt", "id")).alias("_c"))
        choice = choice.select("request_id", F.col("_c.id").alias("id"))
        # A key chosen by several requests goes to the lowest request id.
        # Keys are uniform hashes, so no key can be hot: skip measuring.
        flagged = check_primary_key(choice, None, "id", "request_id", hot=[])
        winners = materialize(flagged.where(~F.col("duplicate_key")).select("request_id", "id"), "ong-ids")
        assigned = winners if assigned is None else assigned.unionByName(winners)
        remaining = pending.join(winners.select("request_id"), "request_id", "left_anti")
        if remaining.isEmpty():
            return assigned.select("request_id", "id")
        pending = materialize(remaining, "ong-ids-pending")
        first_attempt += ATTEMPTS_PER_ROUND
    raise RuntimeError("could not issue distinct NGO ids: candidate keys exhausted")


def register(
    signups: DataFrame, ongs: DataFrame, salt: str, check_email: bool = False, night: str | None = None
) -> DataFrame:
    """Receipts for landed sign-ups: ``request_id, status, id`` and the five
    values, with ``id`` and values set only for accepted sign-ups.  The column
    ``night``, if named, is kept."""
    judged = materialize(judge_signups(signups, check_email), "signups-judged")
    accepted = judged.where(F.col("status") == ACCEPTED).select("request_id")
    ids = issue_ids(accepted, ongs.select("id"), salt)
    receipts = judged.join(ids, "request_id", "left")
    ok = F.col("status") == ACCEPTED
    return receipts.select(
        "request_id",
        "status",
        F.when(ok, F.col("id")).alias("id"),
        *[F.when(ok, F.col(c)).alias(c) for c in ONG_FIELDS],
        *([night] if night else []),
    )


def new_ong_rows(receipts: DataFrame) -> DataFrame:
    """The ``ongs`` rows of accepted sign-ups."""
    return receipts.where(F.col("status") == ACCEPTED).select("id", *ONG_FIELDS)


# ---------------------------------------------------------------- cases


def judge_posts(posts: DataFrame, ongs: DataFrame | None, strict: bool = True) -> DataFrame:
    """Add ``status`` and the parsed ``amount`` to landed case posts.

    The first rule that applies wins: malformed; missing_field (no caller, or
    a field absent or JSON null); bad_amount; then, when ``strict``, too_long
    (title or description over 255 code points) and unknown_owner (the caller
    is no NGO id); else accepted.  Without ``strict`` the web service's
    behaviour is kept: long text and orphan owners are stored.
    """
    amount = parse_amount(F.col("value"))
    staged = posts.withColumn("amount", amount)
    status = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(missing_any(["caller_id", "title", "description", "value"]), F.lit(MISSING_FIELD))
        .when(F.col("amount").isNull(), F.lit(BAD_AMOUNT))
    )
    if strict:
        owners = ongs.select(F.col("id").alias("caller_id"), F.lit(True).alias("_known"))
        staged = split_hot_join(staged, owners, "caller_id", "left")
        status = status.when(too_long_columns(CASE_LIMITS), F.lit(TOO_LONG)).when(
            F.col("_known").isNull(), F.lit(UNKNOWN_OWNER)
        )
    judged = staged.withColumn("status", status.otherwise(F.lit(ACCEPTED)))
    return judged.drop("_known") if strict else judged


def max_case_id(incidents: DataFrame, issued: DataFrame | None = None) -> Column:
    """The highest case id stored, or, given the table of ids issued so far,
    ever used; 0 if there is none (scalar subquery)."""
    ids = incidents.select("id") if issued is None else incidents.select("id").unionByName(issued.select("id"))
    return ids.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def post(
    posts: DataFrame,
    incidents: DataFrame,
    ongs: DataFrame | None,
    strict: bool = True,
    issued: DataFrame | None = None,
    night: str | None = None,
    known: DataFrame | None = None,
    reserve: Callable[[int, int], int] | None = None,
) -> DataFrame:
    """Receipts for landed case posts: ``request_id, status, id, ong_id,
    title, description, value``.  Accepted posts get ids in ``request_id``
    order after the highest stored id, or, given the table of ``issued`` ids,
    after the highest ever used; other receipts carry NULLs.  The column
    ``night``, if named, is kept, and earlier nights are numbered first.  Requests
    that occur in ``known`` (``request_id, id``) keep the id they have there.
    ``reserve(count, highest)``, if given, picks the first of ``count`` new ids."""
    nights = [night] if night else []
    judged = materialize(judge_posts(posts, ongs, strict), "posts-judged")
    accepted = judged.where(F.col("status") == ACCEPTED).select("request_id", *nights)
    if known is not None:
        accepted = accepted.join(known, "request_id", "left_anti")
    start = max_case_id(incidents, issued)
    if reserve and (count := accepted.count()):
        highest = accepted.sparkSession.range(1).select(start).first()[0]
        start = reserve(count, highest) - 1
    numbered = dense_number(accepted, "request_id", "id", start=start, first=night).select("request_id", "id")
    receipts = judged.join(numbered if known is None else numbered.unionByName(known), "request_id", "left")
    ok = F.col("status") == ACCEPTED
    return receipts.select(
        "request_id",
        "status",
        F.when(ok, F.col("id")).cast("bigint").alias("id"),
        F.when(ok, F.col("caller_id")).alias("ong_id"),
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, F.col("description")).alias("description"),
        F.when(ok, F.col("amount")).cast("decimal(8,2)").alias("value"),
        *nights,
    )


def new_case_rows(receipts: DataFrame) -> DataFrame:
    """The ``incidents`` rows of accepted posts."""
    return receipts.where(F.col("status") == ACCEPTED).select("id", "title", "description", "value", "ong_id")


# ---------------------------------------------------------------- deletes


def delete_targets(deletes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Distinct delete requests with the parsed case ``id``, its ``owner``
    and ``owns`` (the caller is that owner, exact and case-sensitive)."""
    reqs = deletes.select("request_id", "caller_id", parse_case_id(F.col("incident_id")).alias("id"))
    looked = lookup_case_owner(reqs, incidents)
    owns = F.coalesce(F.col("caller_id") == F.col("owner"), F.lit(False))
    return looked.withColumn("owns", owns)


def authorize_deletes(targets: DataFrame) -> DataFrame:
    """Receipts ``request_id, incident_id, status`` for delete targets.

    For a case c, ``first_ok`` is the lowest request id naming c whose caller
    owns c.  That request deletes c; later requests for c find nothing;
    earlier ones by other callers are forbidden, as are all requests for a
    case its owner never asks to delete.  The minimum is an aggregation
    combined on the map side, so a case named by many requests stays cheap.
    """
    first_ok = targets.where(F.col("owns")).groupBy("id").agg(F.min("request_id").alias("first_ok"))
    judged = split_hot_join(targets, first_ok, "id", "left")
    status = (
        F.when(F.col("_found").isNull(), F.lit(NOT_FOUND))
        .when(F.col("first_ok").isNotNull() & (F.col("request_id") > F.col("first_ok")), F.lit(NOT_FOUND))
        .when(F.col("request_id") == F.col("first_ok"), F.lit(DELETED))
        .otherwise(F.lit(FORBIDDEN))
    )
    return judged.select("request_id", F.col("id").alias("incident_id"), status.alias("status"))


def surviving_cases(incidents: DataFrame, targets: DataFrame) -> DataFrame:
    """Stored incidents that no owner's request deletes."""
    deleted = targets.where(F.col("owns")).select("id").distinct()
    return exclude_ids(incidents, deleted, "id")
