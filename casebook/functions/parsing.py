"""Parsing of request parameters: page numbers, case ids and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.schemas import AMOUNT_LIMIT

# A signed run of ASCII digits, matched against the whole text.
_SIGNED_INT = r"^[+-]?[0-9]+\z"
# A case id in a URL path: an optional minus sign, then ASCII digits.
_PATH_INT = r"^-?[0-9]+\z"
# A decimal amount, optionally in scientific notation: sign, whole part,
# fraction and exponent.
_AMOUNT = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
# Stands for exponents beyond a BIGINT.
_HUGE = 10**15


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing ASCII white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def utc_date(received_at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / 86400).cast("int"))


def parse_page(raw: Column) -> Column:
    """The effective feed page of a raw ``page`` query parameter.

    Missing or blank means page 1; an optional sign and ASCII digits give that
    number, with anything below 1 read as 1.  Any other text is invalid and
    gives NULL, as does a page too large for a BIGINT (it lies past the end
    of any feed anyway).
    """
    t = strip_ws(raw)
    return (
        F.when(raw.isNull() | (t == ""), F.lit(1).cast("bigint"))
        .when(t.rlike(_SIGNED_INT) & t.startswith("-"), F.lit(1).cast("bigint"))
        .when(t.rlike(_SIGNED_INT) & t.try_cast("bigint").isNotNull(), F.greatest(t.try_cast("bigint"), F.lit(1).cast("bigint")))
        .otherwise(F.lit(None).cast("bigint"))
    )


def parse_case_id(raw: Column) -> Column:
    """The case id named by a URL path segment, or NULL.

    Only an optional ``-`` followed by ASCII digits names a case (leading
    zeros allowed, no white space); values that do not fit a BIGINT name none.
    """
    return F.when(raw.rlike(_PATH_INT), raw.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def parse_amount(raw: Column) -> Column:
    """Money amount of a posted ``value`` as DECIMAL(8,2), or NULL when invalid.

    The text is trimmed and must be a decimal number, optionally with an
    exponent.  It is rounded half away from zero to two places; amounts whose
    rounded magnitude reaches one million do not fit and give NULL.

    Rounding half up to two places depends only on the third decimal, so the
    point is set among the digits as text and what follows the third decimal
    is cut; the result is exact however many digits or zeros the text has.
    """
    t = strip_ws(raw)
    sign, whole, fraction, exponent = (F.regexp_extract(t, _AMOUNT, i) for i in range(1, 5))
    power = (
        F.when(exponent == "", F.lit(0))
        .otherwise(F.coalesce(exponent.try_cast("bigint"), F.when(exponent.startswith("-"), -_HUGE).otherwise(_HUGE)))
        .cast("bigint")
    )
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    # Digits before the point; negative: zeros between the point and the digits.
    point = F.char_length(digits) - F.char_length(fraction) + F.greatest(F.least(power, F.lit(_HUGE)), F.lit(-_HUGE))
    before = F.greatest(F.least(point, F.lit(7)), F.lit(0)).cast("int")
    zeros = F.greatest(F.least(-point, F.lit(3)), F.lit(0)).cast("int")
    padded = F.concat(F.repeat(F.lit("0"), zeros), digits, F.lit("0" * 10))
    cut = F.concat(sign, F.lit("0"), F.substring(padded, F.lit(1), before), F.lit("."), F.substring(padded, before + 1, F.lit(3)))
    rounded = F.round(cut.try_cast("decimal(12,3)"), 2)
    fits = (digits == "") | ((point <= 6) & (F.abs(rounded) < F.lit(AMOUNT_LIMIT)))
    return F.when(t.rlike(_AMOUNT) & fits, rounded.cast("decimal(8,2)")).otherwise(
        F.lit(None).cast("decimal(8,2)")
    )
