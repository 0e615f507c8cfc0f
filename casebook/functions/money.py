"""Brazilian currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pt-BR currency symbol is followed by a no-break space (U+00A0).
CURRENCY_PREFIX = "R$ "


def format_brl(value: Column) -> Column:
    """Format an amount as pt-BR currency text, e.g. ``R$ 1.234,50`` or ``-R$ 3,00``.

    A minus sign precedes the symbol for negative amounts; digits are grouped
    by three with ``.`` and two decimals follow a ``,``.  The amount is rounded
    half away from zero first (``format_number`` alone rounds half to even).
    NULL stays NULL.
    """
    magnitude = F.format_number(F.round(F.abs(value), 2), 2)
    local = F.translate(magnitude, ",.", ".,")
    sign = F.when(F.round(value, 2) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, F.lit(CURRENCY_PREFIX), local)
    )
