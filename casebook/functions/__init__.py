"""Column expressions used across the jobs.  All are built from Spark SQL
functions, so they run inside whole-stage code generation."""

from casebook.functions.parsing import (
    parse_amount,
    parse_case_id,
    parse_page,
    strip_ws,
)
from casebook.functions.money import format_brl
from casebook.functions.keys import hex_id
from casebook.functions.rules import EMAIL_PATTERN, email_ok, too_long_columns

__all__ = [
    "EMAIL_PATTERN",
    "email_ok",
    "format_brl",
    "hex_id",
    "parse_amount",
    "parse_case_id",
    "parse_page",
    "strip_ws",
    "too_long_columns",
]
