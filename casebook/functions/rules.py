"""Field rules: declared lengths and the sign-up form's email rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The browser's rule for <input type="email"> (the HTML standard's
# "valid e-mail address"), anchored to the whole text.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z"
)


def email_ok(email: Column) -> Column:
    """True when the email passes the form rule.  The field is optional, so
    ``''`` passes; NULL gives NULL."""
    return (email == "") | email.rlike(EMAIL_PATTERN)


def too_long_columns(limits: dict[str, int]) -> Column:
    """True when any of the given columns exceeds its limit in code points."""
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(name)) > limit, F.lit(False))
    return cond
