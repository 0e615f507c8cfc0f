"""Generated NGO keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_id(salt: Column | str, request_id: Column, attempt: Column) -> Column:
    """A 32-bit key written as 8 lower-case hex characters.

    The key is a hash of the batch salt, the request id and the attempt
    number rather than a random draw, so a recomputed task (after a lost
    executor, say) issues exactly the same keys.  A colliding key is
    replaced by the next attempt's.
    """
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat_ws(":", salt_col, request_id.cast("string"), attempt.cast("string"))
    return F.substring(F.sha2(text, 256), 1, 8)
