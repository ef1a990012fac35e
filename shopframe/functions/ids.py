"""Document ids.

Stored ids are 24 lowercase hex digits.  New documents get an id derived from
their collection and the request's ``seq``, so a retried task produces the
same id and an oracle can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_ID_PATTERN = r"\A[0-9a-fA-F]{24}\z"


def is_object_id(c: Column) -> Column:
    """True when ``c`` is exactly 24 hex digits in either case (null for null)."""
    return c.rlike(OBJECT_ID_PATTERN)


def normalise_id(c: Column) -> Column:
    """Lower-case form of a well-formed id, else null."""
    return F.when(is_object_id(c), F.lower(c))


def new_id(collection: str, seq: Column) -> Column:
    """First 24 hex digits of md5('<collection>:<seq>')."""
    return F.substring(F.md5(F.concat(F.lit(collection + ":"), seq.cast("string"))), 1, 24)
