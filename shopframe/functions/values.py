"""Casts and patterns applied to submitted values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text accepted as a number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Surrounding white space
# is allowed.  NaN, Infinity, hex, '12,50', '1d' and non-ASCII digits fail.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Account e-mail pattern: matches anywhere in the value, case-sensitive,
# without trimming (a lower-case local part ending next to '@', then a domain
# label and a dot followed by a lower-case letter or digit).
EMAIL_PATTERN = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]@[a-z0-9]([a-z0-9-]*[a-z0-9])?\.[a-z0-9]"


def is_blank(text: Column) -> Column:
    return F.trim(text, F.lit(" \t\n\r")) == ""


def cast_number(f: Column) -> Column:
    """struct(ok, value) for a body field cast to a number.

    A JSON number is kept; decimal text is cast after trimming; absent, null,
    empty or blank text give a null value that is ok; anything else fails.
    """
    kind, text = f["kind"], f["text"]
    is_text_num = (kind == "string") & text.rlike(DECIMAL_TEXT)
    empty = (kind.isin("absent", "null")) | ((kind == "string") & is_blank(text))
    value = (F.when(kind == "number", f["num"])
             .when(is_text_num, F.trim(text, F.lit(" \t\n\r")).try_cast("double")))
    ok = (kind == "number") | is_text_num | empty
    return F.struct(ok.alias("ok"), value.alias("value"))


def email_ok(email: Column) -> Column:
    """True when a string e-mail contains a match of the account pattern."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def epoch_seconds(ts: Column) -> Column:
    """floor of a timestamp in seconds since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
