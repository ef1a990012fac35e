"""Words of a name in a form that is equal however the name was typed.

Case folding and compatibility forms of Unicode are not offered by Spark, so
each name is folded in Python, in Arrow batches.
"""

from __future__ import annotations

import unicodedata
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _belongs_to_word(character: str) -> bool:
    """Letters, marks and numbers do; everything else separates words."""
    return unicodedata.category(character)[0] in "LMN"


def folded_words(name: str) -> list[str]:
    """The words of ``name`` in order, without regard to case, letter width or accent encoding."""
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return ["".join(run) for is_word, run in groupby(folded, _belongs_to_word) if is_word]


def words_of(name: Column) -> Column:
    """``folded_words`` as an array column; null for null."""
    def fold(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else folded_words(n) for n in names.to_pylist()], pa.list_(pa.string()))
    return F.arrow_udf(fold, "array<string>")(name)
