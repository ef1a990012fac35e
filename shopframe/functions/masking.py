"""Hiding who made a request, while requests of one person stay linkable.

Credentials can sit anywhere in a JSON body, so bodies are pruned in Python;
everything else about a request is handled on the JVM.  The secret of the
pseudonyms is held by the function and never appears in a query plan.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_FIELDS = frozenset({"email", "password"})
# Python refuses to read whole numbers of more digits than this.
MOST_DIGITS = 4000


def _whole(digits: str) -> int | float:
    return int(digits) if len(digits) <= MOST_DIGITS else float(digits)


def _is_hidden(name: str) -> bool:
    """Also true for the bracketed form names of nested fields, like ``user[email]``."""
    return not HIDDEN_FIELDS.isdisjoint(re.split(r"[\[\]]+", name.lower()))


def _shown(pairs: list[tuple[str, object]]) -> dict[str, object]:
    return {name: value for name, value in pairs if not _is_hidden(name)}


def prune_json(body: str) -> str:
    """A JSON text without e-mail and password fields at any depth, in any letter case."""
    return json.dumps(json.loads(body, object_pairs_hook=_shown, parse_int=_whole))


def prune_form(pairs: list[dict[str, str]]) -> str:
    """Form fields as a JSON object of strings; a field sent several times holds a list."""
    fields: dict[str, list[str]] = {}
    for pair in pairs:
        fields.setdefault(pair["k"], []).append(pair["v"])
    return json.dumps({k: v[0] if len(v) == 1 else v for k, v in fields.items() if not _is_hidden(k)})


def without_credentials(body: Column, form: Column) -> Column:
    """The pruned JSON text of a JSON ``body``, or else of a ``form``; null if both are null."""
    def pruned(bodies: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([prune_json(b) if b is not None else prune_form(f) if f is not None else None
                         for b, f in zip(bodies.to_pylist(), forms.to_pylist())], pa.string())
    return F.arrow_udf(pruned, "string")(body, form)


def pseudonym(value: Column, secret: bytes) -> Column:
    """A keyed hash: equal for equal values, and not to be computed or looked up without the secret."""
    def keyed(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.digest(secret, v.encode(), hashlib.sha256).hex()
                         for v in values.to_pylist()], pa.string())
    return F.arrow_udf(keyed, "string")(value)
