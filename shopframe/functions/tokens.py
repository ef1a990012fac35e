"""Session tokens: HS256 JSON Web Tokens carried in the authorization header.

Splitting, base64url decoding and JSON parsing of header and payload run on
the JVM.  Only the HMAC-SHA256 signature check runs in Python, as an
Arrow-batched pandas UDF that holds the key, so the key never appears in a
query plan.
"""

from __future__ import annotations

import base64
import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.functions.values import epoch_seconds


def _signature_udf(key: str):
    key_bytes = key.encode("utf-8")

    def signature_matches(signing_input: pd.Series, signature: pd.Series) -> pd.Series:
        cache: dict[str, str] = {}
        out = []
        for msg, sig in zip(signing_input, signature):
            if msg is None or sig is None:
                out.append(None)
                continue
            expected = cache.get(msg)
            if expected is None:
                digest = hmac.new(key_bytes, msg.encode("utf-8"), hashlib.sha256).digest()
                expected = base64.urlsafe_b64encode(digest).rstrip(b"=").decode("ascii")
                cache[msg] = expected
            out.append(hmac.compare_digest(expected.encode("ascii"), sig.encode("utf-8")))
        return pd.Series(out, dtype="boolean")

    return F.pandas_udf(signature_matches, T.BooleanType())


def _b64url_json(part: Column) -> Column:
    """VARIANT of a base64url part that decodes to JSON, else null.

    ``replace`` searches bytes; ``translate`` would look up every character of every token.
    """
    std = F.replace(F.replace(part, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    padded = F.concat(std, F.repeat(F.lit("="), (4 - F.length(part) % 4) % 4))
    raw = F.try_to_binary(padded, F.lit("base64"))
    return F.try_parse_json(F.try_validate_utf8(raw.cast("string")))


def token_word(authorization: Column) -> Column:
    """Second word of the header split on single spaces, null when empty."""
    w = F.get(F.split(authorization, " "), 1)
    return F.when(w != "", w)


def named_user(authorization: Column) -> Column:
    """The userId in a header's token, whether or not the token is valid; null if it cannot be read."""
    parts = F.split(token_word(authorization), r"\.")
    return F.when(F.size(parts) == 3, F.try_variant_get(_b64url_json(F.get(parts, 1)), "$.userId", "string"))


def with_token_check(df: DataFrame, authorization: str, ts: str, key: str,
                     out: str = "access") -> DataFrame:
    """Adds ``out``: struct(reason, allowed, email, user_id, iat, exp).

    reason is null for an allowed token, else the first failure among
    'missing', 'malformed', 'bad_signature' and 'expired'.  Claims are set
    only when the token is allowed.  Header and payload are decoded once per
    row in their own projection, and later steps read those columns.
    """
    cols = df.columns
    word = token_word(F.col(authorization))
    df = df.select("*", F.split(word, r"\.").alias("_tok_parts"), word.isNull().alias("_tok_missing"))
    parts = F.col("_tok_parts")
    three = F.coalesce(F.size(parts) == 3, F.lit(False))
    df = df.select("*", F.when(three, _b64url_json(F.get(parts, 0))).alias("_tok_header"),
                   F.when(three, _b64url_json(F.get(parts, 1))).alias("_tok_payload"))
    header, payload = F.col("_tok_header"), F.col("_tok_payload")
    well_formed = header.isNotNull() & payload.isNotNull()
    signing_input = F.when(well_formed, F.concat_ws(".", F.get(parts, 0), F.get(parts, 1)))
    df = df.select(
        "*",
        well_formed.alias("_tok_ok"),
        _signature_udf(key)(signing_input, F.when(well_formed, F.get(parts, 2))).alias("_tok_sig"),
        F.try_variant_get(header, "$.alg", "string").alias("_tok_alg"),
        F.try_variant_get(payload, "$.exp", "variant").alias("_tok_exp"))
    exp_type = F.schema_of_variant(F.col("_tok_exp"))
    exp_numeric = ~(exp_type.isin("STRING", "BOOLEAN", "VOID") | exp_type.startswith("OBJECT")
                    | exp_type.startswith("ARRAY"))
    exp_d = F.when(exp_numeric, F.try_variant_get(F.col("_tok_exp"), "$", "double"))
    signed = F.coalesce(F.col("_tok_sig"), F.lit(False)) & F.coalesce(F.col("_tok_alg") == "HS256", F.lit(False))
    reason = (F.when(F.col("_tok_missing"), F.lit("missing"))
              .when(~F.col("_tok_ok"), F.lit("malformed"))
              .when(~signed, F.lit("bad_signature"))
              .when(~F.coalesce(epoch_seconds(F.col(ts)).cast("double") < exp_d, F.lit(False)),
                    F.lit("expired")))
    df = df.select("*", reason.alias("_tok_reason"))
    allowed = F.col("_tok_reason").isNull()
    access = F.struct(
        F.col("_tok_reason").alias("reason"),
        allowed.alias("allowed"),
        F.when(allowed, F.try_variant_get(payload, "$.email", "string")).alias("email"),
        F.when(allowed, F.try_variant_get(payload, "$.userId", "string")).alias("user_id"),
        F.when(allowed, F.try_variant_get(payload, "$.iat", "bigint")).alias("iat"),
        F.when(allowed, F.try_variant_get(payload, "$.exp", "bigint")).alias("exp"),
    )
    return df.select(*[F.col(f"`{c}`") for c in cols], access.alias(out))
