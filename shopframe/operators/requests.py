"""The request log: copies removed, typed, routed, bodies parsed, tokens audited.

Every logged request is one row; rows equal in ``seq`` are copies of one
request.  ``typed_requests`` derives everything later operators read from a
request.  The token audit is computed lazily: operators that never select the
``access`` column never run the signature check, because Catalyst prunes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import bodies, routes, tokens
from shopframe.functions.masking import pseudonym, without_credentials


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per ``seq``; rows logged under one ``seq`` are copies.

    The copies of a ``seq`` are combined map-side (a partial aggregate)
    before the shuffle, so even a request logged very many times moves one
    row per task.  Keeping one row per ``seq`` also marks where later work
    starts: filters on parsed bodies or tokens stay after the shuffle, where
    the derived values are computed once for each distinct request.
    """
    return raw.dropDuplicates(["seq"])


def typed_requests(raw: DataFrame, key: str | None = None, dedupe: bool = True,
                   actions: tuple[str, ...] | None = None, every_token: bool = True) -> DataFrame:
    """Derive routing, body and (when ``key`` is given) token columns.

    Added columns: ``route_path``, ``action``, ``target_id``, ``needs_token``,
    ``body_kind``, ``parsed`` (VARIANT of a JSON body), ``form`` (decoded
    pairs of a form body) and, with a key, ``access`` (see
    ``tokens.with_token_check``).  Each derived value is computed once in its
    own projection and referenced by later ones.

    ``actions`` keeps only requests routed to those endpoint actions.
    Routing is a cheap projection of method and path, so this filter runs
    on the scan, before the dedupe shuffle: a job about one endpoint
    shuffles and parses only that endpoint's requests.

    Without ``every_token``, only tokens that an endpoint needs are checked;
    other requests count as sent without one.
    """
    df = raw.select("*", routes.bare_path(F.col("path")).alias("_bare"))
    df = df.select("*", F.lower(F.col("_bare")).alias("route_path"))
    df = df.select("*", routes.action(F.col("method"), F.col("route_path")).alias("action"))
    if actions is not None:
        df = df.where(F.col("action").isin(*actions))
    if dedupe:
        df = distinct_requests(df)
    df = df.select("*", F.when(F.lower(F.col("content_type")).startswith("application/json"),
                               bodies.parse_json_body(F.col("body"))).alias("parsed"))
    kind = bodies.body_kind(F.col("content_type"), F.col("body"), F.col("parsed"))
    df = df.select(
        "*",
        routes.target_id(F.col("action"), F.col("_bare")).alias("target_id"),
        routes.needs_token(F.col("action")).alias("needs_token"),
        kind.alias("body_kind"))
    df = df.select("*", F.when(F.col("body_kind") == "form",
                               bodies.parse_form(F.col("body"))).alias("form")).drop("_bare")
    if key is not None:
        if not every_token:
            df = df.withColumn("authorization", F.when(F.col("needs_token"), F.col("authorization")))
        df = tokens.with_token_check(df, "authorization", "ts", key)
    return df


# Endpoint actions whose bodies carry an e-mail and a password.
CREDENTIAL_ACTIONS = ("signup_users", "verify_logins")


def without_secrets(typed: DataFrame) -> DataFrame:
    """The typed requests in a form that may be written: no tokens, no passwords.

    Bodies of signups and logins are dropped; ``f_email`` and ``f_password``
    keep their fields, the password without its value.
    """
    secret = F.col("action").isin(*CREDENTIAL_ACTIONS)
    df = with_body_fields(typed, "email", "password")
    hidden = F.struct(F.col("f_password.kind").alias("kind"), F.lit(None).cast("string").alias("text"),
                      F.lit(None).cast("double").alias("num"))
    return df.drop("authorization").withColumns({
        "f_email": F.when(secret, F.col("f_email")),
        "f_password": F.when(secret, hidden),
        **{c: F.when(~secret, F.col(c)) for c in ("body", "parsed", "form")}})


def with_body_fields(typed: DataFrame, *names: str) -> DataFrame:
    """Adds ``f_<name>``: struct(kind, text, num) of each named body field."""
    return bodies.with_fields(typed, list(names))


def body_is_object(df_body: str = "body") -> Column:
    return bodies.is_json_object(F.col(df_body), F.col("parsed"))


def body_is_array(df_body: str = "body") -> Column:
    return bodies.is_json_array(F.col(df_body), F.col("parsed"))


def allowed() -> Column:
    """True when the request's token was valid at its time."""
    return F.col("access.allowed")


def ingest_request_log(typed: DataFrame) -> DataFrame:
    """One typed row per request: seq, ts, method, path, route_path, body_kind."""
    return typed.select("seq", "ts", "method", "path", "route_path", "body_kind")


def mask_requests(typed: DataFrame, secret: bytes) -> DataFrame:
    """The log for analysts: no tokens, passwords or e-mails, and no body that could not be read.

    ``email_token`` stands for the e-mail in the body, so requests about one
    e-mail can still be linked.
    """
    email = F.when(F.col("f_email.kind") == "string", F.col("f_email.text"))
    json_body = F.when(F.col("body_kind") == "json", F.col("body"))
    return with_body_fields(typed, "email").select(
        "seq", "ts", "method", "path", "content_type", "access.user_id",
        pseudonym(email, secret).alias("email_token"), without_credentials(json_body, F.col("form")).alias("body"))


def classify_requests(typed: DataFrame) -> DataFrame:
    """seq, action, target_id, needs_token."""
    return typed.select("seq", "action", "target_id", "needs_token")


def audit_access(typed: DataFrame) -> DataFrame:
    """seq, allowed, email, user_id, iat, exp of every request's token."""
    return typed.select(
        "seq", F.col("access.allowed").alias("allowed"),
        F.col("access.email").alias("email"), F.col("access.user_id").alias("user_id"),
        F.col("access.iat").alias("iat"), F.col("access.exp").alias("exp"))


# Reference SQL (DuckDB, tables as views under their dump names) for request
# routing, used to test classification and the per-day counts built on it.
_ROUTED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, method, path FROM http_requests),
b AS (SELECT seq, ts, method, split_part(path, '?', 1) AS p0 FROM r),
c AS (SELECT seq, ts, method,
             CASE WHEN p0 <> '/' AND p0 LIKE '%/' THEN left(p0, length(p0) - 1) ELSE p0 END AS bp
      FROM b),
d AS (SELECT seq, ts, method, bp, lower(bp) AS rp FROM c),
a AS (SELECT seq, ts, bp, CASE
        WHEN method = 'OPTIONS' THEN 'options'
        WHEN method = 'GET' AND rp = '/products' THEN 'list_products'
        WHEN method = 'POST' AND rp = '/products' THEN 'create_products'
        WHEN method = 'GET' AND regexp_matches(rp, '^/products/[^/]+$') THEN 'get_products'
        WHEN method = 'PATCH' AND regexp_matches(rp, '^/products/[^/]+$') THEN 'update_products'
        WHEN method = 'DELETE' AND regexp_matches(rp, '^/products/[^/]+$') THEN 'delete_products'
        WHEN method = 'GET' AND rp = '/orders' THEN 'list_orders'
        WHEN method = 'POST' AND rp = '/orders' THEN 'create_orders'
        WHEN method = 'GET' AND regexp_matches(rp, '^/orders/[^/]+$') THEN 'get_orders'
        WHEN method = 'DELETE' AND regexp_matches(rp, '^/orders/[^/]+$') THEN 'delete_orders'
        WHEN method = 'POST' AND rp = '/user/signup' THEN 'signup_users'
        WHEN method = 'POST' AND rp = '/user/login' THEN 'verify_logins'
        WHEN method = 'DELETE' AND regexp_matches(rp, '^/user/[^/]+$') THEN 'delete_users'
        WHEN method = 'GET' AND starts_with(rp, '/uploads/') THEN 'static'
        ELSE 'no_route' END AS action
      FROM d)
"""

CLASSIFIED_REQUESTS_SQL = _ROUTED_REQUESTS_SQL + """
SELECT seq, action,
       CASE WHEN action IN ('get_products', 'update_products', 'delete_products', 'get_orders',
                            'delete_orders', 'delete_users')
            THEN regexp_extract(bp, '^/[^/]+/([^/]+)$', 1) END AS target_id,
       action IN ('create_products', 'update_products', 'delete_products', 'list_orders',
                  'create_orders', 'get_orders', 'delete_orders', 'delete_users') AS needs_token
FROM a
"""

REQUESTS_PER_ACTION_DAILY_SQL = _ROUTED_REQUESTS_SQL + """
SELECT CAST(ts AS DATE) AS day, action, count(*) AS requests FROM a GROUP BY ALL
"""
