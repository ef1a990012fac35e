"""The HTTP status of every logged request, under the shop's full precedence.

The shop answers a request in a fixed order.  A GET under ``/uploads/`` is
served from the upload folder when the file exists.  Then a JSON body that
fails to parse is refused (400), OPTIONS is answered (200), an unknown route
is not found (404), and an endpoint that needs a token refuses a missing,
malformed, badly signed or expired one (401).  Only then does the handler
run, and its status follows the request's outcome as of its own ``seq``:
mutations take the outcome of the replay, single-item reads look the item
up among the items alive at that seq, and logins check the password of the
account holding the e-mail at that seq.

Every step is a join on ``seq``, on an item id or on an e-mail, so the job
is a handful of shuffles over the log, never a loop over requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import ids, passwords, routes
from shopframe.operators.replay import NEVER, alive_at
from shopframe.operators.timelines import latest_before
from shopframe.operators.users import credential_requests

# HTTP status of a handler outcome; any other outcome (a failed cast,
# validation or upload check) is answered with 500.
HANDLER_STATUS = {
    "created": 201,
    "ok": 200,
    "mail_exists": 409,
    "product_not_found": 404,
    "not_found": 404,
    "auth_failed": 401,
}

UPLOADS = "uploads/"
LISTINGS = ("list_products", "list_orders")


def handler_status(outcome: Column) -> Column:
    expr = None
    for name, status in HANDLER_STATUS.items():
        expr = (F.when(outcome == name, F.lit(status)) if expr is None
                else expr.when(outcome == name, F.lit(status)))
    return expr.otherwise(F.lit(500))


def item_reads(typed: DataFrame, action: str, lifetimes: DataFrame) -> DataFrame:
    """seq and outcome ('ok', 'not_found', 'invalid_id') of each single-item
    read, against the items alive at the request's seq.  Ids are never
    reused, so each id has one lifetime and the join adds no rows."""
    reqs = typed.where(F.col("action") == action).select(
        "seq", ids.normalise_id(F.col("target_id")).alias("_id"))
    j = reqs.join(lifetimes.select("_id", "birth", "death"), "_id", "left")
    outcome = (F.when(F.col("_id").isNull(), F.lit("invalid_id"))
               .when(F.coalesce(alive_at(), F.lit(False)), F.lit("ok"))
               .otherwise(F.lit("not_found")))
    return j.select("seq", outcome.alias("outcome"))


def logins_at_seq(typed: DataFrame, accounts: DataFrame, signups: DataFrame, logins: DataFrame) -> DataFrame:
    """seq and outcome ('ok' or 'auth_failed') of each login, against the
    account holding the e-mail at the request's seq.

    ``accounts``: email, birth, death and ``hash`` (stored password hash).
    ``signups`` and ``logins`` are typed requests that were not stored; an
    account created in the log has the password of its signup.
    E-mails are unique among live accounts, so the latest account born
    before a login is the only one that can be alive at its seq.  It is found
    without passwords, which then join only the logins that reached one.
    """
    attempts = credential_requests(typed, "verify_logins").select("seq", "email")
    claims = accounts.select("email", "birth", F.struct("death", "hash", F.col("birth").alias("born")).alias("latest"))
    alive = F.col("latest").isNotNull() & (F.col("latest.death").isNull() | (F.col("seq") < F.col("latest.death")))
    j = latest_before(attempts, claims, "email").select(
        "seq", F.when(alive, F.col("latest.hash")).alias("hash"), F.when(alive, F.col("latest.born")).alias("birth"))
    plains = credential_requests(signups, "signup_users").select(F.col("seq").alias("birth"), F.col("password").alias("plain"))
    submitted = credential_requests(logins, "verify_logins").select("seq", "password")
    j = j.join(plains, "birth", "left").join(submitted, "seq", "left")
    ok = F.coalesce(F.col("plain") == F.col("password"), F.lit(False)) | passwords.verify_password(F.col("hash"), F.col("password"))
    return j.select("seq", F.when(ok, F.lit("ok")).otherwise(F.lit("auth_failed")).alias("outcome"))


def served_files(typed: DataFrame, files: DataFrame) -> DataFrame:
    """seq of each static GET whose file exists at its seq.  ``files``: path
    and birth (NEVER for files in the folder before the log)."""
    bare = routes.bare_path(F.col("path"))
    rel = bare.substr(F.lit(2), F.length(bare))
    # Percent escapes are decoded; '+' stays a plus sign in a path.
    decoded = F.coalesce(F.try_url_decode(F.replace(rel, F.lit("+"), F.lit("%2B"))), rel)
    # The folder is routed without regard to case; file names are not.
    reqs = typed.where(F.col("action") == "static").select(
        "seq", F.concat(F.lower(F.substring(decoded, 1, len(UPLOADS))),
                        F.substring(decoded, len(UPLOADS) + 1, 1 << 30)).alias("path"))
    first = files.groupBy("path").agg(F.min("birth").alias("birth"))
    return reqs.join(first, "path").where(F.col("birth") < F.col("seq")).select("seq")


def request_statuses(typed: DataFrame, handler_outcomes: DataFrame, served: DataFrame) -> DataFrame:
    """seq, ts, action, status and outcome of every request.

    ``handler_outcomes``: seq and outcome of every request that reaches a
    handler other than a listing; ``served``: seq of static GETs served.
    """
    j = typed.select("seq", "ts", "action", "body_kind", "needs_token", "access") \
        .join(handler_outcomes.select("seq", "outcome"), "seq", "left") \
        .join(served.select("seq", F.lit(True).alias("served")), "seq", "left")
    denied = F.col("needs_token") & ~F.coalesce(F.col("access.allowed"), F.lit(False))

    def answer(status, outcome) -> Column:
        status = F.lit(status) if isinstance(status, int) else status
        outcome = F.lit(outcome) if isinstance(outcome, str) else outcome
        return F.struct(status.alias("status"), outcome.alias("outcome"))

    rule = (F.when(F.coalesce(F.col("served"), F.lit(False)), answer(200, "served"))
            .when(F.col("body_kind") == "malformed", answer(400, "bad_body"))
            .when(F.col("action") == "options", answer(200, "options"))
            .when(F.col("action").isin("no_route", "static"), answer(404, "no_route"))
            .when(denied, answer(401, F.col("access.reason")))
            .when(F.col("action").isin(*LISTINGS), answer(200, "ok"))
            .otherwise(answer(handler_status(F.col("outcome")),
                              F.coalesce(F.col("outcome"), F.lit("unhandled")))))
    return j.select("seq", "ts", "action", rule["status"].alias("status"),
                    rule["outcome"].alias("outcome"))


def statuses_per_action_daily(statuses: DataFrame) -> DataFrame:
    """Requests per UTC day, endpoint action and HTTP status."""
    return statuses.groupBy(F.to_date("ts").alias("day"), "action", "status") \
        .agg(F.count(F.lit(1)).alias("requests"))


def accounts_with_hashes(lifetimes: DataFrame, stored: DataFrame) -> DataFrame:
    """Account lifetimes with the stored hash of snapshot accounts."""
    return lifetimes.join(stored.select("_id", F.col("password").alias("hash")), "_id", "left")


def files_with_birth(store: DataFrame, product_lifetimes: DataFrame) -> DataFrame:
    """Paths in the upload folder before the log, and images of products
    created in the log from the seq of their creation (files outlive deletes)."""
    before = store.select("path", F.lit(NEVER).cast("long").alias("birth"))
    uploaded = product_lifetimes.where(F.col("birth") != NEVER) \
        .select(F.col("productImage").alias("path"), "birth")
    return before.unionByName(uploaded).where(F.col("path").isNotNull())
