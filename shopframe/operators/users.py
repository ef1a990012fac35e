"""Account operators: lookups, signup validation, unique e-mails, logins,
password hashing, deletes and account audits.

E-mails are compared byte for byte.  Per-e-mail decisions are made with a
grouped aggregate (partial per task) joined back to the requests.  Jobs write
that aggregate first (``cut``): next to a plain scan, adaptive execution can
split the requests of a hot e-mail over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.config import TOKEN_LIFETIME_SECONDS
from shopframe.functions import ids, passwords
from shopframe.functions.values import email_ok, epoch_seconds
from shopframe.operators.products import delete_requests, remove_keys
from shopframe.operators.requests import with_body_fields

# Writes an intermediate table and reads it back.
Cut = Callable[[DataFrame], DataFrame]

# At the default cost, a task of this size takes about half a minute, so the
# last tasks of a large import leave few cores idle.
HASHES_PER_TASK = 500


def _string(f: Column) -> Column:
    return F.when(f["kind"] == "string", f["text"])


def credential_requests(typed: DataFrame, action: str) -> DataFrame:
    """Requests of ``action`` with a parsable body, with ``email`` and
    ``password`` (strings or null) and ``has_password``.

    Stored requests keep only whether a password was sent; there, ``password``
    is null and ``with_passwords`` fetches it for the rows that need it.
    """
    reqs = typed.where((F.col("action") == action) & (F.col("body_kind") != "malformed"))
    if "f_password" not in typed.columns:
        reqs = with_body_fields(reqs, "email", "password")
    return reqs.select("*", _string(F.col("f_email")).alias("email"),
                       _string(F.col("f_password")).alias("password"),
                       (F.col("f_password.kind") == "string").alias("has_password")).drop("f_email", "f_password")


def with_passwords(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Accounts (with the ``seq`` of their signup) and the passwords submitted then.

    ``signups`` are typed requests that were not stored.  The result must be
    hashed before anything is written.
    """
    submitted = credential_requests(signups, "signup_users").select("seq", "password")
    return accounts.join(submitted, "seq")


def find_users(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct e-mail string sent to signup or login, with the stored account id."""
    emails = typed.where(F.col("action").isin("signup_users", "verify_logins")
                         & F.col("body_kind").isin("json", "form"))
    if "f_email" not in typed.columns:
        emails = with_body_fields(emails, "email")
    emails = emails.select(_string(F.col("f_email")).alias("email")) \
        .where(F.col("email").isNotNull()).distinct()
    u = users.select("email", F.col("_id").alias("user_id"))
    return emails.join(u, "email", "left")


def validate_signups(typed: DataFrame) -> DataFrame:
    reqs = credential_requests(typed, "signup_users")
    return reqs.select("seq", "email", F.col("has_password").alias("password_present"),
                       email_ok(F.col("email")).alias("email_ok"))


def stored_emails(users: DataFrame) -> DataFrame:
    return users.select("email", F.lit(True).alias("taken")).where(F.col("email").isNotNull())


def check_new_emails(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Signups with a string e-mail, and whether a stored account holds it."""
    reqs = credential_requests(typed, "signup_users").where(F.col("email").isNotNull())
    j = reqs.select("seq", "email").join(stored_emails(users), "email", "left")
    return j.select("seq", "email", F.coalesce("taken", F.lit(False)).alias("taken"))


def valid_signup() -> Column:
    return F.col("has_password") & email_ok(F.col("email"))


def first_per_email(typed: DataFrame, cut: Cut) -> DataFrame:
    """Valid signups, marking the lowest seq per e-mail as the one that may claim it."""
    cands = credential_requests(typed, "signup_users").where(valid_signup()).select("seq", "email")
    first = cut(cands.groupBy("email").agg(F.min("seq").alias("first_seq")))
    j = cands.join(first, "email")
    return j.select("seq", "email", (F.col("seq") == F.col("first_seq")).alias("winner"))


def signup_users(typed: DataFrame, users: DataFrame, cut: Cut) -> tuple[DataFrame, DataFrame]:
    """Create accounts in seq order with unique e-mails.  Returns (outcomes, created).

    An e-mail already stored makes every signup for it 'mail_exists'.
    Otherwise its first valid signup is 'created' and every later one is
    'mail_exists'; earlier ones failed validation and are 'invalid'.
    ``created`` holds seq, _id and email; ``with_passwords`` adds what to hash.
    """
    reqs = credential_requests(typed, "signup_users").select("seq", "email", "has_password")
    per_email = reqs.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min(F.when(valid_signup(), F.col("seq"))).alias("winner"))
    per_email = cut(per_email.join(stored_emails(users), "email", "left"))
    j = reqs.join(per_email, "email", "left")
    taken = F.coalesce(F.col("taken"), F.lit(False))
    outcome = (F.when(F.col("email").isNotNull() & (taken | (F.col("seq") > F.col("winner"))),
                      F.lit("mail_exists"))
               .when(F.col("seq") == F.col("winner"), F.lit("created"))
               .otherwise(F.lit("invalid")))
    j = j.select("seq", "email", outcome.alias("outcome"))
    created = F.col("outcome") == "created"
    outcomes = j.select("seq", "email", "outcome",
                        F.when(created, ids.new_id("users", F.col("seq"))).alias("_id"))
    new_users = j.where(created).select("seq", ids.new_id("users", F.col("seq")).alias("_id"), "email")
    return outcomes, new_users


def hash_accounts(accounts: DataFrame, n: int, rows: int | None = None) -> DataFrame:
    """Replace the plaintext ``password`` column by a salted scrypt hash.

    Hashing is the dominant cost, so rows are first spread over tasks of at
    most about ``HASHES_PER_TASK`` rows, and over all cores if there are fewer.
    ``rows`` is their number, where the caller can tell it without reading the log again.
    The result is nondeterministic (random salts): write it once before it is
    read twice.
    """
    cores = accounts.sparkSession.sparkContext.defaultParallelism
    rows = accounts.count() if rows is None else rows
    spread = accounts.repartition(max(cores, -(-rows // HASHES_PER_TASK)))
    return spread.withColumn("password", passwords.hash_password(F.col("password"), n))


def hash_passwords(typed: DataFrame, n: int) -> DataFrame:
    """seq, email, password_hash for signups with string e-mail and password."""
    imp = credential_requests(typed, "signup_users").where(
        F.col("email").isNotNull() & F.col("password").isNotNull()).select("seq", "email", "password")
    return hash_accounts(imp, n).select("seq", "email", F.col("password").alias("password_hash"))


def login_attempts(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Every login attempt with outcome 'ok' or 'auth_failed' and session claims.

    Only attempts whose e-mail matches a stored account and whose password is
    a string reach the hash check.
    """
    reqs = credential_requests(typed, "verify_logins").select("seq", "ts", "email", "password")
    u = users.select("email", F.col("_id").alias("matched_id"), F.col("password").alias("stored"))
    j = reqs.join(u, "email", "left")
    candidate = F.col("matched_id").isNotNull() & F.col("password").isNotNull()
    ok = passwords.verify_password(F.when(candidate, F.col("stored")),
                                   F.when(candidate, F.col("password")))
    j = j.select("seq", "ts", "email", "matched_id", ok.alias("ok"))
    okc = F.col("ok")
    iat = epoch_seconds(F.col("ts"))
    return j.select(
        "seq", "ts", "email",
        F.when(okc, F.lit("ok")).otherwise(F.lit("auth_failed")).alias("outcome"),
        F.when(okc, F.col("matched_id")).alias("user_id"),
        F.when(okc, iat).alias("iat"),
        F.when(okc, iat + TOKEN_LIFETIME_SECONDS).alias("exp"))


def verify_logins(typed: DataFrame, users: DataFrame) -> DataFrame:
    return login_attempts(typed, users).select("seq", "email", "outcome", "user_id", "iat", "exp")


def delete_users(users: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove accounts named by authorised deletes.  Returns (table, outcomes)."""
    deletes = delete_requests(typed, "delete_users")
    return remove_keys(users, deletes), deletes.select("seq", "target_id", "outcome")


def _ws_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def case_colliding_emails(users: DataFrame) -> DataFrame:
    """Keys (trimmed, lower-cased e-mail) held by two or more accounts.

    Keys are counted first with a partial aggregate; only colliding keys have
    their members gathered, and a key's member list is the reported result.
    """
    keyed = users.select(F.lower(_ws_trim(F.col("email"))).alias("email_key"), "email", "_id") \
        .where(F.col("email_key").isNotNull())
    colliding = keyed.groupBy("email_key").count().where(F.col("count") >= 2).select("email_key")
    members = keyed.join(colliding, "email_key", "left_semi")
    g = members.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list(F.struct("email", "_id"))).alias("m"))
    return g.select("email_key", "accounts",
                    F.transform("m", lambda x: x["email"]).alias("emails"),
                    F.transform("m", lambda x: x["_id"]).alias("user_ids"))


def password_hash_audit(users: DataFrame) -> DataFrame:
    scheme = passwords.hash_scheme(F.col("password"))
    return users.select("_id", scheme.alias("scheme"), (scheme == "scrypt").alias("verifiable"),
                        passwords.hash_cost(F.col("password")).alias("cost"))


# Reference SQL (DuckDB, tables as views under their dump names) for the
# account audits above, used to test them.
CASE_COLLIDING_EMAILS_SQL = r"""
WITH k AS (
  SELECT lower(regexp_replace(email, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS email_key,
         email, _id
  FROM user_docs)
SELECT email_key, count(*) AS accounts,
       list(email ORDER BY email, _id) AS emails, list(_id ORDER BY email, _id) AS user_ids
FROM k WHERE email_key IS NOT NULL
GROUP BY email_key HAVING count(*) >= 2
"""

PASSWORD_HASH_AUDIT_SQL = r"""
WITH s AS (
  SELECT _id, password,
         CASE WHEN regexp_matches(password, '^scrypt\$[0-9]+\$[0-9]+\$[0-9]+\$[0-9a-fA-F]+\$[0-9a-fA-F]+$') THEN 'scrypt'
              WHEN regexp_matches(password, '^\$2[aby]\$') THEN 'bcrypt'
              ELSE 'unknown' END AS scheme
  FROM user_docs)
SELECT _id, scheme, scheme = 'scrypt' AS verifiable,
       CASE WHEN scheme = 'scrypt' THEN TRY_CAST(split_part(password, '$', 2) AS BIGINT)
            WHEN scheme = 'bcrypt' THEN TRY_CAST(nullif(regexp_extract(password, '^\$2[aby]\$([0-9]+)', 1), '') AS BIGINT)
       END AS cost
FROM s
"""
