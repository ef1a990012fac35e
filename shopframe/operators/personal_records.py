"""What the shop holds about a person, and clearing what it no longer may hold.

``accounts`` always has user_id and email of the accounts that exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import tokens
from shopframe.operators.requests import CREDENTIAL_ACTIONS, with_body_fields


def submitted_email() -> F.Column:
    """The e-mail text that a signup or login was sent with, else null."""
    return F.when(F.col("action").isin(*CREDENTIAL_ACTIONS) & (F.col("f_email.kind") == "string"), F.col("f_email.text"))


def personal_records(accounts: DataFrame, orders: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per account and record about it: the account itself, its orders and its requests.

    ``orders`` has user_id, _id, ts, product and quantity; ``requests`` has
    seq, ts, action, user_id (of a valid token) and email (see
    ``submitted_email``).
    """
    own = accounts.select("user_id", "email", F.lit("account").alias("kind"), F.col("user_id").alias("record"))
    ordered = accounts.join(orders, "user_id").select(
        "user_id", "email", F.lit("order").alias("kind"), F.col("_id").alias("record"), "ts", "product", "quantity")
    columns = ["user_id", "email", F.lit("request").alias("kind"), F.col("seq").cast("string").alias("record"), "ts", "action"]
    by_token = requests.drop("email").join(accounts, "user_id").select(*columns)
    by_email = requests.where("email is not null").drop("user_id").join(accounts, "email").select(*columns)
    requested = by_token.union(by_email).dropDuplicates(["user_id", "record"])
    return own.unionByName(ordered, allowMissingColumns=True).unionByName(requested, allowMissingColumns=True) \
        .select("user_id", "email", "kind", "record", "ts", "action", "product", "quantity")


def forget_closed_accounts(typed: DataFrame, accounts: DataFrame) -> DataFrame:
    """The log as it was, without tokens and logins of people who have no account.

    ``typed`` holds every logged row, copies included.  A token is kept if it
    names an account, valid or not; the body of a signup or login if it can be
    read and its e-mail is that of an account.
    """
    ids = accounts.select(F.col("user_id").alias("_holder"), F.lit(True).alias("_has_account"))
    emails = accounts.select(F.col("email").alias("_email"), F.lit(True).alias("_email_in_use")).dropDuplicates(["_email"])
    named = with_body_fields(typed, "email") \
        .withColumns({"_holder": tokens.named_user(F.col("authorization")), "_email": submitted_email()})
    logged = named.select("seq", "ts", "method", "path", "authorization", "content_type", "body", "action", "_holder", "_email")
    keeps_body = ~F.col("action").isin(*CREDENTIAL_ACTIONS) | F.col("_email_in_use")
    return logged.join(ids, "_holder", "left").join(emails, "_email", "left").select(
        "seq", "ts", "method", "path", F.when(F.col("_has_account"), F.col("authorization")).alias("authorization"),
        "content_type", F.when(keeps_body, F.col("body")).alias("body"))
