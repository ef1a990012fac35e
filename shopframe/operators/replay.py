"""Replay of the logged mutation requests, in seq order, without a row loop.

Ids are never reused, so every product and order has one lifetime: from its
creation (or the snapshot) to the first later delete naming it.  A request
that depends on existence at its seq is then an equi-join on the id with a
condition on the lifetime bounds.

Accounts are harder, because an e-mail can be claimed, freed by a delete and
claimed again.  Each valid signup has a candidate id (the id it would get),
so deletes tell when each candidate account would die, and an ordered pass
over an e-mail's signups and deaths links every candidate to the one that
would follow it.  The claims are the candidates on the chain that begins at
the first free one.  They are found by doubling: each round follows links
twice as long, so the rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import ids
from shopframe.operators import orders as O
from shopframe.operators import products as P
from shopframe.operators import users as U
from shopframe.sources.sinks import Materialiser
from shopframe.operators.timelines import STRIPE, first_after, latest_before

NEVER = -1  # birth seq of rows present in the snapshot


def lifetimes(rows: DataFrame, deletes: DataFrame) -> DataFrame:
    """Adds ``death``: the first delete seq after ``birth`` naming ``_id``, or null."""
    d = deletes.where(F.col("key").isNotNull()).select(F.col("key").alias("_id"),
                                                       F.col("seq").alias("del_seq"))
    j = rows.select("_id", "birth").join(d, "_id")
    deaths = j.where(F.col("del_seq") > F.col("birth")).groupBy("_id", "birth") \
        .agg(F.min("del_seq").alias("death"))
    return rows.join(deaths, ["_id", "birth"], "left")


def alive_at(seq_col: str = "seq") -> F.Column:
    return (F.col("birth") < F.col(seq_col)) & (F.col("death").isNull() | (F.col(seq_col) < F.col("death")))


@dataclass
class ProductReplay:
    table: DataFrame          # final products
    lifetimes: DataFrame      # _id, name, price, productImage, birth, death of every product ever present
    outcomes: DataFrame       # seq, action, outcome, _id
    new_images: DataFrame     # files kept for created products
    applied: DataFrame        # seq, product_id, set_name, set_price, set_image of patches to existing products


def _materialiser(work_dir: str | None):
    return Materialiser(work_dir) if work_dir else (lambda df: df)


def replay_products(products: DataFrame, typed: DataFrame, parts: DataFrame,
                    work_dir: str | None = None) -> ProductReplay:
    """Replay product creates, patches and deletes.  With ``work_dir``, the
    creation outcomes, patch outcomes and lifetimes, which the final table,
    the outcomes and the order replay all read, are written there once."""
    _cut = _materialiser(work_dir)
    created_out, _, new_images = P.create_products(typed, parts)
    created_out = _cut(created_out)
    born = created_out.where(F.col("outcome") == "created").select(
        "_id", "name", "price", "productImage", F.col("seq").alias("birth"))
    rows = products.select("*", F.lit(NEVER).cast("long").alias("birth")).unionByName(born)
    deletes = P.delete_requests(typed, "delete_products")
    life = _cut(lifetimes(rows, deletes))
    patches = _cut(P.patch_outcomes(typed))
    # Failed patches set nothing (their set_* are null), so they need no filter here.
    spans = life.select(F.col("_id").alias("product_id"), "birth", "death")
    applied = patches.join(spans, "product_id").where(alive_at()).drop("birth", "death")
    latest = P.latest_patches(applied)
    final = P.apply_patches(life.where(F.col("death").isNull()).drop("birth", "death"), latest)
    outcomes = created_out.select("seq", F.lit("create_products").alias("action"), "outcome", "_id") \
        .unionByName(patches.select("seq", F.lit("update_products").alias("action"), "outcome",
                                    F.col("product_id").alias("_id"))) \
        .unionByName(deletes.select("seq", F.lit("delete_products").alias("action"), "outcome",
                                    F.col("key").alias("_id")))
    return ProductReplay(final, life.select("_id", "name", "price", "productImage", "birth", "death"),
                         outcomes, new_images, applied)


@dataclass
class OrderReplay:
    table: DataFrame
    lifetimes: DataFrame      # _id, product, quantity, birth, death of every order ever present
    outcomes: DataFrame


def _order_outcomes(typed: DataFrame, product_life: DataFrame, work_dir: str | None) -> DataFrame:
    """The outcome of every order request, checked against products as of its seq."""
    _cut = _materialiser(work_dir)
    reqs = O.authorised_order_requests(typed).select("seq", "product_id", "quantity", "error")
    spans = product_life.select(F.col("_id").alias("product_id"), "birth", "death")
    j = reqs.join(spans, "product_id", "left").select(
        "seq", "product_id", "quantity", "error",
        F.coalesce(alive_at(), F.lit(False)).alias("exists"))
    outcome = O.order_outcome()
    return _cut(j.select("seq", outcome.alias("outcome"), *O.created_order_columns(outcome)))


def order_changes(typed: DataFrame, product_life: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new orders, removed ids, outcomes) of the order requests, without reading the stored orders.

    Orders and ids come with the seq of their request."""
    created = _order_outcomes(typed, product_life, work_dir)
    deletes = P.delete_requests(typed, "delete_orders")
    outcomes = created.select("seq", F.lit("create_orders").alias("action"), "outcome", "_id") \
        .unionByName(deletes.select("seq", F.lit("delete_orders").alias("action"), "outcome", F.col("key").alias("_id")))
    return (created.where("outcome = 'created'").select("_id", F.col("product_id").alias("product"), "quantity", "seq"),
            deletes.where("key is not null").select(F.col("key").alias("_id"), "seq"), outcomes)


def replay_orders(orders: DataFrame, typed: DataFrame, product_life: DataFrame,
                  work_dir: str | None = None) -> OrderReplay:
    """Replay order creates and deletes against the product lifetimes.  With
    ``work_dir``, the creation outcomes are written there once."""
    created = _order_outcomes(typed, product_life, work_dir)
    new_orders = created.where(F.col("outcome") == "created").select(
        "_id", F.col("product_id").alias("product"), "quantity", F.col("seq").alias("birth"))
    rows = orders.select("*", F.lit(NEVER).cast("long").alias("birth")).unionByName(new_orders)
    deletes = P.delete_requests(typed, "delete_orders")
    life = lifetimes(rows, deletes)
    final = life.where(F.col("death").isNull()).select("_id", "product", "quantity")
    outcomes = created.select("seq", F.lit("create_orders").alias("action"), "outcome", "_id") \
        .unionByName(deletes.select("seq", F.lit("delete_orders").alias("action"), "outcome",
                                    F.col("key").alias("_id")))
    return OrderReplay(final, life.select("_id", "product", "quantity", "birth", "death"), outcomes)


@dataclass
class UserReplay:
    table: DataFrame          # stored accounts that remain: _id, email, password (hash)
    created: DataFrame        # seq, _id, email of created accounts that remain
    outcomes: DataFrame
    lifetimes: DataFrame      # _id, email, birth, death of every account ever present


def replay_users(users: DataFrame, typed: DataFrame, work_dir: str, stripe: int = STRIPE) -> UserReplay:
    """Replay signups and account deletes; intermediate tables go to ``work_dir``.

    The ordered passes over an e-mail's requests are cut into stripes of seq."""
    _cut = Materialiser(work_dir)
    signups = U.credential_requests(typed, "signup_users").select("seq", "email", "has_password")
    valid = _cut(signups.where(U.valid_signup()).select(
        "seq", "email", ids.new_id("users", F.col("seq")).alias("_id")))
    deletes = P.delete_requests(typed, "delete_users")
    dels = deletes.where(F.col("key").isNotNull()).select(F.col("key").alias("_id"),
                                                          F.col("seq").alias("del_seq"))
    # Death of each candidate account, were it created, and of stored accounts.
    cand_death = valid.join(dels, "_id").where(F.col("del_seq") > F.col("seq")) \
        .groupBy("_id").agg(F.min("del_seq").alias("death"))
    cands = _cut(valid.join(cand_death, "_id", "left"))
    snap = users.select("_id", "email").join(
        dels.groupBy("_id").agg(F.min("del_seq").alias("death")), "_id", "left")
    # When an e-mail becomes free: at the start, or when its stored account
    # dies.  One held by an account that is never deleted never does.
    held = snap.where(F.col("email").isNotNull()).select("email", F.col("death").alias("at"))
    unheld = valid.select("email").distinct().join(held.select("email"), "email", "left_anti") \
        .select("email", F.lit(NEVER).cast("long").alias("at"))
    freed = _cut(held.where(F.col("at").isNotNull()).unionByName(unheld)
                 .select("email", F.col("at").alias("seq"), F.lit(NEVER - 1).cast("long").alias("from_seq"))
                 .unionByName(cands.where(F.col("death").isNotNull())
                              .select("email", F.col("death").alias("seq"), F.col("seq").alias("from_seq"))))
    # The first candidate after each point where the e-mail is freed.
    followers = cands.select("email", F.col("seq").alias("birth"), F.col("seq").alias("to_seq"))
    steps = _cut(first_after(freed, followers, "email", stripe)
                 .where(F.col("to_seq").isNotNull()).select("from_seq", "to_seq"))
    claimed = _cut(steps.where(F.col("from_seq") < NEVER).select(F.col("to_seq").alias("seq")))
    links = steps.where(F.col("from_seq") > NEVER)
    while True:
        reached = _cut(claimed.join(links, F.col("seq") == F.col("from_seq")).select(F.col("to_seq").alias("seq")))
        if reached.isEmpty():
            break
        claimed = _cut(claimed.union(reached))
        onward = links.select(F.col("from_seq").alias("to_seq"), F.col("to_seq").alias("next_seq"))
        links = _cut(links.join(onward, "to_seq").select("from_seq", F.col("next_seq").alias("to_seq")))
    created = _cut(cands.join(claimed, "seq"))
    # A signup while the latest claim of its e-mail still lives gets 'mail_exists'.
    claims = snap.select("email", F.lit(NEVER).cast("long").alias("birth"), F.struct("death").alias("latest")) \
        .unionByName(created.select("email", F.col("seq").alias("birth"), F.struct("death").alias("latest")))
    s = latest_before(signups.select("seq", "email"), claims, "email", stripe) \
        .join(created.select("seq", F.col("_id").alias("new_id")), "seq", "left") \
        .withColumn("held", F.col("latest").isNotNull()
                    & (F.col("latest.death").isNull() | (F.col("seq") < F.col("latest.death"))))
    outcome = (F.when(F.col("new_id").isNotNull(), F.lit("created"))
               .when(F.coalesce("held", F.lit(False)), F.lit("mail_exists"))
               .otherwise(F.lit("invalid")))
    signup_out = s.select("seq", F.lit("signup_users").alias("action"), outcome.alias("outcome"),
                          F.col("new_id").alias("_id"))
    outcomes = signup_out.unionByName(
        deletes.select("seq", F.lit("delete_users").alias("action"), "outcome", F.col("key").alias("_id")))
    new_accounts = created.where(F.col("death").isNull()).select("seq", "_id", "email")
    kept = users.join(snap.where(F.col("death").isNotNull()).select("_id"), "_id", "left_anti")
    life = snap.select("_id", "email", F.lit(NEVER).cast("long").alias("birth"), "death") \
        .unionByName(created.select("_id", "email", F.col("seq").alias("birth"), "death"))
    return UserReplay(kept, new_accounts, outcomes, life)
