"""Which documents the request log changed, and who changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.operators.history import product_changes
from shopframe.operators.replay import NEVER, ProductReplay
from shopframe.operators.timelines import STRIPE, latest_before


def document_changes(before: DataFrame, after: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """_id, op, changed and ``fields`` of every document that differs between two states of a collection.

    op is 'insert', 'update' or 'delete'.  Updates list the changed fields by
    name; deletes have no fields.  Nulls are equal to each other.
    """
    old = before.select("_id", F.struct(*fields).alias("_old"))
    new = after.select("_id", F.struct(*fields).alias("_new"))
    differing = [F.when(~F.col(f"_old.{f}").eqNullSafe(F.col(f"_new.{f}")), F.lit(f)) for f in sorted(fields)]
    op = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    compared = old.join(new, "_id", "full").select("_id", op.alias("op"), F.array_compact(F.array(*differing)).alias("changed"), "_new")
    return compared.where("op <> 'update' or size(changed) > 0").select(
        "_id", "op", F.when(F.col("op") == "update", F.col("changed")).alias("changed"), *[F.col(f"_new.{f}").alias(f) for f in fields])


def effective_patches(replay: ProductReplay, width: int = STRIPE) -> DataFrame:
    """seq and product_id of the patches that left some field of an existing product with a new value."""
    fields = ("set_name", "set_price", "set_image")
    patches = replay.applied.select("seq", "product_id", *[F.col(f).alias(f"to_{f}") for f in fields])
    found = latest_before(patches, product_changes(replay), "product_id", width)

    def differs(field: str) -> Column:
        return F.col(f"to_{field}").isNotNull() & ~F.col(f"to_{field}.value").eqNullSafe(F.col(f"{field}.value"))
    return found.where(differs("set_name") | differs("set_price") | differs("set_image")).select("seq", "product_id")


def creations_and_deletes(lifetimes: DataFrame, collection: str) -> DataFrame:
    """seq, collection, op, document, exists_now of every creation and delete that had an effect."""
    created = lifetimes.where(F.col("birth") != NEVER).select(
        F.col("birth").alias("seq"), F.lit(collection).alias("collection"), F.lit("create").alias("op"),
        F.col("_id").alias("document"), F.col("death").isNull().alias("exists_now"))
    deleted = lifetimes.where(F.col("death").isNotNull()).select(
        F.col("death").alias("seq"), F.lit(collection).alias("collection"), F.lit("delete").alias("op"),
        F.col("_id").alias("document"), F.lit(False).alias("exists_now"))
    return created.union(deleted)


def patched_products(replay: ProductReplay) -> DataFrame:
    """The same columns for every patch that had an effect."""
    remains = replay.lifetimes.select(F.col("_id").alias("product_id"), F.col("death").isNull().alias("exists_now"))
    return effective_patches(replay).join(remains, "product_id").select(
        "seq", F.lit("products").alias("collection"), F.lit("update").alias("op"), F.col("product_id").alias("document"), "exists_now")


def without_account(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ``changes`` (seq, user_id) whose user had no account when the request came.

    ``accounts`` has _id, birth and death.  An account still exists for the
    request that deletes it.
    """
    held = accounts.select(F.col("_id").alias("_holder"), "birth", "death")
    existed = (F.col("user_id") == F.col("_holder")) & (F.col("birth") < F.col("seq")) \
        & (F.col("death").isNull() | (F.col("seq") <= F.col("death")))
    return changes.join(held, existed, "left_anti")
