"""What products were called and cost at any point of the request log.

All jobs read one table of changes: a product's fields at its creation (or in the
snapshot), and every later patch that sets any of them while it exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.replay import NEVER, ProductReplay
from shopframe.operators.timelines import STRIPE, first_after, latest_before, number_in_order

Cut = Callable[[DataFrame], DataFrame]


def product_changes(replay: ProductReplay) -> DataFrame:
    """product_id, birth, and ``set_name``, ``set_price`` and ``set_image`` as struct(value), null if not set."""
    born = replay.lifetimes.select(
        F.col("_id").alias("product_id"), "birth",
        F.struct(F.col("name").alias("value")).alias("set_name"), F.struct(F.col("price").alias("value")).alias("set_price"),
        F.struct(F.col("productImage").alias("value")).alias("set_image"))
    return born.unionByName(replay.applied.select("product_id", F.col("seq").alias("birth"), "set_name", "set_price", "set_image"))


def price_history(replay: ProductReplay, cut: Cut, width: int = STRIPE) -> DataFrame:
    """product_id, version, price, from_seq, to_seq: every unbroken stretch of one price.

    ``cut`` writes an intermediate table and reads it back.
    """
    prices = cut(product_changes(replay).where(F.col("set_price").isNotNull())
                 .select("product_id", F.col("birth").alias("seq"), "set_price"))
    told = prices.select("product_id", F.col("seq").alias("birth"), F.col("set_price").alias("before"))
    begins = cut(latest_before(prices, told, "product_id", width)
                 .where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("set_price.value")))
                 .select("product_id", "seq", F.col("set_price.value").alias("price")))
    nexts = begins.select("product_id", F.col("seq").alias("birth"), F.col("seq").alias("next_seq"))
    ended = first_after(number_in_order(begins, "product_id", "version", width), nexts, "product_id", width)
    deaths = replay.lifetimes.select(F.col("_id").alias("product_id"), "death")
    return ended.join(deaths, "product_id").select(
        "product_id", "version", "price", F.when(F.col("seq") != NEVER, F.col("seq")).alias("from_seq"),
        F.coalesce("next_seq", "death").alias("to_seq"))


def invoice_orders(orders: DataFrame, replay: ProductReplay, width: int = STRIPE) -> DataFrame:
    """Orders (with seq and product_id) at the name and price in force when they were placed."""
    priced = latest_before(orders, product_changes(replay), "product_id", width)
    price = F.col("set_price.value")
    return priced.select(*orders.columns, F.col("set_name.value").alias("product_name"), price.alias("unit_price"),
                         (F.col("quantity") * price).alias("amount"))
