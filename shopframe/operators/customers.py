"""What customers look at, how much they order, and how they compare.

Requests and orders are reduced to one row per customer, or per customer and
product, before anything is joined or ranked.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Cut = Callable[[DataFrame], DataFrame]

SCORES = 5


def product_conversion(products: DataFrame, views: DataFrame, orders: DataFrame) -> DataFrame:
    """product_id, name, views, viewers, buyers, conversion of every product.

    ``views`` and ``orders`` have seq, product_id and user_id (null if
    unknown).  A viewer is a known person; a buyer one who ordered the product
    after first looking at it.
    """
    seen = views.groupBy("product_id", "user_id").agg(F.count("*").alias("views"), F.min("seq").alias("first_view"))
    ordered = orders.where("user_id is not null").groupBy("product_id", "user_id").agg(F.max("seq").alias("last_order"))
    counted = seen.join(ordered, ["product_id", "user_id"], "left").groupBy("product_id").agg(
        F.sum("views").alias("views"), F.count("user_id").alias("viewers"),
        F.count_if(F.col("last_order") > F.col("first_view")).alias("buyers"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "viewers", "buyers")]
    return products.select(F.col("_id").alias("product_id"), "name").join(counted, "product_id", "left") \
        .select("product_id", "name", *counts, F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).alias("conversion"))


def score_by_rank(rows: DataFrame, value: str, score: str, cut: Cut, scores: int = SCORES) -> DataFrame:
    """(value, score): 1 plus the whole part of ``scores`` times the share of rows with a lower value.

    Equal values are counted together first, so a value that most rows share is
    one row here.  The distinct values are sorted in ranges; only the sizes of
    the ranges are added up in one place.
    """
    counts = rows.groupBy(value).agg(F.count("*").alias("_rows"))
    ranges = cut(counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.min(value).alias("_least"), F.sum("_rows").alias("_size"))
    before = sizes.select("_range", F.sum("_size").over(Window.partitionBy()).alias("_all"),
                          (F.sum("_size").over(Window.orderBy("_least")) - F.col("_size")).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(value)
    lower = F.col("_before") + F.sum("_rows").over(inside) - F.col("_rows")
    return ranges.join(before, "_range").select(value, (1 + F.floor(scores * lower / F.col("_all"))).cast("int").alias(score))


def score_customers(orders: DataFrame, cut: Cut) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 of everyone who ordered.

    ``orders`` has user_id, ts and amount.  Amounts that are missing or not
    finite add nothing to what a customer spent.
    """
    amount = F.col("amount")
    finite = F.when(F.abs(amount) < float("inf"), amount)
    customers = cut(orders.where("user_id is not null").groupBy("user_id").agg(
        F.max("ts").alias("last_order"), F.count("*").alias("orders"),
        F.round(F.coalesce(F.sum(finite), F.lit(0.0)), 4).alias("spent")))
    scores = {"last_order": "recency", "orders": "frequency", "spent": "money"}
    scored = reduce(lambda rows, s: rows.join(score_by_rank(customers, *s, cut), s[0]), scores.items(), customers)
    return scored.select("user_id", "last_order", "orders", "spent", *scores.values())
