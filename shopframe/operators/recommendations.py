"""Products to recommend to each customer.

Every customer is offered what most others ordered.  A product moves up where
the customer ordered something whose buyers clearly favour it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators.demand import also_bought

Cut = Callable[[DataFrame], DataFrame]

LIST_LENGTH = 5
# Standard deviations by which a pair's count is lowered before it is trusted.
DOUBT = 3.0


def popular_first(products: DataFrame, bought: DataFrame, cut: Cut) -> DataFrame:
    """product_id, orders, place: all products numbered from 1 by orders, ties by id.

    They are sorted in ranges; only the sizes of the ranges are added up in one place.
    """
    counts = products.select(F.col("_id").alias("product_id")).join(bought.groupBy("product_id").agg(F.count("*").alias("orders")), "product_id", "left")
    order = [F.desc("orders"), F.asc("product_id")]
    ranges = cut(counts.fillna(0, "orders").repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"), F.min(F.struct(-F.col("orders"), "product_id")).alias("_first"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_first")) - F.col("_size")).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(*order)
    return cut(ranges.join(before, "_range").select("product_id", "orders", (F.col("_before") + F.row_number().over(inside)).alias("place")))


def recommend(products: DataFrame, bought: DataFrame, customers: DataFrame, cut: Cut) -> DataFrame:
    """user_id, rank, product_id: up to five products that each of ``customers`` has not ordered.

    ``bought`` has user_id and product_id of every order.  Someone with n
    products finds five others among the n + 5 most popular ones, so there
    are about as many candidates as orders.
    """
    ranked = popular_first(products, bought, cut)
    owned = cut(bought.select("user_id", "product_id").distinct())
    held = customers.join(owned.groupBy("user_id").agg(F.count("*").alias("held")), "user_id", "left")
    places = F.sequence(F.lit(1).cast("long"), F.coalesce("held", F.lit(0)) + LIST_LENGTH)
    popular = held.select("user_id", F.explode(places).alias("place")).join(ranked, "place").select("user_id", "product_id", F.lit(1.0).alias("lift"))

    buyers = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    everyone = owned.select("user_id").distinct().count()
    both = F.col("customers")
    lift = (both - DOUBT * F.sqrt(both)) * everyone / (F.col("buyers") * F.col("companion_buyers"))
    favoured = also_bought(owned.withColumnRenamed("user_id", "customer"), cut).join(buyers, "product_id") \
        .join(buyers.toDF("companion_id", "companion_buyers"), "companion_id") \
        .select("product_id", "companion_id", lift.alias("lift")).where("lift > 1")
    personal = owned.join(customers, "user_id").join(favoured, "product_id").select("user_id", F.col("companion_id").alias("product_id"), "lift")

    candidates = popular.union(personal).groupBy("user_id", "product_id").agg(F.max("lift").alias("lift")) \
        .join(owned, ["user_id", "product_id"], "left_anti").join(ranked, "product_id")
    best_first = Window.partitionBy("user_id").orderBy(F.desc(F.col("orders") * F.col("lift")), "place")
    return candidates.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= LIST_LENGTH) \
        .select("user_id", "rank", "product_id")


def recommend_with_backtest(products: DataFrame, orders: DataFrame, cut: Cut) -> DataFrame:
    """user_id, list, rank, product_id; ``orders`` has seq, user_id and product_id.

    List 'next' uses all orders.  List 'backtest' is for customers with two or
    more orders and sees nobody's latest one, so it can be held against those.
    """
    latest = cut(orders.groupBy("user_id").agg(F.max("seq").alias("latest"), F.count("*").alias("orders")))
    earlier = cut(orders.join(latest.select("user_id", "latest"), "user_id").where("seq < latest"))
    now = recommend(products, orders, latest.select("user_id"), cut)
    past = recommend(products, earlier, latest.where("orders > 1").select("user_id"), cut)
    return now.withColumn("list", F.lit("next")).unionByName(past.withColumn("list", F.lit("backtest"))) \
        .select("user_id", "list", "rank", "product_id")
