"""Order operators: listing with product expansion, lookups, validation,
creation against the stored products, deletes and per-product reports.

Per-product reports aggregate the orders by product first, so a product that
holds a large share of all orders collapses to one partial row per task
before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import ids
from shopframe.functions.values import cast_number
from shopframe.operators.products import delete_requests, remove_keys
from shopframe.operators.requests import with_body_fields


def list_orders(orders: DataFrame, products: DataFrame, base_url: str) -> DataFrame:
    """Every order with its product's id and name; orders of a deleted product
    keep null product columns."""
    p = products.select(F.col("_id").alias("product_id"), F.col("name").alias("product_name"))
    j = orders.join(p, orders["product"] == p["product_id"], "left")
    return j.select(
        F.col("_id").alias("order_id"), "product_id", "product_name", "quantity",
        F.concat(F.lit(base_url + "/orders/"), F.col("_id")).alias("url"))


def get_orders(typed: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Answer each authorised single-order read with the order and its whole product."""
    reqs = typed.where((F.col("action") == "get_orders") & F.col("access.allowed")).select(
        "seq", ids.normalise_id(F.col("target_id")).alias("key"))
    o = orders.select(F.col("_id").alias("key"), F.col("_id").alias("order_id"),
                      "product", "quantity")
    p = products.select(F.col("_id").alias("product_id"), F.col("name").alias("product_name"),
                        F.col("price").alias("product_price"),
                        F.col("productImage").alias("product_image"))
    j = reqs.join(o, "key", "left").join(p, F.col("product") == F.col("product_id"), "left")
    outcome = (F.when(F.col("key").isNull(), F.lit("invalid_id"))
               .when(F.col("order_id").isNull(), F.lit("not_found"))
               .otherwise(F.lit("ok")))
    return j.select("seq", outcome.alias("outcome"), "order_id", "quantity", "product_id",
                    "product_name", "product_price", "product_image")


def order_fields(typed: DataFrame) -> DataFrame:
    """Adds product_id, quantity, has_quantity and error of an order request."""
    typed = with_body_fields(typed, "productId", "quantity")
    pid, qty = F.col("f_productId"), F.col("f_quantity")
    pid_ok = (pid["kind"] == "string") & ids.is_object_id(pid["text"])
    q = cast_number(qty)
    has_q = qty["kind"] != "absent"
    error = (F.when((pid["kind"] != "absent") & ~pid_ok, F.lit("invalid_id"))
             .when(~q["ok"], F.lit("invalid")))
    return typed.select(
        "*",
        F.when(pid_ok, F.lower(pid["text"])).alias("product_id"),
        F.when(~has_q, F.lit(1.0)).otherwise(q["value"]).alias("quantity"),
        has_q.alias("has_quantity"), error.alias("error")).drop("f_productId", "f_quantity")


def order_requests(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("action") == "create_orders") & (F.col("body_kind") != "malformed"))


def validate_order_requests(typed: DataFrame) -> DataFrame:
    """Product id form and quantity cast, with its default, of every order request."""
    return order_fields(order_requests(typed)).select(
        "seq", "product_id", "quantity", "has_quantity", "error")


def product_keys(products: DataFrame) -> DataFrame:
    return products.select(F.col("_id").alias("product_id"), F.lit(True).alias("exists"))


def check_product_refs(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Order requests naming a well-formed product id, and whether it is stored."""
    reqs = order_fields(order_requests(typed)).where(F.col("product_id").isNotNull())
    j = reqs.select("seq", "product_id").join(product_keys(products), "product_id", "left")
    return j.select("seq", "product_id", F.coalesce("exists", F.lit(False)).alias("exists"))


def order_outcome(exists_col: str = "exists") -> F.Column:
    return (F.when(F.col("error") == "invalid_id", F.lit("invalid_id"))
            .when(F.col("product_id").isNull() | ~F.coalesce(F.col(exists_col), F.lit(False)),
                  F.lit("product_not_found"))
            .when(F.col("error") == "invalid", F.lit("invalid"))
            .otherwise(F.lit("created")))


def created_order_columns(outcome: F.Column) -> list[F.Column]:
    created = outcome == "created"
    return [F.when(created, ids.new_id("shop_orders", F.col("seq"))).alias("_id"),
            F.when(created, F.col("product_id")).alias("product_id"),
            F.when(created, F.col("quantity")).alias("quantity")]


def authorised_order_requests(typed: DataFrame) -> DataFrame:
    return order_fields(order_requests(typed).where(F.col("access.allowed")))


def create_orders(typed: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert orders whose product exists.  Returns (outcomes, new_orders).

    Precedence: 'invalid_id', 'product_not_found', 'invalid', 'created'.
    """
    reqs = authorised_order_requests(typed).select("seq", "product_id", "quantity", "error")
    j = reqs.join(product_keys(products), "product_id", "left")
    outcome = order_outcome()
    outcomes = j.select("seq", outcome.alias("outcome"), *created_order_columns(outcome))
    new_orders = outcomes.where(F.col("outcome") == "created").select(
        "_id", F.col("product_id").alias("product"), "quantity")
    return outcomes, new_orders


def delete_orders(orders: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove orders named by authorised deletes.  Returns (table, outcomes)."""
    deletes = delete_requests(typed, "delete_orders")
    return remove_keys(orders, deletes), deletes.select("seq", "target_id", "outcome")


def orders_by_product(orders: DataFrame) -> DataFrame:
    """product, orders, quantity_sum: one row per product id named by orders."""
    return orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity_sum"))


def orders_per_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored product with its order count and summed quantity."""
    agg = orders_by_product(orders).withColumnRenamed("product", "_id")
    j = products.select("_id", "name").join(agg, "_id", "left")
    return j.select("_id", "name", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("quantity_sum", F.lit(0.0)).alias("quantity_sum"))


def dangling_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids named by orders but missing from products, with counts."""
    agg = orders_by_product(orders)
    return agg.join(products.select(F.col("_id").alias("product")), "product", "left_anti")


def month_of_id(_id: F.Column) -> F.Column:
    """First day of the UTC month in which a document id was made; null for other ids.

    The first 8 hex digits of an id are the second of its creation since 1970.
    """
    second = F.conv(F.substring(F.when(ids.is_object_id(_id), _id), 1, 8), 16, 10).cast("long")
    return F.trunc(F.date_from_unix_date(F.floor(second / 86400).cast("int")), "month")


def monthly_product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and product, at the products' present prices.

    Orders of deleted products count too, without a name or revenue.
    """
    sold = orders.groupBy(month_of_id(F.col("_id")).alias("month"), "product").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"))
    known = products.select(F.col("_id").alias("product"), "name", "price")
    return sold.join(known, "product", "left").select(
        "month", "product", "name", "orders", "units", (F.col("units") * F.col("price")).alias("revenue"))


def top_products_by_orders(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k product ids with the most orders (ties by id), ranked, with names."""
    top = orders.groupBy("product").agg(F.count(F.lit(1)).alias("orders")) \
        .orderBy(F.col("orders").desc(), F.col("product").asc()).limit(k)
    # The ranked side holds at most k rows, so it is broadcast to the product
    # scan to pick out their names; the final left join is between k-row sides.
    names = products.select(F.col("_id").alias("product"), "name").join(
        F.broadcast(top.select("product")), "product", "inner")
    j = top.join(names, "product", "left")
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("product").asc()))
    return j.select(rank.cast("int").alias("rank"), "product", "name", "orders")


def hot_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Product ids named by at least ``share`` of all orders, with their counts.

    Counts are exact: the per-product aggregate is partial per task, and the
    total is a scalar subquery over the same scan.
    """
    total = orders.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = orders.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= F.lit(share) * total).select("product", "orders")


# Reference SQL (DuckDB, tables as views under their dump names) for the
# order listings and per-product reports above, used to test them.
ORDER_COUNT_SQL = "SELECT count(*) AS count FROM order_docs"

ORDER_LISTING_SQL = """
SELECT o._id AS order_id, p._id AS product_id, p.name AS product_name, o.quantity,
       'http://localhost:3000/orders/' || o._id AS url
FROM order_docs o LEFT JOIN product_docs p ON o.product = p._id
"""

ORDERS_PER_PRODUCT_SQL = """
SELECT p._id, p.name, count(o._id) AS orders, coalesce(sum(o.quantity), 0) AS quantity_sum
FROM product_docs p LEFT JOIN order_docs o ON o.product = p._id
GROUP BY p._id, p.name
"""

DANGLING_ORDERS_SQL = """
SELECT product, count(*) AS orders, coalesce(sum(quantity), 0) AS quantity_sum
FROM order_docs o
WHERE NOT EXISTS (SELECT 1 FROM product_docs p WHERE p._id = o.product)
GROUP BY product
"""

TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product, count(*) AS orders FROM order_docs GROUP BY product),
r AS (SELECT row_number() OVER (ORDER BY orders DESC, product ASC) AS rank, product, orders FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.product, p.name, r.orders
FROM r LEFT JOIN product_docs p ON p._id = r.product
WHERE rank <= 10
"""

MONTHLY_PRODUCT_SALES_SQL = """
WITH o AS (
  SELECT CASE WHEN regexp_full_match(_id, '[0-9a-fA-F]{24}')
              THEN CAST(date_trunc('month', make_timestamp(CAST('0x' || left(_id, 8) AS BIGINT) * 1000000)) AS DATE)
         END AS month, product, quantity
  FROM order_docs),
s AS (SELECT month, product, count(*) AS orders, coalesce(sum(quantity), 0) AS units FROM o GROUP BY ALL)
SELECT month, product, name, orders, units, units * price AS revenue
FROM s LEFT JOIN product_docs p ON p._id = s.product
"""
