"""What customers buy together, and how much of each product they will order.

Both jobs reduce orders to counts per customer or product before anything is
joined, so a product with a tenth of all orders weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cut = Callable[[DataFrame], DataFrame]

# Products bought together -----------------------------------------------------

COMPANIONS = 5
# Customers with more products than this are counted through signatures.
MOST_PAIRED = 300


def _ranked(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Per ``key`` the ``most`` companions with the most customers; ties go to the lower id."""
    best_first = Window.partitionBy(key).orderBy(F.desc("customers"), "companion_id")
    return rows.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def also_bought(bought: DataFrame, cut: Cut, most_paired: int = MOST_PAIRED) -> DataFrame:
    """product_id, rank, companion_id, customers: the products most of a product's customers also ordered.

    ``bought`` has customer and product_id.  Customers with few products
    contribute their pairs.  For a customer with very many, pairs would grow
    with the square, so these are treated together: a product's signature is
    the list of such customers that ordered it.  Products with one signature
    have equally many of these customers in common with any other product, so
    only the first few of each signature can enter a list.  Nothing is capped.
    """
    bought = cut(bought.select("customer", "product_id").where("customer is not null and product_id is not null").distinct())
    large = cut(bought.groupBy("customer").count().where(F.col("count") > most_paired).select("customer"))
    few = bought.join(large, "customer", "left_anti")
    pairs = cut(few.join(few.withColumnRenamed("product_id", "companion_id"), "customer").where("product_id <> companion_id")
                .groupBy("product_id", "companion_id").agg(F.count("*").alias("customers")))

    signed = cut(bought.join(large, "customer").groupBy("product_id")
                 .agg(F.sort_array(F.collect_set("customer")).alias("signature"))
                 .withColumn("signed", F.sha2(F.to_json("signature"), 256)))
    # A product is no companion of its own, so one more is needed to fill its list.
    firsts = _ranked(signed.select("signed", F.col("product_id").alias("companion_id"), F.lit(0).alias("customers")),
                     "signed", COMPANIONS + 1).select(F.col("signed").alias("other"), "companion_id")
    held = signed.select("signed", "signature").dropDuplicates(["signed"]).select("signed", F.explode("signature").alias("customer"))
    common = held.join(held.withColumnRenamed("signed", "other"), "customer").groupBy("signed", "other").agg(F.count("*").alias("customers"))
    promising = _ranked(common.join(firsts, "other"), "signed", COMPANIONS + 1).select("signed", "companion_id", "customers")
    through_large = signed.join(promising, "signed").where("product_id <> companion_id").select("product_id", "companion_id", "customers")

    # Pairs of small customers also count the large ones they share.
    one = signed.select("product_id", F.col("signature").alias("_one"))
    two = signed.select(F.col("product_id").alias("companion_id"), F.col("signature").alias("_two"))
    shared = F.greatest(F.size(F.array_intersect("_one", "_two")), F.lit(0))
    whole = pairs.join(one, "product_id", "left").join(two, "companion_id", "left") \
        .select("product_id", "companion_id", (F.col("customers") + F.coalesce(shared, F.lit(0))).alias("customers"))
    # A pair found both ways has its full count in ``whole``.
    found = whole.union(through_large).groupBy("product_id", "companion_id").agg(F.max("customers").alias("customers"))
    return _ranked(found.where("customers >= 2"), "product_id", COMPANIONS).select("product_id", "rank", "companion_id", "customers")


# Demand forecast ----------------------------------------------------------------

PERIOD_DAYS = 28
# How much a period counts against the one after it, and how many periods of an
# average product are added to each product's own history.
DECAYS = (1.0, 0.9, 0.75, 0.5)
PRIOR_PERIODS = (0.0, 0.25, 1.0, 4.0)


def created_day(document_id: Column) -> Column:
    """Days since 1970 of the second that a 24-digit document id begins with, else null."""
    seconds = F.conv(F.substring(document_id, 1, 8), 16, 10).cast("long")
    return F.when(document_id.rlike("^[0-9a-fA-F]{24}$"), F.floor(seconds / 86400))


def _weights(periods: Column, decay: float) -> Column:
    """The summed weight of a product's periods, the last of which may be a fraction."""
    whole = F.floor(periods)
    full = whole if decay == 1 else (1 - F.pow(F.lit(decay), whole)) / (1 - decay)
    return full + (periods - whole) * F.pow(F.lit(decay), whole)


def _histories(products: DataFrame, daily: DataFrame, first_day: int, end_day: int) -> DataFrame:
    """product_id with, per decay, the weighted orders and the weighted periods up to ``end_day``."""
    age = F.floor((F.lit(end_day) - F.col("day")) / PERIOD_DAYS)
    sums = daily.where(F.col("day") <= end_day).groupBy("product_id").agg(
        F.min("day").alias("ordered"), *[F.sum(F.pow(F.lit(d), age) * F.col("orders")).alias(f"orders{i}") for i, d in enumerate(DECAYS)])
    # A product may have been sold before its document was stored.
    begins = F.greatest(F.coalesce(F.least("born", "ordered"), F.lit(first_day)), F.lit(first_day))
    periods = F.greatest((F.lit(end_day + 1) - begins) / PERIOD_DAYS, F.lit(0.0))
    return products.join(sums, "product_id", "left").select(
        "product_id", *[F.coalesce(f"orders{i}", F.lit(0.0)).alias(f"orders{i}") for i in range(len(DECAYS))],
        *[_weights(periods, d).alias(f"periods{i}") for i, d in enumerate(DECAYS)])


def _expected(histories: DataFrame) -> dict[tuple[int, float], Column]:
    """For each choice of the two settings, the expected orders in the next period."""
    totals = histories.agg(*[F.sum(f"{x}{i}") for x in ("orders", "periods") for i in range(len(DECAYS))]).first()
    out = {}
    for i, prior in product(range(len(DECAYS)), PRIOR_PERIODS):
        average = (totals[i] or 0.0) / (totals[len(DECAYS) + i] or 1.0)
        weight = F.col(f"periods{i}") + prior
        out[i, prior] = F.when(weight > 0, (F.col(f"orders{i}") + prior * average) / weight).otherwise(F.lit(0.0))
    return out


def _counts_until(daily: DataFrame, end_day: int) -> DataFrame:
    """Orders per product in the period that ends with ``end_day``."""
    return daily.where((F.col("day") <= end_day) & (F.col("day") > end_day - PERIOD_DAYS)) \
        .groupBy("product_id").agg(F.sum("orders").alias("actual"))


def _forecast(products: DataFrame, daily: DataFrame, first_day: int, end_day: int, cut: Cut) -> DataFrame:
    """product_id and expected orders in the period after ``end_day``, from orders up to then.

    The settings are those that would have forecast the last period before
    ``end_day`` best.
    """
    def histories(end: int) -> DataFrame:
        return cut(_histories(products, daily, first_day, end))

    earlier = histories(end_day - PERIOD_DAYS)
    choices = _expected(earlier)
    judged = earlier.join(_counts_until(daily, end_day), "product_id", "left")
    errors = judged.agg(*[F.sum(F.abs(e - F.coalesce("actual", F.lit(0)))) for e in choices.values()]).first()
    best = min(zip((e or 0.0 for e in errors), choices))[1]
    now = histories(end_day)
    return now.select("product_id", _expected(now)[best].alias("expected"))


def forecast_demand(products: DataFrame, orders: DataFrame, cut: Cut) -> DataFrame:
    """product_id, actual, backtest, forecast for every product.

    ``forecast`` is for the 28 days after the latest order.  ``backtest`` is
    made the same way for the last 28 days, whose ``actual`` orders it does not
    see.  A product's own history, of which older periods may count less, is
    drawn towards that of an average product while it is short.
    """
    daily = cut(orders.select(F.col("product").alias("product_id"), created_day(F.col("_id")).alias("day")).where("day is not null")
                .groupBy("product_id", "day").agg(F.count("*").alias("orders")))
    listed = products.select(F.col("_id").alias("product_id"), created_day(F.col("_id")).alias("born"))
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return listed.select("product_id", F.lit(0).cast("long").alias("actual"), F.lit(0.0).alias("backtest"), F.lit(0.0).alias("forecast"))
    backtest = _forecast(listed, daily, first_day, last_day - PERIOD_DAYS, cut).withColumnRenamed("expected", "backtest")
    forecast = _forecast(listed, daily, first_day, last_day, cut).withColumnRenamed("expected", "forecast")
    return listed.select("product_id").join(_counts_until(daily, last_day), "product_id", "left") \
        .join(backtest, "product_id").join(forecast, "product_id") \
        .select("product_id", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), "backtest", "forecast")
