"""Ordered passes over the requests of each key, however many one key has.

A window over all requests of a key would put a hot product or e-mail into one
task.  Here a key's rows are cut into stripes of ``seq``.  Each stripe is
ordered on its own, and what it ends with is carried into later stripes through
a table of one row per key and stripe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STRIPE = 200_000


def _stripe(width: int) -> F.Column:
    return F.floor(F.col("seq") / F.lit(width))


def latest_before(rows: DataFrame, events: DataFrame, key: str, width: int = STRIPE) -> DataFrame:
    """Adds each further column of ``events`` as it stood just before the row's ``seq``.

    ``events`` has ``key``, ``birth`` (its seq) and columns to look up; a null
    there says nothing, so the last value that is not null counts.  To look up
    values that can be null themselves, wrap them in a struct.  Rows whose key
    is null find nothing.
    """
    fields = [c for c in events.columns if c not in (key, "birth")]
    said = events.where(F.col(key).isNotNull()).select(key, F.col("birth").alias("seq"), *fields)
    both = rows.select(key, "seq", F.struct(*rows.columns).alias("_row")).unionByName(said, allowMissingColumns=True) \
        .withColumn("_stripe", _stripe(width))
    # A row comes before an event of the same seq and does not see it.
    inside = Window.partitionBy(key, "_stripe").orderBy("seq", F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = both.select("*", *[F.last(f, ignorenulls=True).over(inside).alias(f"_in_{f}") for f in fields]) \
        .where(F.col("_row").isNotNull()).drop(*fields, "seq")
    ends = said.groupBy(key, _stripe(width).alias("_stripe")).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f) for f in fields])
    # Stripes without events still have to learn what came before them.
    stripes = both.select(key, "_stripe").distinct().join(ends, [key, "_stripe"], "left")
    earlier = Window.partitionBy(key).orderBy("_stripe").rowsBetween(Window.unboundedPreceding, -1)
    carried = stripes.select(key, "_stripe", *[F.last(f, ignorenulls=True).over(earlier).alias(f) for f in fields])
    return found.join(carried, [key, "_stripe"], "left") \
        .select("_row.*", *[F.coalesce(f"_in_{f}", f).alias(f) for f in fields])


def first_after(rows: DataFrame, events: DataFrame, key: str, width: int = STRIPE) -> DataFrame:
    """Like ``latest_before``, but with the first value after the row's ``seq``."""
    found = latest_before(rows.withColumn("seq", -F.col("seq")), events.withColumn("birth", -F.col("birth")), key, width)
    return found.withColumn("seq", -F.col("seq"))


def number_in_order(rows: DataFrame, key: str, name: str, width: int = STRIPE) -> DataFrame:
    """Adds ``name``: 1, 2, 3 ... per ``key`` by ``seq``."""
    cut = rows.withColumn("_stripe", _stripe(width))
    earlier = Window.partitionBy(key).orderBy("_stripe").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy(key, "_stripe").count().select(
        key, "_stripe", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_stripe").orderBy("seq")
    return cut.withColumn("_nth", F.row_number().over(inside)).join(before, [key, "_stripe"]) \
        .withColumn(name, (F.col("_before") + F.col("_nth")).cast("int")).drop("_stripe", "_nth", "_before")
