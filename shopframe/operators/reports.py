"""Reports over the request log and the stored collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from shopframe.schemas import REQUIRED_FIELDS


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ts."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def requests_per_action_daily(typed: DataFrame) -> DataFrame:
    return typed.groupBy(day_of(F.col("ts")).alias("day"), "action") \
        .agg(F.count(F.lit(1)).alias("requests"))


def denied_requests_by_reason(typed: DataFrame) -> DataFrame:
    denied = typed.where(F.col("needs_token") & F.col("access.reason").isNotNull())
    return denied.groupBy("action", F.col("access.reason").alias("reason")) \
        .agg(F.count(F.lit(1)).alias("requests"))


def allowed_requests(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("access.allowed")).select(
        "seq", "ts", "action", F.col("access.user_id").alias("user_id"),
        F.col("access.iat").alias("iat"), F.col("access.exp").alias("exp"))


def token_usage_per_user(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Per token holder: requests, distinct actions, time span, account still stored."""
    a = allowed_requests(typed)
    g = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("action").alias("actions"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = users.select(F.col("_id").alias("user_id"), F.lit(True).alias("account_exists"))
    j = g.join(known, "user_id", "left")
    return j.select("user_id", "requests", "actions", "first_ts", "last_ts",
                    F.coalesce("account_exists", F.lit(False)).alias("account_exists"))


def session_activity(typed: DataFrame) -> DataFrame:
    """One row per token session (user_id, iat) with its span and activity."""
    a = allowed_requests(typed)
    return a.groupBy("user_id", "iat").agg(
        F.max("exp").alias("exp"), F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("action").alias("actions")) \
        .select("user_id", "iat", "exp", "requests", "first_ts", "last_ts", "actions")


def duplicate_log_rows(raw: DataFrame) -> DataFrame:
    """seq values logged more than once, and whether all their rows are equal."""
    cols = raw.columns
    variants = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    g = variants.groupBy("seq").agg(F.sum("n").alias("copies"),
                                    F.count(F.lit(1)).alias("variants"))
    return g.where(F.col("copies") >= 2).select(
        "seq", "copies", (F.col("variants") == 1).alias("identical"))


def late_log_rows(requests: DataFrame, buckets: int | None = None) -> DataFrame:
    """Requests whose ts is earlier than the greatest ts of any smaller seq.

    A running maximum over the whole log in seq order, computed as a
    distributed prefix scan: the log is range-partitioned by seq into
    balanced buckets; each bucket computes its own running maximum; the
    per-bucket maxima (one row per bucket) are scanned and joined back.
    """
    spark = requests.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = requests.select("seq", "ts").repartitionByRange(n, "seq") \
        .select("seq", "ts", F.spark_partition_id().alias("bucket"))
    w_local = Window.partitionBy("bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = r.select("*", F.max("ts").over(w_local).alias("local_prior"))
    per_bucket = r.groupBy("bucket").agg(F.max("ts").alias("bucket_max"))
    # One row per bucket: the scan over buckets runs in one task on n rows.
    w_buckets = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("bucket", F.max("bucket_max").over(w_buckets).alias("earlier_max"))
    j = local.join(F.broadcast(before), "bucket", "left")
    prior = F.greatest("local_prior", "earlier_max")
    out = j.select("seq", "ts", prior.alias("prior_max_ts")).where(F.col("ts") < F.col("prior_max_ts"))
    lag = (F.unix_micros(F.col("prior_max_ts")) - F.unix_micros(F.col("ts"))) / F.lit(1e6)
    return out.select("seq", "ts", "prior_max_ts", lag.alias("lag_seconds"))


def login_failures_per_email(attempts: DataFrame, users: DataFrame) -> DataFrame:
    a = attempts.where(F.col("email").isNotNull())
    g = a.groupBy("email").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "auth_failed", True)).alias("failures"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = users.select("email", F.lit(True).alias("known"))
    j = g.join(known, "email", "left")
    return j.select("email", "attempts", "failures", "first_ts", "last_ts",
                    F.coalesce("known", F.lit(False)).alias("known"))


def failed_logins(attempts: DataFrame) -> DataFrame:
    return attempts.where((F.col("outcome") == "auth_failed") & F.col("email").isNotNull())


def brute_force_windows(attempts: DataFrame, threshold: int = 5, seconds: int = 600) -> DataFrame:
    """E-mails with at least ``threshold`` failed logins in one tumbling window."""
    f = failed_logins(attempts)
    g = f.groupBy("email", tumbling_start(F.col("ts"), seconds).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("failures"))
    return g.where(F.col("failures") >= threshold)


def distinct_estimate(c: Column, lg_k: int = 12) -> Column:
    """Approximate distinct count from a mergeable HLL sketch.

    Small cardinalities stay in the sketch's exact list mode; larger ones have
    a relative standard error of about 1.6% at lg_k = 12.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distinct_users_daily(typed: DataFrame) -> DataFrame:
    a = allowed_requests(typed).where(F.col("user_id").isNotNull())
    return a.groupBy(day_of(F.col("ts")).alias("day")).agg(
        distinct_estimate(F.col("user_id")).alias("users"))


def approx_login_emails_daily(attempts: DataFrame) -> DataFrame:
    a = attempts.where(F.col("email").isNotNull())
    failed = F.when(F.col("outcome") == "auth_failed", F.col("email"))
    return a.groupBy(day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        distinct_estimate(F.col("email")).alias("emails"),
        F.coalesce(distinct_estimate(failed), F.lit(0)).alias("failed_emails"))


def snapshot_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and required-field violations per stored collection."""
    out = None
    for collection in ("products", "shop_orders", "users"):
        df = tables[collection]
        missing = F.lit(False)
        for field in REQUIRED_FIELDS[collection]:
            missing = missing | F.col(field).isNull()
        row = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.when(missing, True)).alias("violations")) \
            .select(F.lit(collection).alias("collection"), "rows", "violations")
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) shared by two or more products."""
    keyed = products.select(
        F.lower(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")).alias("name_key"), "_id") \
        .where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    shared = keyed.groupBy("name_key").count().where(F.col("count") >= 2).select("name_key")
    members = keyed.join(shared, "name_key", "left_semi")
    return members.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("_id")).alias("ids"))





# Reference SQL (DuckDB, tables as views under their dump names) for the
# reports above that plain SQL can state, used to test them.
DUPLICATE_PRODUCT_NAMES_SQL = r"""
WITH k AS (
  SELECT lower(regexp_replace(name, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS name_key, _id
  FROM product_docs)
SELECT name_key, count(*) AS products, list(_id ORDER BY _id) AS ids
FROM k WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(*) >= 2
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT seq, count(*) AS copies,
       count(DISTINCT (ts, method, path, "authorization", content_type, body)) = 1 AS identical
FROM http_requests GROUP BY seq HAVING count(*) >= 2
"""

LATE_LOG_ROWS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM http_requests),
w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior_max_ts FROM r)
SELECT seq, ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM w WHERE ts < prior_max_ts
"""

SNAPSHOT_COUNTS_SQL = """
SELECT 'products' AS collection, count(*) AS rows,
       count(*) FILTER (WHERE name IS NULL OR price IS NULL OR productImage IS NULL) AS violations
FROM product_docs
UNION ALL
SELECT 'shop_orders', count(*), count(*) FILTER (WHERE product IS NULL) FROM order_docs
UNION ALL
SELECT 'users', count(*), count(*) FILTER (WHERE email IS NULL OR password IS NULL) FROM user_docs
"""
