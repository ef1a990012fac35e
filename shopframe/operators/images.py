"""Upload screening, stored paths, the public upload folder and content checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.config import UPLOAD_LIMIT_BYTES
from shopframe.functions import images


def screen_uploads(parts: DataFrame) -> DataFrame:
    """Each file part with the first reason it is refused ('ok' when accepted)."""
    reason = images.screen_reason(F.col("mimetype"), F.col("size"))
    return parts.select("seq", "fieldname", "originalname", "mimetype", "size",
                        (reason == "ok").alias("accepted"), reason.alias("reason"))


def ingest_images(parts: DataFrame, requests: DataFrame) -> DataFrame:
    """Each file part with its request time and the path the upload would get.

    ``requests`` holds one row per seq; joining on seq reuses the partitioning
    of the log's dedupe.
    """
    r = requests.select("seq", "ts")
    j = parts.join(r, "seq", "left")
    return j.select("seq", "ts", "fieldname", "originalname", "mimetype", "size", "head",
                    images.stored_path(F.col("ts"), F.col("originalname")).alias("stored_path"))


def fetch_images(products: DataFrame, store: DataFrame) -> DataFrame:
    """Each product's image path resolved to the stored file, or flagged missing."""
    s = store.select(F.col("path").alias("productImage"), F.col("path").alias("found_path"),
                     "size", "mimetype", "head")
    j = products.select("_id", "productImage").join(s, "productImage", "left")
    return j.select("_id", "productImage", F.col("found_path").isNotNull().alias("found"),
                    "size", "mimetype", "head")


def missing_images(products: DataFrame, store: DataFrame) -> DataFrame:
    """Products whose image path is null ('no_path') or names no file ('no_file')."""
    paths = store.select(F.col("path").alias("productImage"))
    no_file = products.join(paths, "productImage", "left_anti")
    return no_file.select("_id", "productImage",
                          F.when(F.col("productImage").isNull(), F.lit("no_path"))
                          .otherwise(F.lit("no_file")).alias("reason"))


def orphan_uploads(store: DataFrame, products: DataFrame) -> DataFrame:
    """Stored files that no product references."""
    refs = products.select(F.col("productImage").alias("path")).where(F.col("path").isNotNull())
    return store.join(refs, "path", "left_anti").select("path", "size", "mtime")


def image_content_mismatch(store: DataFrame, parts: DataFrame) -> DataFrame:
    """Stored files and uploaded parts whose leading bytes contradict their declared type."""
    rows = store.select(F.lit("store").alias("source"), F.col("path").alias("ref"),
                        "mimetype", "head").unionByName(
        parts.select(F.lit("part").alias("source"), F.col("seq").cast("string").alias("ref"),
                     "mimetype", "head"))
    detected = images.detect_type(F.col("head"))
    declared = images.declared_type(F.col("mimetype"))
    mismatch = ~((detected == "empty") | F.coalesce(
        declared == F.concat(F.lit("image/"), detected), F.lit(False)))
    return rows.select("source", "ref", declared.alias("declared"), detected.alias("detected"),
                       mismatch.alias("mismatch")).where(F.col("mismatch"))


def upload_size_profile(parts: DataFrame) -> DataFrame:
    return parts.groupBy("mimetype").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("size").alias("bytes"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"),
        F.count(F.when(F.col("size") > UPLOAD_LIMIT_BYTES, True)).alias("over_limit"),
        F.count(F.when(F.col("size") == 0, True)).alias("empty"))


def upload_size_quantiles(parts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per declared type.

    ``percentile_approx`` returns sizes from the data with a rank error of at
    most n / accuracy, using a mergeable sketch per task.
    """
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    g = parts.groupBy("mimetype").agg(F.count(F.lit(1)).alias("parts"), q.alias("q"))
    return g.select("mimetype", "parts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


# Reference SQL (DuckDB, tables as views under their dump names) for the
# upload and image reports above, used to test them.
SCREENED_UPLOADS_SQL = """
SELECT seq, fieldname, originalname, mimetype, size, reason = 'ok' AS accepted, reason
FROM (SELECT *, CASE WHEN mimetype IS NULL OR mimetype NOT IN ('image/jpeg', 'image/png') THEN 'bad_type'
                     WHEN size > 5242880 THEN 'too_large' ELSE 'ok' END AS reason
      FROM upload_parts)
"""

UPLOADED_IMAGES_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM http_requests)
SELECT p.seq, r.ts, p.fieldname, p.originalname, p.mimetype, p.size, p.head,
       'uploads/' || strftime(r.ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' || p.originalname AS stored_path
FROM upload_parts p LEFT JOIN r USING (seq)
"""

PRODUCT_IMAGES_SQL = """
SELECT p._id, p.productImage, s.path IS NOT NULL AS found, s.size, s.mimetype, s.head
FROM product_docs p LEFT JOIN upload_store s ON s.path = p.productImage
"""

MISSING_IMAGES_SQL = """
SELECT _id, productImage, CASE WHEN productImage IS NULL THEN 'no_path' ELSE 'no_file' END AS reason
FROM product_docs p
WHERE productImage IS NULL
   OR NOT EXISTS (SELECT 1 FROM upload_store s WHERE s.path = p.productImage)
"""

ORPHAN_UPLOADS_SQL = """
SELECT path, size, mtime FROM upload_store s
WHERE NOT EXISTS (SELECT 1 FROM product_docs p WHERE p.productImage = s.path)
"""

CONTENT_MISMATCH_SQL = """
WITH files AS (
  SELECT 'store' AS source, path AS ref, mimetype, head FROM upload_store
  UNION ALL
  SELECT 'part' AS source, CAST(seq AS VARCHAR) AS ref, mimetype, head FROM upload_parts),
d AS (
  SELECT source, ref,
         CASE WHEN lower(mimetype) = 'image/jpg' THEN 'image/jpeg' ELSE lower(mimetype) END AS declared,
         CASE WHEN octet_length(head) = 0 THEN 'empty'
              WHEN hex(head) LIKE '89504E470D0A1A0A%' THEN 'png'
              WHEN hex(head) LIKE 'FFD8FF%' THEN 'jpeg'
              WHEN hex(head) LIKE '47494638%' THEN 'gif'
              WHEN hex(head) LIKE '52494646%' AND substr(hex(head), 17, 8) = '57454250' THEN 'webp'
              ELSE 'other' END AS detected
  FROM files)
SELECT source, ref, declared, detected, true AS mismatch FROM d
WHERE NOT (detected = 'empty' OR coalesce(declared = 'image/' || detected, false))
"""

UPLOAD_SIZE_PROFILE_SQL = """
SELECT mimetype, count(*) AS parts, sum(size) AS bytes, min(size) AS min_size, max(size) AS max_size,
       count(*) FILTER (WHERE size > 5242880) AS over_limit, count(*) FILTER (WHERE size = 0) AS empty
FROM upload_parts GROUP BY mimetype
"""
