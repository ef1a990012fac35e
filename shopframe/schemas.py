"""Declared schemas of the stored collections, the request log and uploads.

Schemas are fixed by the application and never inferred.  The object mapper's
version counter ``__v`` is read from dumps when present but never kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("productImage", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
])

USERS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
])

UPLOAD_STORE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("mimetype", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("head", T.BinaryType()),
    T.StructField("mtime", T.TimestampType()),
])

HTTP_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("authorization", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

UPLOAD_PARTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("fieldname", T.StringType()),
    T.StructField("originalname", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("mimetype", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("head", T.BinaryType()),
])

# Stored collections: table name in a dump folder -> (collection, schema).
COLLECTIONS = {
    "products": ("product_docs", PRODUCTS),
    "shop_orders": ("order_docs", SHOP_ORDERS),
    "users": ("user_docs", USERS),
}

# Required fields per collection, as declared by the models.
REQUIRED_FIELDS = {
    "products": ("name", "price", "productImage"),
    "shop_orders": ("product",),
    "users": ("email", "password"),
}
