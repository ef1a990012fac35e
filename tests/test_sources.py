"""Collections read from JSON-lines document dumps equal the Parquet dumps."""

import os

from pyspark.sql import functions as F

from shopframe.sources import tables
from tests.compare import spark_rows
from tests.conftest import scale_dir


def _wrapped(c, key):
    return F.when(c.isNotNull(), F.struct(c.alias(key)))


def test_orders_round_trip_through_extended_json(spark, tmp_path):
    src = scale_dir("sf0.001")
    orders = tables.read_collection(spark, src, "shop_orders")
    # Ids and numbers wrapped in nested objects, the way a document store export writes them.
    docs = orders.select(F.to_json(F.struct(
        _wrapped(F.col("_id"), "$oid").alias("_id"),
        _wrapped(F.col("product"), "$oid").alias("product"),
        _wrapped(F.col("quantity").cast("string"), "$numberDouble").alias("quantity"),
        F.lit(0).alias("__v"))).alias("value"))
    out = str(tmp_path / "dump")
    docs.write.text(os.path.join(out, "order_docs.json"))
    back = tables.read_collection(spark, out, "shop_orders", fmt="json")
    assert back.columns == orders.columns
    assert spark_rows(back) == spark_rows(orders)


def test_products_dump_with_odd_values(spark, tmp_path):
    path = tmp_path / "product_docs.json"
    path.write_text("\n".join([
        '{"_id": {"$oid": "65a1b2c3d4e5f60718293a4b"}, "name": "mug", "price": {"$numberDouble": "12.5"}, '
        '"productImage": "uploads/a.png", "__v": 0}',
        '{"_id": "65a1b2c3d4e5f60718293a4c", "name": null, "price": 7}',
        '{"_id": "65a1b2c3d4e5f60718293a4d", "name": {"en": "cup"}, "price": "n/a", "productImage": 3}',
        '{"_id": "65a1b2c3d4e5f60718293a4e", "price": {"$numberInt": "-4"}}',
    ]) + "\n")
    got = tables.read_collection(spark, str(tmp_path), "products", fmt="json")
    rows = {r["_id"]: r.asDict() for r in got.collect()}
    assert rows["65a1b2c3d4e5f60718293a4b"] == {
        "_id": "65a1b2c3d4e5f60718293a4b", "name": "mug", "price": 12.5,
        "productImage": "uploads/a.png"}
    assert rows["65a1b2c3d4e5f60718293a4c"]["name"] is None
    assert rows["65a1b2c3d4e5f60718293a4c"]["price"] == 7.0
    assert rows["65a1b2c3d4e5f60718293a4d"]["name"] == '{"en": "cup"}'
    assert rows["65a1b2c3d4e5f60718293a4d"]["price"] is None
    assert rows["65a1b2c3d4e5f60718293a4d"]["productImage"] == "3"
    assert rows["65a1b2c3d4e5f60718293a4e"]["price"] == -4.0
    assert rows["65a1b2c3d4e5f60718293a4e"]["productImage"] is None


def test_users_dump_keeps_emails_byte_for_byte(spark, tmp_path):
    # Accounts and hashes made up for the test.
    path = tmp_path / "user_docs.json"
    path.write_text("\n".join([
        '{"_id": {"$oid": "65a1b2c3d4e5f60718293a50"}, "email": " Ann@Example.com ", '
        '"password": "scrypt$16$8$1$00$11", "__v": {"$numberInt": "0"}}',
        '{"_id": "65a1b2c3d4e5f60718293a51", "email": "ann@example.com", "password": {"bad": true}}',
        '{"_id": "65a1b2c3d4e5f60718293a52", "email": null, "extra": [1, 2]}',
    ]) + "\n")
    got = tables.read_collection(spark, str(tmp_path), "users", fmt="json")
    assert got.columns == ["_id", "email", "password"]
    rows = {r["_id"]: (r["email"], r["password"]) for r in got.collect()}
    assert rows == {
        "65a1b2c3d4e5f60718293a50": (" Ann@Example.com ", "scrypt$16$8$1$00$11"),
        "65a1b2c3d4e5f60718293a51": ("ann@example.com", '{"bad": true}'),
        "65a1b2c3d4e5f60718293a52": (None, None),
    }
