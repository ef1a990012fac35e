"""Jobs that need a product, or an account, as it stood at some request."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopframe.operators.timelines import first_after, latest_before, number_in_order
from shopframe.plans import writes
from tests import model as M
from tests.test_requests import case, check


@pytest.mark.parametrize("width", [7, 1000])
def test_ordered_passes_equal_brute_force(spark, width):
    r = random.Random(width)
    keys = ["hot"] * 8 + ["a", "b", None]
    seqs = r.sample(range(-1, 400), 300)
    rows = [(r.choice(keys), s) for s in seqs[:150]]
    events = [(r.choice(keys), s, r.choice([None, s]), r.choice([None, f"v{s}"])) for s in seqs[140:]]
    found = spark.createDataFrame(rows, "k string, seq long"), spark.createDataFrame(events, "k string, birth long, a long, b string")

    def known(k, s, field, sign):
        said = [(sign * e[1], e[field]) for e in events if k is not None and e[0] == k and sign * e[1] < sign * s and e[field] is not None]
        return max(said)[1] if said else None
    for op, sign in ((latest_before, 1), (first_after, -1)):
        got = {(x.k, x.seq): (x.a, x.b) for x in op(*found, "k", width).collect()}
        assert got == {(k, s): (known(k, s, 2, sign), known(k, s, 3, sign)) for k, s in rows}
    numbered = number_in_order(found[0].where("k is not null"), "k", "n", width).collect()
    assert all(x.n == sum(k == x.k and s <= x.seq for k, s in rows) for x in numbered)


def test_one_busy_key_is_spread_over_tasks(spark):
    rows = spark.range(40_000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"))
    events = rows.select("k", F.col("seq").alias("birth"), F.col("seq").alias("last")).where("birth % 3 = 0")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = latest_before(rows, events, "k", 1000).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sizes.sum() == 40_000 and sizes.max() < 20_000


def _same_price(a, b):
    return a == b or (pd.isna(a) and pd.isna(b))


def _prices_and_invoices(data_dir, reqs):
    """Walk through the log once, noting each new price and each order."""
    state, versions, invoices = M.Replay(), {}, []
    parts = pd.read_parquet(f"{data_dir}/upload_parts.parquet")
    for r in pd.read_parquet(f"{data_dir}/product_docs.parquet").itertuples(index=False):
        state.products[r._0] = {"name": r.name, "price": r.price}
        versions[r._0] = [[r.price, None, None]]
    for req in reqs:
        if not req.allowed or req.kind == "malformed":
            continue
        key = req.key()
        if req.action == "create_products":
            _, row = M.create_product(req, parts)
            if row:
                state.products[row["_id"]] = row
                versions[row["_id"]] = [[row["price"], req.seq, None]]
        elif req.action == "update_products":
            outcome, changes = M.patch_of(req)
            if outcome == "ok" and key in state.products:
                state.products[key] = {**state.products[key], **changes}
                if "price" in changes and not _same_price(changes["price"], versions[key][-1][0]):
                    versions[key][-1][2] = req.seq
                    versions[key].append([changes["price"], req.seq, None])
        elif req.action == "delete_products" and state.products.pop(key, None):
            versions[key][-1][2] = req.seq
        elif req.action == "create_orders":
            _, row = M.create_order(req, lambda p: p in state.products)
            if row:
                product, q = state.products[row["product"]], row["quantity"]
                price = product["price"]
                amount = None if pd.isna(q) or pd.isna(price) else q * price
                invoices.append((row["_id"], req.seq, req.ts, req.claims.get("userId"), req.claims.get("email"),
                                 row["product"], product["name"], price, q, amount))
    return [(k, i, *v) for k, vs in versions.items() for i, v in enumerate(vs, 1)], invoices


def test_price_history_and_invoices(spark, case):
    data_dir, reqs = case
    prices, invoices = _prices_and_invoices(data_dir, reqs)
    history = writes.price_history(spark, data_dir)
    check(history, prices)
    check(writes.invoice_logged_orders(spark, data_dir), invoices)
    after = writes.products_after_log(spark, data_dir).select("_id", "price")
    assert history.where("to_seq is null").select("product_id", "price").exceptAll(after).isEmpty()
