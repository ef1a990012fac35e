"""Companion products and demand forecasts."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pandas as pd
import pytest

from shopframe.operators.demand import also_bought, forecast_demand
from shopframe.plans import writes
from shopframe.sources.sinks import Materialiser
from tests import model as M
from tests.conftest import scale_dir
from tests.test_requests import case, check


def _companions(bought):
    """(product, rank, companion, customers) by counting every pair of every customer."""
    baskets = defaultdict(set)
    for customer, product in bought:
        if customer is not None:
            baskets[customer].add(product)
    pairs = Counter(pair for basket in baskets.values() for pair in permutations(sorted(basket), 2))
    lists = defaultdict(list)
    for (a, b), n in pairs.items():
        if n >= 2:
            lists[a].append((-n, b))
    return {(a, i, b, -n) for a, found in lists.items() for i, (n, b) in enumerate(sorted(found)[:5], 1)}


@pytest.mark.parametrize("most_paired", [3, 12, 1000])
def test_companions_equal_brute_force(spark, tmp_path, most_paired):
    r = random.Random(most_paired)
    products = [f"p{i:02d}" for i in range(60)]
    bought = [(f"c{c}", p) for c in range(50) for p in r.choices(products, [1 / (i + 1) for i in range(60)], k=r.randint(1, 8))]
    # A few customers order almost everything.
    bought += [(f"shop{i}", p) for i in range(3) for p in r.sample(products, 50)] + [(None, "p01"), (None, "p02")]
    df = spark.createDataFrame(bought, "customer string, product_id string")
    got = also_bought(df, Materialiser(str(tmp_path / "work")), most_paired)
    assert {tuple(x) for x in got.collect()} == _companions(bought)
    assert also_bought(df.where("false"), Materialiser(str(tmp_path / "none"))).count() == 0


def test_companions_in_the_log(spark, case):
    data_dir, reqs = case
    stored = pd.read_parquet(f"{data_dir}/product_docs.parquet").set_index("_id")["name"]
    bought = []
    for r in reqs:
        if r.action == "create_orders" and r.kind != "malformed" and r.allowed:
            _, row = M.create_order(r, lambda p: p in stored.index)
            if row:
                bought.append((r.claims.get("userId"), row["product"]))
    check(writes.also_bought(spark, data_dir), [(a, i, b, stored[b], n) for a, i, b, n in _companions(bought)])


def test_forecast_beats_repeating_the_last_weeks_and_sees_no_held_out_order(spark, tmp_path):
    data_dir = scale_dir("sf0.01")
    orders = pd.read_parquet(f"{data_dir}/order_docs.parquet")[["_id", "product", "quantity"]]
    got = writes.forecast_demand(spark, data_dir).toPandas().set_index("product_id")
    products = pd.read_parquet(f"{data_dir}/product_docs.parquet")["_id"]
    assert sorted(got.index) == sorted(products)
    day = orders["_id"].str[:8].map(lambda x: int(x, 16) // 86400)
    last = day.max()
    actual = orders[day > last - 28].groupby("product").size().reindex(products, fill_value=0)
    before = orders[(day > last - 56) & (day <= last - 28)].groupby("product").size().reindex(products, fill_value=0)
    assert (got.actual.reindex(products) == actual).all()
    assert (got.backtest.reindex(products) - actual).abs().sum() < (before - actual).abs().sum()
    assert (got[["backtest", "forecast"]] >= 0).all(axis=None)
    # The same backtest when every held-out order goes to one product.
    moved = orders.assign(product=orders["product"].where(day <= last - 28, products[0]))
    stored = spark.read.parquet(f"{data_dir}/product_docs.parquet")
    other = forecast_demand(stored, spark.createDataFrame(moved), Materialiser(str(tmp_path / "work"))).toPandas().set_index("product_id")
    assert (other.backtest - got.backtest).abs().max() < 1e-9
    none = forecast_demand(stored, spark.createDataFrame(moved).where("false"), Materialiser(str(tmp_path / "none")))
    assert none.count() == len(products)
