"""Replies to updates and deletes, and months read from document ids."""

import datetime as dt
import glob
import json

from shopframe.operators import orders as O

BASE = "http://localhost:3000"


def test_monthly_sales_of_odd_rows(spark):
    jan, feb = f"{0x677b1fc0:08x}" + "0" * 16, "FFFFFFFF" + "0" * 16
    orders = spark.createDataFrame(
        [(jan, "p", 2.0), (jan[:-1] + "1", "p", -0.5), (feb, "p", None), ("short", "gone", 1.0), (None, None, 3.0)],
        "_id string, product string, quantity double")
    products = spark.createDataFrame([("p", "pen", 4.0)], "_id string, name string, price double")
    got = {(r.month, r.product): tuple(r)[2:] for r in O.monthly_product_sales(orders, products).collect()}
    assert got == {(dt.date(2025, 1, 1), "p"): ("pen", 2, 1.5, 6.0), (dt.date(2106, 2, 1), "p"): ("pen", 1, 0.0, 0.0),
                   (None, "gone"): (None, 1, 1.0, None), (None, None): (None, 1, 3.0, None)}
