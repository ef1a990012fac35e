"""The masked request log, and imports of JSON dumps with broken lines.

All requests and accounts are made up for the tests.
"""

import glob
import json
import re

import pandas as pd
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.functions.masking import prune_form, prune_json
from shopframe.plans import writes
from tests import model as M
from tests.test_requests import case


def test_fields_are_pruned_at_any_depth():
    body = {"a": [{"Email": "x", "b": {"PASSWORD": 1, "c": [1.5, None, "é"]}}], "email": {"x": 1}, "emails": 2, "n": 10 ** 30}
    assert json.loads(prune_json(json.dumps(body))) == {"a": [{"b": {"c": [1.5, None, "é"]}}], "emails": 2, "n": 10 ** 30}
    assert json.loads(prune_json("[" + "9" * 5000 + "]")) == [float("inf")]
    form = [{"k": k, "v": v} for k, v in [("a", "1"), ("a", "2"), ("b", ""), ("eMail", "x"), ("user[password]", "y")]]
    assert json.loads(prune_form(form)) == {"a": ["1", "2"], "b": ""}


def _read_body(request):
    """The parsed body, with form fields sent once as plain strings."""
    if request.kind == "form":
        return {k: v[0] if len(v) == 1 else v for k, v in request.body.items()}
    return request.body if request.kind == "json" else None


def _pruned(value):
    if isinstance(value, dict):
        return {k: _pruned(v) for k, v in value.items() if k.lower() not in ("email", "password")}
    return [_pruned(v) for v in value] if isinstance(value, list) else value


def test_masked_log(spark, case):
    data_dir, reqs = case
    got = {r.seq: r for r in writes.mask_request_log(spark, data_dir).collect()}
    assert len(got) == len(reqs)
    tokens = {}
    for r in reqs:
        row = got[r.seq]
        assert (row.method, row.path, row.content_type) == (r.method, r.path, r.content_type)
        assert row.user_id == (r.claims.get("userId") if r.allowed else None)
        assert (None if row.body is None else json.loads(row.body)) == _pruned(_read_body(r))
        email = M.string_or_none(r.field("email")) if r.kind in ("json", "form") else None
        assert (row.email_token is None) == (email is None)
        if email is not None:
            assert tokens.setdefault(email, row.email_token) == row.email_token
    assert len(set(tokens.values())) == len(tokens) > 0
    text = "\n".join(str(r.body) for r in got.values())
    assert not any(e and "@" in e and e in text for e in tokens) and not re.search(r"eyJ[\w-]+\.", text)


def test_dumps_are_loaded_and_broken_lines_set_aside(spark, tmp_path):
    key, other = "a" * 24, "b" * 24
    dumps = {
        "product_docs": ['{"_id":{"$oid":"%s"},"name":" Müg ","price":{"$numberDouble":"NaN"},"productImage":null,"__v":0}' % key,
                         "", '{"_id":{"$oid":"%s"},"na' % other],
        "order_docs": ['{"_id":{"$oid":"%s"},"product":{"$oid":"%s"},"quantity":2,"__v":0}' % (other, key), "nonsense"],
        "user_docs": ['{"_id":{"$oid":"%s"},"email":"Ann@example.com","password":"made-up-hash"}' % key, '{"_id":'],
    }
    for name, lines in dumps.items():
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    before = set(glob.glob(f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/shopframe-runs/import-*"))
    rows = writes.import_document_dumps(spark, str(tmp_path)).toPandas().astype(object)
    got = {tuple(None if pd.isna(v) else v for v in r) for r in rows.itertuples(index=False)}
    assert got == {("products", key, " Müg ", None, None, None, None, None), ("shop_orders", other, None, None, None, key, 2.0, None),
                   ("users", key, None, None, None, None, None, "Ann@example.com")}
    (root,) = set(glob.glob(f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/shopframe-runs/import-*")) - before
    aside = {tuple(r) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert aside == {("products", dumps["product_docs"][2]), ("shop_orders", "nonsense"), ("users", '{"_id":')}
    users = spark.read.schema(schemas.USERS).parquet(f"{root}/users/readable=true")
    assert users.where(F.col("password") == "made-up-hash").count() == 1
