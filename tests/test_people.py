"""Jobs about customers and account holders, against a walk through the log one request at a time."""

import base64
import json
import math
import random
import unicodedata
from collections import Counter, defaultdict
from types import SimpleNamespace

import pandas as pd
import pytest

from shopframe.config import DEFAULT_TOKEN_KEY
from shopframe.functions.words import folded_words
from shopframe.operators.customers import score_by_rank
from shopframe.plans import writes
from shopframe.sources.sinks import Materialiser
from tests import model as M
from tests.test_requests import SCALES, check, scale_dir, table


def _same(a, b):
    return a == b or (pd.isna(a) and pd.isna(b))


def _walk(data_dir, reqs):
    """The collections before and after the log, each effective change and each order placed."""
    parts = table("upload_parts", data_dir)
    fields = {"products": ("name", "price", "productImage"), "shop_orders": ("product", "quantity"), "users": ("email",)}
    names = {"products": "product_docs", "shop_orders": "order_docs", "users": "user_docs"}
    state = {c: {r["_id"]: {f: r[f] for f in fields[c]} for r in table(names[c], data_dir).to_dict("records")} for c in names}
    before = {c: {k: dict(v) for k, v in rows.items()} for c, rows in state.items()}
    changes, placed = [], []
    for r in reqs:
        if r.kind == "malformed":
            continue
        users, made = set(state["users"]), None
        if r.action == "signup_users":
            email = r.field("email")
            if M.signup_valid(r) and email not in [u["email"] for u in state["users"].values()]:
                state["users"][M.md5_id("users", r.seq)] = {"email": email}
        if not r.allowed:
            continue
        if r.action == "create_products":
            _, row = M.create_product(r, parts)
            made = row and ("products", "create", row.pop("_id"), row)
        elif r.action == "create_orders":
            _, row = M.create_order(r, lambda p: p in state["products"])
            if row:
                made = ("shop_orders", "create", row.pop("_id"), row)
                factors = row["quantity"], state["products"][row["product"]]["price"]
                placed.append((made[2], r, math.nan if None in factors else math.prod(factors)))
        elif r.action == "update_products":
            outcome, new = M.patch_of(r)
            old = state["products"].get(r.key())
            if outcome == "ok" and old is not None:
                if any(not _same(old[f], v) for f, v in new.items()):
                    made = ("products", "update", r.key(), {**old, **new})
        elif r.action.startswith("delete_"):
            collection = {"delete_products": "products", "delete_orders": "shop_orders", "delete_users": "users"}[r.action]
            if state[collection].pop(r.key(), None) is not None:
                made = (collection, "delete", r.key(), None)
        if made:
            if made[3] is not None:
                state[made[0]][made[2]] = made[3]
            changes.append((r, *made[:3], r.claims.get("userId") in users))
    return SimpleNamespace(before=before, after=state, changes=changes, placed=placed, fields=fields)


@pytest.fixture(scope="module", params=SCALES)
def log(request):
    data_dir = scale_dir(request.param)
    reqs = M.load_requests(data_dir, DEFAULT_TOKEN_KEY)
    return data_dir, reqs, _walk(data_dir, reqs)


def _left_orders(walk):
    return [(k, r, amount) for k, r, amount in walk.placed if k in walk.after["shop_orders"]]


def test_scores_of_many_equal_and_few_other_values(spark, tmp_path):
    r = random.Random(3)
    values = [1.0] * 400 + [r.uniform(-5, 5) for _ in range(300)]
    r.shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    got = {x.v: x.s for x in score_by_rank(rows, "v", "s", Materialiser(str(tmp_path / "scores"))).collect()}
    assert got == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in set(values)}


def _login_email(r):
    return M.string_or_none(r.field("email")) if r.action in ("signup_users", "verify_logins") and r.kind in ("json", "form") else None


def _token_user(authorization):
    try:
        parts = authorization.split(" ")[1].split(".")
        return json.loads(base64.urlsafe_b64decode(parts[1] + "=" * (-len(parts[1]) % 4)))["userId"] if len(parts) == 3 else None
    except (AttributeError, IndexError, KeyError, TypeError, ValueError):
        return None


def test_search_index(spark, log):
    data_dir, _, _ = log
    places = defaultdict(list)
    for r in table("product_docs", data_dir).itertuples(index=False):
        text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", r.name or "").casefold())
        spaced = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
        for i, word in enumerate(filter(None, spaced.split(" ")), 1):
            places[word, r._0].append(i)
    names = Counter(word for word, _ in places)
    check(writes.build_search_index(spark, data_dir), [(w, k, at, names[w]) for (w, k), at in places.items()])


def test_words_do_not_depend_on_how_they_were_typed():
    assert folded_words("Mug M-101") == ["mug", "m", "101"]
    assert folded_words("Straße") == folded_words("ＳＴＲＡＳＳＥ") == ["strasse"]
    assert folded_words("café  茶杯") == folded_words("CAFÉ 茶杯") == ["café", "茶杯"]
    assert folded_words(" -- ") == folded_words("") == []
