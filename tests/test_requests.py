"""Request-driven jobs checked against the row-by-row model in tests/model.py."""

import json
import math
from collections import defaultdict

import pandas as pd
import pytest

from shopframe.config import DEFAULT_TOKEN_KEY
from shopframe.plans import reads, writes
from tests import model as M
from tests.compare import rows_of, spark_rows
from tests.conftest import scale_dir

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    data_dir = scale_dir(request.param)
    return data_dir, M.load_requests(data_dir, DEFAULT_TOKEN_KEY)


def table(name, data_dir):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def check(sdf, expected_rows):
    columns, got = spark_rows(sdf)
    want = rows_of(pd.DataFrame(expected_rows, columns=columns), columns)
    assert len(got) == len(want)
    assert got == want


def test_audit_access(spark, case):
    data_dir, reqs = case
    want = []
    for r in reqs:
        c = r.claims or {}
        ok = r.allowed
        want.append((r.seq, ok, c.get("email") if ok else None, c.get("userId") if ok else None,
                     c.get("iat") if ok else None, c.get("exp") if ok else None))
    check(reads.audit_access(spark, data_dir), want)


def test_denied_requests_by_reason(spark, case):
    data_dir, reqs = case
    counts = defaultdict(int)
    for r in reqs:
        if r.action in M.TOKEN and r.reason:
            counts[(r.action, r.reason)] += 1
    check(reads.denied_requests_by_reason(spark, data_dir), [(a, b, n) for (a, b), n in counts.items()])


def test_validate_product_requests(spark, case):
    data_dir, reqs = case
    want = []
    for r in reqs:
        if r.action == "create_products" and (r.kind == "form" or (r.kind == "json" and isinstance(r.body, dict))):
            name, price, errors = M.product_check(r)
            want.append((r.seq, name, price, errors))
    check(reads.validate_product_requests(spark, data_dir), want)


def test_validate_order_requests(spark, case):
    data_dir, reqs = case
    want = [(r.seq, *M.order_check(r)) for r in reqs
            if r.action == "create_orders" and r.kind != "malformed"]
    check(reads.validate_order_requests(spark, data_dir), want)


def test_check_product_refs(spark, case):
    data_dir, reqs = case
    ids = set(table("product_docs", data_dir)["_id"])
    want = []
    for r in reqs:
        if r.action == "create_orders" and r.kind != "malformed":
            pid = M.order_check(r)[0]
            if pid is not None:
                want.append((r.seq, pid, pid in ids))
    check(reads.check_product_refs(spark, data_dir), want)


def test_create_orders(spark, case):
    data_dir, reqs = case
    ids = set(table("product_docs", data_dir)["_id"])
    want = []
    for r in reqs:
        if r.action == "create_orders" and r.kind != "malformed" and r.allowed:
            outcome, row = M.create_order(r, lambda p: p in ids)
            row = row or {}
            want.append((r.seq, outcome, row.get("_id"), row.get("product"), row.get("quantity")))
    check(writes.create_orders(spark, data_dir), want)


def test_create_products(spark, case):
    data_dir, reqs = case
    parts = table("upload_parts", data_dir)
    want = []
    for r in reqs:
        if r.action == "create_products" and r.kind != "malformed" and r.allowed:
            outcome, row = M.create_product(r, parts)
            row = row or {}
            want.append((r.seq, outcome, row.get("_id"), row.get("name"), row.get("price"),
                         row.get("productImage")))
    check(writes.create_products(spark, data_dir), want)


def test_validate_signups_and_first_per_email(spark, case):
    data_dir, reqs = case
    want, cands = [], []
    for r in reqs:
        if r.action == "signup_users" and r.kind != "malformed":
            email = M.string_or_none(r.field("email"))
            want.append((r.seq, email, isinstance(r.field("password"), str),
                         bool(email and M.EMAIL.search(email))))
            if M.signup_valid(r):
                cands.append((r.seq, email))
    check(reads.validate_signups(spark, data_dir), want)
    first = {}
    for seq, email in sorted(cands):
        first.setdefault(email, seq)
    check(reads.first_per_email(spark, data_dir), [(s, e, first[e] == s) for s, e in cands])


def test_check_new_emails_and_find_users(spark, case):
    data_dir, reqs = case
    users = table("user_docs", data_dir)
    by_email = dict(zip(users.email, users["_id"]))
    want = []
    emails = set()
    for r in reqs:
        email = M.string_or_none(r.field("email"))
        if r.action == "signup_users" and r.kind != "malformed" and email is not None:
            want.append((r.seq, email, email in by_email))
        if r.action in ("signup_users", "verify_logins") and r.kind in ("json", "form") and email is not None:
            emails.add(email)
    check(reads.check_new_emails(spark, data_dir), want)
    check(reads.find_users(spark, data_dir), [(e, by_email.get(e)) for e in emails])


def _logins(data_dir, reqs):
    users = table("user_docs", data_dir)
    stored = dict(zip(users.email, zip(users["_id"], users.password)))
    out = []
    for r in reqs:
        if r.action == "verify_logins" and r.kind != "malformed":
            email = M.string_or_none(r.field("email"))
            hit = stored.get(email) if email is not None else None
            ok = bool(hit) and M.verify(hit[1], r.field("password"))
            iat = math.floor(r.ts.timestamp()) if ok else None
            out.append((r.seq, r.ts, email, "ok" if ok else "auth_failed", hit[0] if ok else None,
                        iat, iat + 3600 if ok else None))
    return out


def test_verify_logins(spark, case):
    data_dir, reqs = case
    want = [(s, e, o, u, i, x) for s, _, e, o, u, i, x in _logins(data_dir, reqs)]
    check(reads.verify_logins(spark, data_dir), want)


def test_login_reports(spark, case):
    data_dir, reqs = case
    logins = [row for row in _logins(data_dir, reqs) if row[2] is not None]
    known = set(table("user_docs", data_dir).email)
    per = {}
    windows = defaultdict(int)
    for seq, ts, email, outcome, *_ in logins:
        a = per.setdefault(email, [0, 0, ts, ts])
        a[0] += 1
        a[1] += outcome == "auth_failed"
        a[2], a[3] = min(a[2], ts), max(a[3], ts)
        if outcome == "auth_failed":
            start = pd.Timestamp(math.floor(ts.timestamp() / 600) * 600, unit="s", tz="UTC")
            windows[(email, start)] += 1
    check(reads.login_failures_per_email(spark, data_dir),
          [(e, a, f, t0, t1, e in known) for e, (a, f, t0, t1) in per.items()])
    check(reads.brute_force_windows(spark, data_dir),
          [(e, w, n) for (e, w), n in windows.items() if n >= 5])


def test_token_reports(spark, case):
    data_dir, reqs = case
    ids = set(table("user_docs", data_dir)["_id"])
    per_user, per_session = {}, {}
    for r in reqs:
        if not r.allowed:
            continue
        uid, iat = r.claims.get("userId"), r.claims.get("iat")
        u = per_user.setdefault(uid, [0, set(), r.ts, r.ts])
        s = per_session.setdefault((uid, iat), [r.claims.get("exp"), 0, r.ts, r.ts, set()])
        u[0] += 1
        u[1].add(r.action)
        u[2], u[3] = min(u[2], r.ts), max(u[3], r.ts)
        s[1] += 1
        s[2], s[3] = min(s[2], r.ts), max(s[3], r.ts)
        s[4].add(r.action)
    check(reads.token_usage_per_user(spark, data_dir),
          [(u, n, len(a), t0, t1, u in ids) for u, (n, a, t0, t1) in per_user.items()])
    check(reads.session_activity(spark, data_dir),
          [(u, i, x, n, t0, t1, len(a)) for (u, i), (x, n, t0, t1, a) in per_session.items()])


def test_get_products_and_orders(spark, case):
    data_dir, reqs = case
    prods = {r._0: r for r in table("product_docs", data_dir).itertuples(index=False)}
    orders = {r._0: r for r in table("order_docs", data_dir).itertuples(index=False)}
    want_p, want_o = [], []
    for r in reqs:
        if r.action == "get_products":
            k = r.key()
            p = prods.get(k) if k else None
            outcome = "invalid_id" if k is None else ("ok" if p else "not_found")
            want_p.append((r.seq, r.target, outcome, p._0 if p else None, p.name if p else None,
                           p.price if p else None, p.productImage if p else None,
                           "http://localhost:3000/products" if p else None))
        if r.action == "get_orders" and r.allowed:
            k = r.key()
            o = orders.get(k) if k else None
            outcome = "invalid_id" if k is None else ("ok" if o else "not_found")
            p = prods.get(o.product) if o is not None else None
            want_o.append((r.seq, outcome, o._0 if o else None, o.quantity if o else None,
                           p._0 if p else None, p.name if p else None, p.price if p else None,
                           p.productImage if p else None))
    check(reads.get_products(spark, data_dir), want_p)
    check(reads.get_orders(spark, data_dir), want_o)


def test_fold_patches(spark, case):
    data_dir, reqs = case
    last = {}
    for r in reqs:
        if r.action == "update_products" and r.key() and r.kind == "json" and isinstance(r.body, list) \
                and all(isinstance(e, dict) for e in r.body):
            for e in r.body:
                if e.get("propName") in ("name", "price", "productImage", "_id"):
                    last[(r.key(), e["propName"])] = (e.get("value"), r.seq)
    want = [(p, f, v, s) for (p, f), (v, s) in last.items()]
    columns, got = spark_rows(reads.fold_patches(spark, data_dir))
    parsed = sorted((p, f, M.json.loads(v), s) for p, f, v, s in got)
    assert parsed == sorted(want, key=lambda x: (x[0], x[1]))


def _state(data_dir, reqs, actions):
    return M.replay(data_dir, [r for r in reqs if r.action in actions])


def test_update_and_delete_products(spark, case):
    data_dir, reqs = case
    st = _state(data_dir, reqs, {"update_products"})
    check(writes.update_products(spark, data_dir),
          [(k, v["name"], v["price"], v["productImage"]) for k, v in st.products.items()])
    st = _state(data_dir, reqs, {"delete_products"})
    check(writes.delete_products(spark, data_dir),
          [(k, v["name"], v["price"], v["productImage"]) for k, v in st.products.items()])


def test_delete_orders_and_users(spark, case):
    data_dir, reqs = case
    st = _state(data_dir, reqs, {"delete_orders"})
    check(writes.delete_orders(spark, data_dir),
          [(k, v["product"], v["quantity"]) for k, v in st.orders.items()])
    st = _state(data_dir, reqs, {"delete_users"})
    check(writes.delete_users(spark, data_dir), list(st.users.items()))


def test_signup_users(spark, case):
    data_dir, reqs = case
    st = _state(data_dir, reqs, {"signup_users"})
    want = []
    for r in reqs:
        if r.action == "signup_users" and r.kind != "malformed":
            outcome = st.outcomes[r.seq]
            want.append((r.seq, M.string_or_none(r.field("email")), outcome,
                         M.md5_id("users", r.seq) if outcome == "created" else None))
    check(writes.signup_users(spark, data_dir), want)


def test_replay_after_log(spark, case):
    data_dir, reqs = case
    st = M.replay(data_dir, reqs)
    check(writes.products_after_log(spark, data_dir),
          [(k, v["name"], v["price"], v["productImage"]) for k, v in st.products.items()])
    check(writes.orders_after_log(spark, data_dir),
          [(k, v["product"], v["quantity"]) for k, v in st.orders.items()])
    check(writes.users_after_log(spark, data_dir), list(st.users.items()))


def test_lifetimes_after_log(spark, case):
    data_dir, reqs = case
    st = M.replay(data_dir, reqs)

    def span(coll, k):
        return st.born.get((coll, k)), st.died.get((coll, k))

    products = set(table("product_docs", data_dir)["_id"]) | {
        k for c, k in st.born if c == "products"}
    check(writes.product_lifetimes(spark, data_dir),
          [(k, *span("products", k)) for k in products])
    check(writes.order_lifetimes(spark, data_dir),
          [(k, p, *span("orders", k)) for k, p in st.order_products.items()])
    check(writes.account_lifetimes(spark, data_dir),
          [(k, e, *span("users", k)) for k, e in st.emails.items()])


def test_request_statuses(spark, case):
    data_dir, reqs = case
    st = M.replay(data_dir, reqs)
    assert len(st.statuses) == len(reqs)
    check(writes.request_statuses(spark, data_dir),
          [(r.seq, r.ts, r.action, *st.statuses[r.seq]) for r in reqs])


def test_statuses_per_action_daily(spark, case):
    data_dir, reqs = case
    st = M.replay(data_dir, reqs)
    counts = defaultdict(int)
    for r in reqs:
        day = r.ts.tz_convert("UTC").date() if r.ts.tzinfo else r.ts.date()
        counts[(day, r.action, st.statuses[r.seq][0])] += 1
    check(writes.statuses_per_action_daily(spark, data_dir),
          [(*k, n) for k, n in counts.items()])


def _json_value(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_export_receipts(spark, case):
    data_dir, reqs = case
    st = M.replay(data_dir, reqs)
    base = "http://localhost:3000"
    want = {}
    for (coll, k), row in st.created.items():
        seq = st.born[(coll, k)]
        if coll == "orders":
            want[seq] = ("create_orders", 201, {
                "message": "Order stored",
                "createdOrder": {"_id": k, "product": row["product"],
                                 "quantity": _json_value(row["quantity"])},
                "request": {"type": "GET", "url": f"{base}/orders/{k}"}})
        else:
            want[seq] = ("create_products", 201, {
                "message": "Created product successfully",
                "createdProduct": {"name": row["name"], "price": _json_value(row["price"]), "_id": k,
                                   "request": {"type": "GET", "url": f"{base}/products/{k}"}}})
    got = {r.seq: (r.action, r.status, json.loads(r.body))
           for r in writes.export_receipts(spark, data_dir).collect()}
    assert got == want
