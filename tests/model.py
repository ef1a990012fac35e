"""A plain-Python, row-by-row model of the shop's request handling.

It reads the tables with pandas, walks the distinct requests in seq order and
applies the rules one request at a time, as the shop's server would.  Tests
compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import math
import re
import urllib.parse
from dataclasses import dataclass, field
from urllib.parse import unquote_plus

import pandas as pd

HEX24 = re.compile(r"\A[0-9a-fA-F]{24}\Z")
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
EMAIL = re.compile(r"[a-z0-9!#$%&'*+/=?^_`{|}~-]@[a-z0-9]([a-z0-9-]*[a-z0-9])?\.[a-z0-9]")
ITEM = {"get_products", "update_products", "delete_products", "get_orders", "delete_orders",
        "delete_users"}
TOKEN = {"create_products", "update_products", "delete_products", "list_orders", "create_orders",
         "get_orders", "delete_orders", "delete_users"}
ABSENT = object()


def md5_id(collection: str, seq: int) -> str:
    return hashlib.md5(f"{collection}:{seq}".encode()).hexdigest()[:24]


def bare_path(path: str) -> str:
    p = path.split("?", 1)[0]
    if p != "/" and p.endswith("/"):
        p = p[:-1]
    return p


def classify(method: str, path: str) -> tuple[str, str | None]:
    bp = bare_path(path)
    rp = bp.lower()
    seg = rp.split("/")
    one = len(seg) == 3 and seg[2] != ""
    if method == "OPTIONS":
        act = "options"
    elif rp == "/products" and method in ("GET", "POST"):
        act = {"GET": "list_products", "POST": "create_products"}[method]
    elif one and seg[1] == "products" and method in ("GET", "PATCH", "DELETE"):
        act = {"GET": "get_products", "PATCH": "update_products", "DELETE": "delete_products"}[method]
    elif rp == "/orders" and method in ("GET", "POST"):
        act = {"GET": "list_orders", "POST": "create_orders"}[method]
    elif one and seg[1] == "orders" and method in ("GET", "DELETE"):
        act = {"GET": "get_orders", "DELETE": "delete_orders"}[method]
    elif rp == "/user/signup" and method == "POST":
        act = "signup_users"
    elif rp == "/user/login" and method == "POST":
        act = "verify_logins"
    elif one and seg[1] == "user" and method == "DELETE":
        act = "delete_users"
    elif method == "GET" and rp.startswith("/uploads/"):
        act = "static"
    else:
        act = "no_route"
    target = bp.split("/")[2] if act in ITEM else None
    return act, target


def _no_constants(_):
    raise ValueError("not JSON")


def parse_body(content_type, body):
    """(kind, value): value is the parsed JSON, a form dict, or None."""
    if body is None or body == "":
        return "none", None
    ct = (content_type or "").lower()
    if ct.startswith("application/json"):
        if body.lstrip(" \t\n\r")[:1] not in ("{", "["):
            return "malformed", None
        try:
            return "json", json.loads(body, parse_constant=_no_constants)
        except ValueError:
            return "malformed", None
    if ct.startswith("application/x-www-form-urlencoded") or ct.startswith("multipart/form-data"):
        form: dict[str, list[str]] = {}
        for pair in body.split("&"):
            if pair == "":
                continue
            k, _, v = pair.partition("=")
            form.setdefault(unquote_plus(k), []).append(unquote_plus(v))
        return "form", form
    return "ignored", None


def get_field(kind, value, name):
    """ABSENT, or the value: str, number, bool, None, dict, list (form repeats are lists)."""
    if kind == "json" and isinstance(value, dict):
        return value.get(name, ABSENT)
    if kind == "form":
        vals = value.get(name)
        if not vals:
            return ABSENT
        return vals[0] if len(vals) == 1 else list(vals)
    return ABSENT


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def cast_number(v):
    """(ok, value)."""
    if v is ABSENT or v is None:
        return True, None
    if is_number(v):
        return True, float(v)
    if isinstance(v, str):
        if v.strip(" \t\n\r") == "":
            return True, None
        if DECIMAL.match(v):
            return True, float(v.strip())
    return False, None


def b64url(s: str) -> bytes:
    return base64.urlsafe_b64decode(s + "=" * (-len(s) % 4))


def check_token(auth, ts, key: bytes):
    """(reason, claims): reason None when allowed."""
    if auth is None:
        return "missing", None
    words = auth.split(" ")
    if len(words) < 2 or words[1] == "":
        return "missing", None
    parts = words[1].split(".")
    if len(parts) != 3:
        return "malformed", None
    try:
        header = json.loads(b64url(parts[0]).decode("utf-8"))
        payload = json.loads(b64url(parts[1]).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "malformed", None
    digest = hmac.new(key, f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    expected = base64.urlsafe_b64encode(digest).rstrip(b"=").decode()
    if expected != parts[2] or not isinstance(header, dict) or header.get("alg") != "HS256":
        return "bad_signature", None
    exp = payload.get("exp") if isinstance(payload, dict) else None
    if not is_number(exp) or math.floor(ts.timestamp()) >= exp:
        return "expired", None
    return None, payload


@dataclass
class Request:
    seq: int
    ts: pd.Timestamp
    method: str
    path: str
    action: str
    target: str | None
    content_type: str | None
    kind: str
    body: object
    reason: str | None
    claims: dict | None

    @property
    def allowed(self) -> bool:
        return self.reason is None

    def field(self, name):
        return get_field(self.kind, self.body, name)

    def key(self) -> str | None:
        return self.target.lower() if self.target and HEX24.match(self.target) else None


def load_requests(data_dir: str, key: str) -> list[Request]:
    raw = pd.read_parquet(f"{data_dir}/http_requests.parquet").drop_duplicates("seq")
    raw = raw.sort_values("seq")
    out = []
    for r in raw.itertuples(index=False):
        act, target = classify(r.method, r.path)
        kind, body = parse_body(r.content_type, r.body)
        reason, claims = check_token(r.authorization, r.ts, key.encode())
        out.append(Request(int(r.seq), r.ts, r.method, r.path, act, target, r.content_type, kind,
                           body, reason, claims))
    return out


def string_or_none(v):
    return v if isinstance(v, str) else None


# Products ---------------------------------------------------------------

def product_check(req: Request):
    """(name, price, errors) of a product creation request."""
    name = req.field("name")
    ok, price = cast_number(req.field("price"))
    name_fail = name is ABSENT or name is None or name == "" or isinstance(name, (dict, list))
    price_fail = not ok or price is None
    errors = (["name"] if name_fail else []) + (["price"] if price_fail else [])
    name_out = name if isinstance(name, str) else None
    return name_out, price if ok else None, errors


def iso_path(ts: pd.Timestamp, originalname: str) -> str:
    t = ts.tz_convert("UTC") if ts.tzinfo else ts
    return "uploads/" + t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z" + originalname


def create_product(req: Request, parts: pd.DataFrame):
    mine = parts[parts.seq == req.seq]
    json_body = (req.content_type or "").lower().startswith("application/json")
    name, price, errors = product_check(req)
    if not (not json_body and len(mine) == 1 and mine.iloc[0].fieldname == "productImage"
            and mine.iloc[0].mimetype in ("image/jpeg", "image/png")):
        return "image_missing", None
    part = mine.iloc[0]
    if part["size"] > 5242880:
        return "image_too_large", None
    if errors:
        return "invalid", None
    return "created", {"_id": md5_id("products", req.seq), "name": name, "price": price,
                       "productImage": iso_path(req.ts, part.originalname)}


def patch_of(req: Request):
    """(outcome, {field: value}) of a patch request under the update rules."""
    pid = req.key()
    if pid is None:
        return "invalid_id", {}
    body = req.body
    if req.kind != "json" or not isinstance(body, list) or not all(isinstance(e, dict) for e in body):
        return "invalid", {}
    last = {}
    for e in body:
        prop = e.get("propName")
        if isinstance(prop, str):
            last[prop] = e.get("value")
    changes = {}
    if "price" in last:
        ok, val = cast_number(last["price"])
        if not ok or (isinstance(last["price"], str) and val is None):
            return "invalid", {}
        changes["price"] = val
    if "_id" in last and last["_id"] != pid:
        return "invalid", {}
    for f in ("name", "productImage"):
        if f in last:
            v = last[f]
            changes[f] = v if isinstance(v, str) or v is None else json.dumps(v)
    return "ok", changes


# Orders -----------------------------------------------------------------

def order_check(req: Request):
    """(product_id, quantity, has_quantity, error)."""
    pid = req.field("productId")
    qty = req.field("quantity")
    pid_ok = isinstance(pid, str) and bool(HEX24.match(pid))
    ok, q = cast_number(qty)
    has_q = qty is not ABSENT
    error = None
    if pid is not ABSENT and not pid_ok:
        error = "invalid_id"
    elif not ok:
        error = "invalid"
    return (pid.lower() if pid_ok else None), (q if has_q else 1.0), has_q, error


def create_order(req: Request, exists) -> tuple[str, dict | None]:
    pid, q, _, error = order_check(req)
    if error == "invalid_id":
        return "invalid_id", None
    if pid is None or not exists(pid):
        return "product_not_found", None
    if error == "invalid":
        return "invalid", None
    return "created", {"_id": md5_id("shop_orders", req.seq), "product": pid, "quantity": q}


# Accounts -----------------------------------------------------------------

def verify(stored: str, password) -> bool:
    if not isinstance(password, str) or stored is None:
        return False
    parts = stored.split("$")
    if len(parts) != 6 or parts[0] != "scrypt":
        return False
    try:
        got = hashlib.scrypt(password.encode(), salt=bytes.fromhex(parts[4]), n=int(parts[1]),
                             r=int(parts[2]), p=int(parts[3]), dklen=len(bytes.fromhex(parts[5])))
    except ValueError:
        return False
    return got == bytes.fromhex(parts[5])


def signup_valid(req: Request) -> bool:
    email, pw = req.field("email"), req.field("password")
    return isinstance(email, str) and isinstance(pw, str) and bool(EMAIL.search(email))


@dataclass
class Replay:
    products: dict = field(default_factory=dict)
    orders: dict = field(default_factory=dict)
    users: dict = field(default_factory=dict)
    outcomes: dict = field(default_factory=dict)
    born: dict = field(default_factory=dict)     # (collection, _id) -> seq of the creating request
    died: dict = field(default_factory=dict)     # (collection, _id) -> seq of the removing delete
    emails: dict = field(default_factory=dict)   # _id -> e-mail of every account ever present
    statuses: dict = field(default_factory=dict)  # seq -> (HTTP status, outcome)
    created: dict = field(default_factory=dict)   # (collection, _id) -> fields at creation
    order_products: dict = field(default_factory=dict)  # _id -> product of every order ever present


def replay(data_dir: str, reqs: list[Request]) -> Replay:
    """Apply every mutation request in seq order, one at a time."""
    parts = pd.read_parquet(f"{data_dir}/upload_parts.parquet")
    st = Replay()
    for r in pd.read_parquet(f"{data_dir}/product_docs.parquet").itertuples(index=False):
        st.products[r._0] = {"name": r.name, "price": r.price, "productImage": r.productImage}
    for r in pd.read_parquet(f"{data_dir}/order_docs.parquet").itertuples(index=False):
        st.orders[r._0] = {"product": r.product, "quantity": r.quantity}
    for r in pd.read_parquet(f"{data_dir}/user_docs.parquet").itertuples(index=False):
        st.users[r._0] = r.email
    st.emails.update(st.users)
    st.order_products.update({k: v["product"] for k, v in st.orders.items()})
    hashes = dict(zip(pd.read_parquet(f"{data_dir}/user_docs.parquet")["_id"],
                      pd.read_parquet(f"{data_dir}/user_docs.parquet")["password"]))
    plains = {}
    files = set(pd.read_parquet(f"{data_dir}/upload_store.parquet")["path"])
    for req in reqs:
        a = req.action
        pre = pre_handler_status(req, files)
        if pre is not None:
            st.statuses[req.seq] = pre
        elif a in ("list_products", "list_orders"):
            st.statuses[req.seq] = (200, "ok")
        elif a in ("get_products", "get_orders"):
            items = st.products if a == "get_products" else st.orders
            st.statuses[req.seq] = ((500, "invalid_id") if req.key() is None
                                    else (200, "ok") if req.key() in items else (404, "not_found"))
        elif a == "verify_logins":
            email, pw = req.field("email"), req.field("password")
            holder = next((k for k, e in st.users.items() if isinstance(email, str) and e == email), None)
            ok = holder is not None and isinstance(pw, str) and (
                plains[holder] == pw if holder in plains else verify(hashes.get(holder), pw))
            st.statuses[req.seq] = (200, "ok") if ok else (401, "auth_failed")
        if a == "signup_users" and req.kind != "malformed":
            email = req.field("email")
            if isinstance(email, str) and email in st.users.values():
                st.outcomes[req.seq] = "mail_exists"
            elif signup_valid(req):
                st.users[md5_id("users", req.seq)] = email
                st.born[("users", md5_id("users", req.seq))] = req.seq
                st.emails[md5_id("users", req.seq)] = email
                plains[md5_id("users", req.seq)] = req.field("password")
                st.outcomes[req.seq] = "created"
            else:
                st.outcomes[req.seq] = "invalid"
        if not req.allowed or req.kind == "malformed":
            continue
        if a == "create_products":
            outcome, row = create_product(req, parts)
            st.outcomes[req.seq] = outcome
            if row:
                st.born[("products", row["_id"])] = req.seq
                st.created[("products", row["_id"])] = dict(row)
                if row.get("productImage"):
                    files.add(row["productImage"])
                st.products[row.pop("_id")] = row
        elif a == "update_products":
            outcome, changes = patch_of(req)
            st.outcomes[req.seq] = outcome
            if outcome == "ok" and req.key() in st.products:
                st.products[req.key()].update(changes)
        elif a == "delete_products":
            st.outcomes[req.seq] = "ok" if req.key() else "invalid_id"
            if req.key() in st.products:
                st.died[("products", req.key())] = req.seq
            st.products.pop(req.key(), None)
        elif a == "create_orders":
            outcome, row = create_order(req, lambda p: p in st.products)
            st.outcomes[req.seq] = outcome
            if row:
                st.born[("orders", row["_id"])] = req.seq
                st.created[("orders", row["_id"])] = dict(row)
                st.order_products[row["_id"]] = row["product"]
                st.orders[row.pop("_id")] = row
        elif a == "delete_orders":
            st.outcomes[req.seq] = "ok" if req.key() else "invalid_id"
            if req.key() in st.orders:
                st.died[("orders", req.key())] = req.seq
            st.orders.pop(req.key(), None)
        elif a == "delete_users":
            st.outcomes[req.seq] = "ok" if req.key() else "invalid_id"
            if req.key() in st.users:
                st.died[("users", req.key())] = req.seq
            st.users.pop(req.key(), None)
    for seq, outcome in st.outcomes.items():
        if seq not in st.statuses:
            st.statuses[seq] = (HANDLER_STATUS.get(outcome, 500), outcome)
    return st


# HTTP status of a handler outcome; any other outcome is a 500.
HANDLER_STATUS = {"created": 201, "ok": 200, "mail_exists": 409, "product_not_found": 404,
                  "not_found": 404, "auth_failed": 401}

TOKEN_ACTIONS = {"create_products", "update_products", "delete_products", "list_orders",
                 "create_orders", "get_orders", "delete_orders", "delete_users"}


def decode_path(p: str) -> str:
    if re.search(r"%(?![0-9A-Fa-f]{2})", p):
        return p
    try:
        return urllib.parse.unquote(p, errors="strict")
    except UnicodeDecodeError:
        return p


def pre_handler_status(req: Request, files: set):
    """Status decided before any handler runs, or None."""
    if req.action == "static":
        folder, _, name = decode_path(bare_path(req.path)[1:]).partition("/")
        if f"{folder.lower()}/{name}" in files:
            return 200, "served"
    if req.kind == "malformed":
        return 400, "bad_body"
    if req.action == "options":
        return 200, "options"
    if req.action in ("no_route", "static"):
        return 404, "no_route"
    if req.action in TOKEN_ACTIONS and not req.allowed:
        return 401, req.reason
    return None
