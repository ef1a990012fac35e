"""Routing of logged requests to the shop's endpoint actions.

The route table is expressed as column conditions, so classification is a
projection inside whole-stage code generation with no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions whose endpoint requires a valid token.
TOKEN_ACTIONS = (
    "create_products", "update_products", "delete_products",
    "list_orders", "create_orders", "get_orders", "delete_orders",
    "delete_users",
)

# Actions that change a stored collection when they succeed.
MUTATION_ACTIONS = (
    "create_products", "update_products", "delete_products",
    "create_orders", "delete_orders",
    "signup_users", "delete_users",
)

# (method, route pattern on the lower-cased route path, action).  A pattern
# with a group takes its target id from that path segment.
ENDPOINTS = (
    ("GET", r"^/products$", "list_products"),
    ("POST", r"^/products$", "create_products"),
    ("GET", r"^/products/[^/]+$", "get_products"),
    ("PATCH", r"^/products/[^/]+$", "update_products"),
    ("DELETE", r"^/products/[^/]+$", "delete_products"),
    ("GET", r"^/orders$", "list_orders"),
    ("POST", r"^/orders$", "create_orders"),
    ("GET", r"^/orders/[^/]+$", "get_orders"),
    ("DELETE", r"^/orders/[^/]+$", "delete_orders"),
    ("POST", r"^/user/signup$", "signup_users"),
    ("POST", r"^/user/login$", "verify_logins"),
    ("DELETE", r"^/user/[^/]+$", "delete_users"),
)


def bare_path(path: Column) -> Column:
    """Path without query string and without one trailing slash (unless '/')."""
    p = F.split_part(path, F.lit("?"), F.lit(1))
    return F.when((p != "/") & p.endswith("/"), p.substr(F.lit(1), F.length(p) - 1)).otherwise(p)


def route_path(path: Column) -> Column:
    """Lower-cased bare path: the form routes are matched against."""
    return F.lower(bare_path(path))


def action(method: Column, rp: Column) -> Column:
    """Endpoint action, 'options', 'static' or 'no_route', from the method and
    the route path (see ``route_path``)."""
    expr = F.when(method == "OPTIONS", F.lit("options"))
    for verb, pattern, name in ENDPOINTS:
        expr = expr.when((method == verb) & rp.rlike(pattern), F.lit(name))
    expr = expr.when((method == "GET") & rp.startswith("/uploads/"), F.lit("static"))
    return expr.otherwise(F.lit("no_route"))


def target_id(act: Column, bare: Column) -> Column:
    """Id segment of an item route, exactly as sent (taken from the bare path),
    for item actions only."""
    seg = F.regexp_extract(bare, r"^/[^/]+/([^/]+)$", 1)
    item = act.isin("get_products", "update_products", "delete_products",
                    "get_orders", "delete_orders", "delete_users")
    return F.when(item, seg)


def needs_token(act: Column) -> Column:
    return act.isin(*TOKEN_ACTIONS)
