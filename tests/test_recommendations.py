"""Recommended products: whole lists, no look at held-out orders, and better than popularity where taste exists."""

import random
from collections import Counter, defaultdict

from shopframe.operators.recommendations import recommend_with_backtest
from shopframe.sources.sinks import Materialiser


def _lists(spark, products, orders, folder):
    rows = recommend_with_backtest(spark.createDataFrame([(p,) for p in products], "_id string"),
                                   spark.createDataFrame(orders, "seq long, user_id string, product_id string"), Materialiser(str(folder)))
    found = defaultdict(dict)
    for r in rows.collect():
        assert r.rank not in found[r.list, r.user_id]
        found[r.list, r.user_id][r.rank] = r.product_id
    return {k: [v[i] for i in range(1, len(v) + 1)] for k, v in found.items()}


def test_recommendations(spark, tmp_path):
    r = random.Random(5)
    products = [f"p{i:02d}" for i in range(40)]
    # Made-up customers: each orders from one quarter of the products, but one ordered nearly everything.
    orders = [(c, products[r.randrange(10) + 10 * (c % 4)]) for c in range(800) for _ in range(r.randint(1, 9))]
    orders += [(999, p) for p in products[:37]]
    r.shuffle(orders)
    orders = [(i, f"c{c}", p) for i, (c, p) in enumerate(orders)]
    last = {c: (i, p) for i, c, p in orders}
    earlier = [o for o in orders if o[0] != last[o[1]][0]]
    got = _lists(spark, products, orders, tmp_path / "a")
    assert {c for kind, c in got if kind == "next"} == set(last)
    assert {c for kind, c in got if kind == "backtest"} == {c for _, c, _ in earlier}
    popular = [p for p, _ in sorted(Counter({p: 0 for p in products} | Counter(p for *_, p in earlier)).items(), key=lambda x: (-x[1], x[0]))]
    hits = plain = 0
    for (kind, c), found in got.items():
        owned = {p for _, who, p in (orders if kind == "next" else earlier) if who == c}
        assert len(set(found)) == len(found) == min(5, len(products) - len(owned)) and not owned & set(found)
        if kind == "backtest":
            hits += last[c][1] in found
            plain += last[c][1] in [p for p in popular if p not in owned][:5]
    assert hits > plain
    # Other products in the latest orders change no backtest list.
    moved = [(i, c, "p00" if i == last[c][0] else p) for i, c, p in orders]
    again = _lists(spark, products, moved, tmp_path / "b")
    assert {k: v for k, v in again.items() if k[0] == "backtest"} == {k: v for k, v in got.items() if k[0] == "backtest"}
