"""Search, common lines and manifests, against brute force on small tables.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopframe.llm import line_dedup, merkle_manifest, ranked_search
from shopframe.llm.corpus import Workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _folder(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def _best_by_brute_force(docs, items):
    counted = [(i, Counter(map(_lower, TERM.findall(t or "")))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, terms in items.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, tmp_path, monkeypatch):
    r = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Élan", "漢字", "don't", "A_b", "x-Y"]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(r.choices(words, common, k=r.choice([0, 1, 5, 40, 400])))) for i in range(900)]
    docs += [(2000, None), (2001, ""), (2002, "..."), (3, docs[3][1]), (4, "w1 other"), (None, docs[5][1])]
    items = [(i, " ".join(r.sample(words, r.randint(1, 12)))) for i in range(25)]
    items += [(50, None), (51, ""), (52, "unheard"), (53, " ".join(words * 2 + [f"n{i}" for i in range(40)])), (0, "w59"), (None, "w2")]
    texts = defaultdict(set)
    for i, t in items:
        texts[i] |= set(map(_lower, TERM.findall(t or "")))
    want = _best_by_brute_force(docs, texts)
    folder = _folder(spark, tmp_path, documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))
    got = ranked_search.search_documents(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "FEWEST_SCORED", 1)
    frames = [spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    in_blocks = ranked_search.search(*frames, Workspace(spark, "test"), query_characters=400)
    assert sorted(map(tuple, in_blocks.collect()), key=str) == want
    for i in range(2):
        some = [f.where("false") if i == j else f for j, f in enumerate(frames)]
        assert ranked_search.search(*some, Workspace(spark, "test")).count() == 0


def _without_common_lines(docs):
    def keyed(text):
        return [(line, _lower(line.strip(" \t\n\v\f\r"))) for line in (text or "").split("\n")]
    holders = defaultdict(set)
    for i, t in docs:
        for _, key in keyed(t):
            if len(key) >= 40:
                holders[key].add(-1 if i is None else i)
    out = []
    for i, t in docs:
        lines = keyed(t)
        kept = [line for line, key in lines if len(holders[key]) < 5 or max(holders[key]) == i]
        out.append((i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    return sorted(out, key=str)


@pytest.mark.parametrize("lines_per_range", [line_dedup.LINES_PER_RANGE, 40])
def test_common_lines_equal_brute_force(spark, tmp_path, monkeypatch, lines_per_range):
    r = random.Random(2)
    shared = [f"{name} {'x' * n}" for name, n in (("Licence", 32), ("Menu", 34), ("MENU", 35), ("é", 38), ("漢", 60), ("Rare", 80))]
    docs = [(i, "\n".join(r.choice([r.choice(shared), "\t" + shared[0].upper() + " ", f"own {i} " + "y" * 40, "", "short"])
                          for _ in range(r.randint(0, 9)))) for i in range(120)]
    docs += [(i, "only this line stands in these documents, and nothing else") for i in range(200, 206)]
    docs += [(300, None), (301, ""), (None, shared[0]), (7, shared[0]), docs[9], (302, "z" * 100_000 + "\n" + shared[0])]
    monkeypatch.setattr(line_dedup.keep_bitmaps, "__defaults__", (40, 5, lines_per_range))
    folder = _folder(spark, tmp_path, documents=(docs, "doc_id long, text string"))
    got = line_dedup.remove_common_lines(spark, folder)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == _without_common_lines(docs)
    empty = _folder(spark, tmp_path / "empty", documents=([], "doc_id long, text string"))
    assert line_dedup.remove_common_lines(spark, empty).count() == 0


def test_layout_places_every_node_once_and_keeps_subtrees_together():
    for levels in range(1, 6):
        places = [p for depth in range(levels) for p in merkle_manifest.addresses(levels, depth)]
        assert sorted(places) == list(range(merkle_manifest.nodes_in(levels)))
    # Five levels: two on top, then each subtree of three levels in one piece.
    below = merkle_manifest.addresses(5, 4).reshape(64, 64)
    assert (below.max(axis=1) - below.min(axis=1) < merkle_manifest.nodes_in(3)).all()


def _tree(nodes):
    """The root over hex digests, and each one's siblings as (left, right) per level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, p in zip(paths, place):
            path.append(("".join(runs[p // 8][:p % 8]), "".join(runs[p // 8][p % 8 + 1:])))
        place, nodes = [p // 8 for p in place], [_sha("".join(run)) for run in runs]
    return (nodes or [None])[0], paths


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def test_manifest_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "ROWS_PER_RANGE", 700)
    monkeypatch.setattr(merkle_manifest.number_nodes, "__defaults__", (700,))
    r = random.Random(3)
    langs = ["en"] * 50 + ["de"] * 4 + [None, "é", "zh"]
    docs = [(i, r.choice(["Some Text", "plain", "Éa B", "", None]), r.choice(langs), r.choice(["s", None]), r.choice([None, i])) for i in range(5200)]
    docs += [(9000, "alone", "xx", None, 1), docs[0], (None, "T", "en", "s", 2), (None, "T", "de", "s", 2)]
    folder = _folder(spark, tmp_path, documents=(docs, SCHEMA))
    branches = defaultdict(list)
    for i, text, lang, source, n in docs:
        leaf = _leaf((i, source, lang, n, text))
        branches[lang].append((i is not None, i, leaf, _leaf((i, source, lang, n, text and _lower(text)))))
    order = sorted(branches, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([x[2] for x in sorted(branches[lang])]) for lang in order]
    root, crown = _tree([t[0] for t in trees])
    want = []
    for lang, (subroot, paths), above in zip(order, trees, crown):
        for (_, i, leaf, changed), path in zip(sorted(branches[lang]), paths):
            folded = changed if i is not None and zlib.crc32(str(i).encode()) % 3 == 0 else leaf
            for left, right in path + above:
                folded = _sha(left + folded + right)
            want.append((i, leaf, subroot, root, _sha("".join(a + b for a, b in path + above)), folded, folded == root))
    got = merkle_manifest.check_manifest(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == sorted(want, key=str) and 100 < sum(not x[-1] for x in rows) < 1500
    one = _folder(spark, tmp_path / "one", documents=(docs[:1], SCHEMA))
    (only,) = merkle_manifest.check_manifest(spark, one).where(F.col("leaf") == F.col("root")).collect()
    assert only.proof_sha256 == _sha("")
    empty = _folder(spark, tmp_path / "empty", documents=([], SCHEMA))
    assert merkle_manifest.check_manifest(spark, empty).count() == 0
