"""Operators that compare or distribute documents, against brute force on small tables.

All texts and vectors are made up for the tests.
"""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopframe.llm import embedding_dedup, minhash_dedup, repeated_passages, sharding, source_mixing
from shopframe.llm.components import connected_components
from shopframe.llm.corpus import Workspace


def _smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_components(spark):
    r = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(r.randint(0, 90), r.randint(0, 90)) for _ in range(40)] + [(7, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {x.id: x.component_id for x in connected_components(df, Workspace(spark, "test")).collect()}
    want = _smallest_reachable({i for x in links for i in x}, links)
    assert got == {i: want[i] for i in got} and {i for a, b in links if a != b for i in (a, b)} == set(got)
    assert connected_components(df.where("false"), Workspace(spark, "test")).count() == 0


def _families(seed):
    """Texts in families of edited copies, with exact copies, short and odd ones."""
    r = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"w{r.randint(0, 5000)}" for _ in range(r.randint(30, 200))]
        for _ in range(r.randint(1, 8)):
            copy = list(base)
            for _ in range(r.randint(0, 5)):
                copy[r.randrange(len(copy))] = f"w{r.randint(0, 5000)}"
            texts.append(" ".join(copy).upper() if r.random() < 0.2 else " ".join(copy))
    return texts + [None, "", " ", "one two", "ONE  two", "one two three four", texts[0], texts[0]]


def test_near_duplicates_equal_brute_force(spark):
    texts = _families(1)
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: (r.n_shingles, r.component_id) for r in
           minhash_dedup.near_duplicates(df, Workspace(spark, "test"), words=4).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w)} if 0 < len(w) < 4 else set(zip(w, w[1:], w[2:], w[3:])))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    roots = _smallest_reachable(range(len(texts)), links)
    assert got == {i: (len(s), roots[i]) for i, s in enumerate(sets)}


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(None, a), (None, a), (5, b), (5, b), (5, c), (3, c), (None, c), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in minhash_dedup.deduplicate(df, Workspace(spark, "test")).collect()]
    assert sorted(got, key=str) == sorted([(None, a), (5, b), (3, c), (None, None), (None, None)], key=str)


@pytest.mark.parametrize("together", [repeated_passages.TOGETHER, 6])
def test_repeated_passages_equal_brute_force(spark, together):
    r = random.Random(2)
    shared = ["".join(r.choice("ab é") for _ in range(n)) for n in (49, 50, 51, 90, 400)]
    texts = ["".join(r.choice(["".join(r.choice("xyz ") for _ in range(r.randint(1, 60))), *shared]) for _ in range(r.randint(0, 9)))
             for _ in range(60)] + [None, "", "a" * 300, "a" * 120, shared[4], shared[4]]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {x.id: x for x in repeated_passages.remove_repeats(df, Workspace(spark, "test"), together).collect()}
    first = {}
    for i, t in enumerate(texts):
        t = (t or "").encode()
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first.setdefault(t[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        assert bytes(got[i].kept) == bytes(c for c, g in zip(t, gone) if not g)
        assert sum(s.end - s.start for s in got[i].removed) == sum(gone)


def test_embedding_links_equal_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.standard_normal((8, 16))
    rows = [(i, (centres[i % 8] + 0.08 * r.standard_normal(16)).tolist(), i % 3 if i % 11 else None) for i in range(240)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [None] * 16, 1), (503, [float("nan")] * 16, 1), (504, [], 1), (505, rows[1][1], rows[1][2])]
    df = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    got = {x.id: (x.n_links, x.component_id) for x in embedding_dedup.link_vectors(df, Workspace(spark, "test")).collect()}
    good = [x for x in rows if x[2] is not None and x[1] and all(v is not None and np.isfinite(v) for v in x[1]) and any(x[1])]
    links = [(a[0], b[0]) for a in good for b in good if a[0] != b[0] and a[2] == b[2]
             and np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93]
    roots = _smallest_reachable([x[0] for x in rows], links)
    assert got == {x[0]: (sum(a == x[0] for a, _ in links), roots[x[0]]) for x in rows}


def test_too_many_excerpts_for_a_sort_key_raise():
    with pytest.raises(OverflowError):
        repeated_passages.suffix_order(np.array([2_100_000, 5]), 84)


def test_suffixes_are_sorted_and_numbered_by_their_first_symbols():
    r = np.random.default_rng(3)
    # Long repeats, and an end that occurs only once.
    symbols = np.concatenate([np.tile(r.integers(0, 3, 70), 4), r.integers(0, 3, 200), [9]])
    for length in (4, 7, 50):
        order, group = repeated_passages.suffix_order(symbols, length)
        heads = [tuple(symbols[i:i + length]) for i in order]
        assert heads == sorted(heads)
        assert group.tolist() == np.cumsum([0] + [a != b for a, b in zip(heads, heads[1:])]).tolist()


def _links_of(spark, x, label=1):
    df = spark.createDataFrame([(i, v.tolist(), label) for i, v in enumerate(x)], "id long, vector array<double>, label int")
    return {r.id: (r.n_links, r.component_id) for r in embedding_dedup.link_vectors(df, Workspace(spark, "test")).collect()}


def _tight_groups(r, size):
    """Two groups of near-copies whose centres lie at a cosine of 0.95."""
    a, b = np.eye(64)[:2]
    centres = np.repeat([a, 0.95 * a + np.sqrt(1 - 0.95 ** 2) * b], size, axis=0)
    return centres + 0.002 * r.standard_normal(centres.shape)


def test_embedding_links_between_tight_groups(spark):
    got = _links_of(spark, _tight_groups(np.random.default_rng(9), 300))
    assert set(got.values()) == {(599, 0)}


def test_isolated_pairs_beside_a_dense_group(spark):
    r = np.random.default_rng(10)
    dense = np.eye(64)[0] + 0.002 * r.standard_normal((2500, 64))
    ones = r.standard_normal((2500, 64))
    ones /= np.linalg.norm(ones, axis=1, keepdims=True)
    aside = r.standard_normal(ones.shape)
    aside -= (aside * ones).sum(axis=1, keepdims=True) * ones
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    got = _links_of(spark, np.concatenate([dense, ones, 0.935 * ones + np.sqrt(1 - 0.935 ** 2) * aside]))
    assert all(got[i] == (2499, 0) for i in range(2500))
    assert all(got[i] == got[i + 2500] == (1, i) for i in range(2500, 5000))


def test_apportionment_follows_highest_quotients():
    r = random.Random(6)
    for _ in range(200):
        weights, seats = [r.choice([0, r.random(), r.randint(1, 50)]) for _ in range(r.randint(1, 8))], r.randint(0, 60)
        held = [0] * len(weights)
        for _ in range(seats if sum(weights) else 0):
            held[max(range(len(weights)), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))] += 1
        assert source_mixing.apportion(seats, weights) == held
    assert source_mixing.source_targets([100, 10, 100], [3, 1, 2]) == [177.0, 20.0, 118.0]
    assert abs(sum(source_mixing.source_targets([100, 10, 100], [3, 1, 2])) - 315) < 1e-9


def test_mixture_meets_targets(spark):
    rows = [(i, ["a", "b", None, "empty"][i % 4], 0 if i % 4 == 3 else 20 + i % 50) for i in range(2000)]
    sized = Workspace(spark, "test").keep(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    out = source_mixing.plan_mixture(sized).toPandas()
    assert len(out) == 2000 and (out.taken <= 2 * out["size"]).all()
    for _, g in out.groupby("source", dropna=False):
        assert abs(g.taken.sum() - g.target.iloc[0]) <= 2 * source_mixing.BLOCK_WORDS
    assert source_mixing.plan_mixture(sized.where("false")).count() == 0


def test_growing_moves_keys_only_into_the_new_shard(spark):
    layout = sharding.grid(2, 2, 4)
    key = F.col("id")
    df = spark.range(20000).select("id", sharding.shard_of(key, layout).alias("old"),
                                   sharding.shard_of(key, sharding.with_new_region(layout)).alias("new")).toPandas()
    moved = df[df.old != df.new]
    assert set(moved.new) == {16} and 0.7 < len(moved) / (20000 / 17) < 1.3
    assert df.old.value_counts().between(1000, 1500).all() and df.old.nunique() == 16
    numbered = sharding.number_slots(spark.createDataFrame(df), "old", ["id"]).toPandas()
    for _, g in numbered.groupby("old"):
        assert sorted(g.slot) == list(range(len(g)))


def test_pipeline_on_odd_rows(spark, tmp_path):
    r = random.Random(8)
    words = "the of and to in is that was for on river boat mill wind bank eagle town sail noon fish".split()
    texts = [" ".join(r.choices(words, k=80)) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", "short", "$$ " * 90, texts[2] + " write to ann@example.com"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", zlib.crc32(b"x"), i, i, i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _gone long, _copies long, decoded long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert list(out.columns) == ["doc_id", "text", "lang", "source", "n_chars", "_gone", "_copies", "decoded", "ids", "round_trip"]
    assert out.round_trip.all() and set(out.doc_id) <= set(range(40)) and (out.n_chars == out.text.str.len()).all()
    empty = tmp_path / "empty"
    spark.createDataFrame([], schema).write.parquet(str(empty / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
