"""Operators that judge or change single texts, against brute force and exact round trips.

All texts are made up for the tests.
"""

import base64
import collections
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopframe.llm import byte_bpe, language_id, personal_data, quality_rules, toxicity
from shopframe.llm.corpus import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a", "a b", "x" * 5000, "a b c " * 700, "one two\none two\n\none two", "né 漢字 🙂", "# * $\t%"]


def _docs(spark, texts, name="text"):
    return spark.createDataFrame(list(enumerate(texts)), f"id long, {name} string")


def _random_texts(n, pieces, seed=1, size=40):
    r = random.Random(seed)
    return ["".join(r.choice(pieces) for _ in range(r.randint(0, size))) for _ in range(n)]


def test_quality_measures_equal_brute_force(spark):
    texts = ODD + _random_texts(300, ["a ", "b ", "the ", "c\n", "#! ", "dd\t"], size=120)
    for r in quality_rules.apply_rules(_docs(spark, texts)).collect():
        text = texts[r.id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rules_keep_prose_and_further_columns(spark):
    prose = "The river is wide and the boat that we took was from the old town with a red sail. " \
            "It is said that on some days the wind turns at noon, and nobody can cross to the other bank. " \
            "We waited by the mill for an hour, and this was not in vain: an eagle came down for fish."
    df = _docs(spark, [prose, "$$$ ".join(prose.split())]).withColumn("n_words", F.lit("clash")).withColumn("extra", F.lit(1))
    rows = quality_rules.apply_rules(df).orderBy("id").collect()
    assert [r.kept for r in rows] == [True, False] and rows[1].failed == ["symbols", "few_stop_words"] and rows[0].extra == 1
    assert rows[0].n_words == len(prose.split())


def test_stop_words_are_asked_for_only_in_latin_script(spark):
    def words(letters):
        return " ".join(letters[i % 7:i % 7 + 3] + letters[i // 7:i // 7 + 4] for i in range(60))
    russian, greek, latin = words("бвгджзклмнпрстфх"), words("βγδζθκλμνξπρστφχ"), words("bcdfghjkmpqrtvwz")
    rows = quality_rules.apply_rules(_docs(spark, [russian, greek, latin, " ".join([russian, latin, latin.upper()]), " ".join(map(str, range(100, 160)))]))
    got = [(r.kept, r.failed, r.stop_word_ratio) for r in rows.orderBy("id").collect()]
    assert got == [(True, [], None)] * 2 + [(False, ["few_stop_words"], 0.0)] * 3


def _base_spans(t):
    """The four base kinds by plain regular expressions."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
            if all(int(x) <= 255 for x in m[0].split("."))]
    for rank, pattern, least, most in ((2, r"[0-9]([ -]?[0-9])+", 14, 19), (3, r"\+[0-9][ ().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, t):
            digits = re.sub(r"\D", "", m[0])
            if least <= len(digits) <= most and (rank == 3 or personal_data.luhn(digits)):
                out.append((m.start(), rank, m.end()))
    return sorted(out)


def test_personal_data_equals_plain_patterns():
    # Invented numbers; 4111... is a well-known test card.
    pieces = ["4111111111111111", "4111 1111-1111 1111 ", "1.2.3.4", "300.1.2", "@", "a.b", "+49 170 1234567", " ", "é", "-", "0", ".", "_"]
    for t in _random_texts(20000, pieces, size=12) + _random_texts(20000, list("a@.-_12 5+0é("), seed=2):
        assert [(s.start, s.rank, s.end) for s in personal_data.find_spans(t) if s.rank < 4] == _base_spans(t)


def test_addresses_with_very_many_leading_zeros():
    # A made-up address.
    text = "0" * 5000 + "7.0.0.1"
    assert [(s.kind, s.start, s.end) for s in personal_data.find_spans(text) if s.kind == "ip"] == [("ip", 0, len(text))]


def test_personal_data_checks_context_and_masks(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 NOW", "pay DE88 3704 0044 0532 0130 00", 'token = "9f8e7d6c5b4a39281706abcdef01"',
             "9f8e7d6c5b4a39281706abcdef01", None, ""]
    masked = [r.text for r in personal_data.mask_personal_data(_docs(spark, texts)).orderBy("id").collect()]
    assert masked == ["pay [IBAN] NOW", texts[1], 'token = "[SECRET]"', texts[3], None, ""]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_encoding_equals_tiktoken_and_decodes_back(spark, rank_file):
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = ["a", "the", " ", "  ", "é", "12", "\n", "漢字", "'s", "!!", "ing", "x" * 20, "<|endoftext|>", "\u0301"]
    texts = ODD + ["abcde" * 3000] + _random_texts(500, pieces)
    rows = byte_bpe.decode(byte_bpe.encode(_docs(spark, texts), rank_file), rank_file).collect()
    for r in rows:
        text = texts[r.id] or ""
        assert r.ids == reference.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_languages_and_spans(spark):
    english, german = "the cat and the dog went there with them", "der hund und die katze sind nicht hier"
    labelled = spark.createDataFrame([(i, t, lang) for i in range(20) for t, lang in ((english, "en"), (german, "de"))]
                                     + [(99, None, "en"), (98, "x", None)], "id long, text string, lang string")
    model = language_id.train(labelled)
    texts = [english, f"{english}. {english}. {german}", None, "", "12 !!", "漢字"]
    rows = language_id.identify(_docs(spark, texts), model).orderBy("id").collect()
    assert [r.lang_pred for r in rows][:5] == ["en", "en", "und", "und", "und"]
    assert [(s.lang, s.start) for s in rows[1].spans] == [("en", 0), ("de", 2 * len(english) + 4)]
    assert rows[5].score == 0 and all(0 <= r.score <= 1 for r in rows)
    empty = language_id.train(labelled.where("false"))
    assert {r.lang_pred for r in language_id.identify(_docs(spark, texts), empty).collect()} == {"und"}


def test_label_model_finds_how_often_voters_are_right():
    r = np.random.default_rng(4)
    toxic = r.random(200_000) < 0.2
    on_toxic, on_others = np.array([0.8, 0.6, 0.7, 0.5, 0.9]), np.array([0.05, 0.1, 0.02, 0.01, 0.2])
    votes = (r.random((len(toxic), 5)) < np.where(toxic[:, None], on_toxic, on_others)).astype(float)
    # The last voter repeats the one before it.
    votes = np.concatenate([votes, votes[:, -1:]], axis=1)
    model = toxicity.fit_label_model(votes.T @ votes / len(votes), 0.2)
    assert np.allclose(model.on_toxic[:4], on_toxic[:4], atol=0.05) and np.allclose(model.on_others[:4], on_others[:4], atol=0.02)
    assert model.weight[4:].max() < 0.75 * model.weight[:4].min()
    assert ((toxicity.posterior(votes, model) > 0.5) == toxic).mean() > 0.95


def test_classifier_reaches_the_least_loss(monkeypatch):
    r = np.random.default_rng(5)
    x = r.random((400, 12)) < r.uniform(0.05, 0.6, 12)
    targets = 1 / (1 + np.exp(-(x @ r.normal(0, 2, 12) - 1)))
    monkeypatch.setattr(toxicity, "STEPS", 3000)
    weights, bias = toxicity.fit_classifier(*np.nonzero(x), targets)

    def loss(w, b):
        odds = x @ w + b
        return (np.log1p(np.exp(odds)) - targets * odds).mean() + toxicity.PENALTY * (np.abs(w) * x.std(axis=0)).sum()
    least = loss(weights, bias)
    for size in (1e-3, 1e-2, 0.1) * 100:
        assert loss(weights + size * r.normal(size=12), bias + size * r.normal()) > least - 1e-9


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(3)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    # Invented stand-ins for abusive words.
    bad = ["zorgle", "frumpit", "blatzy"]
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        text = r.choices(words, k=30) + (r.choices(bad, k=2) if toxic else [])
        r.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.train(df.where("id < 400"), Workspace(spark, "test-toxicity"))
    scored = toxicity.score(df.where("id >= 400"), model).join(df, "id").collect()
    assert np.mean([(s.score >= toxicity.THRESHOLD) == bool(s.toxic) for s in scored]) > 0.95
    odd = toxicity.score(_docs(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= s.score <= 1 for s in odd)
    nothing = toxicity.train(df.where("toxic = 0"), Workspace(spark, "test-toxicity"))
    assert {s.score for s in toxicity.score(df, nothing).collect()} == {0.0}
