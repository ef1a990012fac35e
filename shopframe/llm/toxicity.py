"""Toxicity scores by weak supervision.

1. Terms (words and word beginnings) that toxic texts hold far more often than
   others are dealt to a few dozen lexicon voters; pattern voters join them.
   A voter says "toxic" or nothing.
2. A generative label model estimates from the voters' agreements how often
   each speaks on toxic and on other texts, without looking at a label, and
   how far pairs agree beyond that.  Voters that echo each other count less.
   Known labels are one more voter.
3. A linear classifier learns the model's posterior labels from all terms of
   the text, so it also scores texts on which no voter speaks.  Most terms get
   no weight, so what is left is a short word list for the scoring tasks.

``TRAINING_TEXTS`` bounds how many labelled texts are read, and with it the one
task that fits the classifier; ``LEXICON_TERMS`` bounds the lexicon.
Everything after training is one projection.

Defined results: null and empty texts get the score of a text without terms;
without toxic or without other examples to learn from, every score is the
share of toxic examples (0 if there are none).
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import Workspace, read_corpus

TRAINING_TEXTS = 20_000
LEXICON_TERMS = 3_000
LEXICONS = 24
LEAST_EVIDENCE = 12.0
BEGINNINGS = (4, 6)
LEAST_TEXTS = 3
PENALTY = 2e-3
STEPS = 150
THRESHOLD = 0.3

# Voters that need no examples: plain insults, and insults aimed at the reader.
INSULTS = "idiot|moron|scum|loser|stupid|worthless|pathetic|disgusting|trash|imbecile|filth|vermin"
PATTERNS = (
    rf"(?i)\b({INSULTS})s?\b",
    rf"(?i)\byou('re| are)?( \w+)? ({INSULTS})s?\b",
    r"(?i)\b(shut up|drop dead|go to hell|kill yourself)\b",
)
LETTERS = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and the beginnings of longer ones."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS])


def terms(text: Column) -> Column:
    def listed(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms_of(t)) for t in texts.to_pylist()], pa.list_(pa.string()))
    return F.arrow_udf(listed, "array<string>")(text)


class LabelModel(NamedTuple):
    """Per voter: how often it speaks on toxic and on other texts, and its weight among echoes."""

    prior: float
    on_toxic: np.ndarray
    on_others: np.ndarray
    weight: np.ndarray


def fit_label_model(together: np.ndarray, prior: float) -> LabelModel:
    """Estimate the model from ``together[j, k]``, the share of texts on which j and k both speak.

    If voters are independent given the label, the covariance of j and k is
    t[j] * t[k], so every third voter l gives t[j]**2 = C[j,k] * C[j,l] / C[k,l];
    the median over all pairs is robust to some that are not independent.
    What their covariance holds beyond t[j] * t[k] is their correlation.
    """
    spoken = np.diag(together)
    covariance = together - np.outer(spoken, spoken)
    n, strength = len(spoken), np.zeros(len(spoken))
    for j in range(n):
        others = [k for k in range(n) if k != j and covariance[j, k] > 0]
        squares = [covariance[j, k] * covariance[j, m] / covariance[k, m]
                   for i, k in enumerate(others) for m in others[i + 1:] if covariance[k, m] > 0]
        strength[j] = np.sqrt(np.median(squares)) if squares else 0.0
    odds = np.sqrt((1 - prior) / prior)
    on_toxic = np.clip(spoken + strength * odds, 1e-3, 1 - 1e-3)
    on_others = np.clip(spoken - strength / odds, 1e-4, 1 - 1e-3)
    spread = np.sqrt(np.maximum(spoken * (1 - spoken), 1e-12))
    echo = np.clip((covariance - np.outer(strength, strength)) / np.outer(spread, spread), 0, 1)
    np.fill_diagonal(echo, 0)
    return LabelModel(prior, on_toxic, on_others, 1 / (1 + echo.sum(axis=1)))


def posterior(votes: np.ndarray, model: LabelModel) -> np.ndarray:
    """The probability of "toxic" given which voters (columns of 0 and 1) speak."""
    speaking = model.weight * np.log(model.on_toxic / model.on_others)
    silent = model.weight * np.log((1 - model.on_toxic) / (1 - model.on_others))
    return 1 / (1 + np.exp(-(np.log(model.prior / (1 - model.prior)) + votes @ (speaking - silent) + silent.sum())))


def _unpack(votes: np.ndarray, voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(voters)) & 1


def _lexicons(examples: DataFrame, prior: float) -> list[list[str]]:
    """Terms of toxic texts, strongest evidence first, dealt out to voters of similar strength."""
    size = examples.count()
    counted = examples.select("toxic", F.explode("terms").alias("term")) \
        .groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(f"t >= 3 and t > {2 * prior} * n")
    expected = F.col("n") * prior
    # Log-likelihood ratio of the term's share of toxic texts against the overall share.
    evidence = 2 * (F.col("t") * F.log(F.col("t") / expected) + (F.col("n") - F.col("t"))
                    * F.log(F.greatest(F.col("n") - F.col("t"), F.lit(0.5)) / (F.col("n") * (1 - prior))))
    found = counted.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE + np.log(max(size, 1))) \
        .orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS).select("term").collect()
    ranked = [r["term"] for r in found]
    width = -(-len(ranked) // LEXICONS) or 1
    return [ranked[i:i + width] for i in range(0, len(ranked), width)]


def fit_classifier(rows: np.ndarray, columns: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model of 0-1 features, many weights being zero.

    ``rows[i]`` has feature ``columns[i]``; a target is a probability.  Each
    feature has its own step, short enough for any others it occurs with, and
    the steps are accelerated.  The penalty is on standardised features, as
    rare ones would otherwise never be worth their price.
    """
    size, features = len(targets), int(columns.max(initial=-1)) + 1
    share = np.bincount(columns, minlength=features) / size
    per_row = np.bincount(rows, minlength=size) + 1.0
    step = 4 * size / np.maximum(np.bincount(columns, per_row[rows], features), 1)
    price = PENALTY * np.sqrt(share * (1 - share)) * step
    weights, bias = np.zeros(features), float(np.log(targets.mean() / (1 - targets.mean())))
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(np.bincount(rows, ahead[columns], size) + ahead_bias))) - targets
        moved = ahead - step * np.bincount(columns, error[rows], features) / size
        moved = np.sign(moved) * np.maximum(np.abs(moved) - price, 0)
        moved_bias = ahead_bias - 4 * error.sum() / per_row.sum()
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        ahead_bias = moved_bias + (pace - 1) / next_pace * (moved_bias - bias)
        weights, bias, pace = moved, moved_bias, next_pace
    return weights, bias


def _fit(model: LabelModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (term, weight) of one partition's examples (terms, votes); the intercept has no term."""
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, votes, parts = [], [], []
        for batch in batches:
            parts.append(batch["terms"].flatten())
            lengths.append(batch["terms"].value_lengths().to_numpy())
            votes.append(batch["votes"].to_numpy())
        named = pa.chunked_array(parts, pa.string()).dictionary_encode().unify_dictionaries()
        del parts
        names = named.chunk(0).dictionary
        columns = np.concatenate([c.indices.to_numpy() for c in named.chunks])
        del named
        rows = np.repeat(np.arange(sum(map(len, lengths))), np.concatenate(lengths))
        common = np.flatnonzero(np.bincount(columns, minlength=len(names)) >= LEAST_TEXTS)
        number = np.full(len(names), -1)
        number[common] = np.arange(len(common))
        columns = number[columns]
        rows, columns = rows[columns >= 0], columns[columns >= 0]
        targets = posterior(_unpack(np.concatenate(votes), len(model.weight)), model)
        weights, bias = fit_classifier(rows, columns, targets)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.take(pa.array(common[kept])).to_pylist() + [None], pa.string()),
             pa.array(np.append(weights[kept], bias))], ["term", "weight"])
    return fitted


class Classifier(NamedTuple):
    """Weights of terms, and the log-odds of a text without any of them."""

    weights: dict[str, float]
    bias: float


def train(labelled: DataFrame, work: Workspace, most_texts: int = TRAINING_TEXTS) -> Classifier:
    """Learn from rows of (id, text, toxic 0 or 1), at most about ``most_texts`` of them."""
    labelled = labelled.where("toxic is not null")
    share = min(1.0, most_texts / max(1, labelled.select("id").count()))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    examples = work.keep(sample.select("id", "text", F.col("toxic").cast("int").alias("toxic"), terms(F.col("text")).alias("terms")))
    prior = examples.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < prior < 1:
        return Classifier({}, math.inf if prior else -math.inf)

    voters = [F.arrays_overlap("terms", F.lit(lexicon)) for lexicon in _lexicons(examples, prior)]
    voters += [F.coalesce("text", F.lit("")).rlike(p) for p in PATTERNS] + [F.col("toxic") == 1]
    votes = sum((F.shiftleft(v.cast("long"), i) for i, v in enumerate(voters)), F.lit(0).cast("long"))
    voted = work.keep(examples.select("terms", votes.alias("votes")))
    # At most one row per example.
    patterns = voted.groupBy("votes").count().toArrow()
    spoken, counts = _unpack(patterns["votes"].to_numpy(), len(voters)), patterns["count"].to_numpy()
    model = fit_label_model((spoken * counts[:, None]).T @ spoken / counts.sum(), prior)

    fitted = {r["term"]: r["weight"] for r in voted.coalesce(1).mapInArrow(_fit(model), "term string, weight double").collect()}
    return Classifier(fitted, fitted.pop(None))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(id, score) for rows of (id, text)."""
    weights, bias = classifier

    def scored(texts: pa.Array) -> pa.Array:
        known = weights.keys()
        odds = np.array([bias + sum(map(weights.__getitem__, known & terms_of(t))) for t in texts.to_pylist()], float)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))) * np.isfinite(odds) + (odds == np.inf))

    return docs.select("id", F.arrow_udf(scored, "double")("text").alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier learned from the labels that are not held out."""
    docs = read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    labels = read_corpus(spark, data_dir, "labels", F.col("doc_id").alias("id"), "toxic")
    classifier = train(docs.join(labels.where(~held_out(F.col("id"))), "id"), Workspace(spark, "toxicity"))
    return score(docs, classifier).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
