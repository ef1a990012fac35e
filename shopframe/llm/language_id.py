"""Language identification of mixed-language text.

A word's script narrows the languages it can be in; its character sequences
of one to four letters score the candidates; and a Viterbi pass over the
words of a text, which pays a penalty for every change of language, labels
spans.  The text as a whole is in the language that covers most letters.

The model is learned from labelled texts: hashed letter sequences per
language, in a table whose size is fixed.  ``TRAINING_TEXTS`` bounds how many
labelled texts are read for it, chosen by a hash of their id.

Defined results: a null text, or one without letters, is ``und`` with score
0, and so is every text if nothing labelled was given; words in a script that
no learned language uses say nothing, so a text of such words gets the most
common language, with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import read_corpus

UNKNOWN = "und"
TRAINING_TEXTS = 20_000
BUCKETS = 1 << 16
LONGEST_SEQUENCE = 4
FLOOR = 1e-6
SWITCH_PENALTY = 15.0
CHUNK_CHARS = 500_000

# Scripts by ranges of code points; everything else counts as script 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
LEAST_SCRIPT_SHARE = 0.02

LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])
SCRIPT_OF = np.zeros(0x110000, np.int8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        SCRIPT_OF[_first:_last + 1] = _number


class Model(NamedTuple):
    """``scores`` has a row per hashed sequence, ``allowed`` one per script; columns are languages."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


class Words(NamedTuple):
    """The words of several texts laid end to end."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    sequences: list[np.ndarray]


def _words(codes: np.ndarray) -> Words:
    """Runs of letters, and for every letter the buckets of the sequences that end there."""
    letter = LETTERS[codes]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    kept = np.flatnonzero(letter)
    begins = np.searchsorted(kept, starts)
    letters = codes[kept].astype(np.uint64)
    place = np.arange(len(kept)) - np.repeat(begins, ends - starts)
    hashed, sequences = np.zeros(len(kept), np.uint64), []
    for size in range(LONGEST_SEQUENCE):
        # The letter ``size`` places before; 0 stands for the edge of the word.
        earlier = np.where(place >= size, np.roll(letters, size), np.uint64(0))
        hashed = (hashed + earlier + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        sequences.append((hashed >> np.uint64(48)).astype(np.int64))
    return Words(starts, ends, SCRIPT_OF[codes[starts]], sequences)


def _chunks(texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts of similar length, laid end to end: their positions, code points and bounds."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    while order:
        taken, chars = [], 0
        while order and (not taken or chars + len(texts[order[-1]]) < CHUNK_CHARS):
            taken.append(order.pop())
            chars += len(texts[taken[-1]]) + 1
        # Letters whose lower case is longer would move offsets, so they stay as they are.
        lowered = [low if len(low := texts[i].lower()) == len(texts[i]) else texts[i] for i in taken]
        codes = np.frombuffer("\0".join([*lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
        yield taken, codes, np.cumsum([0] + [len(texts[i]) + 1 for i in taken])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts per language, and letters per script in the buckets after them."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = counts.setdefault(language, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
            for _, codes, _ in _chunks(texts):
                words = _words(codes)
                for buckets in words.sequences:
                    total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(words.scripts, words.ends - words.starts, len(SCRIPTS) + 1).astype(int)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])


def train(labelled: DataFrame, most_texts: int = TRAINING_TEXTS) -> Model:
    """Learn from rows of (id, text, lang); at most about ``most_texts`` of them are read.

    Only the summed table, at most ``BUCKETS`` rows per language, comes to the driver.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = min(1.0, most_texts / max(1, labelled.select("lang").count()))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = sample.select("text", "lang").mapInArrow(_counted, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = rows[rows.bucket < BUCKETS].groupby("lang").n.sum().sort_values(ascending=False, kind="stable")
    languages = list(totals.index)
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    known = rows[rows.lang.isin(languages)]
    counts[known.bucket, known.lang.map({name: i for i, name in enumerate(languages)})] = known.n
    by_script = counts[BUCKETS:]
    return Model(languages, np.log(counts[:BUCKETS] / totals.to_numpy() + FLOOR).astype(np.float32),
                 by_script > LEAST_SCRIPT_SHARE * by_script.sum(axis=0))


def _score_words(words: Words, model: Model) -> np.ndarray:
    """Log scores per word and language; languages of other scripts are ruled out."""
    begins = np.concatenate([[0], np.cumsum(words.ends - words.starts)[:-1]])
    letters = model.scores[words.sequences[0]]
    for buckets in words.sequences[1:]:
        letters += model.scores[buckets]
    scores = np.add.reduceat(letters, begins, axis=0)
    allowed = model.allowed[words.scripts]
    some = allowed.any(axis=1, keepdims=True)
    return np.where(some, np.where(allowed, scores, np.float32(-1e4)), np.float32(0))


def _best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over all texts at once: a language per word.

    ``first`` bounds each text's words; texts come longest first, so those
    that still have words at a step are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    state = np.zeros((len(lengths), scores.shape[1]), np.float64)
    came_from = []
    for step in range(longest):
        n = running[step]
        now = state[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        stay = now >= switched
        came_from.append(np.where(stay, np.arange(scores.shape[1]), best[:, None]).astype(np.int16))
        state[:n] = np.where(stay, now, switched) + scores[begins[:n] + step]
    path = np.zeros(len(scores), np.int64)
    at = state.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = running[step]
        path[begins[:n] + step] = at[:n]
        at[:n] = came_from[step][np.arange(n), at[:n]]
    return path


def _labelled(model: Model, penalty: float):
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            predicted, score, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
            for taken, codes, bounds in _chunks(texts) if model.languages else ():
                words = _words(codes)
                if not len(words.starts):
                    continue
                scores = _score_words(words, model)
                first = np.searchsorted(words.starts, bounds)
                path = _best_paths(scores, first, penalty)
                sizes = words.ends - words.starts
                said = sizes * (scores != 0).any(axis=1)
                for k, i in enumerate(taken):
                    a, b = first[k], first[k + 1]
                    if a == b:
                        continue
                    covered = np.bincount(path[a:b], said[a:b], len(model.languages))
                    predicted[i] = model.languages[int(covered.argmax())]
                    score[i] = float(covered.max() / sizes[a:b].sum())
                    cuts = a + np.concatenate([[0], np.flatnonzero(np.diff(path[a:b])) + 1, [b - a]])
                    spans[i] = [{"start": int(words.starts[p] - bounds[k]), "end": int(words.ends[q - 1] - bounds[k]),
                                 "lang": model.languages[path[p]]} for p, q in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(predicted), pa.array(score), pa.array(spans, pa.list_(span))],
                ["id", "lang_pred", "score", "spans"])
    return label


def identify(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(id, lang_pred, score, spans) for rows of (id long, text).

    ``score`` is the share of letters in the predicted language; ``spans``
    are the stretches of one language, in code points, ends exclusive.
    """
    return docs.select("id", "text").mapInArrow(
        _labelled(model, penalty),
        "id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which the model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from the others' labels."""
    labelled = read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text", "lang")
    model = train(labelled.where(~held_out(F.col("id"))))
    return identify(labelled, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score", "spans")
