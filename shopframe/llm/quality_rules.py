"""Quality rules: a table of thresholds compiled into one Spark projection.

Every text is measured once (lengths, symbols, stop words, repeated lines and
phrases) and each rule compares one measure with its limits.  Everything runs
as built-in column expressions inside a single projection: no shuffle, no
user function, no second read.

The stop words are those of four languages in Latin script.  A text mostly in
another script has no ``stop_word_ratio`` (null), and no rule on it applies.

Defined results: a null or empty text has no words and fails ``too_short``;
a ratio over zero words or lines is 0; further columns are kept unless a
measure has the same name, which then replaces them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import NOT_WORD, WORD, read_corpus

SYMBOL = r"[#*$%&|<>]"
LATIN = r"\p{IsLatin}"
OTHER_LETTER = r"[\p{L}&&[^\p{IsLatin}]]"

# Up to this many repeated phrases of a text are looked up in a list, more are found by sorting.
FEW = 32

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it not of on or that the this to was with "
    "als auf das dem den der des die ein eine einen für im in ist mit nicht sich und von zu "
    "au avec dans de des du elle est et il la le les par pas pour que qui sur un une "
    "al con de del el en es las lo los no para por que se su una y"
).split()


class Rule(NamedTuple):
    """A text fails when ``measure`` lies outside ``least`` to ``most``; one that is null fails nothing."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# The two rules every text must pass, whatever else a table of rules asks for.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "repeated_word_ratio", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("long_words", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbol_ratio", most=0.2),
    Rule("shouting", "exclamation_ratio", most=0.5),
    Rule("repeated_lines", "repeated_line_ratio", most=0.5),
    Rule("few_stop_words", "stop_word_ratio", least=0.05),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_windows(hashes: Column, twice: Column) -> Column:
    """Positions, in order, of the windows whose hash occurs at least twice."""
    def by_neighbour(s: Column) -> Column:
        same = F.filter(s, lambda w, j: F.coalesce(w["h"] == F.get(s, j - 1)["h"], F.lit(False))
                        | F.coalesce(w["h"] == F.get(s, j + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    few = F.transform(F.filter(placed, lambda w: F.array_contains(twice, w["h"])), lambda w: w["i"])
    return F.when(F.size(twice) <= FEW, few).otherwise(_let(F.sort_array(placed), by_neighbour))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash.  Most texts repeat none, which one
    pass shows; a few repeated ones are looked up in a short list, many are
    found by sorting, and the words they cover are added up, each once.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        twice = _let(F.sort_array(hashes), lambda s: F.array_distinct(
            F.filter(s, lambda h, i: F.coalesce(h == F.get(s, i - 1), F.lit(False)))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(_let(twice, lambda t: _repeated_windows(hashes, t)), start, lambda a, i: F.struct(
            (a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")))["n"]

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measure(text: Column) -> Column:
    """All measures of a text as one struct column."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, NOT_WORD), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def other_script(c: Column) -> Column:
        # Letters are counted only in texts with few stop words.
        return (c["n_stop_words"] * 10 < c["n_words"]) & (
            F.regexp_count(text, F.lit(OTHER_LETTER)) > F.regexp_count(text, F.lit(LATIN)))

    def measures(w: Column, ln: Column) -> Column:
        counted = F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            F.size(ln).cast("long").alias("n_lines"),
            (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return _let(counted, lambda c: F.struct(
            *[c[n].alias(n) for n in names],
            ratio(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            ratio(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
            ratio(c["n_exclamations"], c["n_words"]).alias("exclamation_ratio"),
            F.when(~other_script(c), ratio(c["n_stop_words"], c["n_words"])).alias("stop_word_ratio"),
            ratio(c["n_repeat_words"], c["n_words"]).alias("repeated_word_ratio"),
            ratio(c["n_dup_lines"], c["n_lines"]).alias("repeated_line_ratio"),
        ))

    return _let(words, lambda w: _let(lines, lambda ln: measures(w, ln)))


def failed_rules(measures: Column, rules: Sequence[Rule]) -> Column:
    """The names of the rules that a text fails, in the table's order."""
    def fails(r: Rule) -> Column:
        value = measures[r.measure]
        return (value < F.lit(r.least)) | (value > F.lit(r.most))
    return F.array_compact(F.array(*[F.when(fails(r), F.lit(r.name)) for r in rules]))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add every measure, ``failed`` (names of failed rules), ``base_failed`` and ``kept``."""
    kept = [c for c in docs.columns if c != "_measures"]
    measured = docs.select(*[docs[c] for c in kept], measure(docs["text"]).alias("_measures"))
    m = F.col("_measures")
    names = measured.schema["_measures"].dataType.fieldNames()
    return measured.withColumns({
        **{n: m[n] for n in names},
        "failed": failed_rules(m, rules),
        "base_failed": F.size(failed_rules(m, BASE_RULES)) > 0,
        "kept": F.size(failed_rules(m, (*BASE_RULES, *rules))) == 0,
    }).drop("_measures")


def passes(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a text passes the base rules and all of ``rules``."""
    return _let(measure(text), lambda m: F.size(failed_rules(m, (*BASE_RULES, *rules))) == 0)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the production rules."""
    return apply_rules(read_corpus(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed")
