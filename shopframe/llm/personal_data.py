"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Kinds and what confirms them:

* ``email``   an address pattern
* ``ip``      four dotted numbers, none above 255
* ``card``    14 to 19 digits that pass the Luhn check
* ``phone``   an international number of 10 to 15 digits
* ``iban``    an account number whose remainder mod 97 is 1
* ``secret``  a long mixed token, which only a context word such as "token" confirms

A context word within ``CONTEXT`` characters before a span raises its score.
The first four kinds are always reported; the others from ``LEAST_SCORE`` up.

Offsets are code points, ends exclusive.  Matches of one kind never overlap;
a match that fails its check is dropped and not retried inside.  Whole texts
are searched, in time proportional to their length.

Defined results: a null or empty text has no spans.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import read_corpus

KINDS = ("email", "ip", "card", "phone", "iban", "secret")
BASE_KINDS = KINDS[:4]
CONTEXT = 40
LEAST_SCORE = 0.6
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"

# Score without context, and words that raise it.
SCORES = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9, "secret": 0.4}
CONTEXT_GAIN = 0.3
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "server", "host", "client"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "password", "api key", "api_key", "apikey"),
}
CONTEXT_PATTERNS = {k: re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, v))})(?!\w)", re.IGNORECASE)
                    for k, v in CONTEXT_WORDS.items()}

EMAIL_NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, and takes each run whole.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[0-9_-]{0,40}[A-Za-z])[A-Za-z0-9_-]{20,}+")
DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    start: int
    rank: int
    kind: str
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Every second digit from the right doubled, digits added up: a multiple of 10."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Country and check digits moved to the end, letters as 10 to 35: remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each "@" so that long runs are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_NAME:
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; words behind a grouped one are given back until it passes."""
    for m in IBAN.finditer(text):
        end = m.end()
        while end - m.start() >= 15:
            if mod97(text[m.start():end].replace(" ", "")):
                yield m.start(), end
                break
            end = text.rfind(" ", m.start(), end)


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in SECRET.finditer(text):
        yield "secret", m.start(), m.end()


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans of a text, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found = [("email", *e) for e in _emails(text)]
    if DIGIT.search(text):
        found += _numbers(text)
    spans = []
    for kind, start, end in found:
        near = CONTEXT_PATTERNS[kind].search(text, max(0, start - CONTEXT), start)
        score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(near))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            spans.append(Span(start, KINDS.index(kind), kind, end, score))
    return sorted(spans)


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for s in spans:
        if s.start >= done:
            out += text[done:s.start], f"[{s.kind.upper()}]"
        done = max(done, s.end)
    return "".join(out) + text[done:]


def _spans_of(texts: pd.Series) -> pd.Series:
    return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts], dtype=object)


def _masked(texts: pd.Series) -> pd.Series:
    return pd.Series([mask(t, find_spans(t)) for t in texts], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the personal data found in ``text``, each with kind, offsets and score."""
    return docs.withColumn("spans", F.pandas_udf(_spans_of, SPANS)(docs["text"]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; other columns stay."""
    return docs.withColumn("text", F.pandas_udf(_masked, "string")(docs["text"]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def audit_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts per kind and the spans' positions."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
