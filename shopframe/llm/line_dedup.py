"""Removal of lines that many documents share, such as licence notices and menus.

Every line of some length is hashed to 128 bits.  The hashes are partitioned
by range and sorted by document, largest id first, and by position, so one
pass sees the first occurrence of each line and how many documents follow.  A
line that fills several ranges is settled from one count per range.  What comes
back per document is a compressed bitmap of the lines to keep, not text;
applying it is a join and one pass over the texts.

A key is a line without blanks at its ends, with A-Z in lower case.

Defined results: a null or empty text is one empty line; rows that share an id
are one document, and a null id is smaller than all others; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import Workspace, read_corpus

BLANKS = " \t\n\v\f\r"
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
LINES_PER_RANGE = 1_000_000

Batches = Iterator[pa.RecordBatch]


def _hash_lines(least_length: int) -> Callable[[Batches], Batches]:
    """Rows (id, version, line, high, low): each long enough line's place and the hash of its key."""
    def hashed(batches: Batches) -> Batches:
        for batch in batches:
            rows, lines, digests = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for line, content in enumerate(text.split("\n")):
                    key = content.strip(BLANKS)
                    if len(key) >= least_length:
                        rows.append(row)
                        lines.append(line)
                        digests.append(hashlib.blake2b(key.encode().translate(LOWER), digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            taken = batch.select(["id", "version"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(lines, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["id", "version", "line", "high", "low"])
    return hashed


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before; the first does."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _judge_range(least_documents: int) -> Callable[[Batches], Batches]:
    """Of one sorted range, the lines to drop, and as ``open`` all rows of its first and last hash.

    Those two may go on in the neighbouring ranges.  ``opens`` is 1 on the
    first row of each document, so its sum counts documents.
    """
    def judged(batches: Batches) -> Batches:
        batches = list(batches)
        rows = pa.Table.from_batches(batches).combine_chunks() if batches else None
        if not rows:
            return
        ids = rows["id"]
        new_key = _changes(rows["high"].to_numpy(), rows["low"].to_numpy())
        new_document = new_key | _changes(ids.is_null().to_numpy(), ids.fill_null(0).to_numpy())
        key, begins = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
        documents = np.add.reduceat(new_document.astype(np.int64), begins)
        nth = np.cumsum(new_document)
        is_open = (key == 0) | (key == key[-1])
        dropped = (documents[key] >= least_documents) & (nth > nth[begins][key])
        out = rows.append_column("open", pa.array(is_open)).append_column("opens", pa.array(new_document.astype(np.int32)))
        yield from out.filter(pa.array(is_open | dropped)).to_batches()
    return judged


def _pack(lines: pa.Array) -> pa.Array:
    """Compressed bitmaps: a zero bit for each listed line; lines behind the last bit stay."""
    packed = []
    for dropped in lines.to_pylist():
        keep = np.ones(max(dropped) // 8 * 8 + 8, bool)
        keep[dropped] = False
        packed.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
    return pa.array(packed, pa.binary())


def lines_kept(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Which of a text's lines a bitmap keeps."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little").astype(bool)[:n_lines]
    return np.concatenate([bits, np.ones(n_lines - len(bits), bool)])


def _versioned(docs: DataFrame) -> DataFrame:
    """Rows that share an id but not their text get bitmaps of their own."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("id", text.alias("text"), F.xxhash64(text).alias("version"))


def keep_bitmaps(docs: DataFrame, work: Workspace, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS,
                 lines_per_range: int = LINES_PER_RANGE) -> DataFrame:
    """(id, version, n_dropped, keep) for those rows of (id long, text) that lose lines.

    Lines whose key has ``least_length`` code points and is found in
    ``least_documents`` documents stay only in the one with the largest id.
    """
    lines = work.keep(_versioned(docs).mapInArrow(
        _hash_lines(least_length), "id long, version long, line int, high long, low long"))
    ranges = -(-lines.count() // lines_per_range) or 1
    latest_first = ["high", "low", F.desc("id")]
    judged = work.keep(
        lines.repartitionByRange(ranges, *latest_first).sortWithinPartitions(*latest_first, "version", "line")
        .mapInArrow(_judge_range(least_documents), "id long, version long, line int, high long, low long, open boolean, opens int"))
    # At most two hashes per range.
    across = judged.where("open").groupBy("high", "low").agg(F.sum("opens").alias("documents"), F.max("id").alias("latest")) \
        .where(F.col("documents") >= least_documents)
    dropped = judged.where("open").join(F.broadcast(across), ["high", "low"]).where("not id <=> latest") \
        .select("id", "version", "line").union(judged.where("not open").select("id", "version", "line"))
    return dropped.groupBy("id", "version").agg(F.collect_set("line").alias("lines")).select(
        "id", "version", F.size("lines").alias("n_dropped"), F.arrow_udf(_pack, "binary")("lines").alias("keep"))


def _cut(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def cut(text: str, bitmap: bytes | None) -> str:
        if bitmap is None:
            return text
        lines = text.split("\n")
        return "\n".join([line for line, keep in zip(lines, lines_kept(bitmap, len(lines))) if keep])
    return pa.array(map(cut, texts.to_pylist(), bitmaps.to_pylist()), pa.string())


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(id, n_lines, n_dropped, kept) for every row of (id long, text)."""
    docs, bitmaps = _versioned(docs).alias("d"), bitmaps.alias("b")
    joined = docs.join(bitmaps, F.expr("d.id <=> b.id and d.version = b.version"), "left")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    return joined.select("d.id", (breaks + 1).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.arrow_udf(_cut, "string")("text", "keep").alias("kept"))


def remove_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take lines that at least five documents share out of all but the last, and report a digest of the rest."""
    docs = read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    work = Workspace(spark, "common-lines")
    # Written first, the bitmaps' size is known when the join is planned.
    return apply_bitmaps(docs, work.keep(keep_bitmaps(docs, work))).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
