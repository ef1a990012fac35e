"""Near-duplicate texts by circulant MinHash, banding and exact verification.

A text is the set of its word shingles.  A first permutation spreads the
shingles over a circle of positions; a second one, shifted by one position
per coordinate, gives every coordinate of the signature.  The shifts of a
position lie side by side in memory, so a signature is the minimum of a few
hundred numbers per shingle at the cost of reading one short stretch.

1. Texts with equal sets form a class; its smallest id stands for it.
2. Classes that agree in a whole band of the signature are candidates, and
   candidates that hang together form a neighbourhood.
3. Neighbourhoods are compared in blocks: by size, then by signature, then on
   the full sets.  Only links that connect something new leave a block, so a
   large group of copies costs comparisons but neither rows nor memory.
4. Components of the links, spread to every member of a class.

With 48 bands of 7 coordinates, a pair at the threshold of 0.8 fails to meet
in any band with a chance of about 1 in 80,000, and less above it.  Pairs
whose signatures agree in under ``LEAST_AGREEMENT`` of the coordinates, more
than four standard deviations below the threshold, are not verified.

Defined results: a null text, or one without words, has an empty set and
links with nothing; repeated rows are duplicates of each other; a text
shorter than a shingle counts as one shingle; an empty table gives an empty
result.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.components import connected_components
from shopframe.llm.corpus import Workspace, read_corpus

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 48, 7
COORDINATES = BANDS * ROWS
LEAST_AGREEMENT = 0.7
POSITIONS = 1 << 20
# A block holds up to this many texts, or shingles.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 2_000_000
STRETCH = 4096

SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1)).astype(np.uint8)
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads every bit over all."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, ASCII letters lower-cased."""
    chars = LOWER[np.frombuffer(text, dtype=np.uint8)]
    space = SPACES[chars]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(chars)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    np.maximum(place, 0, out=place)
    longest = int(np.where(space, 0, place).max())
    powers = np.cumprod(np.full(longest + 1, BASE, np.uint64))
    values = BYTE_VALUES[chars] * powers[np.minimum(place, longest)]
    values[space] = 0
    return _scramble(np.add.reduceat(values, starts))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    hashes = _word_hashes((text or "").encode("utf-8"))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = _scramble(total * BASE + hashes[i:i + len(total)])
    return np.unique(total)


@functools.cache
def _shifts() -> np.ndarray:
    """Row p holds the second permutation's values at p, p + 1, ... on the circle."""
    values = np.random.default_rng(2).permutation(POSITIONS).astype(np.uint32)
    circle = np.concatenate([values, values[:COORDINATES]])
    return np.lib.stride_tricks.sliding_window_view(circle, COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set that is not empty."""
    positions = ((shingles * BASE) >> np.uint64(44)).astype(np.int64)
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(positions), STRETCH):
        np.minimum(least, _shifts()[positions[i:i + STRETCH]].min(axis=0), out=least)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band, equal where all coordinates of the band are."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        keys = _scramble(keys * BASE + bands[:, :, i])
    return keys.view(np.int64)


def _summaries(words: int):
    """Per text: set size, set digest and band keys."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                ranks = _scramble(shingles + BASE)
                digests.append(b"".join(x.tobytes() for x in (shingles.sum(), ranks.sum())) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else np.zeros(COORDINATES, np.uint32))
            keys = _band_keys(np.array(signatures, np.uint32).reshape(-1, COORDINATES)).ravel()
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys))], ["id", "n_shingles", "digest", "bands"])
    return summarize


def _sets(words: int):
    """Per text: signature and full set, as bytes, beside all columns but the text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch["text"]]
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in others), pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], [*others, "signature", "shingles"])
    return describe


def _links(percent: int):
    """The links of one block that connect texts not yet connected within it."""
    def compare(block: pa.Table) -> pa.Table:
        ids, part, level = (block[c].to_numpy() for c in ("id", "part", "level"))
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        own, first, second = (block[c][0].as_py() for c in ("group_level", "first", "second"))
        root = list(range(len(ids)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        pairs = []
        for i in range(len(ids) - 1):
            # Texts of one part meet in that part's own block, texts of one level in that level's.
            others = np.arange(i + 1, len(ids))
            small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            fits = (100 * small >= percent * large) & ((first == second) | (part[others] != part[i])) \
                & ((level[others] != level[i]) | (level[i] == own))
            others = others[fits]
            agree = (signatures[others] == signatures[i]).mean(axis=1)
            pairs += [(-a, i, j) for a, j in zip(agree.tolist(), others.tolist()) if a >= LEAST_AGREEMENT]
        found = []
        for _, i, j in sorted(pairs):
            if top(i) != top(j):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[top(i)] = top(j)
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return compare


def _block_rows(members: DataFrame, percent: int) -> DataFrame:
    """Deal the texts of each neighbourhood into blocks that hold every pair of similar size.

    A text's level is its set size on a scale whose steps are the largest
    ratio a linked pair can have, so links stay within a level or join two
    neighbouring ones; each level's group also gets the level below.  Large
    groups are cut into parts, and every two parts meet in one block.
    """
    level = F.floor(F.log("n_shingles") / float(np.log(100 / percent)) + 1e-9).cast("int")
    members = members.withColumn("level", level)
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    groups = members.select("neighbourhood", "n_shingles", F.explode(F.array("level", F.col("level") + 1)).alias("group_level")) \
        .groupBy("neighbourhood", "group_level").agg(parts.alias("parts"), F.count("*").alias("texts")).where("texts > 1")
    dealt = members.withColumn("group_level", F.explode(F.array("level", F.col("level") + 1))) \
        .join(groups, ["neighbourhood", "group_level"]) \
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("id", "neighbourhood", "group_level", "level", "part",
                        F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))


def near_duplicates(docs: DataFrame, work: Workspace, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs`` (columns id long, text).

    Rows are linked when 100 * shared shingles >= ``percent`` * all shingles
    of both; ``component_id`` is the smallest id that links lead to.
    """
    summary = work.keep(docs.select("id", "text").mapInArrow(
        _summaries(words), "id long, n_shingles long, digest binary, bands array<long>"))
    classes = work.keep(summary.where("digest is not null").groupBy("digest", "n_shingles")
                        .agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands")))

    keyed = classes.select("id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    candidates = keyed.join(hubs, "band").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    neighbourhoods = connected_components(candidates, work).withColumnRenamed("component_id", "neighbourhood")

    members = work.keep(neighbourhoods.join(classes.select("id", "n_shingles"), "id"))
    # Repeated ids hold equal sets only if their texts do; the class decides which text is read.
    texts = docs.select("id", "text").join(members.select("id"), "id", "left_semi").dropDuplicates(["id"])
    described = work.keep(texts.select("id", "text").mapInArrow(_sets(words), "id long, signature binary, shingles binary"))
    links = _block_rows(members, percent).join(described, "id") \
        .groupBy("neighbourhood", "group_level", "first", "second").applyInArrow(_links(percent), "a long, b long")
    components = connected_components(links, work)

    spread = classes.select("digest", F.col("id").alias("class_id")) \
        .join(components.withColumnRenamed("id", "class_id"), "class_id", "left") \
        .select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return summary.join(spread, "digest", "left") \
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def deduplicate(docs: DataFrame, work: Workspace, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns: the one with the smallest doc_id.

    Rows are compared as rows, whether or not they share a doc_id; one
    without a doc_id stays only if its whole group has none.
    """
    row = f"row_{uuid.uuid4().hex}"
    keyed = work.keep(docs.withColumn(row, F.monotonically_increasing_id()))
    found = near_duplicates(keyed.select(F.col(row).alias("id"), "text"), work, words, percent)
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "id")
    groups = found.join(keyed.select(F.col(row).alias("id"), "doc_id"), "id").groupBy("component_id") \
        .agg(F.min(rank)["id"].alias("stays"), F.count("*").alias("rows")).where("rows > 1")
    gone = found.join(groups, "component_id").where("id <> stays").select(F.col("id").alias(row))
    return keyed.join(gone, row, "left_anti").drop(row)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by shared four-word shingles and mark the one to keep."""
    docs = read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    found = near_duplicates(docs, Workspace(spark, "near-duplicates"), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
