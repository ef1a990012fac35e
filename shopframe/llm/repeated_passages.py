"""Removal of passages that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller id.  Matches never cross documents.

Candidates.  Every such string holds an anchor: the 16 bytes of lowest hash
among those that start in its first 35.  Equal strings have equal anchors, and
agree in at least 17 bytes on one side of it.  So an anchor matters only if
another document has it with the same 17 bytes before or behind it (a side),
and then only the excerpt around it that a string with this anchor can reach.

Comparison.  Excerpts with the same anchor are compared in a suffix array,
sorted as deep as ``LENGTH`` by prefix doubling.  Its last ranks tell which
suffixes share that many bytes, and so the smallest id among them.

Hot sides.  A side with very many occurrences, as at the edges of a
passage that a large share of the documents hold, has too many excerpts for one
place.  The strings around it are compared one by one instead, by 128-bit
hashes that are dealt out evenly.

Documents are stored once, bucketed into chunks of a few megabytes.  Chunks
ask questions (which of my sides are shared, which strings of my excerpts
occur earlier) as packed lists, dealt out by hash, and get answers of a few
bytes per entry, so the texts themselves are shuffled once.  A chunk names
each side and excerpt once, however many of its documents repeat it.

Defined results: a null text is empty; a null id counts as larger than all
others; equal ids are not earlier than each other; an empty table gives an
empty result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import Workspace, read_corpus, shuffles_removed

LENGTH = 50
GRAM = 16
REACH = LENGTH - GRAM
WINDOWS = REACH + 1
HALF = (REACH + 1) // 2
CHUNK_BYTES = 3_000_000
LEAST_CHUNKS = 64
# Spark allows 100,000 buckets; a bucket may hold several chunks.
MOST_BUCKETS = 50_000
# Text whose questions go to one part.
PART_BYTES = 24_000_000
LEAST_PARTS = 16
STRETCH = 1 << 15
# Excerpts that are compared in one suffix array, and occurrences from which a side is hot.
TOGETHER = 1 << 15
LAST_ID = (1 << 63) - 1
# An excerpt: REACH bytes, the anchor, REACH bytes, and how many of the outer bytes on each side belong to the text.
WIDTH = 2 * REACH + GRAM


HASH_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _scramble(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _distinct(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each distinct row of bytes, in order of a hash, and which of them every row is."""
    padded = np.zeros((len(records), -(-records.shape[1] // 8) * 8), np.uint8)
    padded[:, :records.shape[1]] = records
    words, hashed = padded.view(np.uint64), np.zeros(len(records), np.uint64)
    for i in range(words.shape[1]):
        hashed = _scramble(hashed * np.uint64(0x9E3779B97F4A7C15) + words[:, i])
    _, first, which = np.unique(hashed, return_index=True, return_inverse=True)
    if not np.array_equal(words[first[which]], words):
        raise ArithmeticError("two different excerpts have the same 64-bit hash")
    return first, which


def _sorted_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of rows of two numbers, and where in it a new row begins."""
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    new = np.ones(len(order), bool)
    new[1:] = (pairs[order[1:]] != pairs[order[:-1]]).any(axis=1)
    return order, new


class Chunk:
    """Some documents end to end, their anchors, and hashes of the anchors' sides (0 beyond the text)."""

    def __init__(self, texts: pa.Table):
        texts = texts.sort_by("id")
        self.ids = texts["id"].to_numpy()
        rows = texts["text"].to_pylist()
        self.bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(rows), np.uint8)
        self.at = self._find_anchors()
        self.doc = np.searchsorted(self.bounds, self.at, side="right") - 1
        self.sides = (self._hash_sides(-HALF, 1), self._hash_sides(0, 2))

    def _hash_sides(self, offset: int, seed: int) -> np.ndarray:
        """Hashes of the anchors with the HALF bytes before (offset -HALF) or behind them."""
        size, starts = GRAM + HALF, self.at + offset
        inside = np.flatnonzero((starts >= self.bounds[self.doc]) & (starts + size <= self.bounds[self.doc + 1]))
        hashes = np.zeros(len(starts), np.uint64)
        if len(inside):
            words, hashed = np.lib.stride_tricks.sliding_window_view(self.bytes, 8), np.uint64(seed)
            for i in (*range(0, size - 8, 8), size - 8):
                hashed = _scramble(hashed * HASH_FACTORS[0] + words[starts[inside] + i].view(np.uint64)[:, 0])
            hashes[inside] = np.maximum(hashed, np.uint64(1))
        return hashes

    def _with_sides(self, named: np.ndarray) -> np.ndarray:
        """The anchors of which one side is among those named."""
        return np.flatnonzero(np.isin(self.sides[0], named) | np.isin(self.sides[1], named))

    def _find_anchors(self) -> np.ndarray:
        found = [self._anchors_from(i) for i in range(0, max(0, len(self.bytes) - LENGTH + 1), STRETCH)]
        if not found:
            return np.empty(0, np.int64)
        return np.unique(np.concatenate(found))

    def _anchors_from(self, start: int) -> np.ndarray:
        """Anchors of the strings that start in one stretch, small enough to stay in a core's cache."""
        grams = self.bytes[start:start + STRETCH + LENGTH - 1].astype(np.uint64)
        for width in (1, 2, 4):
            grams = grams[:-width] | (grams[width:] << np.uint64(8 * width))
        # This runs for every byte, so it mixes no more than an even choice of anchors needs.
        hashes = grams[:-8] * HASH_FACTORS[0] + grams[8:] * HASH_FACTORS[1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= HASH_FACTORS[0]
        # The hash above, the position below: the minimum is the leftmost of the lowest.
        least = (hashes >> np.uint64(30) << np.uint64(30)) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < WINDOWS:
            step = min(span, WINDOWS - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        inside = np.ones(len(least), bool)
        ends = self.bounds[np.searchsorted(self.bounds, start, side="right"):np.searchsorted(self.bounds, start + len(least) + LENGTH)]
        for end in ends - start:
            inside[max(0, end - LENGTH + 1):max(0, end)] = False
        least = least[inside]
        # Neighbouring strings mostly share their anchor.
        at = (least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & np.uint64((1 << 30) - 1)).astype(np.int64)
        return at + start

    def excerpts(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchors with shared sides; their distinct excerpts; which one each has; the first document of each."""
        found = self._with_sides(shared)
        at, doc = self.at[found], self.doc[found]
        left = np.minimum(at - self.bounds[doc], REACH)
        right = np.minimum(self.bounds[doc + 1] - at - GRAM, REACH)
        padded = np.concatenate([np.zeros(REACH, np.uint8), self.bytes, np.zeros(REACH, np.uint8)])
        records = np.zeros((len(found), WIDTH + 2), np.uint8)
        if len(found):
            records[:, :WIDTH] = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at]
            place = np.arange(WIDTH)
            records[:, :WIDTH][(place < REACH - left[:, None]) | (place >= REACH + GRAM + right[:, None])] = 0
            records[:, WIDTH], records[:, WIDTH + 1] = left, right
        first, which = _distinct(records)
        # Documents lie in order of their ids, so the first occurrence is the one with the smallest.
        return found, records[first], which, self.ids[doc[first]]

    def strings(self, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the strings around anchors with hot sides; their distinct hashes; which one each has; the first document of each."""
        found = self._with_sides(hot)
        starts, doc = (self.at[found] - REACH)[:, None] + np.arange(WINDOWS), self.doc[found][:, None]
        starts = np.unique(starts[(starts >= self.bounds[doc]) & (starts + LENGTH <= self.bounds[doc + 1])])
        hashes = np.zeros((len(starts), 2), np.uint64)
        if len(starts):
            words = np.lib.stride_tricks.sliding_window_view(self.bytes, 8)
            for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
                word = words[starts + i].view(np.uint64)
                hashes = _scramble(hashes * HASH_FACTORS + word + HASH_FACTORS[::-1])
        order, new = _sorted_pairs(hashes)
        which = np.empty(len(starts), np.int64)
        which[order] = np.cumsum(new) - 1
        first = order[new]
        return starts, hashes[first], which, self.ids[np.searchsorted(self.bounds, starts[first], side="right") - 1]


def _part_of(records: np.ndarray, parts: int) -> np.ndarray:
    """Excerpts with the same anchor go to the same part."""
    grams = np.ascontiguousarray(records[:, REACH:REACH + GRAM]).view(np.uint64)
    return (_scramble(grams[:, 0] + _scramble(grams[:, 1])) % np.uint64(parts)).astype(np.int64)


def _string_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Strings around hot anchors go to parts of their own, behind those of the excerpts."""
    return (hashes[:, 0] % np.uint64(parts)).astype(np.int64) + parts


def _dealt(chunk: int, part: np.ndarray, *lists: np.ndarray) -> pa.Table:
    """One row per part, with each list's entries of that part, in order, as bytes."""
    order = np.argsort(part, kind="stable")
    used, begins = np.unique(part[order], return_index=True)
    ends = [*begins[1:], len(part)]
    cut = [pa.array([values[order][a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()) for values in lists]
    return pa.table([pa.array(used, pa.int64()), pa.array([chunk] * len(used), pa.int64()), *cut],
                    ["part", "chunk", *"ab"[:len(lists)]])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _ask_sides(parts: int):
    """Each chunk's distinct sides, with a byte: whether two of its own documents share it, and above, the logarithm of its occurrences."""
    def ask(texts: pa.Table) -> pa.Table:
        chunk = Chunk(texts)
        sides, docs = np.concatenate(chunk.sides), np.concatenate([chunk.doc, chunk.doc])
        order = np.argsort(sides, kind="stable")[np.count_nonzero(sides == 0):]
        sorted_sides, doc = sides[order], docs[order]
        new = np.diff(sorted_sides, prepend=~sorted_sides[:1]) != 0
        begins = np.flatnonzero(new)
        # Within a side, documents are in order; a change means there are several.
        several = np.logical_or.reduceat(~new & (np.diff(doc, prepend=-1) != 0), begins) if len(begins) else new
        distinct = sorted_sides[begins]
        magnitude = np.ceil(np.log2(np.diff(begins, append=len(order)))).astype(np.uint8)
        return _dealt(texts["chunk"][0].as_py(), (distinct % np.uint64(parts)).astype(np.int64), distinct, several.astype(np.uint8) | magnitude << 1)
    return ask


def _answer_sides(together: int):
    """To each chunk, those of its sides that at least two documents hold: as part -1, or -2 if hot."""
    def answer(asked: pa.Table) -> pa.Table:
        sides = _joined(asked["a"], np.uint64)
        order = np.argsort(sides, kind="stable")
        new = np.diff(sides[order], prepend=~sides[order[:1]]) != 0
        begins = np.flatnonzero(new)
        said = _joined(asked["b"], np.uint8)[order]
        # Named by two chunks, or held by two documents of one.
        shared = np.logical_or.reduceat(~new | (said & 1 > 0), begins)
        hot = np.add.reduceat(np.int64(1) << (said >> 1).astype(np.int64), begins) > together
        kind = np.zeros(len(sides), np.int64)
        kind[order] = np.where(shared, np.where(hot, -2, -1), 0)[np.cumsum(new) - 1]
        ends = np.cumsum([0] + [len(b) for b in asked["b"].to_pylist()])
        rows = [(chunk, k, sides[a:b][kind[a:b] == k].tobytes())
                for chunk, a, b in zip(asked["chunk"].to_pylist(), ends, ends[1:]) for k in (-1, -2)]
        rows = [r for r in rows if r[2]]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["chunk", "part", "a"])
    return answer


def _answered(answers: pa.Table, first: int, last: int, kind) -> np.ndarray:
    """The answers of the parts from first to last, in order."""
    part = answers["part"]
    inside = pa.compute.and_(pa.compute.greater_equal(part, first), pa.compute.less_equal(part, last))
    return _joined(answers.filter(inside).sort_by("part")["a"], kind)


def _ask_strings(parts: int):
    """Each chunk's distinct excerpts around anchors with shared sides, and strings around those with hot ones, with their smallest ids."""
    def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts) or not len(answers):
            return _dealt(0, np.empty(0, np.int64), np.empty((0, WIDTH + 2), np.uint8), np.empty(0, np.int64))
        chunk, number = Chunk(texts), texts["chunk"][0].as_py()
        _, records, _, ids = chunk.excerpts(_answered(answers, -1, -1, np.uint64))
        _, hashes, _, string_ids = chunk.strings(_answered(answers, -2, -2, np.uint64))
        return pa.concat_tables([_dealt(number, _part_of(records, parts), records, ids),
                                 _dealt(number, _string_part(hashes, parts), hashes, string_ids)])
    return ask


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first ``length`` symbols, and a number for each that grows where these change.

    They are sorted by a few symbols at first.  Every further round sorts by
    twice as many, the last by what is missing, from the ranks of the round
    before.  It moves only suffixes that were equal so far.
    """
    size, top = len(symbols), int(symbols.max()) + 2
    width = 4 if top ** 4 < 1 << 63 else 3
    if top ** width >= 1 << 63:
        raise OverflowError("too many different symbols for 64-bit sort keys")
    padded = np.concatenate([symbols + 1, np.zeros(width - 1, np.int64)])
    key = padded[:size]
    for i in range(1, width):
        key = key * top + padded[i:size + i]
    order, places = np.argsort(key), np.arange(size)
    moved, ranked = order, key[order]
    # A suffix's rank is the first place of those equal to it; beyond the end it is -1.
    rank, first = np.full(size + length, -1), np.zeros(size, np.int64)
    while True:
        new = np.diff(ranked, prepend=~ranked[:1]) != 0
        first[places] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[moved] = first[places]
        equal = ~new | ~np.append(new[1:], True)
        places = places[equal]
        if width >= length or not len(places):
            return order, np.cumsum(np.diff(first, prepend=0) != 0)
        step = min(width, length - width)
        moved = order[places]
        key = first[places] * (size + 1) + rank[moved + step] + 1
        by_key = np.argsort(key)
        moved, ranked = moved[by_key], key[by_key]
        order[places] = moved
        width += step


def earliest_per_window(records: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every excerpt and every string of LENGTH bytes in it, the smallest id of any excerpt that holds it."""
    left, right = records[:, WIDTH].astype(np.int64), records[:, WIDTH + 1].astype(np.int64)
    place = np.arange(WIDTH + 1)
    used = (place >= REACH - left[:, None]) & ((place < REACH + GRAM + right[:, None]) | (place == WIDTH))
    # Each excerpt ends in a symbol of its own, so no match runs beyond it.
    symbols = np.concatenate([records[:, :WIDTH].astype(np.int64) + len(records), np.arange(len(records))[:, None]], axis=1)[used]
    row, column = np.nonzero(used)
    order, group = suffix_order(symbols, LENGTH)
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.empty(len(order), np.int64)
    least[order] = np.minimum.reduceat(ids[row[order]], begins)[group]
    earliest = np.repeat(ids[:, None], WINDOWS, axis=1)
    window = column < WINDOWS
    earliest[row[window], column[window]] = least[window]
    return earliest


def _batches(records: np.ndarray, together: int) -> list[np.ndarray]:
    """Excerpts in batches of bounded size that keep those with the same anchor together."""
    order, new = _sorted_pairs(np.ascontiguousarray(records[:, REACH:REACH + GRAM]).view(np.uint64))
    batch = (np.flatnonzero(new) // together)[np.cumsum(new) - 1]
    return np.split(order, np.flatnonzero(np.diff(batch)) + 1)


def _repeated_in_excerpts(records: np.ndarray, ids: np.ndarray, together: int) -> np.ndarray:
    """Per excerpt, one bit for every string that a smaller id than its own holds."""
    first, which = _distinct(records)
    distinct = records[first]
    least = np.full(len(distinct), LAST_ID)
    np.minimum.at(least, which, ids)
    repeated = np.zeros(len(distinct), np.int64)
    # A string of LENGTH bytes holds its anchor and at least HALF bytes on one
    # side of it, so excerpts alone with both of these share none.
    before = _distinct(distinct[:, REACH - HALF:REACH + GRAM])[1]
    behind = _distinct(distinct[:, REACH:REACH + GRAM + HALF])[1]
    several = np.flatnonzero((np.bincount(before)[before] > 1) | (np.bincount(behind)[behind] > 1))
    for batch in _batches(distinct[several], together) if len(several) else ():
        own = several[batch]
        earliest = earliest_per_window(distinct[own], least[own])
        repeated[own] = ((earliest < least[own][:, None]) << np.arange(WINDOWS)).sum(axis=1)
    # Beyond the smallest id with an excerpt, all of the excerpt is a repeat.
    return np.where(least[which] < ids, (1 << WINDOWS) - 1, repeated[which])


def _answer_strings(parts: int, together: int):
    """To each chunk, what of its excerpts, or which of its strings around hot anchors, a smaller id than its own holds."""
    def answer(asked: pa.Table) -> pa.Table:
        ids = _joined(asked["b"], np.int64)
        if asked["part"][0].as_py() < parts:
            repeated = _repeated_in_excerpts(_joined(asked["a"], np.uint8).reshape(-1, WIDTH + 2), ids, together)
        else:
            order, new = _sorted_pairs(_joined(asked["a"], np.uint64).reshape(-1, 2))
            least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
            repeated = np.empty(len(ids), bool)
            repeated[order] = least[np.cumsum(new) - 1] < ids[order]
        ends = np.cumsum([0] + [len(b) // 8 for b in asked["b"].to_pylist()])
        return pa.table([asked["chunk"], asked["part"], pa.array([repeated[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                        ["chunk", "part", "a"])
    return answer


def _remove(parts: int):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(texts) if len(texts) else None
        if chunk is None:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), span, pa.binary())], ["id", "n_bytes", "removed", "kept"])
        depth = np.zeros(len(chunk.bytes) + 1, np.int64)
        if len(answers):
            found, records, which, first = chunk.excerpts(_answered(answers, -1, -1, np.uint64))
            bits = np.zeros(len(records), np.int64)
            bits[np.argsort(_part_of(records, parts), kind="stable")] = _answered(answers, 0, parts - 1, np.int64)
            at, doc = chunk.at[found], chunk.doc[found]
            # Beyond the first document with an excerpt, all of the excerpt is a repeat.
            earlier = ((bits[which][:, None] >> np.arange(WINDOWS)) & 1 > 0) | (chunk.ids[doc] > first[which])[:, None]
            starts = (at - REACH)[:, None] + np.arange(WINDOWS)
            fits = (starts >= chunk.bounds[doc][:, None]) & (starts + LENGTH <= chunk.bounds[doc + 1][:, None])
            starts = starts[earlier & fits]
            around_hot, hashes, which, first = chunk.strings(_answered(answers, -2, -2, np.uint64))
            known = np.zeros(len(hashes), bool)
            known[np.argsort(_string_part(hashes, parts), kind="stable")] = _answered(answers, parts, 2 * parts - 1, bool)
            own = chunk.ids[np.searchsorted(chunk.bounds, around_hot, side="right") - 1]
            starts = np.union1d(starts, around_hot[known[which] | (own > first[which])])
            depth[:-1] += np.bincount(starts, minlength=len(depth) - 1)
            depth -= np.bincount(starts + LENGTH, minlength=len(depth))
        gone = np.cumsum(depth[:-1]) > 0
        removed, kept = [], []
        for a, b in zip(chunk.bounds, chunk.bounds[1:]):
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
            removed.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
            kept.append(chunk.bytes[a:b][~gone[a:b]].tobytes())
        return pa.table([pa.array(chunk.ids), pa.array(np.diff(chunk.bounds)), pa.array(removed, span), pa.array(kept, pa.binary())],
                        ["id", "n_bytes", "removed", "kept"])
    return remove


def remove_repeats(docs: DataFrame, work: Workspace, together: int = TOGETHER) -> DataFrame:
    """(id, n_bytes, removed, kept) for rows of (id long, text).

    ``removed`` lists the byte ranges taken out, ends exclusive; ``kept`` is
    the rest, which may cut a multi-byte character.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("id", F.lit(LAST_ID)).alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    buckets, parts = min(chunks, MOST_BUCKETS), max(LEAST_PARTS, -(-size // PART_BYTES))
    name = f"chunks_{uuid.uuid4().hex[:12]}"
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit("chunk")), F.lit(chunks))).repartition(buckets, "chunk")
    with shuffles_removed(spark):
        chunked.write.bucketBy(buckets, "chunk").option("path", f"{work.path}/{name}").saveAsTable(name)
    texts = spark.table(name)
    # The files stay; only the name, which the plan no longer needs, leaves the catalog.
    spark.sql(f"DROP TABLE {name}")

    asked = texts.groupBy("chunk").applyInArrow(_ask_sides(parts), "part long, chunk long, a binary, b binary")
    answers = "chunk long, part long, a binary"
    sides = work.keep(asked.groupBy("part").applyInArrow(_answer_sides(together), answers))
    asked = texts.groupBy("chunk").cogroup(sides.groupBy("chunk")) \
        .applyInArrow(_ask_strings(parts), "part long, chunk long, a binary, b binary")
    strings = work.keep(asked.groupBy("part").applyInArrow(_answer_strings(parts, together), answers))
    return texts.groupBy("chunk").cogroup(sides.union(strings).groupBy("chunk")).applyInArrow(
        _remove(parts), "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out of every document what an earlier one holds, and report sizes and a digest of the rest."""
    docs = read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs, Workspace(spark, "repeated-passages")).select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
