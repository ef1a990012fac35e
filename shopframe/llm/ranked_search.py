"""Ranked lexical search: the best documents for each of many stated queries.

1. One pass over the texts counts, per document, all terms and those that
   some query names.  These counts give every term's weight.
2. Documents are then searched many thousands at a time.  For each query, the
   postings of its terms set one bit each in the documents that hold them, and
   documents with the same mask form a group.  No document can score more than
   its mask allows, so groups are scored from the most promising on, until no
   other can reach the best found so far.
3. Each task keeps its best few per query, and a last sort ranks those.

Queries are sent to the tasks in blocks of bounded size; each block costs a
pass over the documents.

A term is a run of characters other than ASCII punctuation, blanks and control
characters, with A-Z in lower case.  Its score in a document grows with its
occurrences, ever more slowly, and falls with the document's length.

Defined results: null texts have no terms; a query without terms, or whose
terms no document holds, has no rows; rows that share an item id are one query;
documents that share an id are ranked each on its own, and null ids come last
among equals; further columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.corpus import Workspace, read_corpus

MOST_RESULTS = 10
# Characters of query text that are sent to the tasks at once.
QUERY_CHARACTERS = 1_000_000
DOCUMENTS_TOGETHER = 50_000
FEWEST_SCORED = 256
SCALE = 1_000_000_000
LENGTH_SHARE = 90

# UTF-8 bytes: capitals become small, other ASCII but digits and letters becomes a blank.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

Batches = Iterator[pa.RecordBatch]


def split_terms(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


def _count_terms(numbers: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """Rows (id, n_terms, terms, counts), the latter for numbered terms only."""
    def counted(batches: Batches) -> Batches:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch["text"].to_pylist():
                found = split_terms(text) if text else []
                sizes.append(len(found))
                held = Counter(found)
                known = [t for t in held if t in numbers]
                terms += [numbers[t] for t in known]
                counts += [held[t] for t in known]
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "n_terms", "terms", "counts"])
    return counted


def _saturated(counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return SCALE * counts // (1000 * counts + 8 * lengths)


class Best:
    """The best results of one query so far: scores, whether the id is null, ids."""

    def __init__(self, most: int):
        self.most = most
        self.rows = np.empty((0, 3), np.int64)

    def least(self) -> int:
        """A score below this one cannot enter."""
        return int(self.rows[-1, 0]) if len(self.rows) == self.most else 1

    def offer(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows[rows[:, 0] >= self.least()]])
        self.rows = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[:self.most]]


class Postings:
    """Documents by term, for some thousand documents."""

    def __init__(self, batches: list[pa.RecordBatch], all_terms: int, all_documents: int):
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, lists = rows["id"], rows["terms"].combine_chunks()
        self.ids = np.stack([ids.is_null().to_numpy().astype(np.int64), ids.fill_null(0).to_numpy()], axis=1)
        self.lengths = 100 - LENGTH_SHARE + LENGTH_SHARE * rows["n_terms"].to_numpy() * all_documents // all_terms
        terms = lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.terms = terms[order]
        self.rows = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())[order]
        self.counts = rows["counts"].combine_chunks().flatten().to_numpy()[order].astype(np.int64)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, in order, and how often."""
        a, b = np.searchsorted(self.terms, [term, term + 1])
        return self.rows[a:b], self.counts[a:b]

    def search(self, weights: dict[int, int], best: Best) -> None:
        found = [(w, *self.of(term)) for term, w in weights.items()]
        found = [(w, rows, counts) for w, rows, counts in found if w and len(rows)]
        if not found:
            return
        shortest = int(self.lengths.min())
        ceilings = np.array([w * int(_saturated(counts.max(), shortest)) for w, _, counts in found], np.float64)
        which, bounds, sizes = self._group_by_mask([rows for _, rows, _ in found], ceilings)
        order = np.argsort(-bounds)
        reached = np.cumsum(sizes[order])
        done, scored = 0, FEWEST_SCORED
        while done < len(order) and bounds[order[done]] >= best.least():
            # Several small groups are scored at once; a group is never cut.
            end = max(done + 1, int(np.searchsorted(reached, scored)))
            promising = np.zeros(len(order), bool)
            promising[order[done:end]] = True
            promising &= bounds >= best.least()
            best.offer(self._score(np.flatnonzero(promising[which]), found))
            done, scored = end, 2 * int(reached[end - 1]) + FEWEST_SCORED

    def _group_by_mask(self, postings: list[np.ndarray], ceilings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's group, and every group's highest possible score and size."""
        words = -(-len(postings) // 64)
        masks = np.zeros((len(self.ids), words), np.uint64)
        for i, rows in enumerate(postings):
            masks[rows, i // 64] |= np.uint64(1 << i % 64)
        if words == 1:
            distinct, which, sizes = np.unique(masks[:, 0], return_inverse=True, return_counts=True)
            distinct = distinct[:, None]
        else:
            distinct, which, sizes = np.unique(masks, axis=0, return_inverse=True, return_counts=True)
        bits = np.unpackbits(np.ascontiguousarray(distinct, "<u8").view(np.uint8), axis=1, bitorder="little")[:, :len(postings)]
        return which.ravel(), bits @ ceilings, sizes

    def _score(self, chosen: np.ndarray, found: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
        scores = np.zeros(len(chosen), np.int64)
        for weight, rows, counts in found:
            at = np.minimum(np.searchsorted(rows, chosen), len(rows) - 1)
            hit = rows[at] == chosen
            scores[hit] += weight * _saturated(counts[at[hit]], self.lengths[chosen[hit]])
        return np.concatenate([scores[:, None], self.ids[chosen]], axis=1)


def _search_part(queries: list[dict[int, int]], all_terms: int, all_documents: int, most: int) -> Callable[[Batches], Batches]:
    """Rows (query, id, score): the best of one partition's documents for each query."""
    def searched(batches: Batches) -> Batches:
        best = [Best(most) for _ in queries]

        def search(held: list[pa.RecordBatch]) -> None:
            postings = Postings(held, all_terms, all_documents)
            for weights, own in zip(queries, best):
                postings.search(weights, own)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= DOCUMENTS_TOGETHER:
                search(held)
                held = []
        if sum(map(len, held)):
            search(held)
        rows = np.concatenate([np.empty((0, 3), np.int64), *[b.rows for b in best]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.rows) for b in best]).astype(np.int32)),
             pa.array(rows[:, 2], mask=rows[:, 1] == 1), pa.array(rows[:, 0])], ["query", "id", "score"])
    return searched


def _search_block(docs: DataFrame, items: dict[int | None, set[bytes]], work: Workspace, most: int) -> DataFrame:
    terms = sorted(set(chain.from_iterable(items.values())))
    numbers = {term: i for i, term in enumerate(terms)}
    counted = work.keep(docs.select("id", "text").mapInArrow(
        _count_terms(numbers), "id long, n_terms long, terms array<int>, counts array<int>"))
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    queries = [{numbers[t]: weight[numbers[t]] for t in sorted(held) if numbers[t] in weight} for held in items.values()]
    found = counted.where("n_terms > 0").select("id", "n_terms", "terms", "counts").mapInArrow(
        _search_part(queries, all_terms, documents, most), "query int, id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(items)), "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "id", "score")


def search(docs: DataFrame, items: DataFrame, work: Workspace, most: int = MOST_RESULTS,
           query_characters: int = QUERY_CHARACTERS) -> DataFrame:
    """(item_id, rank, id, score): for each of (item_id long, text) the best of (id long, text)."""
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // query_characters)
    found = docs.sparkSession.createDataFrame([], "item_id long, id long, score long")
    for block in range(blocks):
        held: dict[int | None, set[bytes]] = {}
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).where("text is not null")
        for item_id, text in own.select("item_id", "text").toLocalIterator():
            held.setdefault(item_id, set()).update(split_terms(text))
        found = found.union(_search_block(docs, held, work, most))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most) \
        .select("item_id", "rank", "id", "score")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find test passages in training text."""
    docs = read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    items = read_corpus(spark, data_dir, "benchmark", "item_id", "text")
    return search(docs, items, Workspace(spark, "search")).withColumnRenamed("id", "doc_id")
