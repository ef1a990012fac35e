"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mixture is planned in blocks of equal numbers of words.  Sources receive
blocks by highest quotient of their target over 1, 3, 5, ..., and each source
spreads its blocks over its shards by the same rule, so every shard has an
integer quota.  A shard's documents lie in a seeded order, and its quota is
taken from the front of that order: as often whole as the quota goes into the
shard, then the blocks that remain.

The plan that passes through the driver has one row per source and per shard;
shards grow beyond ``MAX_SHARDS`` in size, not in number.

Defined results: a null text has size 0 and nothing is taken from it; a null
source is a source like any other; repeated rows count as separate documents;
an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopframe.llm.corpus import Workspace, count_words, read_corpus

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 32
SHARD_ROWS = 1000
MAX_SHARDS = 4096
PLAN = "source string, words long, target double, shards int"
QUOTAS = "source string, shard int, quota long"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` times all words, split by weight.

    A target never exceeds ``most_repeats`` times its source's size; what is
    cut off is split again by weight among the sources that are still below.
    """
    targets, left, free = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total >= most_repeats * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def apportion(seats: int, weights: Sequence[float]) -> list[int]:
    """Sainte-Laguë: give ``seats`` one by one to the highest weight / (2 * seats held + 1).

    All quotients above a safe divisor are granted at once, so the work grows
    with the number of weights and not with the number of seats.
    """
    total = sum(weights)
    if seats <= 0 or total <= 0:
        return [0] * len(weights)
    sure = seats - len(weights) / 2 - 1
    held = [math.floor(w * sure / total + 0.5) if sure > 0 else 0 for w in weights]
    queue = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(weights, held)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        _, i = queue[0]
        held[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * held[i] + 1), i))
    return held


def plan_mixture(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                 seed: int = 0) -> DataFrame:
    """Add source_size, target and taken to rows of (doc_id, source, size).

    Sources in code point order, null last, weigh ``weights`` in turn,
    repeating.  ``sized`` is read three times and should be a stored table.
    """
    spark = sized.sparkSession
    sources = sized.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("words")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["words"] for r in sources],
                             [weights[i % len(weights)] for i in range(len(sources))], share, most_repeats)
    shard_rows = max(SHARD_ROWS, sum(r["rows"] for r in sources) / MAX_SHARDS)
    plan = spark.createDataFrame(
        [(r["source"], r["words"], t, math.ceil(r["rows"] / shard_rows)) for r, t in zip(sources, targets)], PLAN)

    placed = sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "d.*", F.col("p.words").alias("source_size"), "p.target",
        F.pmod(F.xxhash64("d.doc_id", F.lit(seed)), F.col("p.shards")).cast("int").alias("_shard"))

    shards: dict[str | None, list] = {}
    for r in placed.groupBy("source", "_shard").agg(F.sum("size").alias("words")).sort("_shard").collect():
        shards.setdefault(r["source"], []).append(r)
    blocks = apportion(round(sum(targets) / block_words), targets)
    quotas = [(r["source"], r["_shard"], min(quota * block_words, most_repeats * r["words"]))
              for s, n in zip(sources, blocks) for own in [shards[s["source"]]]
              for r, quota in zip(own, apportion(n, [r["words"] for r in own]))]

    shard = Window.partitionBy("source", "_shard")
    seeded = shard.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    laid = placed.withColumn("_end", F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_words", F.sum("size").over(shard))
    rest = F.col("quota") % F.col("_words") - (F.col("_end") - F.col("size"))
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(
        F.floor(F.col("quota") / F.col("_words")) * F.col("size")
        + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
    q = spark.createDataFrame(quotas, QUOTAS).alias("q")
    return laid.alias("l").join(q, F.col("l.source").eqNullSafe(F.col("q.source"))
                                & (F.col("l._shard") == F.col("q.shard"))) \
        .select("l.*", taken.cast("long").alias("taken")).drop("_shard", "_end", "_words")


def mix_documents(docs: DataFrame, work: Workspace, **settings) -> DataFrame:
    """The mixture itself: each document as many times as the plan takes it, in whole texts.

    A document of which the plan takes a part is taken whole if the part is at
    least half of it.  Documents without words are left out.  Returns the
    columns of ``docs``; further columns and repeated ids are kept as they are.
    """
    # Repeated ids are told apart by nothing, so the plan is made on the ids' total size.
    sized = work.keep(docs.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.sum(count_words(F.col("text"))).alias("size")))
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    planned = plan_mixture(sized, **settings).where(F.col("size") > 0) \
        .select("doc_id", copies.alias("copies")).where("copies > 0")
    # Packed, the documents may have columns of any name.
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    return packed.join(planned, packed["doc_id"].eqNullSafe(planned["doc_id"])) \
        .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture of all documents and report the words it takes from each."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "source", "text")
    sized = Workspace(spark, "mix-sources").keep(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return plan_mixture(sized).select("doc_id", "source", "size", "source_size", "target", "taken")
