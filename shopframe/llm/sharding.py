"""Sharding: a weighted hash tree of regions, racks and shards.

A key starts at the root and descends one level at a time.  At each level it
draws, for every child, an exponential number from a hash of the key and the
child's name, divided by the child's weight, and follows the smallest.  A
child is thus chosen with a probability equal to its share of the weight, and
a child's draw depends on nothing but the key, its name and its weight.  When
weights change, keys move only into subtrees that gained weight or out of
subtrees that lost it; everything else stays where it is.

Defined results: a null key is a key like any other (all null keys share a
shard); a null text has size 1 and checksum 0; repeated rows get a slot each;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopframe.llm.corpus import read_corpus

ROWS_PER_SLOT_RANGE = 20_000


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def grid(regions: int, racks: int, shards: int) -> list[Shard]:
    """A regular layout, shards numbered from 0."""
    return [Shard(f"r{r}", f"r{r}k{k}", (r * racks + k) * shards + s)
            for r in range(regions) for k in range(racks) for s in range(shards)]


def with_new_region(layout: Iterable[Shard], weight: float = 1.0) -> list[Shard]:
    """The layout with one more shard, in a region of its own.

    No existing subtree changes weight, so keys move only into the new shard.
    """
    layout = list(layout)
    number = max(s.shard for s in layout) + 1
    return [*layout, Shard(f"r+{number}", f"r+{number}k", number, weight)]


def _draw(key: F.Column, name: str, weight: float, seed: int) -> F.Column:
    """An exponential draw with the weight as its rate, fixed by key, name and seed."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{seed}/{name}")), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _choose(key: F.Column, children: list[tuple[str, float]], seed: int) -> F.Column:
    """The position, among ``children``, of the one with the smallest draw."""
    if len(children) == 1:
        return F.lit(0)
    draws = [F.struct(_draw(key, name, weight, seed).alias("d"), F.lit(i).alias("i"))
             for i, (name, weight) in enumerate(children)]
    return F.least(*draws)["i"]


def shard_of(key: F.Column, layout: Iterable[Shard], seed: int = 0) -> F.Column:
    """The shard a key descends to in the tree that ``layout`` describes."""
    tree: dict[str, dict[str, list[Shard]]] = {}
    for s in sorted(layout, key=lambda s: s.shard):
        if s.weight > 0:
            tree.setdefault(s.region, {}).setdefault(s.rack, []).append(s)

    def pick(position: F.Column, results: list[F.Column]) -> F.Column:
        out = results[-1]
        for i in range(len(results) - 2, -1, -1):
            out = F.when(position == i, results[i]).otherwise(out)
        return out

    def in_rack(shards: list[Shard]) -> F.Column:
        chosen = _choose(key, [(f"shard {s.shard}", s.weight) for s in shards], seed)
        return pick(chosen, [F.lit(s.shard) for s in shards])

    def in_region(racks: dict[str, list[Shard]]) -> F.Column:
        weights = [(f"rack {k}", sum(s.weight for s in v)) for k, v in racks.items()]
        return pick(_choose(key, weights, seed), [in_rack(v) for v in racks.values()])

    weights = [(f"region {r}", sum(s.weight for v in racks.values() for s in v))
               for r, racks in tree.items()]
    return pick(_choose(key, weights, seed), [in_region(v) for v in tree.values()]).cast("int")


def number_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps, without gathering a shard in one task.

    Rows of a shard are cut into hash ranges of about ``ROWS_PER_SLOT_RANGE``
    rows; a row's slot is the size of the ranges before its own plus its
    position in it.
    """
    ranges = max(32, rows.count() // ROWS_PER_SLOT_RANGE)
    rows = rows.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_range").count().select(
        shard, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_range").orderBy(*order)
    numbered = rows.withColumn("_position", F.row_number().over(within) - 1)
    return numbered.join(starts, [shard, "_range"]) \
        .withColumn(slot, (F.col("_start") + F.col("_position")).cast("long")) \
        .drop("_range", "_start", "_position")


def shard_documents(spark: SparkSession, data_dir: str, layout: Iterable[Shard] | None = None) -> DataFrame:
    """Put every document into one of 16 shards by its id, and show where one more shard would put it.

    ``law`` is 'key': the id and the layout alone decide.  ``size`` is the
    text's UTF-8 length plus 1 and ``slot`` its gapless number in the shard.
    """
    layout = list(layout or grid(regions=2, racks=2, shards=4))
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), layout).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(layout)).alias("grown_shard"),
    )
    return number_slots(placed, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
