"""A hash-tree manifest of a dataset, with a proof for every row.

Rows of a branch (a language, say) are leaves in order of their ids.  Up to
eight consecutive nodes have their joint hash as parent, until one is left;
the branches' last nodes, in order of the branches, get a tree of their own.

The trees are built and stored in blocks: an aligned subtree of up to 4096
leaves is one row, whose nodes lie in van Emde Boas order.  A tree is cut at
half its height, the top part is stored first, the parts below follow, and each
is laid out the same way, so nodes that are read together lie together at every
scale.  ``addresses`` computes where a node lies, both to write and to read it.
The roots of the blocks are the leaves of the next, much smaller, table, until
every branch has one root.  No task ever holds more than a block.

A proof is a node's siblings on the way to the root; ``fold`` recomputes the
root from a leaf and its proof.

Defined results: null branches and null ids come first; rows with the same id
are ordered by their hash; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.corpus import Workspace, read_corpus

FANOUT = 8
BLOCK_HEIGHT = 4
BLOCK = FANOUT ** BLOCK_HEIGHT
ROWS_PER_RANGE = 1_000_000
DIGEST = 64
PATH = "array<struct<left:string,right:string>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row's fields, each with its length, so that no two rows read the same."""
    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(framed, fields)), 256)


def nodes_in(levels: int) -> int:
    return (FANOUT ** levels - 1) // (FANOUT - 1)


@cache
def addresses(levels: int, depth: int) -> np.ndarray:
    """Where, in a stored tree of so many levels, the nodes of one depth lie, from left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    top = levels // 2
    if depth < top:
        return addresses(top, depth)
    begins = nodes_in(top) + np.arange(FANOUT ** top) * nodes_in(levels - top)
    return (begins[:, None] + addresses(levels - top, depth - top)).ravel()


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node is left, within a block."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return min(height, BLOCK_HEIGHT)


def store_tree(leaves: list[str], height: int) -> bytes:
    """The subtree over some leaves in van Emde Boas order; places without a node are zero."""
    tree = np.zeros(nodes_in(height + 1), f"S{DIGEST}")
    level = np.array(leaves, f"S{DIGEST}")
    for depth in range(height, -1, -1):
        tree[addresses(height + 1, depth)[:len(level)]] = level
        raw = level.tobytes()
        level = np.array([hashlib.sha256(raw[i:i + FANOUT * DIGEST]).hexdigest()
                          for i in range(0, len(raw), FANOUT * DIGEST)], level.dtype)
    return tree.tobytes()


def read_siblings(tree: bytes, places: np.ndarray, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a stored subtree, level by level, the siblings on its left and on its right."""
    nodes = np.frombuffer(tree, f"S{DIGEST}")
    paths: list[list[tuple[str, str]]] = [[] for _ in places]
    run = FANOUT * DIGEST
    for depth in range(height, 0, -1):
        level = nodes[addresses(height + 1, depth)]
        raw = level[:np.count_nonzero(level)].tobytes().decode("ascii")
        for path, place in zip(paths, (places * DIGEST).tolist()):
            begin = place // run * run
            path.append((raw[begin:place], raw[place + DIGEST:begin + run]))
        places = places // FANOUT
    return paths


def _store_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    width, place = nodes["width"][0].as_py(), nodes["place"][0].as_py()
    tree = store_tree(nodes["digest"].to_pylist(), height_of(width))
    # The first node in the layout is the root.
    return pa.table({"branch": nodes["branch"][:1], "place": [place // BLOCK], "width": [-(-width // BLOCK)],
                     "digest": [tree[:DIGEST].decode()], "below": [width], "tree": [tree]})


def _add_paths(nodes: pa.Table, block: pa.Table) -> pa.Table:
    """Each node's path within its block, followed by the block's own path to the top."""
    lefts, rights, ends = [], [], [0]
    if len(nodes):
        above = [(s["left"], s["right"]) for s in block["path"][0].as_py()]
        places = nodes["place"].to_numpy() % BLOCK
        for path in read_siblings(block["tree"][0].as_py(), places, height_of(block["below"][0].as_py())):
            for left, right in path + above:
                lefts.append(left)
                rights.append(right)
            ends.append(len(lefts))
    steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
    return nodes.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps).cast(PATH_TYPE))


def number_nodes(rows: DataFrame, work: Workspace, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add each row's place in its branch, by id and digest, and the branch's width.

    Ranges are numbered on their own; a range's first place is the number of
    rows in the ranges before it.  So one branch may hold all rows.
    """
    order = ["branch", "id", "digest"]
    ranges = -(-rows.count() // rows_per_range) or 1
    # The upper bits of this id are the partition, the lower ones the row in it.
    sorted_rows = work.keep(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                            .withColumn("row", F.monotonically_increasing_id())
                            .withColumn("range", F.shiftright("row", 33)))
    branch = Window.partitionBy("branch")
    begins = sorted_rows.groupBy("branch", "range").agg(F.count("*").alias("held"), F.min("row").alias("first")).select(
        "branch", "range", "first", F.sum("held").over(branch).alias("width"),
        (F.sum("held").over(branch.orderBy("range")) - F.col("held")).alias("before"))
    return sorted_rows.join(begins, ["branch", "range"]) \
        .withColumn("place", F.col("before") + F.col("row") - F.col("first")) \
        .drop("range", "row", "first", "before")


class Tree(NamedTuple):
    """Stored blocks, from those over the leaves to those with the branches' roots, and these roots."""

    tiers: list[DataFrame]
    roots: DataFrame


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.where("width > 1").withColumn("block", F.floor(F.col("place") / BLOCK))


def grow(leaves: DataFrame, work: Workspace) -> Tree:
    """Build the trees over (branch, place, width, digest), one per branch."""
    names = ["branch", "place", "width", "digest"]
    nodes, tiers = leaves.select(*names), []
    roots = nodes.where("width = 1")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        tiers.append(work.keep(_in_blocks(nodes).groupBy("branch", "block").applyInArrow(
            _store_block, "branch string, place long, width long, digest string, below long, tree binary")))
        nodes = tiers[-1].select(*names)
        roots = roots.union(nodes.where("width = 1"))
        widest = -(-widest // BLOCK)
    return Tree(tiers, roots.select("branch", "digest"))


def add_paths(leaves: DataFrame, tree: Tree, above: DataFrame, work: Workspace) -> DataFrame:
    """Add every leaf's siblings on its way up; ``above`` holds (branch, path) from each branch's root on."""
    def reach(nodes: DataFrame, blocks: DataFrame | None) -> DataFrame:
        alone = nodes.where("width = 1").join(above, "branch").select(*nodes.columns, "path")
        if blocks is None:
            return alone
        inner = _in_blocks(nodes)
        keyed = blocks.select("branch", F.col("place").alias("block"), "below", "tree", "path")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in inner.schema) + f", path {PATH}"
        found = inner.groupBy("branch", "block").cogroup(keyed.groupBy("branch", "block")).applyInArrow(_add_paths, schema)
        return alone.union(found.select(*alone.columns))

    blocks = None
    for tier in reversed(tree.tiers):
        blocks = work.keep(reach(tier, blocks))
    return reach(leaves, blocks)


def prove(rows: DataFrame, work: Workspace) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows of (branch, id, digest) and further columns.

    ``branch`` is text without nulls, ``digest`` a leaf's hash.
    """
    leaves = work.keep(number_nodes(rows, work))
    tree = grow(leaves, work)
    subroots = work.keep(number_nodes(tree.roots.select(F.lit("").alias("branch"), F.col("branch").alias("id"), "digest"), work))
    crown = grow(subroots, work)
    start = crown.roots.select("branch", F.array().cast(PATH).alias("path"))
    branches = work.keep(add_paths(subroots, crown, start, work).join(crown.roots.select("branch", F.col("digest").alias("root")), "branch")
                         .select(F.col("id").alias("branch"), F.col("digest").alias("subroot"), "root", "path"))
    return add_paths(leaves, tree, branches.select("branch", "path"), work) \
        .join(branches.drop("path"), "branch").drop("place", "width", "block")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def check_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest, a third of them after a change to their text.

    The change lower-cases A-Z, as a careless cleaning step would; documents
    without capitals stay the same and still verify.
    """
    docs = read_corpus(spark, data_dir, "documents", *FIELDS)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = leaf_hash(*map(F.col, FIELDS))
    lowered = leaf_hash(*map(F.col, FIELDS[:-1]), F.translate("text", capitals, capitals.lower()))
    rows = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("branch"), F.col("doc_id").alias("id"),
                       leaf.alias("digest"), F.when(changed, lowered).alias("changed"))
    proved = prove(rows, Workspace(spark, "manifest"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proved.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
