"""Near-duplicate embeddings by exact comparison within equal labels.

1. Equal vectors of a label form a class; one of them stands for all.
2. The classes of a label are cut into parts, and every two parts meet in one
   block, so every pair of a label is compared once, in double precision.
3. A block returns link counts per vector, and for every vector the first one
   of the block that its links lead to.  A dense group costs comparisons but
   neither rows nor memory.
4. Components of these links, spread to every member of a class.

The comparisons grow with the square of a label's distinct vectors, and the
rows sent to blocks with the number of its parts.

Defined results: vectors that are null, zero, or hold null or non-finite
components, and vectors without a label, link with nothing; vectors of
different length never link; repeated ids count as separate vectors; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.components import connected_components
from shopframe.llm.corpus import Workspace, read_corpus

LEAST_COSINE = 0.93
# A part holds up to about this many vectors, and bytes.
PART_VECTORS = 1 << 14
PART_BYTES = 1 << 23
STRETCH = 256


def _unit(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as packed doubles; the others as null."""
    for batch in batches:
        packed = []
        for row in batch["vector"].to_pylist():
            values = np.array([np.nan if v is None else v for v in row or ()], np.float64)
            with np.errstate(over="ignore"):
                usable = len(values) and np.isfinite(values).all() and 0 < np.linalg.norm(values) < np.inf
            packed.append(values.tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(packed, pa.binary())], ["id", "label", "x"])


def _merge(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups that links between i and j connect; a group's number is its smallest member."""
    while True:
        a, b = group[i], group[j]
        apart = a != b
        if not apart.any():
            return group
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        into = np.arange(len(group))
        np.minimum.at(into, np.maximum(a, b), np.minimum(a, b))
        while (into[into] != into).any():
            into = into[into]
        group = into[group]


def _compare(least: float):
    """Links between two parts, or within one: how many each vector has, and what they connect."""
    def compare(block: pa.Table) -> pa.Table:
        ids, part, copies = (block[c].to_numpy() for c in ("id", "part", "copies"))
        first, second = block["first"][0].as_py(), block["second"][0].as_py()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        x = _unit(block["x"].to_pylist())
        across = x[right].T
        counts, group = np.zeros(len(ids)), np.arange(len(ids))
        for start in range(0, len(left), STRETCH):
            i, j = np.nonzero(x[left[start:start + STRETCH]] @ across >= least)
            i, j = left[start + i], right[j]
            if first == second:
                i, j = i[i != j], j[i != j]
            else:
                counts += np.bincount(j, copies[i], len(ids))
            counts += np.bincount(i, copies[j], len(ids))
            group = _merge(group, i, j)
        linked = np.flatnonzero(counts)
        return pa.table([pa.array(ids[linked]), pa.array(ids[group[linked]]), pa.array(counts[linked].astype(np.int64))], ["a", "b", "n"])
    return compare


def find_links(classes: DataFrame, work: Workspace, least: float) -> DataFrame:
    """(a, b, n) per vector with links and block: n links there, which lead to b."""
    parts = F.greatest(F.ceil(F.count("*") / PART_VECTORS), F.ceil(F.sum(F.octet_length("x")) / PART_BYTES)).cast("int")
    dealt = classes.join(classes.groupBy("label").agg(parts.alias("parts")), "label") \
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = dealt.select("id", "label", "x", "copies", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
    return work.keep(blocks.groupBy("label", "first", "second").applyInArrow(_compare(least), "a long, b long, n long"))


def link_vectors(vectors: DataFrame, work: Workspace, least: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component_id) for rows of (id long, vector, label)."""
    packed = work.keep(vectors.select("id", F.col("label").cast("string").alias("label"), "vector")
                       .mapInArrow(_pack, "id long, label string, x binary"))
    # Vectors of different length are kept apart like vectors of different labels.
    usable = packed.where("label is not null and x is not null").withColumn("label", F.concat_ws("/", F.octet_length("x"), "label"))
    classes = work.keep(usable.groupBy("label", "x").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    links = find_links(classes, work, least)
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    components = connected_components(links.select("a", "b"), work)
    per_class = classes.join(counts.withColumnRenamed("a", "id"), "id", "left").join(components, "id", "left").select(
        "label", "x", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    spread = usable.join(per_class, ["label", "x"]).select("id", "n_links", "component_id")
    alone = packed.where("label is null or x is null").select("id", F.lit(0).cast("long"), "id")
    return spread.union(alone)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label and mark one of each group to keep."""
    vectors = read_corpus(spark, data_dir, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return link_vectors(vectors, Workspace(spark, "embedding-links")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
