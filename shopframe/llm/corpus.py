"""Reading corpus tables and keeping intermediate results.

A corpus folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding, label) and ``labels`` (doc_id, quality,
toxic), each as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.session import run_folder

# A word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one corpus table; the scan reads no others."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def count_words(text: F.Column) -> F.Column:
    """Number of words in a text, 0 for null: the number of word starts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files go when it ends, not at some later garbage collection."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


class Workspace:
    """Intermediate tables of one run, under the cluster's shared checkpoint folder.

    Writing a table and reading it back cuts lineage: a lost executor costs a
    reread, not a recomputation, and a table used twice is computed once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_folder(spark, job)
        self.written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.path}/{self.written:03d}"
        with shuffles_removed(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
