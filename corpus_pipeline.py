"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with the columns they came with; the last one adds token ids.  Between
stages the documents are written as Parquet and read again, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import byte_bpe, minhash_dedup, personal_data, quality_rules, source_mixing
from shopframe.llm.corpus import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return docs.where(quality_rules.passes(docs["text"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return minhash_dedup.deduplicate(docs, Workspace(spark, "pipeline-near-duplicates"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until every source has its share of words."""
    return source_mixing.mix_documents(docs, Workspace(spark, "pipeline-mix"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids as ``ids``, and as ``round_trip`` whether they decode to the text they came from.

    Earlier columns of these two names are replaced.
    """
    rank_file = byte_bpe.default_rank_file()
    # Longer than every column name, so none of them.
    decoded = max(docs.columns, key=len) + "_decoded"
    tokens = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file, decoded=decoded)
    same = F.col(decoded) == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.withColumn("round_trip", same).drop(decoded)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``data_dir``."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir))
    return docs
