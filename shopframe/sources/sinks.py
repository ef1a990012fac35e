"""Table sinks: Parquet tables, JSON document export and versioned tables.

Parquet folders cannot be updated in place, so a changed table gets a new
version and is never written over its own input.  A version is either a full
table or a change: rows added and ids removed since the version before, each
with the ``seq`` of its request.  A removal takes only rows added before it, so
a delete that comes before the creation of its id removes nothing.  A version
is complete once the commit marker ``_SUCCESS`` of its last part is present;
readers take the highest complete version.  Rewriting the same version after
a failed attempt is safe, because the version number is fixed by the caller
(a batch id).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def export_documents(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON document per line, null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


class Materialiser:
    """Writes intermediate tables under one folder and reads them back,
    cutting lineage in a single pass over each plan.

    Table names are numbered in call order, so a retried streaming batch
    replaces the tables of its failed attempt instead of failing on them.
    """

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.n = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.work_dir}/t{self.n:05d}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class TableStore:
    """Versioned tables under ``root``.

    ``<root>/<table>/v<number>`` holds a full table and ``c<number>`` a change,
    with ``added`` rows and, written last, ``removed`` ids.  A reader joins at
    most ``MOST_CHANGES`` changes to a full table; then a full one is due.
    """

    MOST_CHANGES = 20

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, table: str, version: int, kind: str = "v") -> str:
        return f"{self.root}/{table}/{kind}{version:010d}"

    def _complete(self, table: str, version: int | None = None) -> Iterator[tuple[int, str]]:
        """(version, kind) of complete versions not above ``version``, newest first."""
        fs, base, jvm = _fs(self.spark, f"{self.root}/{table}")
        if not fs.exists(base):
            return
        names = [status.getPath().getName() for status in fs.listStatus(base)]
        found = sorted(((int(n[1:]), n[0]) for n in names if n[0] in "vc" and n[1:].isdigit()), reverse=True)
        for number, kind in found:
            path = self.version_path(table, number, kind) + ("/removed" if kind == "c" else "")
            if (version is None or number <= version) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
                yield number, kind

    def latest(self, table: str, version: int | None = None) -> int | None:
        """The newest complete version, not above ``version`` if that is given."""
        return next((number for number, _ in self._complete(table, version)), None)

    def read(self, table: str, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        changes = []
        for number, kind in self._complete(table, version):
            if kind == "c":
                changes.append(self.version_path(table, number, kind))
                continue
            rows = reader.parquet(self.version_path(table, number))
            if not changes:
                return rows
            removed = self.spark.read.schema("_id string, seq long").parquet(*[f"{c}/removed" for c in changes]) \
                .groupBy("_id").agg(F.max("seq").alias("_removed"))
            added = self.spark.read.schema(T.StructType([*rows.schema, T.StructField("seq", T.LongType())])) \
                .parquet(*[f"{c}/added" for c in changes])
            # Rows of the full table are older than every change behind it.
            return rows.unionByName(added, allowMissingColumns=True).join(removed, "_id", "left") \
                .where("_removed is null or _removed <= seq").select(*rows.columns)
        raise FileNotFoundError(f"no complete version of table {table} under {self.root}")

    def write(self, table: str, df: DataFrame, version: int) -> str:
        path = self.version_path(table, version)
        write_table(df, path, "overwrite")
        return path

    def change(self, table: str, added: DataFrame, removed: DataFrame, version: int) -> None:
        """Write ``version`` as the rows added to and the ids (``_id``) removed from the one before.

        Both have a ``seq``.  A row is replaced by removing its id at one seq
        and adding its new form at the same or a later one.
        """
        path = self.version_path(table, version, "c")
        write_table(added, f"{path}/added")
        write_table(removed.select("_id", "seq"), f"{path}/removed")
        newest = []
        for number, kind in self._complete(table, version):
            if kind == "v":
                break
            newest.append(number)
        if len(newest) >= self.MOST_CHANGES:
            self.write(table, self.read(table, added.drop("seq").schema, version), version)
