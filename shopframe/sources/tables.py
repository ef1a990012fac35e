"""Typed scans of the tables in a data folder.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Columns are
selected by name and cast to the declared type, so a projection reaches the
Parquet scan as a pruned ``ReadSchema`` and filters are pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    """Scan one table with its declared columns, dropping any others."""
    return _typed(spark.read.parquet(table_path(data_dir, name)), schema)


# Extended-JSON wrappers a document store export puts around ids and numbers.
OBJECT_ID_KEYS = ("$oid",)
NUMBER_KEYS = ("$numberDouble", "$numberInt", "$numberLong", "$numberDecimal")

# Fields holding document ids, per collection, besides ``_id``.
ID_FIELDS = {"products": (), "shop_orders": ("product",), "users": ()}


def _unwrap(c: F.Column, keys: tuple[str, ...]) -> F.Column:
    """The value inside a ``{"<key>": value}`` wrapper, else the text itself."""
    return F.coalesce(*[F.get_json_object(c, f"$['{k}']") for k in keys], c)


def read_document_dump(spark: SparkSession, path: str, schema: T.StructType,
                       id_fields: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Typed scan of a JSON-lines document dump, one document per line.

    Every declared field is read as text first (an object value arrives as
    its JSON text), then ids and numbers are unwrapped from their
    extended-JSON wrappers and numbers are cast with ``try_cast``, so a
    value of the wrong type becomes null instead of failing the scan.
    Undeclared fields, such as the version counter, are never read.
    """
    return spark.read.schema(_as_text(schema)).json(path).select(*_unwrapped(schema, id_fields))


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _unwrapped(schema: T.StructType, id_fields: tuple[str, ...]) -> list[F.Column]:
    """The declared fields, typed, from their text in a dump."""
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in id_fields:
            c = _unwrap(c, OBJECT_ID_KEYS)
        elif isinstance(field.dataType, T.NumericType):
            c = _unwrap(c, NUMBER_KEYS).try_cast(field.dataType)
        elif field.dataType != T.StringType():
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return cols


def import_document_dump(spark: SparkSession, path: str, collection: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Load a JSON-lines dump into a typed table; returns it and the lines that are no complete document.

    One pass parses every line and writes it to ``<target>/readable=true`` with
    the declared fields, or as it is to ``<target>/readable=false``.
    """
    schema, broken = schemas.COLLECTIONS[collection][1], "_line"
    parsed = F.from_json("value", T.StructType([*_as_text(schema), T.StructField(broken, T.StringType())]),
                         {"columnNameOfCorruptRecord": broken})
    lines = spark.read.text(path).where(F.trim("value") != "").select(parsed.alias("_doc")).select("_doc.*")
    readable = F.col(broken).isNull()
    typed = [F.when(readable, c).alias(f.name) for c, f in zip(_unwrapped(schema, ("_id",) + ID_FIELDS[collection]), schema)]
    lines.select(*typed, F.col(broken).alias("line"), readable.alias("readable")) \
        .write.partitionBy("readable").parquet(target)
    written = spark.read.schema(T.StructType([*schema, T.StructField("line", T.StringType()),
                                              T.StructField("readable", T.BooleanType())])).parquet(target)
    return written.where("readable").select(*schema.fieldNames()), written.where("not readable").select("line")


def read_collection(spark: SparkSession, data_dir: str, collection: str,
                    fmt: str = "parquet") -> DataFrame:
    """Full typed scan of a stored collection: products, shop_orders or users.

    ``fmt`` is 'parquet' for ``<name>.parquet`` or 'json' for a JSON-lines
    document dump ``<name>.json`` (see ``read_document_dump``).
    """
    name, schema = schemas.COLLECTIONS[collection]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    if fmt == "json":
        return read_document_dump(spark, f"{data_dir.rstrip('/')}/{name}.json", schema,
                                  ("_id",) + ID_FIELDS[collection])
    raise ValueError(f"unknown collection format {fmt!r}")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "products")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "shop_orders")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "users")


def read_upload_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_store", schemas.UPLOAD_STORE)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw request log, copies included."""
    return read_table(spark, data_dir, "http_requests", schemas.HTTP_REQUESTS)


def read_upload_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_parts", schemas.UPLOAD_PARTS)


def stream_requests(spark: SparkSession, log_dir: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log read as a stream of Parquet files arriving in ``log_dir``."""
    reader = spark.readStream.schema(schemas.HTTP_REQUESTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _typed(reader.parquet(log_dir), schemas.HTTP_REQUESTS)
