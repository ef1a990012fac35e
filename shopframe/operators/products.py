"""Product operators: listing, lookups, validation, creation, patches, deletes.

Mutations return the new table and one outcome row per request; nothing is
raised for a bad request.  Joins name no strategy: the planner broadcasts a
side whose file size is under the broadcast threshold and otherwise shuffles
both sides, with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.config import UPLOAD_LIMIT_BYTES, ACCEPTED_IMAGE_TYPES
from shopframe.functions import ids, images
from shopframe.functions.values import cast_number
from shopframe.functions.words import words_of
from shopframe.operators.requests import body_is_array, body_is_object, with_body_fields

PRODUCT_FIELDS = ("name", "price", "productImage")


def list_products(products: DataFrame, base_url: str) -> DataFrame:
    """Every product with its four fields and a GET link to the item."""
    return products.select(
        "_id", "name", "price", "productImage",
        F.lit("GET").alias("request_type"),
        F.concat(F.lit(base_url + "/products/"), F.col("_id")).alias("request_url"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def get_products(typed: DataFrame, products: DataFrame, base_url: str) -> DataFrame:
    """Answer each single-product read: 'ok', 'not_found' or 'invalid_id'."""
    reqs = typed.where(F.col("action") == "get_products").select(
        "seq", F.col("target_id").alias("requested_id"),
        ids.normalise_id(F.col("target_id")).alias("key"))
    found = products.select(F.col("_id").alias("key"), F.col("_id").alias("found_id"),
                            "name", "price", "productImage")
    j = reqs.join(found, "key", "left")
    outcome = (F.when(F.col("key").isNull(), F.lit("invalid_id"))
               .when(F.col("found_id").isNull(), F.lit("not_found"))
               .otherwise(F.lit("ok")))
    ok = outcome == "ok"
    return j.select(
        "seq", "requested_id", outcome.alias("outcome"),
        F.col("found_id").alias("_id"), "name", "price", "productImage",
        F.when(ok, F.lit(base_url + "/products")).alias("request_url"))


def _string_value(f: Column) -> Column:
    """A body value as the text stored in a string field."""
    return F.when(f["kind"].isin("string", "number", "boolean"), f["text"])


def product_fields(typed: DataFrame) -> DataFrame:
    """Adds ``name``, ``price`` and the list of failing ``errors``."""
    typed = with_body_fields(typed, "name", "price")
    name_f, price_f = F.col("f_name"), F.col("f_price")
    price = cast_number(price_f)
    name_fail = (name_f["kind"].isin("absent", "null", "object", "array")
                 | ((name_f["kind"] == "string") & (name_f["text"] == "")))
    price_fail = ~price["ok"] | price["value"].isNull()
    errors = F.array_compact(F.array(F.when(name_fail, F.lit("name")),
                                     F.when(price_fail, F.lit("price"))))
    return typed.select("*", _string_value(name_f).alias("name"),
                        F.when(price["ok"], price["value"]).alias("price"),
                        errors.alias("errors")).drop("f_name", "f_price")


def validate_product_requests(typed: DataFrame) -> DataFrame:
    """Check name and price of product creation requests with a form or object body."""
    reqs = typed.where((F.col("action") == "create_products")
                       & ((F.col("body_kind") == "form") | body_is_object()))
    return product_fields(reqs).select("seq", "name", "price", "errors")


def upload_of_request(parts: DataFrame) -> DataFrame:
    """Per request seq: the number of file parts and the fields of a single one."""
    return parts.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_parts"),
        F.max("fieldname").alias("fieldname"), F.max("originalname").alias("originalname"),
        F.max("mimetype").alias("mimetype"), F.max("size").alias("size"),
        F.max("head").alias("head"))


def create_products(typed: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert products from authorised creation requests with their images.

    Returns ``(outcomes, new_products, new_images)``.  Outcome precedence:
    'image_missing', 'image_too_large', 'invalid', 'created'.  Only images of
    created products are kept.
    """
    reqs = typed.where((F.col("action") == "create_products")
                       & (F.col("body_kind") != "malformed") & F.col("access.allowed"))
    reqs = product_fields(reqs).select("seq", "ts", "content_type", "name", "price", "errors")
    j = reqs.join(upload_of_request(parts), "seq", "left")
    json_body = F.coalesce(F.lower(F.col("content_type")).startswith("application/json"), F.lit(False))
    image_ok = (~json_body & (F.col("n_parts") == 1) & (F.col("fieldname") == "productImage")
                & F.col("mimetype").isin(*ACCEPTED_IMAGE_TYPES))
    outcome = (F.when(~F.coalesce(image_ok, F.lit(False)), F.lit("image_missing"))
               .when(F.col("size") > UPLOAD_LIMIT_BYTES, F.lit("image_too_large"))
               .when(F.size("errors") > 0, F.lit("invalid"))
               .otherwise(F.lit("created")))
    j = j.select("*", outcome.alias("outcome"))
    created = F.col("outcome") == "created"
    path = images.stored_path(F.col("ts"), F.col("originalname"))
    outcomes = j.select(
        "seq", "outcome",
        F.when(created, ids.new_id("products", F.col("seq"))).alias("_id"),
        F.when(created, F.col("name")).alias("name"),
        F.when(created, F.col("price")).alias("price"),
        F.when(created, path).alias("productImage"))
    new_products = outcomes.where(F.col("outcome") == "created").select(
        "_id", "name", "price", "productImage")
    new_images = j.where(created).select(
        path.alias("path"), "mimetype", "size", "head", F.col("ts").alias("mtime"))
    return outcomes, new_products, new_images


def _patch_entries(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$", "array<variant>")


def _all_objects(entries: Column) -> Column:
    return F.forall(entries, lambda e: F.coalesce(
        F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))


def patch_requests(typed: DataFrame) -> DataFrame:
    """PATCH /products/X requests with X and the parsed entry list.

    Adds ``product_id`` (lower-cased X or null), ``entries``
    (array<struct<propName, value VARIANT>>) and ``array_ok`` (the body is a
    JSON array of objects).  The entry list is extracted once and checked in
    the next projection, so the parse is not repeated per use.
    """
    reqs = typed.where(F.col("action") == "update_products")
    reqs = reqs.select("*", _patch_entries(F.col("parsed")).alias("_entries"))
    entries = F.col("_entries")
    ok = body_is_array() & (F.col("body_kind") == "json") & _all_objects(entries)
    reqs = reqs.select("*", F.coalesce(ok, F.lit(False)).alias("array_ok"))
    ops = F.transform(entries, lambda e: F.struct(
        F.try_variant_get(e, "$.propName", "string").alias("propName"),
        F.try_variant_get(e, "$.value", "variant").alias("value")))
    return reqs.select(
        "*", ids.normalise_id(F.col("target_id")).alias("product_id"),
        F.when(F.col("array_ok"), ops).alias("entries")).drop("_entries")


def fold_patches(typed: DataFrame) -> DataFrame:
    """Last value set per (product, field) over all patch lists, by seq then position."""
    reqs = patch_requests(typed).where(F.col("product_id").isNotNull() & F.col("array_ok"))
    e = reqs.select("seq", "product_id", F.posexplode("entries").alias("pos", "op"))
    e = e.where(F.col("op.propName").isin("name", "price", "productImage", "_id"))
    value = F.coalesce(F.to_json(F.col("op.value")), F.lit("null"))
    return e.groupBy("product_id", F.col("op.propName").alias("field")).agg(
        F.max_by(value, F.struct("seq", "pos")).alias("value"),
        F.max("seq").alias("last_seq"))


def _last_op(entries: Column, field: str) -> Column:
    return F.try_element_at(F.filter(entries, lambda o: o["propName"] == field), F.lit(-1))


def with_variant_fields(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Adds ``_vf_<name>``: struct(kind, text, num) of each VARIANT value.

    kind is 'null' for a missing or JSON null value, else 'string',
    'boolean', 'object', 'array' or 'number'; text is the string value or the
    JSON text of a number or boolean; num is a number's value.  The value and
    its type are computed once each, in their own projections.
    """
    df = df.select("*", *[v.alias(f"_vv_{n}") for n, v in values.items()])
    df = df.select("*", *[
        F.when(F.col(f"_vv_{n}").isNotNull() & ~F.is_variant_null(F.col(f"_vv_{n}")),
               F.schema_of_variant(F.col(f"_vv_{n}"))).alias(f"_vt_{n}") for n in values])
    out = []
    for n in values:
        v, t = F.col(f"_vv_{n}"), F.col(f"_vt_{n}")
        scalar = ~(t.isin("STRING", "BOOLEAN") | t.startswith("OBJECT") | t.startswith("ARRAY"))
        kind = (F.when(t.isNull(), F.lit("null"))
                .when(t == "STRING", F.lit("string"))
                .when(t == "BOOLEAN", F.lit("boolean"))
                .when(t.startswith("OBJECT"), F.lit("object"))
                .when(t.startswith("ARRAY"), F.lit("array"))
                .otherwise(F.lit("number")))
        text = (F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
                .when((t == "BOOLEAN") | scalar, F.to_json(v)))
        num = F.when(scalar, F.try_variant_get(v, "$", "double"))
        out.append(F.struct(kind.alias("kind"), text.alias("text"), num.alias("num"))
                   .alias(f"_vf_{n}"))
    return df.select("*", *out).drop(*[f"_vv_{n}" for n in values], *[f"_vt_{n}" for n in values])


def patch_outcomes(typed: DataFrame) -> DataFrame:
    """Authorised patch requests with outcome and the fields each one sets.

    outcome: 'invalid_id' for a malformed X; 'invalid' when the body is not an
    array of objects, the last price is not null, a number or decimal text, or
    the last _id differs from X; else 'ok'.  For ok rows ``set_name``,
    ``set_price`` and ``set_image`` hold struct(value) when the request names
    the field, else null.
    """
    reqs = patch_requests(typed).where(F.col("access.allowed"))
    ops = {"price": "price", "id": "_id", "name": "name", "image": "productImage"}
    df = reqs.select("seq", "product_id", "array_ok",
                     *[_last_op(F.col("entries"), f).alias(f"_op_{n}") for n, f in ops.items()])
    df = with_variant_fields(df, {n: F.col(f"_op_{n}.value") for n in ("price", "name", "image")})
    df = df.select("*", cast_number(F.col("_vf_price")).alias("_price"))
    id_op = F.col("_op_id")
    id_ok = id_op.isNull() | F.coalesce(
        F.try_variant_get(id_op["value"], "$", "string") == F.col("product_id"), F.lit(False))
    # Text without a number fails here, while a creation takes blank text as no price.
    blank = (F.col("_vf_price.kind") == "string") & F.col("_price.value").isNull()
    price_ok = F.col("_op_price").isNull() | (F.col("_price.ok") & ~blank)
    outcome = (F.when(F.col("product_id").isNull(), F.lit("invalid_id"))
               .when(~F.col("array_ok") | ~price_ok | ~id_ok, F.lit("invalid"))
               .otherwise(F.lit("ok")))
    df = df.select("*", outcome.alias("outcome"))
    ok = F.col("outcome") == "ok"

    def text_of(n: str) -> Column:
        return F.when(ok & F.col(f"_op_{n}").isNotNull(),
                      F.struct(_string_value(F.col(f"_vf_{n}")).alias("value")))

    return df.select(
        "seq", "product_id", "outcome",
        text_of("name").alias("set_name"),
        F.when(ok & F.col("_op_price").isNotNull(),
               F.struct(F.col("_price.value").alias("value"))).alias("set_price"),
        text_of("image").alias("set_image"))


def latest_patches(patches: DataFrame) -> DataFrame:
    """Per product: the latest value set for each field by an ok patch.

    ``set_*`` are null unless the patch is ok, and ``max_by`` skips rows
    whose ordering key is null, so failed patches drop out without a filter.
    A filter on ``outcome`` would be pushed below the projections that derive
    it and parse every patch body again inside the filter.
    """

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)

    return patches.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        latest("set_name"), latest("set_price"), latest("set_image"))


def apply_patches(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite the patched fields of existing products; unknown ids change nothing."""
    j = products.join(latest.withColumnRenamed("product_id", "_id"), "_id", "left")
    return j.select(
        "_id",
        F.when(F.col("set_name").isNotNull(), F.col("set_name.value")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("set_price").isNotNull(), F.col("set_price.value")).otherwise(F.col("price")).alias("price"),
        F.when(F.col("set_image").isNotNull(), F.col("set_image.value"))
        .otherwise(F.col("productImage")).alias("productImage"))


def update_products(products: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all authorised patches in seq order.  Returns (table, outcomes).

    The outcomes carry the values each ok patch sets (``set_name``,
    ``set_price``, ``set_image``), so a caller that writes them can fold the
    written rows into the table with ``apply_patches(products,
    latest_patches(written))`` and parse each patch once.
    """
    patches = patch_outcomes(typed)
    return apply_patches(products, latest_patches(patches)), patches


def delete_requests(typed: DataFrame, action: str) -> DataFrame:
    """Authorised item deletes: seq, target_id, key (lower-cased id) and outcome."""
    reqs = typed.where((F.col("action") == action) & F.col("access.allowed"))
    key = ids.normalise_id(F.col("target_id"))
    return reqs.select("seq", "ts", "target_id", key.alias("key"),
                       F.when(key.isNull(), F.lit("invalid_id")).otherwise(F.lit("ok")).alias("outcome"))


def remove_keys(table: DataFrame, deletes: DataFrame) -> DataFrame:
    """Rows of ``table`` whose _id no delete names.  Repeated deletes are harmless."""
    keys = deletes.where(F.col("key").isNotNull()).select(F.col("key").alias("_id"))
    return table.join(keys, "_id", "left_anti")


def delete_products(products: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove products named by authorised deletes; orders and files are untouched."""
    deletes = delete_requests(typed, "delete_products")
    return remove_keys(products, deletes), deletes.select("seq", "target_id", "outcome")


def index_names(products: DataFrame) -> DataFrame:
    """word, product_id, positions, products: where each word stands in the product names.

    Words are counted from 1; ``products`` is the number of names that hold the
    word.  Names without a word give no row.
    """
    placed = products.select(F.col("_id").alias("product_id"), F.posexplode(words_of(F.col("name"))).alias("place", "word"))
    held = placed.groupBy("word", "product_id").agg(F.sort_array(F.collect_list(F.col("place") + 1)).alias("positions"))
    return held.join(held.groupBy("word").agg(F.count("*").alias("products")), "word")


# Reference SQL (DuckDB, tables as views under their dump names) for the
# listings above, used to test them.
PRODUCT_LISTING_SQL = """
SELECT _id, name, price, productImage, 'GET' AS request_type,
       'http://localhost:3000/products/' || _id AS request_url
FROM product_docs
"""

PRODUCT_COUNT_SQL = "SELECT count(*) AS count FROM product_docs"
