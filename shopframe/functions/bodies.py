"""Request bodies: kind, strict JSON parsing and field access.

JSON bodies are parsed once into a VARIANT on the JVM.  The body is wrapped
in brackets before parsing, so trailing text after the first value fails the
parse, as a strict JSON reader requires.  URL-encoded bodies (also the text
fields of multipart requests) become an array of decoded (k, v) pairs; a key
sent twice yields an array value, as the form reader of the shop does.

A body field is described by a struct ``(kind, text, num)``:

* kind -- 'absent', 'null', 'string', 'number', 'boolean', 'object', 'array'
* text -- the string value, or the JSON text of a number or boolean
* num  -- the value of a JSON number as double
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_START = r"^[ \t\n\r]*[\[{]"


def parse_json_body(body: Column) -> Column:
    """VARIANT of a strict JSON object or array body, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(body.rlike(JSON_START) & single, F.try_variant_get(wrapped, "$[0]", "variant"))


def body_kind(content_type: Column, body: Column, parsed: Column) -> Column:
    """'none', 'malformed', 'json', 'form' or 'ignored'."""
    ct = F.lower(F.coalesce(content_type, F.lit("")))
    return (F.when(body.isNull() | (body == ""), F.lit("none"))
            .when(ct.startswith("application/json"),
                  F.when(parsed.isNotNull(), F.lit("json")).otherwise(F.lit("malformed")))
            .when(ct.startswith("application/x-www-form-urlencoded")
                  | ct.startswith("multipart/form-data"), F.lit("form"))
            .otherwise(F.lit("ignored")))


def _decode(c: Column) -> Column:
    return F.coalesce(F.try_url_decode(c), c)


def parse_form(body: Column) -> Column:
    """array<struct<k, v>> of a URL-encoded body, with keys and values decoded."""
    pairs = F.filter(F.split(body, "&"), lambda x: x != "")
    return F.transform(pairs, lambda x: F.struct(
        _decode(F.split_part(x, F.lit("="), F.lit(1))).alias("k"),
        _decode(F.when(F.instr(x, "=") > 0, x.substr(F.instr(x, "=") + 1, F.lit(1 << 30)))
                .otherwise(F.lit(""))).alias("v")))


def with_fields(df: DataFrame, names: list[str], kind: str = "body_kind",
                parsed: str = "parsed", form: str = "form", prefix: str = "f_") -> DataFrame:
    """Adds one struct(kind, text, num) column ``<prefix><name>`` per body field.

    Kinds: 'absent', 'null', 'string', 'number', 'boolean', 'object',
    'array'.  Each field's value is extracted once in its own projection and
    typed in the next, so no parse is repeated inside conditional branches.
    """
    cols = df.columns
    k = F.col(kind)
    stage = []
    for n in names:
        stage.append(F.when(k == "json", F.try_variant_get(F.col(parsed), f"$.{n}", "variant"))
                     .alias(f"_v_{n}"))
        stage.append(F.when(k == "form", F.transform(F.filter(F.col(form), lambda e: e["k"] == n),
                                                     lambda e: e["v"])).alias(f"_fv_{n}"))
    df = df.select("*", *stage)
    stage = []
    for n in names:
        v = F.col(f"_v_{n}")
        stage.append(F.when(v.isNotNull() & ~F.is_variant_null(v), F.schema_of_variant(v)).alias(f"_t_{n}"))
    df = df.select("*", *stage)
    out = []
    for n in names:
        v, t, fv = F.col(f"_v_{n}"), F.col(f"_t_{n}"), F.col(f"_fv_{n}")
        nf = F.size(fv)
        jkind = (F.when(v.isNull(), F.lit("absent"))
                 .when(t.isNull(), F.lit("null"))
                 .when(t == "STRING", F.lit("string"))
                 .when(t == "BOOLEAN", F.lit("boolean"))
                 .when(t.startswith("OBJECT"), F.lit("object"))
                 .when(t.startswith("ARRAY"), F.lit("array"))
                 .otherwise(F.lit("number")))
        fkind = F.when(nf == 0, F.lit("absent")).when(nf == 1, F.lit("string")).otherwise(F.lit("array"))
        fkind_all = (F.when(k == "json", jkind).when((k == "form") & fv.isNotNull(), fkind)
                     .otherwise(F.lit("absent")))
        text = (F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
                .when((t == "BOOLEAN") | ~(t.startswith("OBJECT") | t.startswith("ARRAY")), F.to_json(v))
                .when(nf == 1, F.element_at(fv, 1)))
        num = F.when(t.isNotNull() & ~t.isin("STRING", "BOOLEAN") & ~t.startswith("OBJECT")
                     & ~t.startswith("ARRAY"), F.try_variant_get(v, "$", "double"))
        out.append(F.struct(fkind_all.alias("kind"), text.alias("text"), num.alias("num"))
                   .alias(f"{prefix}{n}"))
    return df.select(*[F.col(f"`{c}`") for c in cols], *out)


def is_json_object(body: Column, parsed: Column) -> Column:
    """True for a parsed body whose top level is an object."""
    return parsed.isNotNull() & body.rlike(r"^[ \t\n\r]*\{")


def is_json_array(body: Column, parsed: Column) -> Column:
    """True for a parsed body whose top level is an array."""
    return parsed.isNotNull() & body.rlike(r"^[ \t\n\r]*\[")
