"""Raw JSON Lines purchase files: typed rows, validation, reconciliation, schema inference.

Input is a line table (file_name, line_no, line), one row per line as
delivered. Each line is parsed once into Spark's VARIANT type, which keeps the
JSON kind of every value (integer, decimal, double, string, object, ...), so
the type rules below run as native expressions in the JVM without a Python
parser: a product_id written as "103298308" (a string) or 12.0 (not an
integer) is detected, not coerced.

Rules for one line, after removing one trailing carriage return and a leading
byte-order mark:

- empty or white-space lines give nothing;
- every other line gives one purchase row (a malformed line is still a unit
  sold, with NULL fields);
- product_id and shop_id take JSON integers, price any JSON number,
  item_type and payment_type strings, purchased_at ISO-8601 date-time text
  with a zone, location an object whose lat and lon take numbers; anything
  absent, null or of another kind is NULL;
- ``corrupt`` marks lines that are not a JSON object (reason ``not_object``)
  or have a listed field present, non-null and of another kind
  (reason ``bad_field``). Unknown extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.lineage import cut_lineage
from shelfwise.sources.lines import file_date_of, is_blank, one_copy_per_line, without_bom, without_trailing_cr

# ISO-8601 date-time with a zone: date, 'T' (or space), time with optional
# seconds and fraction, then 'Z' or a +hh:mm / +hhmm / +hh offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)\z"

_INTEGER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
_NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "product_id",
    "item_type",
    "price",
    "shop_id",
    "payment_type",
    "location",
    "purchased_at",
    "file_date",
    "corrupt",
]


def _kind(v: Column, path: str) -> Column:
    """JSON kind of the value at ``path`` ('BIGINT', 'STRING', 'OBJECT<...>', 'VOID' for null), NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "VOID")


_PATHS = {
    "product_id": "$.product_id",
    "shop_id": "$.shop_id",
    "price": "$.price",
    "item_type": "$.item_type",
    "payment_type": "$.payment_type",
    "purchased_at": "$.purchased_at",
    "location": "$.location",
    "lat": "$.location.lat",
    "lon": "$.location.lon",
}


def _k(name: str) -> Column:
    """The precomputed kind column of a listed field."""
    return F.col(f"_k_{name}")


def _checked(v: Column, kind: Column, path: str, kind_pattern: str, cast: str) -> tuple[Column, Column]:
    """(value, bad) for a field: value when its kind matches, bad when present with another kind."""
    ok = kind.rlike(kind_pattern)
    return F.when(ok, F.variant_get(v, path, cast)), F.coalesce(_present(kind) & ~ok, F.lit(False))


def parse_lines(files: DataFrame) -> DataFrame:
    """One row per distinct non-blank line with the typed purchase fields.

    Adds ``reason`` (NULL, 'not_object' or 'bad_field') and keeps the original
    ``line`` text, so callers can split loads from quarantine in one pass.
    """
    return classify_lines(files).filter(~F.col("blank")).drop("blank")


def _sole_value(text: Column) -> Column:
    """``text`` parsed as JSON, NULL unless it is exactly one value.

    The parser ignores what follows a value, so the text must hold up both as
    the only element of an array and as the only field of an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(alone, F.variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant"))


def _allow_repeated_keys(files: DataFrame) -> None:
    """Let the session's JSON parser take objects that name a field twice; the last value counts."""
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def classify_lines(files: DataFrame) -> DataFrame:
    """Every distinct line with ``blank`` and, for the others, the parsed fields and ``reason``."""
    _allow_repeated_keys(files)
    lines = one_copy_per_line(files)
    text = without_bom(without_trailing_cr("line"))
    lines = lines.withColumn("_text", text).withColumn("blank", is_blank(F.col("_text")))
    # Each line is parsed once. The parsed value and the field kinds come out of
    # one-row generators: Catalyst cannot push a filter on generated columns
    # below the generator, so a later filter on the outcome does not re-parse.
    lines = lines.select("*", F.inline(F.array(F.struct(_sole_value(F.col("_text")).alias("_v")))))
    kinds = [F.schema_of_variant("_v").alias("_k_root")] + [
        _kind(F.col("_v"), path).alias(f"_k_{name}") for name, path in _PATHS.items()
    ]
    lines = lines.select("*", F.inline(F.array(F.struct(*kinds))))
    v = F.col("_v")
    is_object = F.coalesce(_k("root").startswith("OBJECT"), F.lit(False))

    product_id, bad_product = _checked(v, _k("product_id"), "$.product_id", _INTEGER_KINDS, "bigint")
    shop_id, bad_shop = _checked(v, _k("shop_id"), "$.shop_id", _INTEGER_KINDS, "bigint")
    price, bad_price = _checked(v, _k("price"), "$.price", _NUMBER_KINDS, "double")
    item_type, bad_item = _checked(v, _k("item_type"), "$.item_type", r"^STRING$", "string")
    payment_type, bad_payment = _checked(v, _k("payment_type"), "$.payment_type", r"^STRING$", "string")

    ts_kind = _k("purchased_at")
    ts_text = F.when(ts_kind == "STRING", F.variant_get(v, "$.purchased_at", "string"))
    ts_value = F.when(ts_text.rlike(ISO_INSTANT), ts_text.try_cast("timestamp"))
    bad_ts = F.coalesce(_present(ts_kind) & ts_value.isNull(), F.lit(False))

    loc_kind = _k("location")
    loc_is_object = F.coalesce(loc_kind.startswith("OBJECT"), F.lit(False))
    lat, bad_lat = _checked(v, _k("lat"), "$.location.lat", _NUMBER_KINDS, "double")
    lon, bad_lon = _checked(v, _k("lon"), "$.location.lon", _NUMBER_KINDS, "double")
    location = F.when(loc_is_object, F.struct(lat.alias("lat"), lon.alias("lon")))
    bad_loc = F.coalesce(_present(loc_kind) & ~loc_is_object, F.lit(False)) | (
        loc_is_object & (bad_lat | bad_lon)
    )

    bad_field = bad_product | bad_shop | bad_price | bad_item | bad_payment | bad_ts | bad_loc
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~is_object, F.lit("not_object"))
        .when(bad_field, F.lit("bad_field"))
    )
    lines = lines.withColumn("reason", reason)

    def keep(c: Column) -> Column:
        return F.when(is_object, c)

    return lines.select(
        "file_name",
        "line_no",
        keep(product_id).alias("product_id"),
        keep(item_type).alias("item_type"),
        keep(price).alias("price"),
        keep(shop_id).alias("shop_id"),
        keep(payment_type).alias("payment_type"),
        keep(location).alias("location"),
        keep(ts_value).alias("purchased_at"),
        file_date_of("file_name").alias("file_date"),
        F.col("reason").isNotNull().alias("corrupt"),
        "reason",
        "line",
        "copies",
        "blank",
    )


def purchases_from_files(files: DataFrame) -> DataFrame:
    """The typed purchase rows of every distinct non-blank line, with ``corrupt``."""
    return parse_lines(files).select(*PARSED_COLUMNS)


def quarantined_lines(files: DataFrame) -> DataFrame:
    """Lines failing validation, with file, line number, original text and reason."""
    return (
        parse_lines(files)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def purchase_file_reconciliation(files: DataFrame) -> DataFrame:
    """Per file: deliveries, distinct lines, blank, loaded and corrupt lines.

    One pass: lines are first reduced to one row per (file, line) with their
    copy count, then summed per file.
    """
    tagged = classify_lines(files)
    per_file = tagged.groupBy("file_name").agg(
        F.sum(F.when(F.col("line_no") == 1, F.col("copies")).otherwise(0)).alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(~F.col("blank"), 1)).alias("loaded_rows"),
        F.count(F.when(F.col("corrupt"), 1)).alias("corrupt_lines"),
    )
    return per_file.select(
        "file_name",
        file_date_of("file_name").alias("file_date"),
        "deliveries",
        "lines",
        "blank_lines",
        "loaded_rows",
        "corrupt_lines",
    )


def _family(kind: Column) -> Column:
    """JSON value family from a variant kind: int, number, string, boolean, object, array, null."""
    return (
        F.when(kind.rlike(_INTEGER_KINDS), "int")
        .when(kind.rlike(_NUMBER_KINDS), "number")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("null")
    )


def purchase_schema_inference(files: DataFrame) -> DataFrame:
    """The schema a reader with inference would find: one row per field path and type.

    Objects are unnested level by level with ``variant_explode`` (one row per
    field and line), and the kinds seen per path are reduced by aggregation,
    so no line or schema is handled on the Spark driver. A path takes bigint when
    only integers were seen, double for numbers, string/boolean/struct/array
    for one family, string for a mix; null-only paths and paths under a
    non-struct field are left out. A field whose own name has a dot is kept apart
    from a nested one.
    """
    _allow_repeated_keys(files)
    lines = one_copy_per_line(files)
    text = without_bom(without_trailing_cr("line"))
    objects = (
        lines.select(F.inline(F.array(F.struct(_sole_value(text).alias("v")))))
        .filter(F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
        .select(F.array().cast("array<string>").alias("prefix"), "v")
    )
    kinds = None
    level = objects
    while True:
        fields = files.sparkSession.sql(
            "SELECT l.prefix, e.key, e.value FROM {level} l, LATERAL variant_explode(l.v) e",
            level=level,
        )
        fields = fields.select(
            F.concat("prefix", F.array("key")).alias("field"),
            "value",
        )
        fields = fields.withColumn("family", _family(F.schema_of_variant("value")))
        seen = fields.select("field", "family")
        kinds = seen if kinds is None else kinds.unionByName(seen)
        objects = fields.filter(F.col("family") == "object")
        # Written out, so that a deeper level starts from the objects above it and not from the lines.
        level = cut_lineage(objects.select(F.col("field").alias("prefix"), F.col("value").alias("v")))
        if level.isEmpty():
            break
    families = kinds.filter(F.col("family") != "null").groupBy("field").agg(
        F.collect_set("family").alias("fams")
    )
    fams = F.col("fams")
    data_type = (
        F.when(F.size(fams) == 1, F.element_at(fams, 1))
        .when((F.size(fams) == 2) & F.array_contains(fams, "int") & F.array_contains(fams, "number"), "number")
        .otherwise("string")
    )
    named = F.when(data_type == "int", "bigint").when(data_type == "number", "double").when(
        data_type == "object", "struct"
    ).otherwise(data_type)
    typed = cut_lineage(families.select("field", named.alias("data_type")))
    above = F.expr("transform(filter(sequence(0, size(field) - 1), i -> i > 0), i -> slice(field, 1, i))")
    ancestors = typed.select("field", F.explode(above).alias("ancestor"))
    not_struct = typed.filter(F.col("data_type") != "struct").select(F.col("field").alias("ancestor"))
    hidden = ancestors.join(not_struct, "ancestor", "left_semi").select("field")
    return typed.join(hidden, "field", "left_anti").select(F.array_join("field", ".").alias("field"), "data_type")
