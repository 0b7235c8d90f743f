"""JSON envelope documents: one document per row holding an array of transaction records.

A document is read in two levels. First its array is taken apart, then each element is read
into a value of Spark's VARIANT type, which keeps exact JSON kinds. So a document may be as
long as a string can be; only a single element has a size limit (128 MiB). A document is
valid when it is JSON with a top-level array ``customers``. An element is valid when it
is a JSON object whose ``id`` and ``type`` are absent, null or JSON integers within 32
bits, whose amounts are absent, null or JSON numbers, and whose ``agency`` and ``date``
are absent, null or JSON strings. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

NOT_JSON = "not_json"
NO_ARRAY = "no_customers_array"
# What JSON itself allows; texts may be of any length.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(INT32_MAX)}

# Element fields of a transaction record and their JSON kinds.
ELEMENT_FIELDS = [
    ("id", "int"),
    ("agency", "string"),
    ("operation_value", "number"),
    ("type", "int"),
    ("date", "string"),
    ("account_balance", "number"),
]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _field_ok(v: Column, kind: str) -> Column:
    k = _kind(v)
    if kind == "int":
        fits = F.try_variant_get(v, "$", "bigint").between(INT32_MIN, INT32_MAX)
        ok = k.isin(*INT_KINDS) & fits
    elif kind == "number":
        ok = k.isin(*INT_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    else:
        ok = k == "STRING"
    return _absent(v) | F.coalesce(ok, F.lit(False))


def _field_value(v: Column, kind: str) -> Column:
    spark_type = {"int": "int", "number": "double", "string": "string"}[kind]
    return F.when(~_absent(v), F.try_variant_get(v, "$", spark_type))


def parse_documents(envelopes: DataFrame, body: str = "body", field: str = "customers") -> DataFrame:
    """Adds ``items`` (ARRAY<VARIANT> or null) and ``reason`` (null for a valid document,
    else why it cannot be read)."""
    # The parser stops at the end of the first value. As a field and inside brackets, text
    # after it is an error in at least one of the two, and then ``ok`` is null as well.
    as_field = F.concat(F.lit('{"ok":1,"doc":'), F.col(body), F.lit("}"))
    in_array = F.concat(F.lit('{"ok":1,"doc":['), F.col(body), F.lit("]}"))
    read = F.struct(
        F.from_json(as_field, f"ok int, doc struct<{field}: array<variant>>", STRICT).alias("document"),
        F.from_json(in_array, "ok int", STRICT).alias("alone"),
    )
    # As the row of a generator the texts are parsed once, however often the result is used.
    parsed = envelopes.select("*", F.inline(F.array(read)))
    items = F.col(f"document.doc.{field}")
    reason = F.when(F.col("document.ok").isNull() | F.col("alone.ok").isNull(), F.lit(NOT_JSON)).when(items.isNull(), F.lit(NO_ARRAY))
    return parsed.select(*envelopes.columns, items.alias("items"), reason.alias("reason"))


def contents(envelopes: DataFrame, keep: list[str] | None = None, body: str = "body", field: str = "customers") -> DataFrame:
    """One row per element of every valid document, and one per document that cannot be read.

    Rows have the ``keep`` columns and ``reason``, which is null for elements. Elements have
    their ``position`` (0-based), the six typed fields and ``element_valid``.

    Built in stages so that each field is extracted once and the validity test is
    computed once per element, not once per output column.
    """
    keep = [*(keep or ["doc_id"]), "reason"]
    items = F.when(F.col("reason").isNull(), F.col("items"))
    exploded = parse_documents(envelopes, body, field).select(*keep, F.posexplode_outer(items).alias("position", "elem"))
    exploded = exploded.where("reason IS NOT NULL OR position IS NOT NULL")  # an empty array has no rows
    raw = exploded.select(
        *keep,
        "position",
        F.coalesce(_kind(F.col("elem")).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        *[F.variant_get(F.col("elem"), f"$.{name}", "variant").alias(f"v_{name}") for name, _ in ELEMENT_FIELDS],
    )
    valid = F.col("is_object")
    for name, kind in ELEMENT_FIELDS:
        valid = valid & _field_ok(F.col(f"v_{name}"), kind)
    checked = raw.select(*keep, "position", *[f"v_{n}" for n, _ in ELEMENT_FIELDS], valid.alias("element_valid"))
    typed = [F.when(F.col("element_valid"), _field_value(F.col(f"v_{name}"), kind)).alias(name) for name, kind in ELEMENT_FIELDS]
    return checked.select(*keep, F.col("position").cast("int").alias("position"), *typed, "element_valid")


def elements(envelopes: DataFrame, keep: list[str] | None = None, body: str = "body", field: str = "customers") -> DataFrame:
    """The elements among the :func:`contents` of the documents."""
    return contents(envelopes, keep, body, field).where("reason IS NULL").drop("reason")
