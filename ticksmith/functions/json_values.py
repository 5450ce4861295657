"""Typed access to fields of JSON payloads, with the feed's coercion rules.

Payloads are parsed once with ``try_parse_json`` into a VARIANT and each
needed field is extracted once (``extract_fields``), in separate projections
so Spark evaluates the parse a single time per record.  A field is then read
by its JSON type (``schema_of_variant``), which keeps apart the three cases
the rules need: a missing key (SQL NULL), a JSON ``null`` (``VOID``) and a
value.  Every accessor returns SQL NULL for an unusable value.

Reading a VARIANT as a number or text sets up a cast for each value, which costs
more than the parse.  So the usual values are read from the field's JSON text.

Most payloads hold every field with the JSON type it should have, and then no rule is
needed.  ``read_plain`` reads these in one pass; only the others need a VARIANT.

The rules mirror Python's plain ``float()``, ``int()``, ``bool()`` and
``str()`` conversions, which is how the feed's producers read the fields:

* numbers: a finite JSON number, numeric text (decimal or exponent, white
  space around allowed) or a boolean (1.0 / 0.0);
* integers: a JSON integer, a finite number cut toward zero, integer text or
  a boolean; fractional text is unusable;
* flags: false for null, false, 0, empty text, empty array or empty object,
  true for anything else (so the text ``"false"`` is true);
* text: the string as given, ``None`` for a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, white space around.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Text accepted as an integer.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# How a JSON value other than a string starts or reads where text is asked for.
NOT_A_STRING = r"^([-+.0-9eE]+$|true$|false$|[\[{])"


class Field:
    """One extracted field: its VARIANT, JSON type and JSON text columns, and its
    text form (computed only where a rule needs it)."""

    def __init__(self, key: str):
        self.key = key
        self.v = F.col(f"_v_{key}")
        self.t = F.col(f"_t_{key}")
        self.j = F.col(f"_j_{key}")
        plain = (self.t == "STRING") & ~F.contains(self.j, F.lit("\\"))
        self.s = (F.when(plain, F.substring(self.j, F.lit(2), F.length(self.j) - 2))
                  .otherwise(F.try_variant_get(self.v, "$", "string")))


def read_plain(df: DataFrame, text_col: str, types: dict[str, str], keep: list[str]) -> DataFrame:
    """Add ``_plain``, a struct of the fields in ``types`` (``string``, ``double``, ``bigint`` or
    ``boolean``), where ``text_col`` is a JSON object that holds each with a value of just that
    JSON type.  Elsewhere it is NULL and ``text_col`` keeps its text, which else becomes NULL.
    """
    # A value of another type marks the whole record, also where a later value of its key is right.
    schema = ", ".join(f"`{k}` {t}" for k, t in types.items()) + ", _other string"
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_other"}
    read = df.select(*keep, text_col, F.from_json(text_col, schema, options).alias("_read"))
    plain = F.col("_read._other").isNull()
    for k, t in types.items():
        value = F.col("_read")[k]
        plain &= value.isNotNull()
        if t == "string":
            plain &= ~value.rlike(NOT_A_STRING)
        elif t == "double":
            plain &= F.abs(value) < F.lit(float("inf"))
    plain = F.coalesce(plain, F.lit(False))
    return (read.withColumn("_is_plain", plain)
            .select(*keep, F.when(F.col("_is_plain"), F.col("_read")).alias("_plain"),
                    F.when(~F.col("_is_plain"), F.col(text_col)).alias(text_col)))


def extract_fields(df: DataFrame, text_col: str, keys: list[str], keep: list[str]) -> DataFrame:
    """Parse ``text_col`` once and add, for every key, the field's VARIANT
    (``_v_key``), JSON type name (``_t_key``) and JSON text (``_j_key``).

    Also adds ``_doc_type``, the type name of the whole document, NULL when
    the text is not valid JSON.
    """
    parsed = df.select(*keep, F.try_parse_json(F.col(text_col)).alias("_doc"))
    subs = parsed.select(
        *keep, F.schema_of_variant(F.col("_doc")).alias("_doc_type"),
        *[F.try_variant_get(F.col("_doc"), "$." + k, "variant").alias(f"_v_{k}") for k in keys])
    typed = subs.select(
        *keep, "_doc_type",
        *[c for k in keys for c in (
            F.col(f"_v_{k}"),
            F.schema_of_variant(F.col(f"_v_{k}")).alias(f"_t_{k}"),
            F.to_json(F.col(f"_v_{k}")).alias(f"_j_{k}"))])
    return typed


def drop_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_v_", "_t_", "_j_"))
                     or c == "_doc_type"])


def is_object(doc_type: Column) -> Column:
    return F.coalesce(doc_type.startswith("OBJECT"), F.lit(False))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _trimmed(s: Column) -> Column:
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def text_value(f: Field) -> Column:
    """String fields only: NULL for any other JSON type or a missing key."""
    return F.when(f.t == "STRING", f.s)


def double_value(f: Field) -> Column:
    """A finite double from a number, numeric text or a boolean."""
    return (F.when(_is_number(f.t), _finite(f.j.try_cast("double")))
            .when(f.t == "BOOLEAN", (f.j == "true").cast("double"))
            .when((f.t == "STRING") & f.s.rlike(NUMERIC_TEXT), _finite(_trimmed(f.s).try_cast("double"))))


def long_value(f: Field) -> Column:
    """A bigint from an integer, a number cut toward zero, integer text or a boolean."""
    return (F.when(f.t == "BIGINT", f.j.try_cast("bigint"))
            .when(_is_number(f.t), _finite(F.try_variant_get(f.v, "$", "double")).try_cast("bigint"))
            .when(f.t == "BOOLEAN", (f.j == "true").cast("bigint"))
            .when((f.t == "STRING") & f.s.rlike(INTEGER_TEXT), _trimmed(f.s).try_cast("bigint")))


def flag_value(f: Field) -> Column:
    """Truthiness of a present field; NULL only when the key is missing."""
    return (F.when(f.t == "BOOLEAN", f.j == "true")
            .when(f.t == "VOID", F.lit(False))
            .when(_is_number(f.t), F.try_variant_get(f.v, "$", "double") != 0)
            .when(f.t == "STRING", F.length(f.s) > 0)
            .when(f.t.startswith("ARRAY") | f.t.startswith("OBJECT"), ~f.s.isin("[]", "{}"))
            .when(f.t.isNotNull(), F.lit(True)))


def label_value(f: Field) -> Column:
    """A field rendered as text: strings as given, ``None`` for JSON null,
    ``True``/``False`` for booleans, other values as their JSON text."""
    return (F.when(f.t == "VOID", F.lit("None"))
            .when(f.t == "BOOLEAN", F.when(f.s == "true", "True").otherwise("False"))
            .when(f.t.isNotNull(), f.s))
