"""JSON checks and parsing for seven-field readings.

A reading message is valid when its bytes are UTF-8 holding exactly one JSON
object (white space around it only, double quotes only) whose distinct keys are
exactly the seven reading fields, none of them JSON null. A repeated key keeps
its last value; a non-string value is kept as its JSON text.

Spark's JSON reader stops after the first value, so a separate structural test
rejects text after the closing brace: string literals are blanked out, and the
remaining brackets must close the first object at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.functions.text import utf8_text
from tagflow.schemas import READING_FIELDS

CORRUPT = "_corrupt"

# Reasons a reading message is rejected, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
EXTRA_FIELD = "extra_field"
REASONS = [MALFORMED, MISSING_FIELD, EXTRA_FIELD]

# A JSON string literal (possessive, so long strings do not exhaust the regex stack).
_STRING_LITERAL = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_WS = "[ \\t\\n\\r]*"

READING_PARSE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in READING_FIELDS] + [T.StructField(CORRUPT, T.StringType())]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
}


def single_object_shape(text: Column) -> Column:
    """True when the text is one ``{...}`` with only JSON white space around it.

    The test looks at structure only; the JSON reader judges the grammar.
    """
    stripped = F.regexp_replace(text, _STRING_LITERAL, '""')
    shape = stripped.rlike(r"\A" + _JSON_WS + r"\{[\s\S]*\}" + _JSON_WS + r"\z")
    brackets = F.regexp_replace(stripped, r"[^\[\]{}]", "")
    inner = F.substring(brackets, F.lit(2), F.length(brackets) - 2)
    depth = F.aggregate(
        F.split(inner, ""),
        F.lit(0),
        lambda acc, c: F.when(acc < 0, acc).when(c.isin("{", "["), acc + 1).when(c == "", acc).otherwise(acc - 1),
    )
    # A flat object (the usual reading) has no inner brackets and skips the per-character fold.
    closes_at_end = F.when(inner == "", F.lit(True)).otherwise(depth == 0)
    return shape & closes_at_end


def parse_json_object(text: Column, schema: T.StructType = READING_PARSE_SCHEMA) -> Column:
    """Parse text into ``schema`` (which must hold the corrupt-record field)."""
    return F.from_json(text, schema, _JSON_OPTIONS)


def json_object_columns(text: Column, schema: T.StructType = READING_PARSE_SCHEMA) -> dict[str, Column]:
    """Columns describing ``text`` as a JSON object.

    ``is_object`` is true for exactly one well-formed object; ``parsed`` holds the
    struct; ``keys`` the top-level keys (repeats included).
    """
    parsed = parse_json_object(text, schema)
    keys = F.call_function("json_object_keys", text)
    is_object = (
        text.isNotNull()
        & parsed[CORRUPT].isNull()
        & keys.isNotNull()
        & single_object_shape(text)
    )
    return {"is_object": F.coalesce(is_object, F.lit(False)), "parsed": parsed, "keys": keys}


def reading_reason(is_object: Column, parsed: Column, keys: Column) -> Column:
    """'malformed', else 'missing_field', else 'extra_field', else null."""
    missing = F.lit(False)
    for f in READING_FIELDS:
        missing = missing | parsed[f].isNull()
    known = F.array(*[F.lit(f) for f in READING_FIELDS])
    extra = F.size(F.array_except(keys, known)) > 0
    return (
        F.when(~is_object, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(extra, F.lit(EXTRA_FIELD))
    )


def with_reading_verdict(df, value_col: str = "value", text_as: str | None = "payload"):
    """Add the decoded text (as ``text_as``), ``parsed`` (bool), the seven fields, ``is_valid`` and ``reason``.

    The seven fields are filled only when the message is one JSON object.
    ``text_as=None`` leaves the text out.
    """
    df = df.withColumn("_text", utf8_text(F.col(value_col)))
    cols = json_object_columns(F.col("_text"))
    df = df.withColumn("_obj", cols["is_object"]).withColumn("_j", cols["parsed"]).withColumn("_k", cols["keys"])
    reason = reading_reason(F.col("_obj"), F.col("_j"), F.col("_k"))
    out = df.select(
        "*",
        F.col("_obj").alias("parsed"),
        *[F.when(F.col("_obj"), F.col("_j")[f]).alias(f) for f in READING_FIELDS],
        reason.alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())
    out = out.drop("_obj", "_j", "_k")
    if text_as is None:
        return out.drop("_text")
    return out.withColumnRenamed("_text", text_as)


def json_string_field_test(text: Column, field: str) -> Column:
    """True when top-level ``field`` of the JSON object text is a JSON string."""
    schema = T.StructType([T.StructField(field, T.VariantType()), T.StructField(CORRUPT, T.StringType())])
    v = F.from_json(text, schema, _JSON_OPTIONS)[field]
    return F.coalesce(F.call_function("schema_of_variant", v) == F.lit("STRING"), F.lit(False))
