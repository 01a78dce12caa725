"""JSON payload parsing with strict syntax validation and lenient field types."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillflow.functions.columns import ColumnOrName, column, with_pushdown_barrier, let
from tillflow.schemas import DOUBLE, BOOLEAN, LONG, STRING, extend_schema, build_struct

_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z"
_QUOTED_BRACE_PREFIXES = ('"{', '"\\u007')
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

# Randomized so that a payload cannot forge the sentinel to close or reopen its JSON wrapper.
_SENTINEL = f"s{uuid4().hex}"

_HIGH_PRECISION_PATTERN = r"\d(?:[\d.]{15}|[eE])"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def to_string_schema(data_type: DataType) -> DataType:
    """Convert all leaf types to strings so that quoted and unquoted numbers parse the same way."""
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: to_string_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    return STRING


def with_parsed_payload(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `payload` into a `doc` column, using `schema` with string leaf types.

    `doc` is null unless the payload is exactly one JSON object. A field or array element with the
    wrong structure becomes null without affecting the rest. `from_json` is faster but drops the
    siblings of such a field, so the few payloads it flags are reparsed as variants. Both parsers
    ignore trailing content, so a payload is valid only if an appended sentinel is parsed as the
    very next value.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), "payload", lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def build_wrapper_schema(payload_schema: StructType) -> str:
        array_type = ArrayType(extend_schema(payload_schema, **{_SENTINEL: BOOLEAN}))
        return build_struct(**{_SENTINEL: array_type}, mismatch=STRING).simpleString()

    json_result = from_json(
        wrapped_json,
        build_wrapper_schema(to_string_schema(schema)),
        _STRICT_JSON_OPTIONS,
    )
    variant_result = try_variant_get(
        try_parse_json(wrapped_json),
        "$",
        build_wrapper_schema(to_string_schema(schema)),
    )
    # Variants reject duplicate keys, so such payloads keep the `from_json` result.
    is_well_formed = from_json(
        wrapped_json, build_wrapper_schema(build_struct()), _STRICT_JSON_OPTIONS
    )["mismatch"].isNull()
    fallback = coalesce(variant_result, when(is_well_formed, col("doc")))
    resolved_doc = when(expr("doc.mismatch IS NULL"), col("doc")).otherwise(fallback)
    unwrapped_doc = expr(
        f"IF(get(doc.{_SENTINEL}, 1).{_SENTINEL}, get(doc.{_SENTINEL}, 0), NULL)"
    )
    for doc_expr in (json_result, resolved_doc, unwrapped_doc):
        df = df.withColumn("doc", with_pushdown_barrier(doc_expr))
    return df


def parse_json_variant(text: Column) -> Column:
    """Parse a string as a variant; null unless it is a single JSON value without duplicate keys."""
    wrapped_variant = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))

    def unwrap_if_valid(values: Column) -> Column:
        has_sentinel = try_variant_get(values, "$[1]", "string") == _SENTINEL
        return when(has_sentinel, try_variant_get(values, "$[0]", "variant"))

    return let(wrapped_variant, unwrap_if_valid)


def parse_json_fields(json_object: ColumnOrName, schema: StructType) -> Column:
    """Parse the flat fields of a well-formed JSON object into a struct of strings."""
    return from_json(json_object, to_string_schema(schema).simpleString())


def extract_object_json(field_name: str) -> Column:
    """Return a top-level field of `doc` as a JSON string, or null if it is not an object.

    When parsed as a string, an object is indistinguishable from a string starting with a brace, and
    its numbers are round-tripped through doubles. Only payloads with such a string, or with a number
    that could lose precision, are reparsed. Their numbers are temporarily encoded as
    sentinel-prefixed strings to preserve every digit.
    """
    payload = col("payload")
    text = col(f"doc.{field_name}")
    has_quoted_brace, has_escaped_brace = (
        payload.contains(prefix) for prefix in _QUOTED_BRACE_PREFIXES
    )
    parsed_object = from_json(payload, f"{field_name} struct<{_SENTINEL} boolean>")[
        field_name
    ]
    is_object = text.startswith("{") & (
        ~(has_quoted_brace | has_escaped_brace) | parsed_object.isNotNull()
    )
    encoded_payload = regexp_replace(
        payload, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    lossless_json = regexp_replace(
        from_json(encoded_payload, f"{field_name} string")[field_name],
        f'"{_SENTINEL}([^"]*)"',
        "$1",
    )
    return when(
        is_object,
        when(payload.rlike(_HIGH_PRECISION_PATTERN), lossless_json).otherwise(text),
    )


def may_mention(word: str) -> Column:
    """Build a cheap prefilter for `word` as a payload key or string value; allows false positives."""
    payload = col("payload")
    return payload.contains(f'"{word}"') | payload.contains("\\u")


def integer(text: ColumnOrName) -> Column:
    """Parse a quoted or unquoted JSON integer, returning null for anything else."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def amount(text: ColumnOrName) -> Column:
    """Parse a quoted or unquoted JSON monetary amount, returning 0 if it is missing or invalid."""
    text = column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).otherwise(0.0)


def cast_fields(struct_name: str, schema: StructType) -> list[Column]:
    """Cast a struct's string fields to the integer, monetary and string columns in `schema`."""
    parsers = {LONG: integer, DOUBLE: amount, STRING: column}
    return [
        parsers[field.dataType](f"{struct_name}.`{field.name}`").alias(field.name)
        for field in schema
    ]
