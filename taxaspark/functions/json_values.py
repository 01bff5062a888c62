"""Parsing helpers for potentially malformed JSON lines.

Lines are parsed as variants rather than structs because the audit and backfill rules depend on whether a key is
present and on the JSON type of its value. ``from_json`` preserves neither.
"""

import ast
import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    expr,
    from_json,
    get,
    lit,
    ltrim,
    octet_length,
    replace,
    schema_of_variant,
    split,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from taxaspark.functions.numbers import lenient_double, lenient_long
from taxaspark.schemas import DOUBLE, LONG, TEXT, to_json_file_type, struct

_NUMBER_PARSERS = {LONG: lenient_long, DOUBLE: lenient_double}
# This control character is invalid both inside and outside a JSON string unless it is escaped.
_NON_JSON_SENTINEL = "\x01"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_checksum(line: Column) -> Column:
    """Wrap a line and its hash in a JSON array.

    Parsers stop after the first value, so the hash is used to verify that the line has no trailing content.
    """
    return concat(lit("["), line, lit(","), xxhash64(line).cast("string"), lit("]"))


def _starts_with_brace(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\n")).startswith("{")


def is_json_object(line: Column) -> Column:
    """Return whether a line is exactly one complete JSON object, without building it. Duplicate keys are allowed."""
    items = from_json(_with_checksum(line), "array<string>", _STRICT_JSON_OPTIONS)
    return get(items, 1).eqNullSafe(xxhash64(line).cast("string")) & _starts_with_brace(
        line
    )


def parse_json_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one complete JSON object.

    The session configuration determines whether duplicate keys are allowed; see ``without_repeated_keys``.
    """
    pair = try_parse_json(_with_checksum(line))
    checksum = xxhash64(line)
    valid_pairs = F.filter(
        array(pair), lambda parsed: try_variant_get(parsed, "$[1]", "long") == checksum
    )
    return when(
        _starts_with_brace(line),
        try_variant_get(get(valid_pairs, 0), "$[0]", "variant"),
    )


def has_key(record: Column, key: str) -> Column:
    """Return whether an object contains a key, even if its value is null."""
    return try_variant_get(record, f"$.{key}", "variant").isNotNull()


def value_type(record: Column, key: str) -> Column:
    """Return the SQL type name of a key's value, such as ``STRING`` or ``BIGINT``."""
    return schema_of_variant(try_variant_get(record, f"$.{key}", "variant"))


def text_value(record: Column, key: str) -> Column:
    """Return a key's value cast to a string. Numbers use their decimal representation."""
    return try_variant_get(record, f"$.{key}", "string")


def string_value(record: Column, key: str) -> Column:
    """Return a key's value if it is a JSON string, otherwise null."""
    return when(value_type(record, key) == "STRING", text_value(record, key))


def file_schema(schema: StructType) -> StructType:
    """Return the JSON read schema for ``schema``. Top-level numbers are read as strings, as writers may quote them."""
    return struct(
        **{
            f.name: TEXT if f.dataType in _NUMBER_PARSERS else f.dataType
            for f in to_json_file_type(schema)
        }
    )


def parse_as_struct(record: Column, schema: StructType) -> Column:
    """Convert a variant object to a ``file_schema(schema)`` struct. Values that cannot be cast become null."""
    return try_variant_get(record, "$", file_schema(schema).simpleString())


def cast_to_schema(schema: StructType, parent: str | None = None) -> dict[str, Column]:
    """Build expressions that cast columns, or the fields of ``parent``, from ``file_schema(schema)`` to ``schema``."""
    columns = {}
    for field, file_field in zip(schema, to_json_file_type(schema)):
        source = f"{parent}.`{file_field.name}`" if parent else f"`{file_field.name}`"
        if parse_number := _NUMBER_PARSERS.get(field.dataType):
            columns[field.name] = parse_number(expr(source))
        else:
            columns[field.name] = expr(
                f"CAST({source} AS {field.dataType.simpleString()})"
            )
    return columns


def normalize_quotes(line: Column) -> Column:
    """Convert a Python dict literal to JSON when only the quoting can differ. Other lines are returned unchanged.

    Outside double-quoted strings, balanced single quotes can only be string delimiters.
    """

    def requote(segment: Column, index: Column) -> Column:
        n_quotes = octet_length(segment) - octet_length(
            replace(segment, lit("'"), lit(""))
        )
        requoted = when(
            n_quotes % 2 == 0, replace(segment, lit("'"), lit('"'))
        ).otherwise(_NON_JSON_SENTINEL)
        return when(index % 2 == 0, requoted).otherwise(segment)

    is_simple_dict = line.startswith("{'")
    for token in ("\\", "null", "true", "false"):
        is_simple_dict &= ~line.contains(token)
    return when(
        is_simple_dict, array_join(transform(split(line, '"'), requote), '"')
    ).otherwise(line)


def _convert_to_json(lines: pa.Array, parse: Callable[[str], object]) -> pa.Array:
    def convert(line: str) -> str | None:
        try:
            return json.dumps(parse(line))
        except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
            return None

    return pa.array(
        [convert(line) if line else None for line in lines.to_pylist()], pa.string()
    )


@arrow_udf(TEXT)
def without_repeated_keys(lines: pa.Array) -> pa.Array:
    """Deduplicate the keys in each JSON line, keeping the last value. Invalid JSON becomes null."""
    return _convert_to_json(lines, json.loads)


@arrow_udf(TEXT)
def python_literal_as_json(lines: pa.Array) -> pa.Array:
    """Convert lines to JSON like ``without_repeated_keys``, also accepting Python literals. Input is never executed."""

    def parse(line: str) -> object:
        try:
            return json.loads(line)
        except ValueError:
            return ast.literal_eval(line.strip())

    return _convert_to_json(lines, parse)
