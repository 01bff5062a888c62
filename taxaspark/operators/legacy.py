"""Parsers for the output of older runs, including legacy key names and serialization formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from taxaspark.functions.json_values import (
    cast_to_schema,
    has_key,
    parse_json_object,
    parse_as_struct,
    python_literal_as_json,
    normalize_quotes,
    string_value,
    text_value,
    value_type,
    without_repeated_keys,
)
from taxaspark.operators.relational import computed_once, repartition_small_scan
from taxaspark.schemas import OCCURRENCE, SUMMARY


def _with_fallback_parse(parsed: DataFrame, fallback_json: Column) -> DataFrame:
    fallback_df = computed_once(parsed, as_json=fallback_json)
    return computed_once(
        fallback_df, record=coalesce("record", parse_json_object(col("as_json")))
    ).drop("as_json")


def with_json_record(lines: DataFrame) -> DataFrame:
    """Add ``record``: ``line_text`` parsed as a JSON object, or null on failure. Duplicate keys keep the last value.

    Only lines that Spark's parser rejects fall back to Python, so the result is independent of the session config.
    """
    text = col("line_text")
    parsed = computed_once(lines, record=parse_json_object(text))
    return _with_fallback_parse(
        parsed, without_repeated_keys(when(col("record").isNull(), text))
    )


def normalize_legacy_columns(record: Column) -> dict[str, Column]:
    """Map legacy keys to current columns. ``licence`` is used only when ``license`` is absent, not when it is null."""
    license_text = when(has_key(record, "license"), text_value(record, "license"))
    return {"license": license_text.otherwise(text_value(record, "licence"))}


def parse_occurrences(lines: DataFrame) -> DataFrame:
    """Add the occurrence fields and ``is_loaded``, which is true if ``line_text`` is one complete JSON object."""
    record = col("record")
    columns = cast_to_schema(OCCURRENCE, "fields") | normalize_legacy_columns(record)
    columns["is_loaded"] = record.isNotNull()
    parsed = with_json_record(repartition_small_scan(lines))
    return (
        computed_once(parsed, fields=parse_as_struct(record, OCCURRENCE))
        .withColumns(columns)
        .drop("record", "fields")
    )


def with_legacy_summary_record(lines: DataFrame) -> DataFrame:
    """Add ``record``: ``line_text`` parsed as a JSON object or a Python dict literal, or null on failure.

    Only dict literals containing escapes or ``None`` fall back to Python.
    """
    text, record = col("line_text"), col("record")
    parsed = computed_once(
        repartition_small_scan(lines), as_json=normalize_quotes(text)
    )
    parsed = computed_once(parsed, record=parse_json_object(col("as_json")))
    return _with_fallback_parse(
        parsed, python_literal_as_json(when(record.isNull(), text))
    )


def parse_summaries(lines: DataFrame) -> DataFrame:
    """Add the accession summary fields and ``is_loaded``, which is true if the line has all three identifiers."""
    record = col("record")
    tax_id = text_value(record, "tax_id")
    tax_id_type = value_type(record, "tax_id")
    is_integer = (tax_id_type == "BIGINT") | (
        (tax_id_type == "STRING") & tax_id.rlike(r"\A[0-9]+\z")
    )
    columns = cast_to_schema(SUMMARY, "fields") | {
        "accession": string_value(record, "accession"),
        "species": string_value(record, "species"),
        "tax_id": when(is_integer, tax_id.try_cast("long")),
    }
    return (
        computed_once(
            with_legacy_summary_record(lines), fields=parse_as_struct(record, SUMMARY)
        )
        .withColumns(columns)
        .withColumn(
            "is_loaded",
            expr(
                "accession IS NOT NULL AND species IS NOT NULL AND tax_id IS NOT NULL"
            ),
        )
        .drop("record", "fields")
    )
