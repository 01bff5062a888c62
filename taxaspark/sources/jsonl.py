"""Read and write JSON Lines, the format used between pipeline stages and for user-facing exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from taxaspark import filesystem, schemas
from taxaspark.functions.json_values import cast_to_schema, file_schema
from taxaspark.sources.outputs import safe_overwrite_writer

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def select_schema_columns(
    parsed_df: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and the columns of ``schema`` from a DataFrame parsed with its ``file_schema``."""
    return parsed_df.select(*passthrough_cols, *cast_to_schema(schema).values()).toDF(
        *passthrough_cols, *schema.names
    )


def jsonl_scan(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Read the files or folders that match a glob pattern. A line that is not a JSON object fails the job."""
    parsed_df = spark.read.schema(file_schema(schema)).json(
        pattern, mode="FAILFAST", recursiveFileLookup=True
    )
    return select_schema_columns(parsed_df, schema)


def to_json_line(rows: DataFrame, *columns: str) -> Column:
    """Serialize ``columns`` (all by default) as a JSON object, using the JSON file key names and preserving nulls."""
    schema = rows.select(*columns).schema if columns else rows.schema
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(
        struct(*schema.names).cast(schemas.to_json_file_type(schema)), options
    )


def text_sink(lines: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a single string column to text files, one line per row."""
    safe_overwrite_writer(lines, path).options(**(_FAST_GZIP if gzip else {})).text(
        path
    )


def jsonl_sink(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Write rows as JSON Lines to a folder of part files. ``jsonl_scan`` reads them with or without ``gzip``."""
    text_sink(rows.select(to_json_line(rows)), path, gzip)


def dead_letter_sink(failures: DataFrame, path: str) -> None:
    """Write dead-letter records. Skip the write if there are none and there is no previous output to overwrite."""
    if filesystem.exists(failures.sparkSession, path) or not failures.isEmpty():
        jsonl_sink(failures, path)
