"""Streaming file sources that read from a landing directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxaspark.functions.json_values import file_schema
from taxaspark.operators.relational import get_task_count
from taxaspark.sources.datasets import is_json
from taxaspark.sources.jsonl import select_schema_columns


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files matching ``pattern`` as JSON Lines if it names JSON files, otherwise as Parquet."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_json(pattern):
        return select_schema_columns(
            reader.schema(file_schema(schema)).json(pattern, mode="FAILFAST"), schema
        )
    return reader.schema(schema).parquet(pattern)


def replay_as_stream(df: DataFrame, landing_dir: str, n_batches: int = 3) -> DataFrame:
    """Write ``df`` to a new landing directory and replay it in micro-batches, to backfill a stream."""
    rows_per_file = math.ceil(df.count() / (n_batches * get_task_count(df)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
    n_files = len(
        df.sparkSession.read.schema(df.schema).parquet(landing_dir).inputFiles()
    )
    return read_file_stream(
        df.sparkSession, landing_dir, df.schema, math.ceil(n_files / n_batches)
    )
