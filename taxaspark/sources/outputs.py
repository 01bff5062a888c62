"""Writers for outputs that are overwritten on every run."""

import re

from pyspark.sql import DataFrame, DataFrameWriter

from taxaspark import filesystem

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*|_SUCCESS(\.crc)?|_temporary)")


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites this library's previous output at ``path``. Raise if it holds anything else.

    A hidden marker file next to the output distinguishes it from an unrelated table whose path was passed by mistake.
    """
    spark = df.sparkSession
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.output"
    existing_files = filesystem.list_dir(spark, path)
    if existing_files and not (
        filesystem.exists(spark, marker_path)
        and all(map(_SPARK_OUTPUT_PATTERN.fullmatch, existing_files))
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output of a job. Choose another path."
        )
    filesystem.touch(spark, marker_path)
    return df.write.mode("overwrite" if existing_files else "append")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
