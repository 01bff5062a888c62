"""Materialize intermediate tables in the cluster's shared storage.

A result that is read more than once, or that feeds the next iteration, is written as Parquet under
``spark.checkpoint.dir``. Unlike a cache, it survives executor loss, and Spark plans the next step from its actual size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from taxaspark import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A lookup table is broadcast only if it is within both limits; the row limit guards against highly compressible data.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_STORED_BYTES = 16 * 2**20
# Input tables are more heavily compressed, so their limit is lower.
BROADCAST_MAX_SCAN_BYTES = 4 * 2**20

# Dictionary encoding costs more than it saves for a table that is read only a few times, and it masks the data size.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_session_folders: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _create_temp_folder(spark: SparkSession) -> tuple[str, Callable[[], object]]:
    temp_dir = f"{shared_folder(spark).rstrip('/')}/taxaspark-{uuid.uuid4().hex}"
    return temp_dir, filesystem.make_temp_dir(spark, temp_dir)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, cleaned up when the application or enclosing ``scratch_scope`` exits."""
    temp_dir = _scoped_folder.get()
    if temp_dir is None:
        session_dirs = _session_folders.setdefault(spark, {})
        shared_dir = shared_folder(spark)
        temp_dir = session_dirs[shared_dir] = (
            session_dirs.get(shared_dir) or _create_temp_folder(spark)[0]
        )
    return f"{temp_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in long-running streams."""
    temp_dir, cleanup = _create_temp_folder(spark)
    token = _scoped_folder.set(temp_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        cleanup()


def _store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    rows.write.options(**SCRATCH_OPTIONS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating the lineage."""
    return _store(rows, scratch_path(rows.sparkSession, "table"), partition_by)


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, observation.get


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side is large and possibly skewed.

    The rows are materialized and measured. A small table is broadcast to avoid shuffling the large side. A larger one
    feeds a sort-merge join directly from its own shuffle, the plan shape that AQE needs to split skewed partitions.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "lookup")
    stats = Observation()
    lookup_df = _store(rows.observe(stats, count("*").alias("rows")), path)
    if (
        stats.get["rows"] <= BROADCAST_MAX_ROWS
        and filesystem.get_size_bytes(spark, path) <= BROADCAST_MAX_STORED_BYTES
    ):
        return broadcast(lookup_df)
    return lookup_df.hint("merge")


def estimate_scan_bytes(scan: DataFrame) -> int:
    """Return Spark's size estimate for a plain table scan, which is based on file sizes."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast."""
    return estimate_scan_bytes(scan) <= BROADCAST_MAX_SCAN_BYTES


def prepare_lookup_scan(scan: DataFrame) -> DataFrame:
    """Apply a broadcast or sort-merge join hint, like ``prepare_lookup_table``, to a table that is already stored.

    The explicit hint also stops Spark from broadcasting the other side, whose size it underestimates after ``explode``.
    """
    return broadcast(scan) if is_small_scan(scan) else scan.hint("merge")
