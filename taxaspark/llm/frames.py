"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from taxaspark.operators.relational import computed_once
from taxaspark.workspace import materialize, materialize_measured

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def digest(content: Column | str) -> Column:
    """Return a SHA-256 digest truncated to 16 bytes, for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the shuffle files, which can be as large as the corpus."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` like ``stored``, and also return aggregate metrics computed in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_measured(rows, **metrics)


def with_group_aggregates(
    rows: DataFrame, key: str, /, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Join per-``key`` aggregates onto each row, keeping the groups that satisfy ``having``. ``rows`` is read twice.

    A window would send a skewed key to a single task, as would a join that reuses the aggregation's partitioning.
    Passing the key through a generator forces a plain shuffle on both sides, so AQE can split skewed partitions.
    """
    aggregated = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return rows.join(computed_once(aggregated.filter(having), **{key: col(key)}), key)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield batch[:last_group_start]
        pending_group = batch[last_group_start:]
    if pending_group is not None:
        yield pending_group


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key`` and then ``order_by``.

    Unlike ``applyInArrow``, this passes thousands of small groups per call. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )
