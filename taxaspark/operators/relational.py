"""DataFrame helpers for handling data skew and expensive expressions."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxaspark.workspace import prepare_lookup_table, materialize, estimate_scan_bytes

PAIR_BLOCK_ROWS = 256
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_TRIVIAL_SCAN_BYTES = 2**18
_FULL_TASK_BYTES = 2**26


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank in ``rank_column`` if given.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles only ``n`` rows per
    partition. Once ``n`` reaches Spark's threshold for that optimization, a salted first pass is used instead.
    """

    def limit_per_group(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return df.withColumn("_position", row_number).where(col("_position") <= n)

    if n >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *keys, pmod(xxhash64(*rows.columns), lit(get_task_count(rows)))
        ).drop("_position")
    top_rows = limit_per_group(rows, *keys)
    if rank_column:
        top_rows = top_rows.withColumn(rank_column, col("_position").cast("long"))
    return top_rows.drop("_position")


def with_row_number(rows: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add a 1-based row number ordered by a unique ``key``, without moving all rows to a single partition."""
    partitioned = materialize(
        rows.repartitionByRange(get_task_count(rows), key).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # This global window has only one row per partition, so the running total is cheap.
    offset = F.sum("count").over(Window.orderBy("_slice")) - col("count")
    offsets = prepare_lookup_table(
        partitioned.groupBy("_slice").count().select("_slice", offset.alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy("_slice").orderBy(key)
    )
    return partitioned.join(offsets, "_slice").select(
        *rows.columns, row_number.alias(output_column)
    )


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference. It does
    not inline through a generator, so the expressions are wrapped in one that yields exactly one row per input row.
    """
    passthrough_columns = (
        [name for name in rows.columns if name not in columns]
        if columns.keys() & rows.columns
        else ["*"]
    )
    return rows.select(
        *passthrough_columns,
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def get_task_count(rows: DataFrame) -> int:
    """Return the task count that saturates the cluster: the larger of core count and configured shuffle partitions."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0),
        spark.sparkContext.defaultParallelism,
    )


def get_task_count_for_size(
    rows: DataFrame, total_size: int, size_per_task: int
) -> int:
    """Return ``get_task_count``, increased as needed so that no task handles more than ``size_per_task``."""
    return max(get_task_count(rows), math.ceil(total_size / size_per_task))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by ``keys`` across all tasks, ahead of a step that is expensive per row.

    Adaptive query execution sizes partitions by input bytes and would give such a step too few tasks.
    """
    return rows.repartition(get_task_count(rows), xxhash64(*keys))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan too small to use every core, ahead of expensive parsing. Return other scans unchanged."""
    if (
        not scan.isStreaming
        and _TRIVIAL_SCAN_BYTES
        < estimate_scan_bytes(scan)
        < get_task_count(scan) * _FULL_TASK_BYTES
    ):
        return scan.repartition(get_task_count(scan))
    return scan


def span(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or null rather than a descending sequence."""
    return when(first <= last, sequence(first, last))


def unpivot_values(key: str, values: Mapping[str, Sequence[Column]]) -> Column:
    """Return a generator with one row per entry of ``values``: its name in the ``key`` column, then its columns."""
    return inline(
        array(
            *(
                struct(lit(name).alias(key), *columns)
                for name, columns in values.items()
            )
        )
    )


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Inner join on ``keys``, salted to balance output skew, which Spark's skew handling cannot detect.

    For a hot key, rows of ``right`` are hashed on ``salt_columns`` into blocks of about ``block_rows``, and rows of
    ``left`` are replicated per block, with the block added to the join key. ``right`` is read twice.
    """
    block_counts = right.groupBy(*keys).agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    hot_keys = prepare_lookup_table(block_counts.where("n_blocks > 1"))
    n_blocks = coalesce("n_blocks", lit(1))
    salted = right.join(hot_keys, list(keys), "left").withColumn(
        "block", pmod(xxhash64(*salt_columns), n_blocks)
    )
    replicated = left.join(hot_keys, list(keys), "left").withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    return (
        replicated.drop("n_blocks")
        .join(salted.drop("n_blocks").hint("merge"), [*keys, "block"])
        .drop("block")
    )


def partners(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Self-join on ``keys``, returning the keys and row structs ``a`` and ``b``; ``a`` has the lower ``id_column``.

    A hot key is split into blocks of about ``block_rows``, and each pair of blocks gets its own join key, so no
    single task has to produce all of that key's matches. ``rows`` is read three times.
    """
    block_counts = (
        rows.groupBy(*keys).agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    block_counts = prepare_lookup_table(
        block_counts.select(*keys, ceil(col("n_rows") / block_rows).alias("n_blocks"))
    )
    payload = struct(*(name for name in rows.columns if name not in keys))
    row_block = pmod(xxhash64(id_column), col("n_blocks"))
    last_block = col("n_blocks") - 1
    with_block_counts = rows.join(block_counts, list(keys))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        other_blocks = explode(sequence(lit(0), last_block)).alias(
            f"block_{other_side}"
        )
        return with_block_counts.select(
            *keys, row_block.alias(f"block_{side}"), other_blocks, payload.alias(side)
        )

    matches = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), [*keys, "block_a", "block_b"]
    )
    return matches.where(col("a")[id_column] < col("b")[id_column]).select(
        *keys, "a", "b"
    )
