"""Weighted shard assignment using rendezvous hashing (Thaler and Ravishankar 1998).

For each record, every shard gets a hash-seeded, exponentially distributed score with a rate equal to its weight, and
the lowest-scoring shard is selected. Shards therefore receive keys in proportion to their weights, and adding, removing
or reweighting a shard moves records only into or out of that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftright,
    struct,
    xxhash64,
    zip_with,
)

from taxaspark.llm.frames import hash_to_uniform, unique_column_name
from taxaspark.operators.relational import get_task_count
from taxaspark.workspace import prepare_lookup_table

Weights = Mapping[int, float]

_SECTIONS_PER_TASK = 16


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def compute_shard_id(key: str, weights: Weights) -> Column:
    """Compute each record's shard ID. Keys are hashed as strings, so their type may change; null is a valid key."""
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    shards, rates = zip(
        *sorted((shard, float(weight)) for shard, weight in weights.items() if weight)
    )

    def score_shard(shard: Column, rate: Column) -> Column:
        score = -log(hash_to_uniform(xxhash64(col(key).cast("string"), shard))) / rate
        return struct(score.alias("wait"), shard.alias("shard"))

    return array_min(zip_with(lit(list(shards)), lit(list(rates)), score_shard))[
        "shard"
    ]


def assign_shards(
    records: DataFrame, key: str, weights: Weights, salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows with equal keys share a shard. Slots are ordered by a hash of the key and ``salt_cols``, which should
    distinguish the rows of a hot key. To avoid numbering a whole shard in one task, shards are bucketed by that hash
    and only the bucket counts are summed to compute offsets.
    """
    bucket_col = unique_column_name(records, "section")
    offset_col = unique_column_name(records, "offset")
    sort_hash = xxhash64(col(key).cast("string"), *salt_cols)
    n_bits = max(
        1,
        (
            get_task_count(records) * _SECTIONS_PER_TASK // max(len(weights), 1)
        ).bit_length(),
    )
    sharded = records.withColumns(
        {
            "shard": compute_shard_id(key, weights),
            bucket_col: shiftright(sort_hash, 64 - n_bits),
        }
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - col("count")
    offsets = prepare_lookup_table(
        sharded.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, n_preceding.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(sort_hash, key)
    )
    numbered = sharded.join(offsets, ["shard", bucket_col]).withColumn(
        "slot", col(offset_col) + row_number - 1
    )
    return numbered.drop(bucket_col, offset_col)


def find_moved_records(
    records: DataFrame, key: str, old_weights: Weights, new_weights: Weights
) -> DataFrame:
    """Return the records whose shard changes under the new weights, with ``old_shard`` and ``shard``."""
    sharded = records.withColumns(
        {
            "old_shard": compute_shard_id(key, old_weights),
            "shard": compute_shard_id(key, new_weights),
        }
    )
    return sharded.filter(col("old_shard") != col("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
