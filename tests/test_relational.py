import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, sha1, spark_partition_id

from taxaspark import workspace
from taxaspark.operators import relational
from tests.support import assert_same_rows, executed_plan


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = relational.top_n_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 2, "rank"
    )
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "Partial" in executed_plan(top_df).split("Exchange")[1]


def test_top_n_per_key_above_limit_pushdown_threshold(spark):
    top_df = relational.top_n_per_key(
        spark.range(9000).withColumn("key", col("id") % 2), ["key"], ["id"], 1500
    )
    assert_same_rows(top_df.select("id"), [(i,) for i in range(3000)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = relational.with_row_number(
        spark.range(50).select((-col("id")).alias("key")), "key", "position"
    )
    assert_same_rows(numbered_df, [(key, key + 50) for key in range(-49, 1)])


def test_self_join_emits_each_pair_once_when_a_key_spans_blocks(spark):
    df = spark.range(41).select((col("id") < 40).alias("key"), "id")
    pairs_df = relational.partners(df, ["key"], "id", block_rows=7)
    assert_same_rows(
        pairs_df.select(col("a.id").alias("a"), col("b.id")),
        itertools.combinations(range(40), 2),
    )


def test_computed_once_is_not_inlined_into_filters(spark):
    df = relational.computed_once(spark.range(3), digest=sha1(col("id").cast("string")))
    assert executed_plan(df.filter("digest > '1' AND digest < 'e'")).count("sha1") == 1


@pytest.mark.parametrize("bound", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_STORED_BYTES"])
def test_lookup_table_is_broadcast_only_within_size_limits(spark, monkeypatch, bound):
    assert "Broadcast" in executed_plan(
        spark.range(9).join(workspace.prepare_lookup_table(spark.range(5)), "id")
    )
    monkeypatch.setattr(workspace, bound, 4)
    joined_df = spark.range(9).join(
        workspace.prepare_lookup_table(spark.range(5)), "id"
    )
    assert "Broadcast" not in executed_plan(joined_df)
    assert joined_df.count() == 5


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(2000).selectExpr("id div 1990 AS key", "id")
    probe_df = spark.range(4).selectExpr("greatest(id - 1, 0) AS key", "id AS probe")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = relational.salted_join(
            probe_df, skewed_df, ["key"], ["id"], block_rows=50
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        sum(partition_sizes) == 2 * 1990 + 10
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
