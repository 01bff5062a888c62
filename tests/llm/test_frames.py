from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import count

from taxaspark.llm.frames import map_groups, with_group_aggregates
from tests.support import executed_plan, collect_rows


@contextmanager
def sql_settings(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    skew_settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with sql_settings(spark, skew_settings):
        df = spark.range(20_000).selectExpr("least(id div 2, 100) AS key", "id")
        counts_df = with_group_aggregates(df, "key", count=count("*"))
        assert set(counts_df.toArrow()["count"].to_pylist()) == {2, 19_800}
        assert "skew=true" in executed_plan(counts_df)


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_by_key(batch):
        yield pa.RecordBatch.from_struct_array(pc.value_counts(batch["key"]))

    with sql_settings(spark, {"execution.arrow.maxRecordsPerBatch": "7"}):
        df = spark.range(400).selectExpr("floor(sqrt(id)) - 10 AS key")
        counts = collect_rows(
            map_groups(df, "key", count_by_key, "values long, counts long")
        )
    assert sorted(counts) == [(root - 10, 2 * root + 1) for root in range(20)]
