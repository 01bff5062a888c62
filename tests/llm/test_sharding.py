import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from taxaspark.llm import queries
from taxaspark.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_records,
    compute_shard_id,
    write_shards,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table


def assert_contiguous_slots(assigned_df) -> None:
    assignments = collect_rows(assigned_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_match_weights_regardless_of_key_type(spark):
    weights = {0: 1, 1: 3, 5: 6, 9: 0}
    keys_df = spark.range(20_000).withColumn("name", col("id").cast("string"))
    assignments = collect_rows(
        keys_df.select(
            compute_shard_id("id", weights).alias("a"),
            compute_shard_id("name", weights).alias("b"),
        )
    )
    assert Counter(assignments) == pytest.approx(
        {(0, 0): 2000, (1, 1): 6000, (5, 5): 12_000}, rel=0.06
    )


@pytest.mark.parametrize(
    ("after", "column", "shard", "share"),
    [
        (equal_weights(9), "shard", 8, 1 / 9),
        (equal_weights(8) | {3: 0}, "old_shard", 3, 1 / 8),
        (equal_weights(8) | {2: 3}, "shard", 2, 3 / 10 - 1 / 8),
    ],
    ids=["added", "removed", "enlarged"],
)
def test_resharding_moves_records_only_to_or_from_changed_shard(
    spark, after, column, shard, share
):
    moved_df = find_moved_records(spark.range(20_000), "id", equal_weights(8), after)
    assert Counter(collect_rows(moved_df, column)) == pytest.approx(
        {(shard,): 20_000 * share}, rel=0.06
    )


def test_null_and_duplicate_keys_are_assigned_slots_and_written_in_order(
    spark, tmp_path
):
    records_df = with_clashing_columns(
        table(
            spark, "id long", [(key,) for key in [*range(300), *[7] * 150, None, None]]
        )
    )
    assigned_df = assign_shards(
        records_df.withColumn("slot", lit("old")), "id", equal_weights(3)
    )
    assert assigned_df.count() == 452
    assert_contiguous_slots(assigned_df)
    assert_clashing_columns_kept(assigned_df)
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for part_file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert (
        collect_rows(assign_shards(records_df.limit(0), "id", equal_weights(3))) == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        compute_shard_id("id", weights)


def test_slots_for_duplicate_ids_are_independent_of_input_order(spark, tmp_path):
    def compute_slots(texts: list[str], data_dir: str) -> list[tuple]:
        documents(spark, texts).withColumn("doc_id", lit(7)).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        return collect_rows(
            queries.document_shards(spark, data_dir), "text_crc32", "slot"
        )

    texts = [f"text {n}" for n in range(50)]
    assert_same_rows(
        compute_slots(texts, f"{tmp_path}/forwards"),
        compute_slots(texts[::-1], f"{tmp_path}/backwards"),
    )


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    shards_df = queries.document_shards(spark, data_dir)
    contents = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_parquet_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents.items()
    ]
    assert_same_rows(shards_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(shards_df)
    assert all(
        0 <= shard < 16 and new_shard in (shard, 16)
        for shard, new_shard in collect_rows(shards_df, "shard", "grown_shard")
    )
