import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from taxaspark.llm import queries
from taxaspark.llm.metric_tree import MetricForest
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_rows, run_sql, table


def vector_table(spark, vectors, element_type="long"):
    return table(
        spark, f"vec_id long, embedding array<{element_type}>", list(enumerate(vectors))
    )


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )
        rows += [
            (query_id, rank + 1, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k])
        ]
    return rows


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return (
        rng.normal(0, 300, (30, 6))[rng.integers(30, size=n_rows)]
        + rng.normal(0, 8, (n_rows, 6))
    ).astype(int)


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(900),
        np.random.default_rng(2).integers(-2, 3, (600, 3)),
        np.vstack(
            [
                np.tile([5, 1, -3, 2], (400, 1)),
                np.random.default_rng(3).integers(-9, 9, (200, 4)),
            ]
        ),
        np.random.default_rng(4).normal(size=(500, 12))
        * np.random.default_rng(5).lognormal(size=(500, 1)),
        np.random.default_rng(6).integers(-(10**9), 10**9, (200, 4)),
    ],
    ids=[
        "clusters",
        "ties and zeros",
        "mostly copies",
        "uneven lengths",
        "beyond double precision",
    ],
)
def test_top_k_is_exact_for_deep_trees_across_shards_and_blocks(spark, vectors):
    vectors_df = with_clashing_columns(
        vector_table(
            spark, vectors.tolist(), "long" if vectors.dtype == int else "double"
        )
    )
    forest = MetricForest.build(
        vectors_df, page_entries=6, shard_values=vectors.size // 3
    )
    neighbors_df = forest.top_k(
        vectors_df.filter("vec_id % 7 = 0"), 4, block_values=vectors.size // 12
    )
    assert_same_rows(
        neighbors_df, brute_force_top_k(vectors, range(0, len(vectors), 7), 4)
    )


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors(spark):
    vectors_df = vector_table(spark, make_clustered_vectors(4000).tolist())
    forest = MetricForest.build(vectors_df, page_entries=16)
    assert forest.entries.filter("child < 0").count() == 4000
    assert (
        forest.entries.groupBy("shard", "page").count().agg(F.max("count")).first()[0]
        <= 16
    )
    assert (
        forest.search_shards(vectors_df.filter("vec_id % 20 = 0"), 5)
        .agg(avg("n_products"))
        .first()[0]
        < 1000
    )


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = vector_table(
        spark, [[1.0, 2.0], [3.0], [], *invalid_vectors], "double"
    )
    vectors_df = vectors_df.union(vectors_df)
    expected = [
        (0, 1, 1, 3.0),
        (0, 2, 2, 0.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, 0.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
    ]
    assert_same_rows(MetricForest.build(vectors_df).top_k(vectors_df, 5), expected)


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = vector_table(spark, [[1], [2]])
    empty_df = vector_table(spark, [])
    assert (
        collect_rows(MetricForest.build(empty_df).top_k(vectors_df, 3))
        == collect_rows(MetricForest.build(vectors_df).top_k(empty_df, 3))
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    sql = queries.NEAREST_EMBEDDINGS_SQL.replace(
        "FROM embeddings", f"FROM '{data_dir}/embeddings.parquet'"
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, data_dir), run_sql(data_dir, sql)[1]
    )
