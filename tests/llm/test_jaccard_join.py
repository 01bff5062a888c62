import numpy as np
import pytest

from taxaspark.llm import queries
from taxaspark.llm.chosen_path import ChosenPathConfig
from taxaspark.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    make_near_duplicate,
    generate_text,
    brute_force_similarity,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}-{n}" for n in range(start, stop))


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    at_threshold = [
        numbered_words(f"at{n}", start, start + 49)
        for n in range(200)
        for start in (0, 5)
    ]
    below_threshold = [
        numbered_words(f"under{n}", start, start + 48)
        for n in range(50)
        for start in (0, 5)
    ]
    chain = [numbered_words("chain", start, start + 100) for start in range(0, 400, 8)]
    texts = [*at_threshold, *below_threshold, *chain]
    expected = brute_force_similarity(dict(enumerate(texts)))
    assert [n_links for *_, n_links in expected[:500]] == [1] * 400 + [0] * 100
    assert_same_rows(cluster_near_duplicates(documents(spark, texts)), expected)


def test_splitting_oversized_buckets_preserves_all_links(spark):
    original = generate_text(0, 150)
    passage = generate_text(1, 80)
    texts = [make_near_duplicate(original, n, 1 + n % 3) for n in range(120)] + [
        original
    ] * 150
    texts += [f"{passage} {generate_text(100 + n // 2, 60)} {n}" for n in range(160)]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), ChosenPathConfig(max_bucket=24), block_bytes=2**16
    )
    assert_same_rows(clusters_df, brute_force_similarity(dict(enumerate(texts))))


def test_clustering_handles_edge_cases(spark):
    long_text = generate_text(2, 150_000)
    texts = [None, None, "", "", " ", "two words", "two\n words", "words two"]
    texts += [long_text, make_near_duplicate(long_text, 0, 50), "a " * 9, "a " * 30]
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(documents(spark, texts))
    )
    assert_same_rows(clusters_df, brute_force_similarity(dict(enumerate(texts))))
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, a),
        (3, make_near_duplicate(a, 0, 1)),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (None, c),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(table(spark, "doc_id long, text string", rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (7, b), (None, c), (8, None), (9, None)],
    )
    assert_clashing_columns_kept(deduplicated_df)


def test_deeper_runs_need_more_repetitions():
    config = ChosenPathConfig()
    shallow_miss_prob, deep_miss_prob = (
        config.miss_chance(config.run_miss_chances(depth) ** 10) for depth in (3, 12)
    )
    assert shallow_miss_prob < 1 - config.recall < deep_miss_prob
    assert (
        ChosenPathConfig(threshold=1).miss_chance(
            ChosenPathConfig(threshold=1).run_miss_chances(9)
        )
        == 0
    )
    assert config.miss_chance(np.ones(129)) == pytest.approx(1)
    with pytest.raises(ValueError, match="cannot reach"):
        ChosenPathConfig(threshold=0.01)


def test_query_matches_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(data_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_clusters(spark, data_dir), brute_force_similarity(texts)
    )
