import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from taxaspark.llm.mixing import poisson_mix, compute_sampling_rates
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_rows, table


def sample_counts_at_rate(spark, rate: float, n_docs: int) -> np.ndarray:
    docs_df = documents(spark, ["same"] * n_docs)
    mixed_df = poisson_mix(
        docs_df, table(spark, "source string, rate double", [("web", rate)])
    )
    return np.bincount(mixed_df.toArrow()["doc_id"].to_numpy(), minlength=n_docs)


@pytest.mark.parametrize("rate", [0.05, 2.5])
def test_sample_counts_follow_poisson_distribution(spark, rate):
    frequencies = (
        np.bincount(sample_counts_at_rate(spark, rate, 30_000), minlength=8)[:8]
        / 30_000
    )
    assert frequencies == pytest.approx(
        [math.exp(-rate) * rate**k / math.factorial(k) for k in range(8)], abs=0.008
    )


def test_large_rate_is_not_capped_by_exp_underflow(spark):
    counts = sample_counts_at_rate(spark, 900.0, 300)
    assert (counts.mean(), counts.var()) == (
        pytest.approx(900, abs=6),
        pytest.approx(900, rel=0.3),
    )


def test_mixture_matches_weights_and_is_shuffled_deterministically(spark):
    docs_df = documents(
        spark,
        ["x" * (1 + n % 9) for n in range(10_000)],
        ["web"] * 7 + ["code", "books", "unlisted"],
    )
    rates_df = compute_sampling_rates(
        docs_df, {"web": 2, "code": 5, "books": 3, "absent": 4}, epochs=2
    )
    mixed_df = poisson_mix(docs_df, rates_df)
    rows = collect_rows(mixed_df, "doc_id", "copy", "source", "n_chars")
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        chars_by_source = Counter()
        for *_, source, n_chars in half:
            chars_by_source[source] += n_chars
        assert chars_by_source == pytest.approx(
            {"web": 10_000, "code": 25_000, "books": 15_000}, rel=0.08
        )
    assert len({row[:2] for row in rows}) == len(rows)
    assert (
        collect_rows(
            poisson_mix(docs_df.repartition(7), rates_df),
            "doc_id",
            "copy",
            "source",
            "n_chars",
        )
        == rows
    )
    assert (
        collect_rows(
            poisson_mix(docs_df, rates_df, seed=1),
            "doc_id",
            "copy",
            "source",
            "n_chars",
        )
        != rows
    )
    assert "Python" not in executed_plan(mixed_df)


def test_mixing_handles_edge_cases(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, ["x" * 900_000, "é" * 50_000, None, ""], ["web", None, "void", "web"]
        )
    )
    rates_df = compute_sampling_rates(docs_df, epochs=20)
    assert_same_rows(
        rates_df,
        [
            ("web", 900_000, 0.75, 15 / 0.9),
            (None, 100_000, 0.25, 50.0),
            ("void", 0, 0.0, 0.0),
        ],
    )
    mixed_df = poisson_mix(
        docs_df.withColumn("copy", lit("mine")), rates_df, number_copies=False
    )
    assert set(collect_rows(mixed_df, "doc_id", "copy")) == {
        (0, "mine"),
        (1, "mine"),
        (3, "mine"),
    }
    assert_clashing_columns_kept(mixed_df.drop("text"))
    assert (
        collect_rows(
            poisson_mix(docs_df.limit(0), compute_sampling_rates(docs_df.limit(0)))
        )
        == []
    )
