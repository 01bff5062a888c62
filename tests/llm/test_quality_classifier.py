import zlib

import numpy as np
import pyarrow as pa
import pytest

from taxaspark.llm import queries
from taxaspark.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from taxaspark.llm.quality_classifier import (
    classify,
    fit_quality_model,
    filter_by_quality,
)
from taxaspark.llm.text_features import FEATURES, text_features
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import collect_rows, table

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = [
        "go go GO!\nx\nx",
        None,
        "",
        "x",
        "x x",
        " \n",
        generate_text(1, 200_000),
        "é",
    ]
    batch_features = text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack([text_features(pa.array([text], pa.string())) for text in texts])
    ).all()
    first_row = dict(zip(FEATURES, batch_features[0]))
    expected = {
        "n_words": 5,
        "echo_word_share": 0.4,
        "top_word_share": 0.4,
        "repeated_line_share": 1 / 3,
    }
    assert {name: first_row[name] for name in expected} == pytest.approx(expected)
    assert not batch_features[1:3].any()


def test_model_learns_xor_only_with_interaction_terms():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probability(features[4000:]) > 0.5) == labels[4000:]).mean()

    model = fit_additive_model(features[:4000], labels[:4000])
    assert model.terms[5].features == (1, 3)
    assert (
        accuracy(model)
        > 0.9
        > 0.6
        > accuracy(
            fit_additive_model(
                features[:4000], labels[:4000], BoostingParams(n_pairs=0)
            )
        )
    )
    assert (
        AdditiveModel.from_json(model.to_json()).probability(features)
        == model.probability(features)
    ).all()


def test_predicted_probabilities_fit_nonlinear_target():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (1 + np.exp(1 - features[:, 0] ** 2 + features[:, 1]))
    model = fit_additive_model(
        features, (rng.uniform(size=len(true_probs)) < true_probs).astype(float)
    )
    assert np.abs(model.probability(features) - true_probs).mean() < 0.04


def test_model_trained_on_capped_sample_scores_held_out_and_edge_case_rows(spark):
    # Every third text is deliberately corrupted for the test.
    texts = [
        (
            generate_text(n, 30 + n)
            if n % 3
            else generate_text(n, 30 + n).upper().replace(" ", "!! ")
        )
        for n in range(300)
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, None, "", generate_text(0, 100_000)])
    )
    labels = [(n, int(n % 3 > 0)) for n in range(200)]
    model = fit_quality_model(
        docs_df,
        table(
            spark, LABEL_SCHEMA, [*labels, *labels, (250, None), (None, 1), (999, 0)]
        ),
        150,
    )
    predictions = {
        doc_id: prediction
        for doc_id, *prediction in collect_rows(
            classify(docs_df, model), "doc_id", "score", "predicted"
        )
    }
    assert [predictions[n][1] for n in range(200, 300)] == [
        int(n % 3 > 0) for n in range(200, 300)
    ]
    assert (
        predictions[300] == predictions[301]
        and 0 <= predictions[300][0] <= 1
        and predictions[302][1] == 1
    )
    assert_clashing_columns_kept(filter_by_quality(docs_df, model))


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert collect_rows(classify(documents(spark, ["a", None]), model), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert collect_rows(classify(documents(spark, []), model)) == []


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    predictions = collect_rows(
        queries.quality_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, held_out, predicted in predictions
            if held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
