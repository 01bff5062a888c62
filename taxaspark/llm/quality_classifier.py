"""Train a text quality classifier on labelled documents and score a corpus without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from taxaspark.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from taxaspark.llm.frames import hash_to_uniform
from taxaspark.llm.text_features import FEATURES, text_features
from taxaspark.workspace import prepare_lookup_table

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        text_features(texts).ravel(), len(FEATURES)
    ).cast(pa.list_(pa.float64()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from ``text``, joining on ``doc_id``.

    Labels other than 0 or 1 are ignored. At most ``max_rows`` labelled documents are sampled by a hash of their ID.
    Only their features are collected to the driver, regardless of corpus size.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    draw = hash_to_uniform(xxhash64("doc_id"))
    sampled_labels = prepare_lookup_table(
        valid_labels.filter(draw * valid_labels.count() < max_rows).distinct()
    )
    features = arrow_udf(_feature_lists, "array<double>")("text").alias("features")
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(draw.alias("draw"), "quality", features)
    )
    sample = examples.orderBy("draw", "quality", "features").limit(max_rows).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, sample["quality"].to_numpy().astype(float), params
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability (0 to 1) that the full text is high quality. Null is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(texts)))

    return arrow_udf(score_batch, "double")(text)


def classify(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or overwrite the ``score`` and ``predicted`` (1 if ``score >= min_score``, else 0) columns."""
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(quality_score("text", model) >= min_score)
