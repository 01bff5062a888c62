"""Pipeline that turns raw documents into a shuffled stream of token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from taxaspark.llm import byte_pairs, jaccard_join, mixing, quality_classifier, repeats
from taxaspark.llm.queries import (
    MIN_PASSAGE_BYTES,
    MIN_PASSAGE_WORDS,
    train_quality_model,
    read_table,
)
from taxaspark.workspace import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is scored as an empty string."""
    return quality_classifier.filter_by_quality(
        docs, train_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Documents with no words are always kept."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, drop documents emptied as a result, and recompute ``n_chars``."""
    deduplicated_df = repeats.remove_repeats(
        docs, MIN_PASSAGE_BYTES, min_words=MIN_PASSAGE_WORDS
    )
    return deduplicated_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share is proportional to the square root of its size, then shuffle."""
    return mixing.poisson_mix(
        docs, mixing.compute_sampling_rates(docs), number_copies=False
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return byte_pairs.encode(docs, byte_pairs.Vocabulary.load()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared scratch directory and read back. A stage's intermediate tables are
    deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
