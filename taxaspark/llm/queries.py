"""Predefined queries that take ``(spark, data_dir)`` and read the Parquet tables ``documents``, ``labels``, ``pages``
and ``embeddings``. Queries expressible in SQL are followed by a constant with the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from taxaspark.llm import (
    byte_pairs,
    jaccard_join,
    mixing,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    url_filters,
)
from taxaspark.llm.additive_model import AdditiveModel
from taxaspark.llm.frames import digest, stored, encode_utf8
from taxaspark.llm.metric_tree import MetricForest
from taxaspark.llm.page_differencing import extract_main_text
from taxaspark.llm.url_filters import ALLOW, BLOCK, UrlRule

N_SHARDS = 16
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# A repeated substring is a passage if it meets either threshold: about 40 average words, or over 50 of any length.
MIN_PASSAGE_BYTES = 240
MIN_PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, quantized to units of 1/256."""
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * 256)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return MetricForest.build(vectors).top_k(vectors.filter(col("vec_id") % 50 == 0), 5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's article text and the number of lines it shares with its nearest neighbour."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the tables in ``data_dir``, holding out a quarter of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.fit_quality_model(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label for each document."""
    scored = quality_classifier.classify(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule ledger for all documents, with pass/fail results for the base and current policies."""
    ledger = quality_rules.apply_policy(
        quality_rules.build_rule_ledger(read_table(spark, data_dir, "documents"))
    )
    ledger = ledger.withColumn("base_failed", ~quality_rules.BASE_POLICY.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return ledger.select(
        *leading_cols, *(name for name in ledger.columns if name not in leading_cols)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 equally weighted shards, and its shard after resharding to 17."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard_id = sharding.compute_shard_id(
        "doc_id", sharding.equal_weights(N_SHARDS + 1)
    ).alias("grown_shard")
    sharded = sharding.assign_shards(
        stored(docs), "doc_id", sharding.equal_weights(N_SHARDS), ["size", "text_crc32"]
    )
    return sharded.select(*docs.columns, "shard", "slot", new_shard_id)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate links, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 400 bytes, and hash the remaining text.

    Fifty words rarely reach 400 bytes, so ``n_passage_bytes`` counts bytes in all repeated passages, removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    passages = repeats.spans_by_text(
        docs, MIN_PASSAGE_BYTES, min_words=MIN_PASSAGE_WORDS
    )
    n_bytes = octet_length(encode_utf8("text")).cast("long")
    dedup_stats = repeats.mark_repeats(docs).select(
        digest(encode_utf8("text")).alias("owner"),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    n_passage_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    joined = dedup_stats.join(
        passages.select("owner", n_passage_bytes.alias("n_passage_bytes")),
        "owner",
        "left",
    )
    return joined.drop("owner").fillna(0, "n_passage_bytes")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    Pages are joined to labels on the document ID at the end of the URL path. Toxic or low-quality pages count as bad.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        url_filters.extract_path("url"), r"/(\d+)(/|\.html)?$", 1
    ).try_cast("long")
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    url_labels = labelled.select(
        pages["url"], ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    )
    classified = url_filters.classify_urls(
        pages, url_filters.compute_host_reputation(url_labels), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate_low"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.poisson_mix(docs, mixing.compute_sampling_rates(docs))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.load()
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2(byte_pairs.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
