"""Parquet-to-Parquet CLI commands for the corpus operators: ``python -m taxaspark.llm <command> --help``.

The output directory must not already exist, so a command can never overwrite a table.
"""

from collections.abc import Sequence
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from taxaspark import cli
from taxaspark.llm import (
    byte_pairs,
    jaccard_join,
    mixing,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
)
from taxaspark.llm.additive_model import AdditiveModel
from taxaspark.llm.chosen_path import ChosenPathConfig
from taxaspark.llm.metric_tree import MetricForest
from taxaspark.llm.page_differencing import extract_main_text
from taxaspark.llm.url_filters import (
    ALLOW,
    BLOCK,
    MAX_BAD_RATE,
    UrlRule,
    compute_host_reputation,
    classify_urls,
)

DocsOption = Annotated[str, "table with doc_id and text"]
PagesOption = Annotated[str, "table with url and, for extraction, html"]
VectorsOption = Annotated[str, "table with vec_id and embedding"]
OutputDirOption = Annotated[str, "new folder for the result"]
UrlPrefixesOption = Annotated[
    str, "hosts, each with or without the start of a path, separated by commas"
]
MinBytesOption = Annotated[int, "length from which a passage counts as repeated"]


def _write_and_count(df: DataFrame, output: str) -> dict:
    df.write.parquet(output)
    return {"rows": df.sparkSession.read.parquet(output).count()}


def _split_comma_list(value: str | None) -> list[str]:
    return [item.strip() for item in (value or "").split(",") if item.strip()]


def extract(spark: SparkSession, pages: PagesOption, output: OutputDirOption) -> dict:
    """Replace each page's HTML with its extracted article text."""
    return _write_and_count(extract_main_text(spark.read.parquet(pages)), output)


def rate_hosts(
    spark: SparkSession,
    outcomes: Annotated[str, "table with url and is_bad"],
    output: OutputDirOption,
) -> dict:
    """Estimate each host's rate of bad pages from labelled pages."""
    return _write_and_count(
        compute_host_reputation(spark.read.parquet(outcomes)), output
    )


def judge(
    spark: SparkSession,
    pages: PagesOption,
    reputation: Annotated[str, "result of rate-hosts"],
    output: OutputDirOption,
    block: UrlPrefixesOption = None,
    allow: UrlPrefixesOption = None,
    max_bad_rate: Annotated[
        float, "a host whose rate surely exceeds this is blocked"
    ] = MAX_BAD_RATE,
) -> dict:
    """Allow or block each page by the longest matching URL rule, falling back to host reputation."""
    rules = [
        UrlRule(verdict, host.lower(), slash + path)
        for verdict, prefixes in ((BLOCK, block), (ALLOW, allow))
        for host, slash, path in (
            prefix.partition("/") for prefix in _split_comma_list(prefixes)
        )
    ]
    return _write_and_count(
        classify_urls(
            spark.read.parquet(pages),
            spark.read.parquet(reputation),
            rules,
            max_bad_rate,
        ),
        output,
    )


def ledger(spark: SparkSession, docs: DocsOption, output: OutputDirOption) -> dict:
    """Write each document's quality metrics, rule failure bitmask and current verdict."""
    return _write_and_count(
        quality_rules.apply_policy(
            quality_rules.build_rule_ledger(spark.read.parquet(docs))
        ),
        output,
    )


def ablate(
    spark: SparkSession,
    ledger: Annotated[str, "result of ledger"],
    output: OutputDirOption,
) -> dict:
    """Count what each policy would keep with and without each rule. No text is read."""
    return _write_and_count(
        quality_rules.compute_ablations(spark.read.parquet(ledger)), output
    )


def train(
    spark: SparkSession,
    docs: DocsOption,
    labels: Annotated[str, "table with doc_id and quality (0 or 1)"],
    output: OutputDirOption,
    max_rows: Annotated[
        int, "most labelled documents to learn from"
    ] = quality_classifier.MAX_TRAINING_ROWS,
) -> dict:
    """Fit a quality model and save it as a single-row table."""
    model = quality_classifier.fit_quality_model(
        spark.read.parquet(docs), spark.read.parquet(labels), max_rows
    )
    return _write_and_count(
        spark.range(1).select(lit(model.to_json()).alias("model")), output
    )


def keep_good(
    spark: SparkSession,
    docs: DocsOption,
    model: Annotated[str, "result of train"],
    output: OutputDirOption,
    min_score: Annotated[
        float, "lowest score that is kept"
    ] = quality_classifier.MIN_SCORE,
) -> dict:
    """Filter documents by their quality model score."""
    quality_model = AdditiveModel.from_json(spark.read.parquet(model).first()["model"])
    return _write_and_count(
        quality_classifier.filter_by_quality(
            spark.read.parquet(docs), quality_model, min_score
        ),
        output,
    )


def drop_copies(
    spark: SparkSession,
    docs: DocsOption,
    output: OutputDirOption,
    threshold: Annotated[
        float, "Jaccard similarity from which texts are near copies"
    ] = ChosenPathConfig.threshold,
    recall: Annotated[
        float, "least chance to find a pair at the threshold"
    ] = ChosenPathConfig.recall,
) -> dict:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    return _write_and_count(
        jaccard_join.drop_near_duplicates(
            spark.read.parquet(docs), ChosenPathConfig(threshold, recall)
        ),
        output,
    )


def list_repeats(
    spark: SparkSession,
    docs: DocsOption,
    output: OutputDirOption,
    min_bytes: MinBytesOption = repeats.MIN_LENGTH,
) -> dict:
    """List the repeated passages with all their occurrences."""
    return _write_and_count(
        repeats.find_repeat_groups(spark.read.parquet(docs), min_bytes), output
    )


def cut_repeats(
    spark: SparkSession,
    docs: DocsOption,
    output: OutputDirOption,
    min_bytes: MinBytesOption = repeats.MIN_LENGTH,
) -> dict:
    """Remove every occurrence of each repeated passage from the documents."""
    return _write_and_count(
        repeats.remove_repeats(spark.read.parquet(docs), min_bytes), output
    )


def mix(
    spark: SparkSession,
    docs: Annotated[str, "table with doc_id, text and source"],
    output: OutputDirOption,
    weights: Annotated[
        str,
        "source=weight pairs, separated by commas; else the square roots of the sizes",
    ] = None,
    epochs: Annotated[float, "size of the mixture, as a multiple of the corpus"] = 1.0,
    seed: Annotated[int, "chooses the counts and the order"] = 0,
) -> dict:
    """Upsample or downsample documents to match the source weights, then shuffle them."""
    corpus = spark.read.parquet(docs)
    weight_pairs = (pair.rsplit("=", 1) for pair in _split_comma_list(weights))
    rates = mixing.compute_sampling_rates(
        corpus,
        {source: float(weight) for source, weight in weight_pairs} or None,
        epochs=epochs,
    )
    return _write_and_count(mixing.poisson_mix(corpus, rates, seed), output)


def tokenize(
    spark: SparkSession,
    docs: DocsOption,
    output: OutputDirOption,
    ranks: Annotated[
        str, "file of tokens and their ranks; else the default one in TOKENIZER_DIR"
    ] = None,
) -> dict:
    """Replace each document's text with its token ids."""
    return _write_and_count(
        byte_pairs.encode(
            spark.read.parquet(docs), byte_pairs.Vocabulary.load(ranks)
        ).drop("text"),
        output,
    )


def shard(
    spark: SparkSession,
    records: Annotated[str, "any table"],
    output: OutputDirOption,
    weights: Annotated[str, "the weights of shards 0, 1, ..., separated by commas"],
    key: Annotated[str, "column that decides a record's shard"] = "doc_id",
) -> dict:
    """Partition records into weighted shards, each written as a directory of files in slot order."""
    df = spark.read.parquet(records)
    sharded = sharding.assign_shards(
        df, key, dict(enumerate(map(float, _split_comma_list(weights))))
    )
    sharding.write_shards(sharded, output)
    return {"rows": spark.read.schema(sharded.schema).parquet(output).count()}


def index(spark: SparkSession, vectors: VectorsOption, output: OutputDirOption) -> dict:
    """Build an M-tree index over the vectors and write its pages."""
    return _write_and_count(
        MetricForest.build(spark.read.parquet(vectors)).entries, output
    )


def search(
    spark: SparkSession,
    index: Annotated[str, "result of index"],
    queries: VectorsOption,
    output: OutputDirOption,
    k: Annotated[int, "results per query"] = 5,
) -> dict:
    """Find each query's top-k indexed vectors by inner product, excluding its own id."""
    return _write_and_count(
        MetricForest(spark.read.parquet(index)).top_k(spark.read.parquet(queries), k),
        output,
    )


COMMANDS = (
    extract,
    rate_hosts,
    judge,
    ledger,
    ablate,
    train,
    keep_good,
    drop_copies,
    list_repeats,
    cut_repeats,
    mix,
    tokenize,
    shard,
    index,
    search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    cli.run_command(
        cli.build_parser(
            "taxaspark.llm", "Spark jobs that prepare training data.", COMMANDS
        ),
        argv,
    )
