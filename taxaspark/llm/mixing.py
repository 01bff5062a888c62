"""Mix data sources to target weights using Poisson sampling.

To reach its target share of the mixture, a source must be sampled ``rate`` times on average. Each document's copy count
is drawn from a Poisson distribution with that mean, using inverse transform sampling on a hash of the document.
Documents are sampled independently and deterministically, so task retries produce the same counts.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from taxaspark.llm.frames import (
    materialize_with_metrics,
    hash_to_uniform,
    unique_column_name,
    encode_utf8,
)
from taxaspark.operators.relational import span
from taxaspark.workspace import prepare_lookup_table

# Truncate the CDF at this many standard deviations: the tail probability is below the smallest possible uniform draw.
_TAIL_DEVIATIONS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the total ``size``, target mixture ``share`` and sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights``; unlisted sources get 0. Without weights, they are proportional to
    ``size ** (1 / temperature)``, which flattens the distribution, and null is treated as a separate source. The
    mixture is ``epochs`` times the corpus size. A document's ``size`` defaults to its UTF-8 byte length; sources of
    size 0 get rate 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive; epochs and weights must be finite and not negative."
        )
    size = octet_length(encode_utf8("text")) if size is None else size
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_map = create_map(
            *(
                lit(item)
                for name, value in weights.items()
                for item in (name, float(value))
            )
        )
        weight = try_element_at(
            weight_map.cast("map<string, double>"), col("source").cast("string")
        )
    source_sizes = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("size")
    )
    sources, totals = materialize_with_metrics(
        source_sizes.withColumn(
            "weight", coalesce(when(col("size") > 0, weight), lit(0.0))
        ),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    share = col("weight") / (totals["weight"] or 1.0)
    rate = coalesce(
        try_divide(share * (epochs * float(totals["size"] or 0)), "size"), lit(0.0)
    )
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF per source: ``cumulative`` probabilities from the minimum count, ``least``."""
    rate, count = col("rate"), col("count")
    half_width = _TAIL_DEVIATIONS * (sqrt(rate) + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    # P(k) / P(k - 1) = rate / k. Computing relative masses and then normalizing avoids exp(-rate), which underflows.
    mass = exp(
        F.sum(log(rate / greatest(count, lit(1)))).over(source_window.orderBy(count))
    )
    cdf = F.sum("mass").over(source_window.orderBy(count)) / F.sum("mass").over(
        source_window
    )
    return (
        rates.filter(rate > 0)
        .select("source", "rate", explode(counts).alias("count"))
        .withColumn("mass", mass)
        .withColumn("cumulative", cdf)
        .groupBy("source")
        .agg(
            F.min(count).alias("least"), collect_list("cumulative").alias("cumulative")
        )
    )


def poisson_mix(
    docs: DataFrame, rates: DataFrame, seed: int = 0, number_copies: bool = True
) -> DataFrame:
    """Replicate each document by a Poisson count drawn at its source's ``rate``, then randomize the global row order.

    If ``number_copies`` is set, add or overwrite ``copy`` with a zero-based copy index. Counts and order depend only on
    ``doc_id``, ``text``, the rates and the seed, so duplicate rows get the same count. Null IDs and texts are sampled
    like any other value. Documents whose source has no rate are dropped.
    """
    source_col, cdf_col, hash_col, copy_col = (
        unique_column_name(docs, prefix)
        for prefix in ("rated", "distribution", "identity", "nth")
    )
    cdfs = _build_poisson_cdfs(rates).select(
        col("source").alias(source_col), struct("least", "cumulative").alias(cdf_col)
    )
    draw = hash_to_uniform(col(hash_col))
    n_copies = col(cdf_col)["least"] + F.size(
        F.filter(col(cdf_col)["cumulative"], lambda prob: prob < draw)
    )
    mixed = (
        docs.withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
        .join(prepare_lookup_table(cdfs), col("source").eqNullSafe(col(source_col)))
        .withColumn(copy_col, explode(span(lit(0), n_copies - 1)))
        .drop(source_col, cdf_col)
        .orderBy(xxhash64(hash_col, copy_col))
    )
    return (mixed.withColumn("copy", col(copy_col)) if number_copies else mixed).drop(
        hash_col, copy_col
    )
