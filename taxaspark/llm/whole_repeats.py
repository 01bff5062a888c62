"""Extension of per-segment repeat fragments from the suffix array into maximal repeats.

Consecutive fragments with the same occurrences are chained. A chain still ends early when it reaches a region with
additional occurrences, so it is then extended for as long as the bytes of all its occurrences match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    min_by,
    reverse,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from taxaspark.llm.frames import stored, with_group_aggregates
from taxaspark.llm.suffix_intervals import common_prefix
from taxaspark.operators.relational import top_n_per_key


def _build_chains(fragments: DataFrame, min_length: int) -> DataFrame:
    """Return each chain's total ``length``, with the ``passage`` and ``first`` occurrence of its head fragment."""
    pattern_hash = bit_xor(xxhash64("owner", col("start") - col("first.start"))).alias(
        "pattern"
    )
    pattern_window = Window.partitionBy("first.owner", "pattern").orderBy("first.start")
    stop = col("first.start") + col("length")
    continues_chain = (
        lag(stop).over(pattern_window) - col("first.start") >= min_length - 1
    )
    head_aggs = [
        min_by(name, "first.start").alias(name) for name in ("passage", "first")
    ]
    return (
        with_group_aggregates(
            fragments, "passage", first=F.min(struct("owner", "start"))
        )
        .groupBy("passage", "first", "length")
        .agg(pattern_hash)
        .withColumn("is_head", ~coalesce(continues_chain, lit(False)))
        .withColumn("chain", count_if("is_head").over(pattern_window))
        .groupBy("first.owner", "pattern", "chain")
        .agg(*head_aggs, (F.max(stop) - F.min("first.start")).alias("length"))
        .select("passage", "first", "length")
    )


def _common_prefix_lengths(lowest: pa.Array, highest: pa.Array) -> pa.Array:
    return pa.array(
        map(common_prefix, lowest.to_pylist(), highest.to_pylist()), pa.int32()
    )


def _agg_common_prefix(hex_col: str) -> Column:
    """Aggregate hex strings to their common prefix length in bytes. Comparing the min and max values is sufficient."""
    min_max = (agg_fn(hex_col).cast("binary") for agg_fn in (F.min, F.max))
    return shiftright(arrow_udf(_common_prefix_lengths, "int")(*min_max), 1)


def _compute_extensions(
    occurrences: DataFrame, spans: DataFrame, texts: DataFrame
) -> DataFrame:
    """Compute how many bytes each ``passage`` can be extended ``left`` and ``right`` across all its occurrences.

    A repeat cannot extend past its enclosing repeated span, so only the smallest margin on each side is compared.
    """
    start = col("start")
    stop = col("start") + col("length")
    enclosing_span = F.filter("spans", lambda span: span["stop"] >= stop)[0]
    margins = F.min(start - enclosing_span["start"]).alias("left"), F.min(
        enclosing_span["stop"] - stop
    ).alias("right")
    extendable = stored(
        occurrences.join(spans, "owner")
        .groupBy("passage")
        .agg(*margins)
        .filter("left + right > 0")
    )
    contexts = (
        occurrences.join(extendable, "passage")
        .join(texts.dropDuplicates(["owner"]), "owner")
        .select(
            "passage",
            reverse(
                F.hex(substring("text", start - col("left") + 1, col("left")))
            ).alias("left"),
            F.hex(substring("text", stop + 1, col("right"))).alias("right"),
        )
    )
    return contexts.groupBy("passage").agg(
        *(_agg_common_prefix(side).alias(side) for side in ("left", "right"))
    )


def extend_to_maximal_repeats(
    fragments: DataFrame, spans: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Extend fragments to maximal repeats and return the occurrences of each distinct repeat.

    ``fragments`` should be materialized. Like the result, it has one row per occurrence: ``passage``, ``owner``,
    ``start`` and ``length``. ``spans`` and ``texts`` map each ``owner`` to its repeated ``spans`` and ``text`` bytes.
    """
    chains = stored(_build_chains(fragments, min_length))
    locations = fragments.drop("length")
    extensions = _compute_extensions(locations.join(chains, "passage"), spans, texts)
    extended = chains.join(extensions, "passage", "left").fillna(0, ["left", "right"])
    extents = extended.selectExpr(
        "passage",
        "left",
        "first.owner",
        "first.start - left AS start",
        "left + length + right AS length",
    )
    repeats = stored(
        top_n_per_key(extents, ["owner", "start", "length"], ["left", "passage"]).drop(
            "owner", "start"
        )
    )
    return locations.join(repeats, "passage").selectExpr(
        "passage", "owner", "start - left AS start", "length"
    )
