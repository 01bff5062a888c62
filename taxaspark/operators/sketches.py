"""Approximate counts from bounded-size sketches, for tables too large to deduplicate or to group by every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from taxaspark.functions.numbers import total
from taxaspark.operators.cleaning import parse_site
from taxaspark.operators.relational import union_all
from taxaspark.schemas import (
    LATITUDE,
    LONG,
    LONGITUDE,
    LOCATION_COLUMNS,
    TEXT,
    TIMESTAMP,
    struct,
)
from taxaspark.workspace import prepare_lookup_table, materialize_measured

RUN_SKETCHES_SCHEMA = struct(
    run_ts=TIMESTAMP,
    countrycode=TEXT,
    n_rows=LONG,
    species=BinaryType(),
    records=BinaryType(),
)

# 2**13 registers: about 4 kB per sketch and a standard error near 1.2 percent.
_SKETCH_BITS = 13


def build_run_sketches(raw: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of species files and record ids, per fetch and country."""
    return raw.groupBy("run_ts", "countrycode").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("file_name"), _SKETCH_BITS).alias("species"),
        hll_sketch_agg(xxhash64("gbifid"), _SKETCH_BITS).alias("records"),
    )


def estimate_country_richness(sketches: DataFrame) -> DataFrame:
    """Estimate distinct species and records per country and worldwide, using only ``build_run_sketches`` output."""
    aggregations = [
        total("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("species")).alias("species_estimate"),
        hll_sketch_estimate(hll_union_agg("records")).alias("record_estimate"),
    ]
    by_country = sketches.groupBy(lit("country").alias("area_kind"), "countrycode").agg(
        *aggregations
    )
    return union_all(
        by_country, sketches.agg(lit("world").alias("area_kind"), *aggregations)
    )


def find_frequent_coordinates(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find coordinates used by at least ``min_share`` of georeferenced records, such as defaults and museum addresses.

    A Misra-Gries summary yields at most ``1 / min_share`` candidates. Only those are counted, so the long tail of
    rare coordinates is never shuffled.
    """
    coordinates, metrics = materialize_measured(
        parse_site(raw.select(*LOCATION_COLUMNS)).select(LATITUDE, LONGITUDE).dropna(),
        rows=count("*"),
    )
    candidates = coordinates.select(
        F.struct(LATITUDE, LONGITUDE).alias("pair")
    ).freqItems(["pair"], min_share)
    return (
        coordinates.join(
            prepare_lookup_table(candidates.select(inline("pair_freqItems"))),
            [LATITUDE, LONGITUDE],
            "left_semi",
        )
        .groupBy(LATITUDE, LONGITUDE)
        .agg(count("*").alias("count_estimate"))
        .filter(col("count_estimate") / max(metrics["rows"], 1) >= min_share)
    )
