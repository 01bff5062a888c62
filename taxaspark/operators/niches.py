"""Species climate envelopes and niche overlap, based on temperature and rainfall."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    map_keys,
    size,
    stack,
    struct,
    try_divide,
    when,
)

from taxaspark.functions.climate import MEAN_TEMPERATURE, YEARLY_RAIN, climate_units
from taxaspark.functions.names import extract_genus
from taxaspark.functions.numbers import clamp, is_finite, total
from taxaspark.operators.annotation import climate_value
from taxaspark.operators.relational import computed_once, partners, union_all
from taxaspark.operators.summaries import climate_summary
from taxaspark.workspace import materialize, materialize_measured

TEMPERATURE_BIN, RAIN_BIN = 2, 200
MIN_NICHE_RECORDS = 5

_TOLERANCE = 1e-6
# Rainfall intervals at each segment tree level are 2**_LEVEL_BITS times wider than at the level below.
_LEVEL_BITS = 2


def _round_millimetres(rain: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Round rainfall to an integer, clamping it so that the interval arithmetic cannot overflow."""
    return round_fn(clamp(rain, -1e15, 1e15))


def _split_rain_intervals(envelopes: DataFrame, shifts: list[int]) -> DataFrame:
    """Split ``rain_from`` to ``rain_to`` into the fewest tree nodes: those fully in range whose parent is not."""

    def first_node_sql(shift: str) -> str:
        return f"(shiftright(rain_from - 1, {shift}) + 1)"

    def last_node_sql(shift: str) -> str:
        return f"(shiftright(rain_to + 1, {shift}) - 1)"

    first = first_node_sql("shift")
    last = last_node_sql("shift")
    max_offset = 2**_LEVEL_BITS - 2
    boundary_nodes = expr(
        f"array_union(sequence({first}, {first} + {max_offset}), sequence({last} - {max_offset}, {last}))"
    )
    parent = f"shiftright(node, {_LEVEL_BITS})"
    parent_shift = f"shift + {_LEVEL_BITS}"
    return (
        envelopes.withColumn("shift", explode(lit(shifts)))
        .withColumn("node", explode(boundary_nodes))
        .filter(f"node BETWEEN {first} AND {last}")
        .filter(
            f"{parent} NOT BETWEEN {first_node_sql(parent_shift)} AND {last_node_sql(parent_shift)}"
        )
    )


def count_climate_envelope_cells(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Count the raster cells between each accession's 5th and 95th percentiles of both temperature and rainfall.

    To avoid joining accessions to cells, cell counts are aggregated into a segment tree over rainfall, with cumulative
    sums by temperature. Each envelope reads two sums from each of the few nodes that cover its rainfall range.
    """
    variable = col("variable")
    temperature = col("temperature")
    bounds = [
        F.max(when(variable == name, col(statistic))).alias(f"{prefix}_{bound}")
        for prefix, name in (("temp", MEAN_TEMPERATURE), ("rain", YEARLY_RAIN))
        for bound, statistic in (("low", "p5"), ("high", "p95"))
    ]
    envelopes = (
        climate_summary(records, [MEAN_TEMPERATURE, YEARLY_RAIN])
        .groupBy("accession")
        .agg(*bounds)
        .dropna()
    )
    output_cols = envelopes.columns
    envelopes, envelope_stats = materialize_measured(
        envelopes.withColumn(
            "rain_from", _round_millimetres(col("rain_low") - _TOLERANCE, ceil)
        ).withColumn(
            "rain_to", _round_millimetres(col("rain_high") + _TOLERANCE, floor)
        ),
        width=F.max(col("rain_to") - col("rain_from") + 1),
    )
    shifts = list(range(0, (envelope_stats["width"] or 1).bit_length(), _LEVEL_BITS))

    valid_cells = cells.filter(
        is_finite(col(MEAN_TEMPERATURE)) & is_finite(col(YEARLY_RAIN))
    )
    histogram, raster_stats = materialize_measured(
        valid_cells.groupBy(
            climate_units(MEAN_TEMPERATURE, col(MEAN_TEMPERATURE)).alias("temperature"),
            _round_millimetres(
                climate_units(YEARLY_RAIN, col(YEARLY_RAIN)), floor
            ).alias("rain"),
        ).count(),
        n_usable=total("count"),
    )
    node_counts = (
        histogram.withColumn("shift", explode(lit(shifts)))
        .groupBy("shift", expr("shiftright(rain, shift)").alias("node"), temperature)
        .agg(F.sum("count").alias("count"))
    )

    signed_bounds = stack(
        lit(2),
        col("temp_low") - _TOLERANCE,
        lit(-1),
        col("temp_high") + _TOLERANCE,
        lit(1),
    )
    range_queries = _split_rain_intervals(envelopes, shifts).select(
        "accession", "shift", "node", signed_bounds.alias("temperature", "sign")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shift", "node").orderBy(temperature)
    )
    envelope_counts = (
        union_all(range_queries, node_counts)
        .select("accession", (col("sign") * cumulative_count).alias("cells"))
        .filter(col("accession").isNotNull())
        .groupBy("accession")
        .agg(F.sum("cells").alias("cells"))
    )
    n_cells = coalesce("cells", lit(0))
    return envelopes.join(envelope_counts, "accession", "left").select(
        *output_cols,
        n_cells.alias("n_cells"),
        try_divide(n_cells, lit(raster_stats["n_usable"])).alias("cell_share"),
    )


def compute_congener_niche_overlap(
    records: DataFrame, min_records: int = MIN_NICHE_RECORDS
) -> DataFrame:
    """Compute climate niche overlap (Schoener's D) for species pairs in a genus: 0 if disjoint, 1 if identical.

    Records are pre-aggregated to one histogram per species, whose size is bounded by the range of Earth's climates.
    Each comparison then produces exactly one output row, with no intermediate fan-out.
    """
    temperature = climate_value(MEAN_TEMPERATURE)
    rain = climate_value(YEARLY_RAIN)
    climate_bin = concat_ws(
        " ", floor(temperature / TEMPERATURE_BIN), floor(rain / RAIN_BIN)
    )
    niches = materialize(
        records.filter(is_finite(temperature) & is_finite(rain))
        .groupBy("species", climate_bin.alias("bin"))
        .count()
        .groupBy("species", extract_genus(col("species")).alias("genus"))
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("bins"),
            F.sum("count").alias("n"),
        )
        .filter(col("n") >= min_records)
    )
    a, b = col("a"), col("b")
    shared_bins = array_intersect(map_keys(a.bins), map_keys(b.bins))
    overlap = aggregate(
        "shared",
        lit(0.0),
        lambda acc, key: acc + least(a.bins[key] / a.n, b.bins[key] / b.n),
    )
    return computed_once(
        partners(niches, ["genus"], "species"), shared=shared_bins
    ).select(
        a.species.alias("species_a"),
        b.species.alias("species_b"),
        "genus",
        size("shared").cast("long").alias("n_shared_bins"),
        least(overlap, lit(1.0)).alias("niche_overlap"),
    )
