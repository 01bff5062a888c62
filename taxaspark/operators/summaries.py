"""Climate and region summaries of annotated records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType

from taxaspark.functions.numbers import finite_or_null, is_finite, round_half_even
from taxaspark.operators.annotation import climate_value
from taxaspark.operators.relational import unpivot_values, computed_once, union_all
from taxaspark.schemas import CLIMATE, LATITUDE, LONGITUDE, REGIONS, STATISTICS
from taxaspark.workspace import prepare_lookup_table, materialize

QUANTILES = {"median": 0.5, "p5": 0.05, "p95": 0.95}
STATISTIC_COLUMNS = ("mean", "sd", "median", "p5", "p95", "min_value", "max_value")

MAX_GATHERED_RECORDS = 5000

_GROUP_KEY = ["accession", "variable"]
_IDENTIFIERS = ("accession", "species", "tax_id")


def get_struct_field_names(records: DataFrame, column: str) -> list[str]:
    """Return the field names of a struct column."""
    return records.schema[column].dataType.names


def unpivot_climate_values(
    records: DataFrame, variables: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per record and finite climate value: ``accession``, ``variable`` and ``value``."""
    values = {
        name: [expr(f"{CLIMATE}.`{name}` AS value")]
        for name in variables or get_struct_field_names(records, CLIMATE)
    }
    return records.select("accession", unpivot_values("variable", values)).filter(
        is_finite(col("value"))
    )


def _interpolated_quantile_sql(
    value_at: Callable[[str], str], size: str, quantile: float
) -> str:
    position = f"{quantile!r}D * (n_values - 1)"
    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * ({quantile!r}D * ({size} - 1) % 1)"


def _compute_stats_from_sorted_lists(
    records: DataFrame, variables: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    # Map nulls and infinities to NaN, so a single pass over each array removes all invalid values.
    nan_sql = "double('NaN')"
    fields_sql = ", ".join(
        f"coalesce({CLIMATE}.`{v}` + 0 * {CLIMATE}.`{v}`, {nan_sql}) AS `{v}`"
        for v in variables
    )
    value_arrays = {name: [expr(f"rows.`{name}` AS values")] for name in variables}
    quantile_columns = [
        f"{_interpolated_quantile_sql('values[int({})]'.format, 'n_values', quantile)} AS {name}"
        for name, quantile in quantiles.items()
    ]
    collected = (
        records.repartition("accession")
        .groupBy("accession")
        .agg(expr(f"collect_list(struct({fields_sql})) AS rows"))
    )
    sorted_values = expr(f"sort_array(array_remove(values, {nan_sql}))")
    return (
        computed_once(
            collected.select("accession", unpivot_values("variable", value_arrays)),
            values=sorted_values,
        )
        .filter("size(values) > 0")
        .selectExpr("*", "bigint(size(values)) AS n_values")
        .transform(
            computed_once,
            mean=expr("aggregate(values, 0D, (total, x) -> total + x) / n_values"),
        )
        .selectExpr(
            *_GROUP_KEY,
            "n_values",
            "mean",
            "sqrt(aggregate(values, 0D, (total, x) -> total + (x - mean) * (x - mean)) / n_values) AS sd",
            *quantile_columns,
            "values[0] AS min_value",
            "element_at(values, -1) AS max_value",
        )
    )


def _compute_stats_from_histograms(
    records: DataFrame, variables: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    window_prefix = "PARTITION BY accession, variable ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    histogram = (
        unpivot_climate_values(records, variables)
        .groupBy(*_GROUP_KEY, "value")
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*",
            f"sum(copies) OVER ({window_prefix} CURRENT ROW) AS up_to",
            f"sum(copies) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n_values",
            f"sum(copies * value) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
        )
    )
    value_at = "min(value) FILTER (WHERE up_to > {})".format
    statistics = [
        "max(n_values) AS n_values",
        "max(total / n_values) AS mean",
        "sqrt(sum(copies * pow(value - total / n_values, 2) / n_values)) AS sd",
        *(
            f"{_interpolated_quantile_sql(value_at, 'max(n_values)', quantile)} AS {name}"
            for name, quantile in quantiles.items()
        ),
        "min(value) AS min_value",
        "max(value) AS max_value",
    ]
    return histogram.groupBy(*_GROUP_KEY).agg(*map(expr, statistics))


def compute_exact_statistics(
    records: DataFrame,
    variables: Sequence[str],
    quantiles: Mapping[str, float],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute count, mean, population stddev, interpolated quantiles, min and max per accession and variable.

    An accession with up to ``MAX_GATHERED_RECORDS`` records is collected and sorted in one task. A larger one is
    aggregated into a histogram in parallel, and only that is sorted; as climate values have two decimals, its size does
    not depend on the record count. Pass ``sizes``, the ``count`` per ``accession``, to avoid an extra scan.
    """
    records = records.filter(col("accession").isNotNull())
    sizes = records.groupBy("accession").count() if sizes is None else sizes
    large_accessions = prepare_lookup_table(
        sizes.filter(col("count") > MAX_GATHERED_RECORDS)
    )
    if large_accessions.isEmpty():
        return _compute_stats_from_sorted_lists(records, variables, quantiles)
    small_accession_stats = _compute_stats_from_sorted_lists(
        records.join(large_accessions, "accession", "left_anti"), variables, quantiles
    )
    return small_accession_stats.unionByName(
        _compute_stats_from_histograms(
            records.join(large_accessions, "accession", "left_semi"),
            variables,
            quantiles,
        )
    )


def climate_summary(
    records: DataFrame,
    variables: Sequence[str] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the ``STATISTIC_COLUMNS``, rounded to two decimals, per accession and variable that has a value."""
    statistics = compute_exact_statistics(
        records, variables or get_struct_field_names(records, CLIMATE), QUANTILES, sizes
    )
    return statistics.select(
        *_GROUP_KEY,
        *(round_half_even(col(name)).alias(name) for name in STATISTIC_COLUMNS),
    )


def compute_approx_percentiles(
    records: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the ``QUANTILES`` per accession and variable, using mergeable sketches of bounded size."""
    sorted_quantiles = sorted(QUANTILES.items(), key=lambda entry: entry[1])
    variables = get_struct_field_names(records, CLIMATE)

    def build_percentile_agg(variable: str) -> Column:
        value = finite_or_null(climate_value(variable))
        estimates = percentile_approx(
            value, [quantile for _, quantile in sorted_quantiles], round(1 / rank_error)
        )
        return struct(
            count(value).alias("n_values"), estimates.alias("estimates")
        ).alias(variable)

    return (
        records.groupBy("accession")
        .agg(*map(build_percentile_agg, variables))
        .unpivot("accession", variables, "variable", "sketch")
        .filter("sketch.n_values > 0")
        .select(
            *_GROUP_KEY,
            "sketch.n_values",
            *(
                col("sketch.estimates")[index].alias(name)
                for index, (name, _) in enumerate(sorted_quantiles)
            ),
        )
    )


def find_climate_outliers(
    records: DataFrame, iqr_multiplier: float = 3.0, min_values: int = 10
) -> DataFrame:
    """Find values more than ``iqr_multiplier`` interquartile ranges outside the quartiles of their accession."""
    tolerance = 1e-6
    quartiles = compute_exact_statistics(
        records, get_struct_field_names(records, CLIMATE), {"q1": 0.25, "q3": 0.75}
    )
    # Collect all variables into one row per accession, so records can be joined before they are unpivoted.
    index = (
        array_position(lit(get_struct_field_names(records, CLIMATE)), col("variable"))
        - 1
    )
    fences = (
        quartiles.filter(col("n_values") >= min_values)
        .groupBy("accession")
        .agg(
            collect_list(
                struct("variable", index.cast("int").alias("index"), "q1", "q3")
            ).alias("fences")
        )
    )
    id_columns = ["accession", "occurrenceid", LATITUDE, LONGITUDE]
    value = col("values")[col("index")]
    q1 = col("q1")
    q3 = col("q3")
    side = when(q1 - iqr_multiplier * (q3 - q1) - value > tolerance, "low").when(
        value - (q3 + iqr_multiplier * (q3 - q1)) > tolerance, "high"
    )
    return (
        records.select(*id_columns, array(f"{CLIMATE}.*").alias("values"))
        .join(prepare_lookup_table(fences), "accession")
        .select(*id_columns, "values", inline("fences"))
        .select(
            *id_columns,
            "variable",
            value.alias("climate_value"),
            "q1",
            "q3",
            side.alias("side"),
        )
        .filter(is_finite(col("climate_value")) & col("side").isNotNull())
    )


def region_summary(records: DataFrame, key: str, regions: str = REGIONS) -> DataFrame:
    """Return the sorted distinct region names and their count per ``key`` and region field, skipping null arrays.

    Each collected array is bounded by the number of names in the region layer, regardless of the record count.
    """
    name_arrays = {
        name: [col(regions)[name].alias("names")]
        for name in get_struct_field_names(records, regions)
    }
    return (
        records.select(key, unpivot_values("region_field", name_arrays))
        .filter(col("names").isNotNull())
        .select(key, "region_field", explode_outer("names").alias("name"))
        .distinct()
        .groupBy(key, "region_field")
        .agg(
            count("name").alias("region_count"),
            sort_array(collect_list("name")).alias("region_values"),
        )
    )


def aggregate_identifiers(
    records: DataFrame, key: str, weight: Column | int = 1
) -> DataFrame:
    """Return the record count per ``key`` and the other identifiers of its most complete record.

    Ties are broken deterministically. Each input row counts as ``weight`` records.
    """
    other_identifiers = [name for name in _IDENTIFIERS if name != key]
    null_count = sum(
        col(name).isNull().cast("int") for name in other_identifiers
    ).alias("n_missing")
    identifier_counts = (
        records.filter(col(key).isNotNull())
        .groupBy(key, *other_identifiers)
        .agg(F.sum(lit(weight)).alias("count"))
    )
    most_complete = identifier_counts.groupBy(key).agg(
        F.min(struct(null_count, *other_identifiers)).alias("chosen"),
        F.sum("count").alias("n_records"),
    )
    return most_complete.select(
        key,
        *(col("chosen")[name].alias(name) for name in other_identifiers),
        "n_records",
    )


def to_climate_entries(summary: DataFrame) -> DataFrame:
    """Convert a ``climate_summary`` result to map entries for ``collect_summary_maps``."""
    fields_sql = ", ".join(
        f"{column} AS {name}"
        for column, name in zip(STATISTIC_COLUMNS, STATISTICS.names)
    )
    return summary.selectExpr(
        "accession", f"struct(variable, struct({fields_sql})) AS {CLIMATE}"
    )


def to_region_entries(
    summary: DataFrame, key: str, regions: str = REGIONS
) -> DataFrame:
    """Convert a ``region_summary`` result to map entries for ``collect_summary_maps``."""
    value_sql = "struct(region_count AS count, region_values AS values)"
    return summary.selectExpr(key, f"struct(region_field, {value_sql}) AS `{regions}`")


def collect_summary_maps(
    identifiers: DataFrame, key: str, *parts: DataFrame
) -> DataFrame:
    """Add one map column to ``identifiers`` for each of ``parts``, from variable or region field to its summary."""
    map_columns = [part.drop(key).columns[0] for part in parts]
    return (
        union_all(identifiers, *parts)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            *(F.max(name).alias(name) for name in identifiers.drop(key).columns),
            *(map_from_entries(collect_list(name)).alias(name) for name in map_columns),
        )
    )


def maps_to_structs(summaries: DataFrame, records: DataFrame) -> DataFrame:
    """Convert map columns to structs, taking field names from the ``records`` schema. An empty map becomes null."""
    struct_columns = {}
    for name in (
        field.name for field in summaries.schema if isinstance(field.dataType, MapType)
    ):
        fields_sql = ", ".join(
            f"try_element_at(`{name}`, '{field_name}') AS `{field_name}`"
            for field_name in get_struct_field_names(records, name)
        )
        struct_columns[name] = expr(
            f"if(size(`{name}`) > 0, struct({fields_sql}), NULL)"
        )
    return summaries.withColumns(struct_columns)


def merge_summaries(records: DataFrame) -> DataFrame:
    """Return one nested row per accession with ``n_records`` and the climate and region summaries; either may be null.

    Only the climate summary needs every record. Sizes, identifiers and regions come from one pre-aggregated table,
    which has a row for each combination of identifiers and regions.
    """
    record_counts = materialize(
        records.filter(col("accession").isNotNull())
        .groupBy(*_IDENTIFIERS, REGIONS)
        .count()
    )
    sizes = record_counts.groupBy("accession").agg(F.sum("count").alias("count"))
    climate_entries = to_climate_entries(climate_summary(records, sizes=sizes))
    region_entries = to_region_entries(
        region_summary(record_counts, "accession"), "accession"
    )
    summaries = collect_summary_maps(
        aggregate_identifiers(record_counts, "accession", col("count")),
        "accession",
        climate_entries,
        region_entries,
    )
    return maps_to_structs(materialize(summaries), records)


def summarize_by_variable(records: DataFrame) -> DataFrame:
    """Return a flat table of climate statistics and region counts, with one row per accession and climate variable.

    Variables are exploded after the last shuffle, so an accession's region names are not shuffled once per variable.
    """
    region_field = col("region_field")
    region_columns = {
        f"{name}_count": when(region_field == name, col("region_count"))
        for name in get_struct_field_names(records, REGIONS)
    }
    region_columns["ecoregion_values"] = when(
        region_field == "ecoregion", col("region_values")
    )
    summary_rows = union_all(
        records.groupBy("accession").agg(count("*").alias("n_records")),
        region_summary(records.filter(col("accession").isNotNull()), "accession"),
        climate_summary(records).select(
            "accession", struct("variable", struct(*STATISTIC_COLUMNS)).alias("entry")
        ),
    )
    by_accession = summary_rows.groupBy("accession").agg(
        F.max("n_records").alias("n_records"),
        map_from_entries(collect_list("entry")).alias("by_variable"),
        *(F.max(value).alias(name) for name, value in region_columns.items()),
    )
    return (
        by_accession.withColumn(
            "variable", explode(lit(get_struct_field_names(records, CLIMATE)))
        )
        .withColumn("statistics", try_element_at("by_variable", "variable"))
        .select(*_GROUP_KEY, "n_records", "statistics.*", *region_columns)
    )
