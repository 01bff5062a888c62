"""Data quality reports on records dropped during cleaning, by rule, species, dataset and threshold."""

import dataclasses
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from taxaspark.functions.json_values import is_json_object
from taxaspark.functions.names import species_from_key
from taxaspark.functions.numbers import percent, total
from taxaspark.operators.cleaning import (
    REJECTION_REASONS,
    LOCATION_KEY,
    CleaningRules,
    filter_valid_records,
    with_rejection_reason,
)
from taxaspark.operators.relational import repartition_small_scan
from taxaspark.schemas import LATITUDE, LONGITUDE, UNCERTAINTY

MIN_RANGE_POINTS = 3

# Each funnel column counts the rows remaining after excluding its rejection reason and all earlier ones.
_FUNNEL_STEPS = {
    "after_zero": "zero",
    "after_range": "out_of_range",
    "after_uncertainty": "uncertainty",
    "after_land": "sea",
    "after_centroid": "centroid",
}


def compute_cleaning_funnel(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Compute the record count after each rule and the retention rate per species file. Scans ``raw`` once."""
    is_valid = col("fault").isNull()
    coord_cols = [
        when(is_valid, col(name)).alias(name) for name in (LATITUDE, LONGITUDE)
    ]
    outcome_counts = (
        with_rejection_reason(raw, rules)
        .groupBy("file_name", "fault", *coord_cols)
        .count()
    )
    remaining_counts = [
        total(
            when(
                is_valid
                | ~col("fault").isin(
                    *REJECTION_REASONS[: REJECTION_REASONS.index(reason) + 1]
                ),
                col("count"),
            )
        ).alias(name)
        for name, reason in _FUNNEL_STEPS.items()
    ]
    funnel = outcome_counts.groupBy("file_name").agg(
        F.sum("count").alias("total_records"),
        *remaining_counts,
        count_if(is_valid).alias("retained_records"),
    )
    return funnel.withColumn(
        "percent_retained", percent(col("retained_records"), col("total_records"))
    )


def summarize_dataset_quality(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Report rejection counts by rule and the most frequent rejection reason for each source dataset."""
    per_species = (
        with_rejection_reason(raw, rules)
        .groupBy("datasetkey", "file_name")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(col("fault") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
        )
    )
    per_dataset = per_species.groupBy("datasetkey").agg(
        count("*").alias("n_species"),
        *(F.sum(name).alias(name) for name in ("n_rows", *REJECTION_REASONS)),
    )
    max_count = greatest(*REJECTION_REASONS)
    top_reason = coalesce(
        *(
            when(col(reason) == max_count, reason)
            for reason in sorted(REJECTION_REASONS)
        )
    )
    return per_dataset.select(
        "datasetkey",
        "n_rows",
        "n_species",
        (col("no_coordinates") + col("zero") + col("out_of_range")).alias(
            "n_bad_coordinates"
        ),
        col("uncertainty").alias("n_uncertainty"),
        col("sea").alias("n_sea"),
        col("centroid").alias("n_centroid"),
        ((col("n_rows") - sum(map(col, REJECTION_REASONS))) / col("n_rows")).alias(
            "pass_share"
        ),
        when(max_count > 0, top_reason).alias("main_fault"),
    )


def sweep_uncertainty_thresholds(
    raw: DataFrame,
    rules: CleaningRules,
    lower_bounds: Sequence[int] = (0, 100, 500, 1000),
    upper_bounds: Sequence[int] = (1000, 2500, 5000, 10000),
) -> DataFrame:
    """Count retained records and species per pair of uncertainty bounds. Spatial checks run once, for the widest range."""
    bands = {
        f"band_{i}": bounds
        for i, bounds in enumerate(itertools.product(lower_bounds, upper_bounds))
    }
    widest_thresholds = dataclasses.replace(
        rules.thresholds,
        min_uncertainty=min(lower_bounds),
        max_uncertainty=max(upper_bounds),
    )
    per_location = (
        filter_valid_records(
            raw, dataclasses.replace(rules, thresholds=widest_thresholds)
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            *(
                bool_or(col(UNCERTAINTY).between(*bounds)).alias(band)
                for band, bounds in bands.items()
            )
        )
    )
    per_file = per_location.groupBy("file_name").agg(
        *(count_if(band).alias(band) for band in bands)
    )
    band_metrics = [
        struct(
            lit(low).cast("long").alias("min_uncertainty"),
            lit(high).cast("long").alias("max_uncertainty"),
            total(band).alias("n_records"),
            count_if(col(band) > 0).alias("n_species"),
            count_if(col(band) >= MIN_RANGE_POINTS).alias("n_species_with_range"),
        )
        for band, (low, high) in bands.items()
    ]
    return per_file.agg(array(*band_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def summarize_retention(lines: DataFrame) -> DataFrame:
    """Compare raw and retained record counts per species.

    ``lines`` has the columns ``stage`` (``raw`` or ``cleaned``), ``species_key`` and ``line_text``. A species is
    included if it has a raw record or a cleaned file, even an empty one.
    """
    flagged = repartition_small_scan(lines).select(
        "species_key", "stage", is_json_object(col("line_text")).alias("is_record")
    )
    per_file = flagged.groupBy("species_key", "stage").agg(
        count_if("is_record").alias("n_records")
    )
    is_cleaned = col("stage") == "cleaned"
    per_species = per_file.groupBy("species_key").agg(
        total(when(~is_cleaned, col("n_records"))).alias("total_records"),
        total(when(is_cleaned, col("n_records"))).alias("retained_records"),
        bool_or(is_cleaned).alias("has_cleaned_file"),
    )
    return per_species.filter(
        col("has_cleaned_file") | (col("total_records") > 0)
    ).select(
        "species_key",
        species_from_key(col("species_key")).alias("species"),
        "total_records",
        "retained_records",
        percent(col("retained_records"), col("total_records")).alias(
            "percent_retained"
        ),
    )
