"""Queries that clean raw records, report on data quality, or analyze the cleaned records."""

from pyspark.sql import DataFrame, SparkSession

from taxaspark.operators import cleaning_reports, ranges, specimens
from taxaspark.plans.incremental import run_cleaned_merge
from taxaspark.plans.occurrences import run_cleaning, run_quarantine, run_range
from taxaspark.queries import inputs
from taxaspark.schemas import LOCATION_COLUMNS
from taxaspark.sources.datasets import DataFolder
from taxaspark.workspace import scratch_path


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records and write them to species files and the occurrence table."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "cleaning")
    raw = data["raw_occurrences"]
    rules = inputs.load_cleaning_rules(data)
    cleaned = run_cleaning(
        raw,
        rules,
        f"{output_dir}/cleaned",
        table=f"{output_dir}/occurrences",
        run_id=inputs.RUN_ID,
    ).rows
    detail_columns = [
        "gbifid",
        "run_ts",
        "accession",
        "tax_id",
        "species",
        "occurrenceid",
        "datasetkey",
        "license",
    ]
    return cleaned.select("file_name", *LOCATION_COLUMNS, *detail_columns)


def cleaning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw record passes cleaning and, if not, why. Rejected records go to a quarantine table."""
    data = DataFolder(spark, data_dir)
    table_path = scratch_path(spark, "quarantine")
    classified = run_quarantine(
        data["raw_occurrences"],
        inputs.load_cleaning_rules(data),
        table_path,
        inputs.RUN_ID,
    ).rows
    return classified.select("gbifid", "file_name", "run_ts", "datasetkey", "verdict")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining per species after each cleaning rule."""
    data = DataFolder(spark, data_dir)
    return cleaning_reports.compute_cleaning_funnel(
        data["raw_occurrences"], inputs.load_cleaning_rules(data)
    )


def dataset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each cleaning rule, per source dataset."""
    data = DataFolder(spark, data_dir)
    return cleaning_reports.summarize_dataset_quality(
        data["raw_occurrences"], inputs.load_cleaning_rules(data)
    )


def uncertainty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and species that would pass cleaning for each of sixteen uncertainty ranges."""
    data = DataFolder(spark, data_dir)
    return cleaning_reports.sweep_uncertainty_thresholds(
        data["raw_occurrences"], inputs.load_cleaning_rules(data)
    )


def cleaned_merge_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each fetch into an initially empty cleaned table, and report the changes per fetch."""
    data = DataFolder(spark, data_dir)
    return run_cleaned_merge(
        data["raw_occurrences"],
        inputs.load_cleaning_rules(data),
        scratch_path(spark, "merge"),
    ).rows


def range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' range as the convex hull of its cleaned records."""
    return run_range(
        inputs.cleaned(DataFolder(spark, data_dir)),
        scratch_path(spark, "ranges"),
        inputs.RUN_ID,
    ).rows


def range_across_antimeridian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' convex hull with antimeridian wrapping, so Pacific ranges do not span the globe."""
    cleaned = inputs.cleaned(DataFolder(spark, data_dir))
    return run_range(
        cleaned, scratch_path(spark, "ranges"), inputs.RUN_ID, wrap=True
    ).rows


def spatial_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one cleaned record per species and climate grid cell."""
    return specimens.thin_by_grid_cell(inputs.cleaned(DataFolder(spark, data_dir)))


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source datasets and licences of each accession's cleaned records."""
    return specimens.summarize_sources(inputs.cleaned(DataFolder(spark, data_dir)))


def area_of_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' area of occupancy from its cleaned records on a 2 km equal-area grid."""
    return ranges.area_of_occupancy(inputs.cleaned(DataFolder(spark, data_dir)))
