"""Queries on the occurrence feed and the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from taxaspark.operators import fetch, metrics, sketches, specimens
from taxaspark.plans.incremental import run_upsert
from taxaspark.plans.occurrences import run_fetch
from taxaspark.queries import inputs
from taxaspark.schemas import LOCATION_COLUMNS, TAXON
from taxaspark.sources.datasets import DataFolder
from taxaspark.sources.tables import Table, table_append
from taxaspark.workspace import scratch_path


def occurrences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch up to 150 eligible specimen records per validated taxon and write them to species files."""
    data = DataFolder(spark, data_dir)
    records = run_fetch(
        inputs.validated(data), data["occurrence_export"], scratch_path(spark, "fetch")
    ).rows
    id_columns = [
        *TAXON.names,
        "request_key",
        "gbifid",
        "file_name",
        "gbif_usagekey",
        "gbif_species",
    ]
    return records.select(
        *id_columns,
        *LOCATION_COLUMNS,
        "eventdate",
        "basisofrecord",
        "datasetkey",
        "occurrenceid",
        "license"
    )


def species_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each occurrence request, with counts showing any truncation by the per-species limit."""
    data = DataFolder(spark, data_dir)
    statuses = fetch.compute_fetch_status(
        fetch.request_projection(inputs.validated(data)), data["occurrence_export"]
    )
    return statuses.select(
        *TAXON.names,
        "gbif_usagekey",
        "status",
        "error_text",
        "n_available",
        "n_occurrences"
    )


def species_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each species name in the gate log and raw records to a file name, and count the names sharing each file."""
    data = DataFolder(spark, data_dir)
    return fetch.get_species_file_names(
        data["gate_log"]
        .select("species")
        .union(data["raw_occurrences"].select("species"))
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics for the catalog, fetch, buffer and GTF stages."""
    data = DataFolder(spark, data_dir)
    sources = data["occurrence_export"], data["raw_occurrences"], data["gtf_lines"]
    return metrics.compute_stage_metrics(
        data["genome_catalog"], inputs.validated(data), *sources
    )


def occurrence_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in monthly batches into a new table of eligible records, and return its rows."""
    records = run_upsert(
        DataFolder(spark, data_dir)["occurrence_export"], scratch_path(spark, "upsert")
    ).rows
    return records.select(
        "gbifid",
        "lastinterpreted",
        "taxonkey",
        "specieskey",
        *LOCATION_COLUMNS,
        "datasetkey"
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added, removed or relocated between consecutive fetches of each species."""
    return specimens.count_refetch_changes(
        DataFolder(spark, data_dir)["raw_occurrences"]
    )


def admin_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, species, threatened species and endemics per administrative area at all four levels."""
    return specimens.rollup_by_admin_area(
        DataFolder(spark, data_dir)["raw_occurrences"]
    )


def collecting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by species and collection decade."""
    return specimens.count_records_by_decade(
        DataFolder(spark, data_dir)["raw_occurrences"]
    )


def duplicate_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate records that describe the same physical specimen."""
    return specimens.find_duplicate_specimens(
        DataFolder(spark, data_dir)["raw_occurrences"]
    )


def approx_country_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per fetch and country, and estimate distinct species and record counts from the sketches alone."""
    table = Table(scratch_path(spark, "sketches"), sketches.RUN_SKETCHES_SCHEMA)
    table_append(
        sketches.build_run_sketches(DataFolder(spark, data_dir)["raw_occurrences"]),
        table,
        unix_micros("run_ts"),
    )
    return sketches.estimate_country_richness(table.read(spark))


def approx_frequent_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that appear in at least 0.1% of the raw records."""
    return sketches.find_frequent_coordinates(
        DataFolder(spark, data_dir)["raw_occurrences"]
    )
