"""Data counters for monitoring a pipeline run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from taxaspark.functions.numbers import lenient_double, total
from taxaspark.functions.text import is_non_empty
from taxaspark.operators import catalog as catalog_ops
from taxaspark.operators.fetch import (
    summarize_downloads,
    request_projection,
    compute_fetch_status,
)
from taxaspark.operators.relational import union_all
from taxaspark.schemas import LATITUDE, LONGITUDE, LOCATION_COLUMNS, UNCERTAINTY


def combine_counters(*counters: DataFrame) -> DataFrame:
    """Combine single-row counter DataFrames into one row, summing columns with the same name."""
    combined = union_all(*counters)
    return combined.agg(*(total(name).alias(name) for name in combined.columns))


def compute_buffer_counters(raw_records: DataFrame) -> DataFrame:
    """Count raw records by whether the fields required for buffering are missing, non-numeric or valid."""
    uncertainty = col(UNCERTAINTY)
    has_missing_field = (
        col(LATITUDE).isNull()
        | col(LONGITUDE).isNull()
        | ~is_non_empty(uncertainty)
        | (uncertainty == "NaN")
    )
    invalid_lat, invalid_lon, invalid_radius = (
        lenient_double(col(name)).isNull() for name in LOCATION_COLUMNS
    )
    outcome = (
        when(has_missing_field, "missing_fields")
        .when(invalid_lat | invalid_lon | invalid_radius, "invalid_numeric")
        .otherwise("bufferable")
    )
    outcome_counts = raw_records.groupBy(outcome.alias("outcome")).count()
    names = ("missing_fields", "invalid_numeric", "bufferable")
    return outcome_counts.agg(
        *(
            total(when(col("outcome") == name, col("count"))).alias(name)
            for name in names
        )
    )


def compute_gene_file_counters(
    validated: DataFrame, catalog: DataFrame, available_files: DataFrame
) -> DataFrame:
    """Count validated taxa by whether they have a GTF URL and, if so, whether the file is in ``available_files``."""
    files = (
        available_files.filter(is_non_empty(col("accession")))
        .select(col("accession").alias("file"))
        .distinct()
    )
    taxa = (
        catalog_ops.lookup_gtf_urls(validated, catalog)
        .join(files, col("accession") == col("file"), "left")
        .join(
            catalog_ops.get_gated_ids(validated),
            catalog_ops.tax_id_as_string() == col("gated_id"),
            "right",
        )
    )
    return taxa.agg(
        count("tax_id").alias("gtf_found"),
        (count("*") - count("tax_id")).alias("gtf_missing"),
        count("file").alias("gtf_downloaded"),
        (count("tax_id") - count("file")).alias("gtf_failed"),
    )


def compute_stage_metrics(
    catalog: DataFrame,
    validated: DataFrame,
    export: DataFrame,
    raw_records: DataFrame,
    gene_lines: DataFrame,
) -> DataFrame:
    """Return one row with the data counters of the catalog, fetch, buffer and gene-file stages."""
    entries = catalog_ops.latest_annotation(catalog_ops.filter_ready_entries(catalog))
    fetch_counters = summarize_downloads(
        compute_fetch_status(request_projection(validated), export)
    )
    return combine_counters(
        entries.agg(count_if(col("n_annotations") > 0).alias("catalog_emitted")),
        fetch_counters.withColumnRenamed("species_succeeded", "species_processed"),
        compute_buffer_counters(raw_records),
        compute_gene_file_counters(validated, catalog, gene_lines),
    )
