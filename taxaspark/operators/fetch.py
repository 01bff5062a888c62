"""Select specimen records for validated taxa from the occurrence feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    nullif,
    when,
)

from taxaspark.functions.names import species_file_name, species_from_path, species_key
from taxaspark.functions.numbers import total
from taxaspark.functions.text import is_non_empty
from taxaspark.operators.catalog import tax_id_as_string
from taxaspark.operators.relational import computed_once, top_n_per_key
from taxaspark.schemas import RECORD_DETAILS, LOCATION_COLUMNS
from taxaspark.workspace import prepare_lookup_table, materialize

RECORDS_PER_SPECIES = 150
SUCCESS, FAILURE = "SUCCESS", "FAILURE"

# Values of basisofrecord for records backed by physical material.
SPECIMEN_BASES = ("PRESERVED_SPECIMEN", "MATERIAL_SAMPLE")


def is_eligible() -> Column:
    """Return whether a record version is a PRESENT specimen with coordinates and no geospatial issues. Never null."""
    has_valid_location = col("hascoordinate") & ~col("hasgeospatialissue")
    is_present_specimen = col("basisofrecord").isin(*SPECIMEN_BASES) & (
        col("occurrencestatus") == "PRESENT"
    )
    return (is_present_specimen & has_valid_location).eqNullSafe(True)


def get_latest_versions(export: DataFrame) -> DataFrame:
    """Deduplicate by ``gbifid``, keeping the latest version of each record."""
    return top_n_per_key(export, ["gbifid"], [desc("lastinterpreted")])


def prune_older_versions(
    batch: DataFrame, stored: DataFrame, batch_start: datetime | None = None
) -> DataFrame:
    """Keep stored versions that could duplicate or supersede one in ``batch``, letting the scan skip older files.

    Pass ``batch_start``, if known, to avoid scanning the batch for its earliest timestamp.
    """
    return stored.filter(
        col("lastinterpreted")
        >= (batch_start or batch.agg(F.min("lastinterpreted")).scalar())
    )


def filter_eligible_occurrences(export: DataFrame) -> DataFrame:
    """Keep the latest version of each record if eligible. Withdrawn records never fall back to an older version."""
    return get_latest_versions(export).filter(is_eligible())


def request_projection(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Build distinct fetch requests from validated taxa, adding ``file_name`` and, if invalid, ``error_text``."""
    taxon_cols = (
        tax_id_as_string().alias("tax_id"),
        "accession",
        "species",
        "gbif_usagekey",
    )
    requests = validated.select(*extra_cols, *taxon_cols).distinct()
    key = species_key(col("species"))
    error = when(col("gbif_usagekey").isNull(), "no usage key").when(
        ~is_non_empty(key), "no usable species name"
    )
    return computed_once(requests, file_name=species_file_name(key), error_text=error)


def get_species_file_names(names: DataFrame) -> DataFrame:
    """Map each distinct ``species`` to its key and file name, with the number of species names sharing that file."""
    key = col("species_key")
    file_name = species_file_name(col("species_key"))
    keyed = (
        names.select("species")
        .dropna()
        .distinct()
        .withColumn("species_key", species_key(col("species")))
    )
    keyed = materialize(keyed)
    name_counts = prepare_lookup_table(
        keyed.groupBy(key).agg(count("*").alias("n_names"))
    )
    return keyed.join(name_counts, "species_key").select(
        "species",
        key,
        file_name.alias("file_name"),
        species_from_path(file_name).alias("file_species"),
        "n_names",
    )


def _explode_request_keys(export: DataFrame) -> DataFrame:
    """Explode eligible records to one row per distinct taxon or species key, so species requests match subspecies."""
    keys = array(col("taxonkey"), nullif(col("specieskey"), col("taxonkey")))
    return (
        filter_eligible_occurrences(export)
        .withColumn("request_key", explode(keys))
        .filter("request_key IS NOT NULL")
    )


def limit_per_species(
    records: DataFrame, limit: int = RECORDS_PER_SPECIES
) -> DataFrame:
    """Keep the ``limit`` records with the lowest IDs per ``request_key``, or all records if ``limit`` is 0."""
    return (
        top_n_per_key(records, ["request_key"], ["gbifid"], limit)
        if limit > 0
        else records
    )


def select_occurrence_fields(records: DataFrame) -> DataFrame:
    """Select the feed columns to store, keeping each record's own identification separate from the requested taxon."""
    identification_cols = [
        col("taxonkey").alias("gbif_usagekey"),
        col("species").alias("gbif_species"),
    ]
    return records.select(
        "request_key", *identification_cols, *LOCATION_COLUMNS, *RECORD_DETAILS.names
    )


def fetch_species_occurrences(
    requests: DataFrame, export: DataFrame, limit: int = RECORDS_PER_SPECIES
) -> DataFrame:
    """Return up to ``limit`` records per request. The limit is applied before the join to avoid skew from common species."""
    valid_requests = requests.filter(col("error_text").isNull()).drop("error_text")
    records = select_occurrence_fields(
        limit_per_species(_explode_request_keys(export), limit)
    )
    return valid_requests.withColumnRenamed("gbif_usagekey", "request_key").join(
        records, "request_key"
    )


def compute_fetch_status(
    requests: DataFrame, export: DataFrame, limit: int = RECORDS_PER_SPECIES
) -> DataFrame:
    """Add ``status`` and record counts to each request. A valid request with no matching records still succeeds."""
    counts = _explode_request_keys(export).groupBy("request_key").count()
    is_valid = col("error_text").isNull()
    n_available = coalesce("count", lit(0))
    return requests.join(
        counts, col("gbif_usagekey") == col("request_key"), "left"
    ).select(
        *requests.columns,
        when(is_valid, SUCCESS).otherwise(FAILURE).alias("status"),
        when(is_valid, n_available).alias("n_available"),
        when(
            is_valid, least(n_available, lit(limit)) if limit > 0 else n_available
        ).alias("n_occurrences"),
    )


def summarize_downloads(statuses: DataFrame) -> DataFrame:
    """Aggregate fetch statuses into a single row of totals."""
    return statuses.agg(
        count_if(col("status") == SUCCESS).alias("species_succeeded"),
        count_if(col("status") == FAILURE).alias("species_failed"),
        total("n_occurrences").alias("occurrences_written"),
    )
