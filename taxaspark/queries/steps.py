"""Queries that run individual job steps in isolation, for debugging where a row was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taxaspark import schemas
from taxaspark.functions import climate, geodesy
from taxaspark.functions.numbers import finite_or_null
from taxaspark.operators import (
    annotation,
    audit,
    buffers,
    catalog,
    cleaning,
    fetch,
    name_matching,
    summaries,
)
from taxaspark.queries import inputs
from taxaspark.schemas import CLIMATE, LATITUDE, LONGITUDE, REGIONS, LOCATION_COLUMNS
from taxaspark.sources import jsonl, species_files, tables
from taxaspark.sources.datasets import DataFolder
from taxaspark.workspace import scratch_path


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed catalog entries with their latest assembly."""
    entries = catalog.latest_annotation(
        catalog.filter_ready_entries(DataFolder(spark, data_dir)["genome_catalog"])
    )
    return entries.select("tax_id", "accession", "species", "n_annotations")


def latest_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest assembly and its links for each catalog entry."""
    return catalog.latest_annotation(DataFolder(spark, data_dir)["genome_catalog"])


def gate_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxon IDs in the gate log, which incremental runs skip."""
    return catalog.get_gated_ids(DataFolder(spark, data_dir)["gate_log"])


def incremental_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxa that the next taxonomy run would process."""
    candidates = (
        catalog_scan(spark, data_dir).filter("n_annotations > 0").drop("n_annotations")
    )
    return catalog.filter_unseen_taxa(
        candidates, DataFolder(spark, data_dir)["gate_log"]
    )


def route_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current name match and validation status of every catalog taxon, ignoring the gate log."""
    data = DataFolder(spark, data_dir)
    taxa = data["genome_catalog"].select("tax_id")
    checked = name_matching.validate_taxa(
        taxa, data["taxon_xml"], data["name_backbone"]
    )
    return checked.select(
        "tax_id", "scientificname", "gbif_matchtype", "gbif_confidence", "status"
    )


def gtf_url_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the URL of the GTF file to stage for each validated taxon."""
    data = DataFolder(spark, data_dir)
    return catalog.lookup_gtf_urls(inputs.validated(data), data["genome_catalog"])


def request_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distinct occurrence requests for the validated taxa, with an error reason for invalid requests."""
    return fetch.request_projection(inputs.validated(DataFolder(spark, data_dir)))


def eligible_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records whose latest version is a specimen with a valid location."""
    records = fetch.filter_eligible_occurrences(
        DataFolder(spark, data_dir)["occurrence_export"]
    )
    return records.select(
        "gbifid", "lastinterpreted", "taxonkey", "specieskey", "basisofrecord"
    )


def download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals that a fetch of all validated taxa would report."""
    export = DataFolder(spark, data_dir)["occurrence_export"]
    return fetch.summarize_downloads(
        fetch.compute_fetch_status(request_projection(spark, data_dir), export)
    )


def lenient_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinate and uncertainty strings of every raw record as doubles."""
    raw = DataFolder(spark, data_dir)["raw_occurrences"]
    return cleaning.parse_site(
        raw.select("file_name", "gbifid", "run_ts", "tax_id", *LOCATION_COLUMNS)
    )


def drop_zero_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records that are missing a coordinate or located at (0, 0)."""
    return cleaning.drop_zero_coords(lenient_double(spark, data_dir))


def drop_invalid_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose coordinates are in range."""
    return cleaning.drop_invalid_coords(lenient_double(spark, data_dir))


def uncertainty_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose coordinate uncertainty is between 1 and 5 km."""
    return cleaning.filter_by_uncertainty(lenient_double(spark, data_dir))


def on_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records located on land, regardless of coordinate uncertainty."""
    return cleaning.filter_on_land(
        lenient_double(spark, data_dir),
        inputs.load_cleaning_rules(DataFolder(spark, data_dir)),
    )


def away_from_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with in-range coordinates more than 5 km from every country centroid."""
    rules = inputs.load_cleaning_rules(DataFolder(spark, data_dir))
    return cleaning.drop_near_centroids(drop_invalid_coords(spark, data_dir), rules)


def best_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by species and location before any other cleaning rule, keeping the most precise."""
    return cleaning.deduplicate_records(
        lenient_double(spark, data_dir).dropna(subset=[LATITUDE, LONGITUDE])
    )


def equal_area_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleaned records' coordinates to EPSG:6933, in metres."""
    x, y = geodesy.equal_area_xy(col(LONGITUDE), col(LATITUDE))
    return inputs.cleaned(DataFolder(spark, data_dir)).select(
        *cleaning.LOCATION_KEY, x.alias("x"), y.alias("y")
    )


def climate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the climate raster values to degrees Celsius and millimetres."""
    converted_columns = [
        climate.climate_units(name, finite_or_null(col(name))).alias(name)
        for name in schemas.CLIMATE_VARIABLES
    ]
    return DataFolder(spark, data_dir)["climate_cells"].select(
        "cell_row", "cell_col", *converted_columns
    )


def merge_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened climate and region annotations for each site in the feed."""
    data = DataFolder(spark, data_dir)
    merged = annotation.merge_annotations(
        buffers.sites_of(data["occurrence_export"]), inputs.layers(data)
    )
    return merged.select(*LOCATION_COLUMNS, f"{CLIMATE}.*", f"{REGIONS}.*")


def merge_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the annotated records by accession, and return key statistics from the nested summary."""
    return summaries.merge_summaries(
        DataFolder(spark, data_dir)["annotated_occurrences"]
    ).select(
        "accession",
        "n_records",
        col(f"{CLIMATE}.bio1.mean").alias("bio1_mean"),
        col(f"{CLIMATE}.bio12.median").alias("bio12_median"),
        col(f"{REGIONS}.ecoregion.values").alias("ecoregion_values"),
    )


def _missed_species_at_stage(
    spark: SparkSession, data_dir: str, stage: str
) -> DataFrame:
    missed = audit.find_missed_species(
        audit.compute_species_progress(DataFolder(spark, data_dir)["run_files"])
    )
    return missed.filter(col("stage") == stage).drop("stage")


def missing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the validated species in each stored run that have no raw file."""
    return _missed_species_at_stage(spark, data_dir, "download")


def missing_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the species in each stored run that have a raw file but no cleaned file."""
    return _missed_species_at_stage(spark, data_dir, "cleaning")


def missing_spatial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the species in each stored run that have a cleaned file but no summary."""
    return _missed_species_at_stage(spark, data_dir, "spatial")


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gate log as JSON Lines and read it back."""
    path = scratch_path(spark, "gate-export")
    jsonl.jsonl_sink(DataFolder(spark, data_dir)["gate_log"], path)
    return jsonl.jsonl_scan(spark, path, schemas.GATE_LOG)


def species_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records to files partitioned by species and read them back."""
    output_dir = scratch_path(spark, "species-export")
    species_files.species_partitioned_sink(
        DataFolder(spark, data_dir)["raw_occurrences"], output_dir
    )
    return species_files.species_file_scan(spark, output_dir).select(
        "file_name", "gbifid", "species", *LOCATION_COLUMNS, "elevation"
    )


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gate log into a table that requires all three taxon identifiers, and return the accepted rows."""
    table = tables.Table(
        scratch_path(spark, "attempts"),
        schemas.with_required_fields(schemas.GATE_LOG, *schemas.TAXON.names),
    )
    tables.table_append(DataFolder(spark, data_dir)["gate_log"], table, inputs.RUN_ID)
    return table.read(spark).drop(tables.LOAD_ID)


def clustered_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a table clustered by species, and return its key columns."""
    table = tables.Table(scratch_path(spark, "feed"), schemas.OCCURRENCE_EXPORT)
    tables.table_append(
        DataFolder(spark, data_dir)["occurrence_export"],
        table,
        inputs.RUN_ID,
        ["specieskey"],
    )
    return table.read(spark).select("specieskey", "gbifid", "lastinterpreted")
