"""Queries that run the full pipeline, audit stored runs, or backfill from them."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, size

from taxaspark import layout
from taxaspark.operators import audit
from taxaspark.operators.name_matching import ALTERNATIVES
from taxaspark.plans.audit import run_audit, write_rerun_lists
from taxaspark.plans.backfill import run_occurrence_backfill, run_summary_backfill
from taxaspark.plans.full_run import FullRun, RunInputs
from taxaspark.plans.occurrences import run_retention
from taxaspark.plans.rerun import RerunOutputs, run_missed_species
from taxaspark.plans.taxonomy import TaxonomyOutputs, run_taxonomy_rerun
from taxaspark.queries import inputs
from taxaspark.schemas import CLIMATE, REGIONS, LOCATION_COLUMNS, TAXON
from taxaspark.sources.datasets import DataFolder
from taxaspark.workspace import scratch_path


def _read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["run_files"]


def full_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage for the new taxa, from name validation to the audit, and report on each validated taxon."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "full-run")
    now = datetime.now(timezone.utc)
    inputs.copy_gate_log(data, f"{output_dir}/tables/gate_log")
    sources = RunInputs(
        catalog=data["genome_catalog"],
        documents=data["taxon_xml"],
        backbone=data["name_backbone"],
        export=data["occurrence_export"],
        land=data.layer("land"),
        country_points=data["country_points"],
        layers=inputs.layers(data),
    )
    run = FullRun(
        sources,
        f"{output_dir}/runs",
        f"{output_dir}/tables",
        f"{now:%Y-%m-%d}",
        f"{now:%Y%m%dT%H%M%S}",
    )
    run.run()
    return run.report()


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records retained after cleaning for each species in the stored runs."""
    return run_retention(
        audit.filter_species_file_lines(_read_run_files(spark, data_dir)),
        scratch_path(spark, "retention"),
    ).rows


def audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed species per stored run and stage, and write the lists needed to rerun them."""
    return run_audit(
        _read_run_files(spark, data_dir), scratch_path(spark, "audit")
    ).rows


def artifact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and cleaned species files of each stored run, including empty files."""
    return audit.list_species_files(_read_run_files(spark, data_dir))


def missed_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the species that each stored run missed at the download, cleaning or annotation stage."""
    return audit.find_missed_species(
        audit.compute_species_progress(_read_run_files(spark, data_dir))
    )


def rerun_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated taxa that need a rerun, as one list per failed stage plus a combined list."""
    lines = _read_run_files(spark, data_dir)
    return write_rerun_lists(
        lines, audit.compute_species_progress(lines), scratch_path(spark, "rerun")
    ).drop("line_text")


def to_check_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the to-check taxa from all stored runs as lookup failures or actual naming problems."""
    return audit.triage_to_check(_read_run_files(spark, data_dir)).drop("line_text")


def taxonomy_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the taxa whose lineage lookup failed in a stored run."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "taxonomy-rerun")
    failed = audit.triage_to_check(data["run_files"]).filter(
        col("triage") == audit.RERUN
    )
    taxa = failed.select("file_path", "line_no", *TAXON.names)
    outputs = TaxonomyOutputs(
        f"{output_dir}/lists", f"{output_dir}/taxonomy", f"{output_dir}/gate_log"
    )
    checked = run_taxonomy_rerun(
        taxa, data["taxon_xml"], data["name_backbone"], outputs, inputs.RUN_ID
    ).rows
    return checked.drop(ALTERNATIVES)


def missed_species_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun each species missed by a stored run from its failed stage, and report which are recovered."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "species-rerun")
    lines = _read_run_files(spark, data_dir)
    sources = (
        data["occurrence_export"],
        inputs.load_cleaning_rules(data),
        inputs.layers(data),
    )
    outputs = RerunOutputs(
        f"{output_dir}/runs", f"{output_dir}/occurrences", f"{output_dir}/summaries"
    )
    return run_missed_species(lines, lines, *sources, outputs, inputs.RUN_ID).rows


def occurrence_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new occurrence table from the cleaned files of all stored runs."""
    lines = audit.filter_species_file_lines(_read_run_files(spark, data_dir)).filter(
        "stage = 'cleaned'"
    )
    return run_occurrence_backfill(
        lines, scratch_path(spark, "occurrences"), inputs.RUN_ID
    ).rows.select(
        *audit.RUN_KEY,
        "gbifid",
        "accession",
        "tax_id",
        "species",
        "gbif_usagekey",
        *LOCATION_COLUMNS,
        "elevation",
        "eventdate",
        "occurrenceid",
        col("gadm.level0.gid").alias("gadm_level0_gid"),
        col("gadm.level1.name").alias("gadm_level1_name"),
        "license",
    )


def summary_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new summary table from the summaries of all stored runs, and return their key statistics."""
    lines = _read_run_files(spark, data_dir).filter(
        col("file_path").endswith(f"/{layout.SPATIAL_SUMMARY}")
    )
    return run_summary_backfill(
        lines, scratch_path(spark, "summaries"), inputs.RUN_ID
    ).rows.select(
        "file_path",
        "line_no",
        "accession",
        "species",
        "tax_id",
        size(array_compact(array(f"{CLIMATE}.*"))).cast("long").alias("n_variables"),
        col(f"{CLIMATE}.bio1.mean").alias("bio1_mean"),
        col(f"{CLIMATE}.bio1.sd").alias("bio1_sd"),
        col(f"{CLIMATE}.bio12.median").alias("bio12_median"),
        col(f"{CLIMATE}.bio12.max").alias("bio12_max"),
        col(f"{REGIONS}.realm.values").alias("realm_values"),
        col(f"{REGIONS}.biome.count").alias("biome_count"),
        col(f"{REGIONS}.ecoregion.values").alias("ecoregion_values"),
    )
