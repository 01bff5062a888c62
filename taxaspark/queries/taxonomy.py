"""Queries on the catalog, the name backbone and the gate log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taxaspark.operators import backbone, catalog, lineage, name_matching
from taxaspark.plans.provenance import run_provenance
from taxaspark.plans.taxonomy import (
    TaxonomyOutputs,
    run_taxonomy,
    write_to_check_report,
)
from taxaspark.queries import inputs
from taxaspark.sources.datasets import DataFolder
from taxaspark.sources.outputs import write_snapshot
from taxaspark.workspace import scratch_path

_log = logging.getLogger(__name__)


def _run_taxonomy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "taxonomy")
    outputs = TaxonomyOutputs(
        f"{output_dir}/lists",
        f"{output_dir}/taxonomy",
        inputs.copy_gate_log(data, f"{output_dir}/gate_log"),
    )
    return run_taxonomy(
        data["genome_catalog"],
        data["taxon_xml"],
        data["name_backbone"],
        outputs,
        inputs.RUN_ID,
    ).rows


def taxonomy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the names of all completed catalog entries that are not yet in the gate log."""
    return _run_taxonomy_validation(spark, data_dir).drop(name_matching.ALTERNATIVES)


def to_check_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxa that the taxonomy job flags for manual review, with the closest candidate species for each."""
    alternatives = col(name_matching.ALTERNATIVES)
    to_check_df = _run_taxonomy_validation(spark, data_dir).filter(
        col("status") == catalog.TO_CHECK
    )
    return to_check_df.select(
        *("tax_id", "accession", "species", "scientificname", "ena_error"),
        *(
            "gbif_matchtype",
            "gbif_confidence",
            "gbif_usagekey",
            "gbif_acceptedusagekey",
        ),
        alternatives["usagekey"].alias("alternative_keys"),
        alternatives["canonicalname"].alias("alternative_names"),
        alternatives["taxonomicstatus"].alias("alternative_statuses"),
        alternatives["edit_distance"].alias("alternative_distances"),
    )


def provenance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the portal, GTF, genome browser and GBIF URLs of every validated taxon."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "provenance")
    taxa_df = inputs.validated(data)
    return run_provenance(
        taxa_df,
        data["genome_catalog"],
        f"{output_dir}/links.jsonl",
        f"{output_dir}/provenance",
        inputs.RUN_ID,
    ).rows


def catalog_page(
    spark: SparkSession, data_dir: str, page_size: int = 10, pages: int = 1
) -> DataFrame:
    """Return the first pages of completed catalog entries with their current assemblies, numbered in taxon order."""
    entries_df = catalog.latest_annotation(
        catalog.filter_ready_entries(DataFolder(spark, data_dir)["genome_catalog"])
    )
    page_df = catalog.limit_and_number_entries(entries_df, page_size, pages)
    return page_df.select("tax_id", "entry_no", "accession", "species", "n_annotations")


def lineage_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scientific name and six ranks of every catalog taxon, or the error if the lookup failed."""
    data = DataFolder(spark, data_dir)
    return lineage.enrich_with_lineage(
        data["genome_catalog"].select("tax_id"), data["taxon_xml"]
    )


def backbone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best backbone match for every scientific name in the catalog."""
    return name_matching.match_to_backbone(
        lineage_enrich(spark, data_dir), DataFolder(spark, data_dir)["name_backbone"]
    )


def name_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closest species, from any genus, for every name without an exact match."""
    names_df = lineage_enrich(spark, data_dir)
    return name_matching.suggest_name_alternatives(
        names_df, DataFolder(spark, data_dir)["name_backbone"]
    )


def new_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unprocessed current assemblies, flagging those whose taxon the gate would still skip."""
    data = DataFolder(spark, data_dir)
    current_df = catalog.latest_annotation(
        catalog.filter_ready_entries(data["genome_catalog"])
    )
    new_df = catalog.filter_new_accessions(
        current_df.select("tax_id", "accession", "species"), data["gate_log"]
    )
    return catalog.with_gated_flag(new_df, data["gate_log"], "taxon_gated")


def to_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gate log taxa that need manual review as a sorted CSV report."""
    result, path = write_to_check_report(
        DataFolder(spark, data_dir)["gate_log"], scratch_path(spark, "report")
    )
    _log.info("Wrote %d taxa to check to %s", result.counts["rows"], path)
    return result.rows


def gate_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the gate log into a snapshot table with one current row per taxon."""
    state_df = catalog.get_current_gate_state(DataFolder(spark, data_dir)["gate_log"])
    return write_snapshot(state_df, scratch_path(spark, "gate-state"))


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogued, completed and validated taxa at every rank from kingdom to family."""
    data = DataFolder(spark, data_dir)
    return lineage.compute_lineage_coverage(
        data["genome_catalog"], data["taxon_xml"], data["gate_log"]
    )


def synonym_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every backbone row to its accepted name, flagging cycles and dangling references."""
    return backbone.resolve_synonyms(DataFolder(spark, data_dir)["name_backbone"])


def clade_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up occurrence record counts to every node of the taxonomic tree."""
    data = DataFolder(spark, data_dir)
    return backbone.compute_clade_record_totals(
        data["name_backbone"], data["occurrence_export"]
    )
