"""Queries on the gene annotation (GTF) files."""

from pyspark.sql import DataFrame, SparkSession

from taxaspark.operators import genes, genome_similarity, profiles
from taxaspark.plans.genes import run_gtf_lines_load
from taxaspark.queries import inputs
from taxaspark.schemas import GENES
from taxaspark.sources.datasets import DataFolder
from taxaspark.sources.outputs import write_snapshot
from taxaspark.sources.tables import LOAD_ID, Table
from taxaspark.workspace import scratch_path


def gtf_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all GTF files into a new clustered gene table, and return its rows."""
    lines = DataFolder(spark, data_dir)["gtf_lines"]
    output_dir = scratch_path(spark, "genes")
    run_gtf_lines_load(
        lines, f"{output_dir}/genes", f"{output_dir}/status.jsonl", inputs.RUN_ID
    )
    return Table(f"{output_dir}/genes", GENES).read(spark).drop(LOAD_ID)


def gtf_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each existing or catalog-linked GTF file was loaded, empty or unreadable."""
    data = DataFolder(spark, data_dir)
    return genes.compute_gtf_file_status(
        genes.get_linked_accessions(data["genome_catalog"]), data["gtf_lines"]
    )


def gene_biotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes, transcripts, exons and proteins per genome and gene biotype."""
    return genes.count_features_by_biotype(
        genes.parse_gene_rows(DataFolder(spark, data_dir)["gtf_lines"])
    )


def transcript_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transcript's exons and identify the longest transcript per gene."""
    return genes.summarize_transcripts(DataFolder(spark, data_dir)["gtf_lines"])


def gtf_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate genes, missing parent features and transcripts without exons."""
    return genes.check_gtf_integrity(
        genes.parse_gene_rows(DataFolder(spark, data_dir)["gtf_lines"])
    )


def annotation_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the genes added, removed or changed between each taxon's two latest assemblies."""
    data = DataFolder(spark, data_dir)
    return genes.diff_latest_releases(
        data["genome_catalog"], genes.parse_gene_rows(data["gtf_lines"], "gene")
    )


def approx_similar_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of genomes that share at least half of their named genes."""
    return genome_similarity.find_similar_genomes(
        genes.parse_gene_rows(DataFolder(spark, data_dir)["gtf_lines"], "gene")
    )


def species_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per annotated genome with its lineage, validation status, genes, climate and regions."""
    data = DataFolder(spark, data_dir)
    taxonomy_inputs = data["genome_catalog"], data["taxon_xml"], data["gate_log"]
    gene_table = genes.parse_gene_rows(data["gtf_lines"], "gene")
    species_profiles = profiles.build_species_profiles(
        *taxonomy_inputs, gene_table, data["annotated_occurrences"]
    )
    return write_snapshot(species_profiles, scratch_path(spark, "profiles"))


def genome_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the protein-coding fraction of genomes with each climate variable."""
    data = DataFolder(spark, data_dir)
    gene_table = genes.parse_gene_rows(data["gtf_lines"], "gene")
    return profiles.compute_genome_climate_correlation(
        gene_table, data["annotated_occurrences"]
    )
