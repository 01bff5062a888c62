"""Queries that replay a table through a streaming job in micro-batches and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from taxaspark.queries import inputs
from taxaspark.schemas import LOCATION_COLUMNS, TAXON
from taxaspark.sources.datasets import DataFolder
from taxaspark.streaming import jobs
from taxaspark.streaming.arrivals import replay_as_stream
from taxaspark.streaming.store import StreamStore
from taxaspark.workspace import scratch_path


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_as_stream(
        DataFolder(spark, data_dir)[table_name], scratch_path(spark, "landing")
    )


def _store(spark: SparkSession) -> StreamStore:
    return StreamStore(scratch_path(spark, "stream"))


def stream_taxonomy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of catalog entries, and return the rows appended to the gate log."""
    data = DataFolder(spark, data_dir)
    entries = _replay_table(spark, data_dir, "genome_catalog")
    gate_log_path = inputs.copy_gate_log(data, scratch_path(spark, "gate"))
    appended = jobs.gate_taxa(
        entries, data["taxon_xml"], data["name_backbone"], gate_log_path, _store(spark)
    )
    return appended.select(
        *TAXON.names,
        "gbif_usagekey",
        "gbif_matchtype",
        "gbif_confidence",
        "status",
        "date_seen"
    )


def stream_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw records and deduplicate by species and location, keeping the most precise."""
    rules = inputs.load_cleaning_rules(DataFolder(spark, data_dir))
    cleaned = jobs.clean_records(
        _replay_table(spark, data_dir, "raw_occurrences"), rules, _store(spark)
    )
    return cleaned.select(
        "file_name", *LOCATION_COLUMNS, "gbifid", "run_ts", "accession"
    )


def stream_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, deduplicate redelivered rows and summarize each record's version history."""
    return jobs.summarize_history(
        jobs.record_history(
            _replay_table(spark, data_dir, "occurrence_export"), _store(spark)
        )
    )


def stream_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly feed volume and fraction of usable records per source dataset."""
    return jobs.intake_windows(
        _replay_table(spark, data_dir, "occurrence_export"), _store(spark)
    )


def stream_range_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each species' convex hull area as records arrive."""
    return jobs.range_updates(
        _replay_table(spark, data_dir, "annotated_occurrences"), _store(spark)
    ).drop("corners")


def stream_climate_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running climate statistics per accession as annotated records arrive."""
    return jobs.climate_moments(
        _replay_table(spark, data_dir, "annotated_occurrences"), _store(spark)
    )


def stream_gtf_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of staged GTF lines, and count rows, genes and transcripts per accession and record type."""
    gene_table = jobs.load_genes(
        _replay_table(spark, data_dir, "gtf_lines"), _store(spark)
    )
    return gene_table.groupBy("accession", "record_type").agg(
        count("*").alias("n_rows"),
        count_distinct("gene_id").alias("n_genes"),
        count_distinct("transcript_id").alias("n_transcripts"),
    )
