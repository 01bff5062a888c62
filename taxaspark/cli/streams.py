"""Streaming commands that watch a landing directory. Restarting with the same store resumes from the checkpoint."""

from typing import Annotated

from pyspark.sql import SparkSession

from taxaspark import schemas
from taxaspark.cli import options as o
from taxaspark.sources.datasets import read_dataset
from taxaspark.sources.species_files import species_file_stream
from taxaspark.streaming import jobs
from taxaspark.streaming.arrivals import read_file_stream
from taxaspark.streaming.store import StreamStore

LandingPathOption = Annotated[
    str, "folder in which Parquet files land, or a pattern of JSON-lines files"
]
StreamDirOption = Annotated[str, "folder for the stream's checkpoint and table"]
PollIntervalOption = Annotated[
    float,
    "keep running and look for new files this often; otherwise stop when all are done",
]


def stream_taxonomy(
    spark: SparkSession,
    landing: LandingPathOption,
    documents: o.DocumentsOption,
    backbone: o.BackboneOption,
    gate: o.GateTableOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Validate catalog entries as they arrive."""
    lookups = read_dataset(spark, documents, schemas.TAXON_XML), read_dataset(
        spark, backbone, schemas.BACKBONE
    )
    jobs.gate_taxa(
        read_file_stream(spark, landing, schemas.CATALOG),
        *lookups,
        gate,
        StreamStore(store, poll_seconds)
    )


def stream_cleaning(
    spark: SparkSession,
    landing: Annotated[str, "folder in which raw species files land"],
    land: o.LandPolygonsOption,
    country_points: o.CountryPointsOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Clean raw species files as they land."""
    rules = o.load_cleaning_rules(spark, land, country_points)
    jobs.clean_records(
        species_file_stream(spark, landing), rules, StreamStore(store, poll_seconds)
    )


def stream_history(
    spark: SparkSession,
    landing: LandingPathOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Store each record version from the occurrence feed exactly once."""
    jobs.record_history(
        read_file_stream(spark, landing, schemas.OCCURRENCE_EXPORT),
        StreamStore(store, poll_seconds),
    )


def stream_intake(
    spark: SparkSession,
    landing: LandingPathOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Maintain weekly occurrence feed counts per publishing dataset."""
    jobs.intake_windows(
        read_file_stream(spark, landing, schemas.OCCURRENCE_EXPORT),
        StreamStore(store, poll_seconds),
    )


def stream_ranges(
    spark: SparkSession,
    landing: LandingPathOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Update each species' convex hull range as annotated records arrive."""
    jobs.range_updates(
        read_file_stream(spark, landing, schemas.ANNOTATED),
        StreamStore(store, poll_seconds),
    )


def stream_climate(
    spark: SparkSession,
    landing: LandingPathOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Maintain running climate statistics per accession as annotated records arrive."""
    jobs.climate_moments(
        read_file_stream(spark, landing, schemas.ANNOTATED),
        StreamStore(store, poll_seconds),
    )


def stream_genes(
    spark: SparkSession,
    landing: LandingPathOption,
    store: StreamDirOption,
    poll_seconds: PollIntervalOption = None,
) -> None:
    """Load gene annotation lines into a gene table as they are staged."""
    jobs.load_genes(
        read_file_stream(spark, landing, schemas.GENE_LINES),
        StreamStore(store, poll_seconds),
    )


COMMANDS = (
    stream_taxonomy,
    stream_cleaning,
    stream_history,
    stream_intake,
    stream_ranges,
    stream_climate,
    stream_genes,
)
