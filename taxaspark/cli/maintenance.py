"""CLI commands to audit and repair runs, load layers, update tables and run predefined queries."""

import json
from pathlib import Path
from typing import Annotated

from pyspark.sql import SparkSession

from taxaspark import layout, schemas
from taxaspark.cli import options as o
from taxaspark.grid import Grid
from taxaspark.operators.cleaning import Thresholds
from taxaspark.operators.fetch import RECORDS_PER_SPECIES
from taxaspark.plans.audit import run_audit
from taxaspark.plans.backfill import run_occurrence_backfill, run_summary_backfill
from taxaspark.plans.incremental import run_cleaned_merge, run_upsert
from taxaspark.plans.rerun import RerunOutputs, run_missed_species
from taxaspark.plans.taxonomy import (
    TaxonomyOutputs,
    run_taxonomy_rerun,
    write_to_check_report,
)
from taxaspark.queries import all_queries
from taxaspark.sources import raster, vector
from taxaspark.sources.datasets import read_dataset, read_records
from taxaspark.sources.jsonl import jsonl_scan
from taxaspark.sources.lines import read_lines, read_run_records, read_runs
from taxaspark.sources.outputs import write_snapshot
from taxaspark.sources.tables import Table, table_append

InputGlobOption = Annotated[str, "pattern of the files to load"]
OutputTableOption = Annotated[str, "Parquet table to write"]


def audit(
    spark: SparkSession,
    runs: Annotated[str, "folder that holds all run folders"],
    output: o.OutputDirOption,
    window_start: Annotated[str, "window of the run to audit"] = "*",
    run_ts: Annotated[str, "time stamp of the run to audit"] = "*",
) -> dict:
    """Find the species missing from one or all runs, and write the lists needed to rerun them."""
    return run_audit(
        read_runs(spark, layout.run_dir(runs, window_start, run_ts)), output
    ).counts


def species_rerun(
    spark: SparkSession,
    runs: Annotated[str, "folder that holds all run folders; it is only read"],
    export: o.OccurrenceFeedOption,
    land: o.LandPolygonsOption,
    country_points: o.CountryPointsOption,
    cells: o.ClimateCellsOption,
    regions: o.EcoregionsOption,
    output: o.OutputDirOption,
    run_id: o.RunIdOption,
    occurrence_table: o.TablePathOption = None,
    summary_table: o.TablePathOption = None,
    window_start: Annotated[str, "window of the run to repair"] = "*",
    run_ts: Annotated[str, "time stamp of the run to repair"] = "*",
    limit: o.RecordLimitOption = RECORDS_PER_SPECIES,
    cells_per_degree: o.CellsPerDegreeOption = Grid.cells_per_degree,
) -> dict:
    """Reprocess the species missing from one or all runs, starting each from the stage that dropped it."""
    run_glob = layout.run_dir(runs, window_start, run_ts)
    return run_missed_species(
        read_runs(spark, run_glob),
        read_run_records(spark, run_glob),
        read_dataset(spark, export, schemas.OCCURRENCE_EXPORT),
        o.load_cleaning_rules(spark, land, country_points),
        o.load_annotation_layers(
            spark,
            cells,
            regions,
            o.ALL_VARIABLES,
            o.ALL_REGION_FIELDS,
            cells_per_degree,
        ),
        RerunOutputs(output, occurrence_table, summary_table),
        run_id,
        limit,
    ).counts


def taxonomy_rerun(
    spark: SparkSession,
    rerun_file: Annotated[
        str, "JSON lines with accession, species and tax_id, as the audit writes them"
    ],
    documents: o.DocumentsOption,
    backbone: o.BackboneOption,
    output: o.OutputDirOption,
    table: o.TablePathOption = None,
    gate: o.GateTableOption = None,
    run_id: o.RunIdOption = None,
) -> dict:
    """Revalidate the listed taxa, bypassing the gate check."""
    taxa_df = jsonl_scan(spark, rerun_file, schemas.TAXON)
    lookups = read_dataset(spark, documents, schemas.TAXON_XML), read_dataset(
        spark, backbone, schemas.BACKBONE
    )
    return run_taxonomy_rerun(
        taxa_df, *lookups, TaxonomyOutputs(output, table, gate), run_id
    ).counts


def occurrence_backfill(
    spark: SparkSession,
    files: InputGlobOption,
    table: o.TablePathOption,
    run_id: o.RunIdOption,
    replace_runs: Annotated[
        bool, "file rows under their old run, so that loading it again replaces them"
    ] = False,
    strict: o.StrictOption = False,
) -> dict:
    """Backfill the occurrence table from the cleaned files of previous runs."""
    return run_occurrence_backfill(
        read_lines(spark, files), table, run_id, replace_runs, strict
    ).counts


def summary_backfill(
    spark: SparkSession,
    files: InputGlobOption,
    table: o.TablePathOption,
    run_id: o.RunIdOption,
    strict: o.StrictOption = False,
) -> dict:
    """Backfill the summary table from historical summaries stored as JSON or Python dict literals."""
    return run_summary_backfill(read_lines(spark, files), table, run_id, strict).counts


def to_check_report(
    spark: SparkSession, gate: Annotated[str, "gate table"], output: o.OutputDirOption
) -> dict:
    """Export the taxa that need manual review as CSV."""
    result, path = write_to_check_report(
        read_dataset(spark, gate, schemas.GATE_LOG), output
    )
    return result.counts | {"path": path}


def import_gate(
    spark: SparkSession,
    log: Annotated[str, "exported gate log (Parquet or JSON lines)"],
    gate: o.GateTableOption,
    run_id: o.RunIdOption,
) -> None:
    """Append the attempts from an existing gate log to a gate table."""
    table_append(
        read_dataset(spark, log, schemas.GATE_LOG),
        Table(gate, schemas.GATE_LOG),
        run_id,
    )


def load_table(
    spark: SparkSession,
    files: InputGlobOption,
    schema: Annotated[
        str, "local JSON file that lists the table's fields by name, type and mode"
    ],
    table: o.TablePathOption,
    run_id: o.RunIdOption,
    cluster_by: Annotated[
        str, "columns to cluster the files by, separated by commas"
    ] = None,
) -> dict:
    """Append any job's JSON-lines output to a table with a user-supplied schema."""
    target = Table(
        table, schemas.from_field_list(json.loads(Path(schema).read_text("utf-8")))
    )
    source_df = jsonl_scan(spark, files, schemas.with_required_fields(target.schema))
    return {
        "set_aside": table_append(
            source_df, target, run_id, cluster_by.split(",") if cluster_by else ()
        )
    }


def load_vector(
    spark: SparkSession,
    files: InputGlobOption,
    output: OutputTableOption,
    attributes: Annotated[str, "attributes to keep, separated by commas"] = None,
) -> dict:
    """Validate a GeoJSON-lines polygon layer and write it as a feature table."""
    polygons_df = vector.read_polygons(
        spark, files, attributes.split(",") if attributes else ()
    )
    return {"polygons": write_snapshot(polygons_df, output).count()}


def load_raster(
    spark: SparkSession,
    folder: Annotated[str, "folder with one 'x y value' layer per variable"],
    output: OutputTableOption,
    nodata: Annotated[float, "value that marks a cell without data"] = None,
    cells_per_degree: o.CellsPerDegreeOption = Grid.cells_per_degree,
) -> None:
    """Load a directory of climate layers into a single cell table."""
    raster.write_cells(
        raster.read_raster_layers(spark, folder, nodata, Grid(cells_per_degree)), output
    )


def upsert(
    spark: SparkSession, export: o.OccurrenceFeedOption, table: o.TablePathOption
) -> dict:
    """Apply inserts, updates and deletes from the feed to the table of eligible records."""
    return run_upsert(
        read_dataset(spark, export, schemas.OCCURRENCE_EXPORT), table
    ).counts


def merge_cleaned(
    spark: SparkSession,
    records: o.RecordsOption,
    land: o.LandPolygonsOption,
    country_points: o.CountryPointsOption,
    output: Annotated[str, "folder of the standing cleaned table and its log of runs"],
    min_uncertainty: o.MinUncertaintyOption = Thresholds.min_uncertainty,
    max_uncertainty: o.MaxUncertaintyOption = Thresholds.max_uncertainty,
    max_centroid_distance: o.CentroidDistanceOption = Thresholds.max_centroid_distance,
) -> dict:
    """Clean records from unmerged fetch runs and merge them into the persistent cleaned table."""
    rules = o.load_cleaning_rules(
        spark,
        land,
        country_points,
        min_uncertainty,
        max_uncertainty,
        max_centroid_distance,
    )
    return run_cleaned_merge(read_records(spark, records), rules, output).counts


def query(
    spark: SparkSession,
    name: Annotated[str, "name of a function in taxaspark.queries"],
    data: Annotated[str, "folder of Parquet input tables"],
    output: OutputTableOption,
) -> dict:
    """Run a predefined query and write its result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    return {"rows": write_snapshot(queries[name](spark, data), output).count()}


COMMANDS = (
    audit,
    species_rerun,
    taxonomy_rerun,
    occurrence_backfill,
    summary_backfill,
    to_check_report,
    import_gate,
    load_table,
    load_vector,
    load_raster,
    upsert,
    merge_cleaned,
    query,
)
