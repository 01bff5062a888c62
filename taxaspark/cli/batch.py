"""CLI commands for the batch pipeline stages."""

from typing import Annotated

from pyspark.sql import SparkSession

from taxaspark import schemas
from taxaspark.cli import options as o
from taxaspark.functions.links import NAMES_BASE_URL, PORTAL_BASE_URL
from taxaspark.grid import Grid
from taxaspark.operators.buffers import MIN_RADIUS_M
from taxaspark.operators.cleaning import Thresholds
from taxaspark.operators.fetch import RECORDS_PER_SPECIES
from taxaspark.plans.full_run import STAGES, FullRun, RunInputs
from taxaspark.plans.genes import run_gtf_ingest, run_gtf_load
from taxaspark.plans.occurrences import (
    run_cleaning,
    run_fetch,
    run_quarantine,
    run_range,
    run_retention,
    union_stage_lines,
)
from taxaspark.plans.provenance import run_provenance
from taxaspark.plans.spatial import (
    run_buffers,
    run_climate_summary,
    run_region_summary,
    run_spatial,
)
from taxaspark.plans.taxonomy import TaxonomyOutputs, run_taxonomy
from taxaspark.sources.datasets import (
    read_country_points,
    read_dataset,
    read_layer,
    read_records,
    read_validated,
)
from taxaspark.sources.jsonl import jsonl_scan
from taxaspark.sources.lines import read_lines


def taxonomy(
    spark: SparkSession,
    catalog: o.Catalog,
    documents: o.DocumentsOption,
    backbone: o.BackboneOption,
    output: o.OutputDirOption,
    table: o.TablePathOption = None,
    gate: o.GateTableOption = None,
    run_id: o.RunIdOption = None,
    page_size: Annotated[int, "catalog entries per page"] = 10,
    pages: Annotated[int, "pages to take before the gate; 0 takes all"] = 0,
    strict: o.StrictOption = False,
) -> dict:
    """Validate the names of newly annotated species."""
    catalog_df = read_dataset(spark, catalog, schemas.CATALOG)
    lookups = read_dataset(spark, documents, schemas.TAXON_XML), read_dataset(
        spark, backbone, schemas.BACKBONE
    )
    outputs = TaxonomyOutputs(output, table, gate)
    return run_taxonomy(
        catalog_df, *lookups, outputs, run_id, page_size, pages, strict
    ).counts


def occurrences(
    spark: SparkSession,
    validated: o.ValidatedTaxaOption,
    export: o.OccurrenceFeedOption,
    output: o.OutputDirOption,
    limit: o.RecordLimitOption = RECORDS_PER_SPECIES,
) -> dict:
    """Fetch the specimen records of validated taxa into per-species files."""
    feed_df = read_dataset(spark, export, schemas.OCCURRENCE_EXPORT)
    return run_fetch(read_validated(spark, validated), feed_df, output, limit).counts


def cleaning(
    spark: SparkSession,
    records: o.RecordsOption,
    land: o.LandPolygonsOption,
    country_points: o.CountryPointsOption,
    output: o.OutputDirOption,
    consolidated: Annotated[
        str, "also write all species as one JSON-lines output"
    ] = None,
    table: o.TablePathOption = None,
    quarantine: Annotated[
        str, "table for the dropped records and their verdicts"
    ] = None,
    run_id: o.RunIdOption = None,
    min_uncertainty: o.MinUncertaintyOption = Thresholds.min_uncertainty,
    max_uncertainty: o.MaxUncertaintyOption = Thresholds.max_uncertainty,
    max_centroid_distance: o.CentroidDistanceOption = Thresholds.max_centroid_distance,
) -> dict:
    """Drop invalid, imprecise, marine and country-centroid records, and keep the best one per species and location."""
    raw_df = read_records(spark, records)
    rules = o.load_cleaning_rules(
        spark,
        land,
        country_points,
        min_uncertainty,
        max_uncertainty,
        max_centroid_distance,
    )
    if quarantine:
        run_quarantine(raw_df, rules, quarantine, run_id)
    return run_cleaning(raw_df, rules, output, consolidated, table, run_id).counts


def spatial(
    spark: SparkSession,
    records: o.RecordsOption,
    cells: o.ClimateCellsOption,
    regions: o.EcoregionsOption,
    annotated_output: o.OutputPathOption,
    summary_output: o.OutputPathOption,
    table: o.TablePathOption = None,
    run_id: o.RunIdOption = None,
    variables: o.ClimateVariablesOption = o.ALL_VARIABLES,
    region_fields: o.RegionFieldsOption = o.ALL_REGION_FIELDS,
    cells_per_degree: o.CellsPerDegreeOption = Grid.cells_per_degree,
    min_radius: o.MinRadiusOption = MIN_RADIUS_M,
) -> dict:
    """Annotate cleaned records with climate and ecoregions, and summarize them per accession."""
    layers = o.load_annotation_layers(
        spark, cells, regions, variables, region_fields, cells_per_degree
    )
    outputs = annotated_output, summary_output, table
    return run_spatial(
        read_records(spark, records), layers, *outputs, run_id, min_radius
    ).counts


def buffers(
    spark: SparkSession,
    records: o.RecordsOption,
    output: o.OutputPathOption,
    min_radius: o.MinRadiusOption = MIN_RADIUS_M,
    gzip: Annotated[
        bool, "compress the part files, which otherwise take about 3 KB per record"
    ] = False,
) -> dict:
    """Write cleaned records with their uncertainty buffer polygons."""
    return run_buffers(read_records(spark, records), output, min_radius, gzip).counts


def ranges(
    spark: SparkSession,
    records: o.RecordsOption,
    table: o.TablePathOption,
    run_id: o.RunIdOption,
    output: o.OutputPathOption = None,
    wrap: Annotated[
        bool, "let ranges cross the antimeridian rather than span the globe"
    ] = False,
) -> dict:
    """Estimate each species' range from the convex hull of its cleaned records."""
    return run_range(
        read_records(spark, records, strict=False), table, run_id, output, wrap
    ).counts


def provenance(
    spark: SparkSession,
    validated: o.ValidatedTaxaOption,
    catalog: o.Catalog,
    output: o.OutputPathOption,
    table: o.TablePathOption = None,
    run_id: o.RunIdOption = None,
    portal_base: o.PortalBaseUrlOption = PORTAL_BASE_URL,
    names_base: o.NamesBaseUrlOption = NAMES_BASE_URL,
) -> dict:
    """Export the source links of validated taxa."""
    taxa_df = read_validated(spark, validated)
    catalog_df = read_dataset(spark, catalog, schemas.CATALOG)
    return run_provenance(
        taxa_df, catalog_df, output, table, run_id, portal_base, names_base
    ).counts


def gtf_ingest(
    spark: SparkSession,
    validated: o.ValidatedTaxaOption,
    catalog: o.Catalog,
    staging: Annotated[str, "folder of staged gene files"],
    output: o.OutputDirOption,
    mirror: Annotated[
        str, "folder of <accession>.gtf.gz files to copy instead of following the links"
    ] = None,
    list_existing: Annotated[
        bool, "also put files that were staged earlier into the manifest"
    ] = False,
    retry_wait: Annotated[
        float, "seconds before a failed copy is first repeated"
    ] = 1.0,
) -> dict:
    """Stage the gene annotation file of each validated taxon."""
    taxa_df = read_validated(spark, validated)
    catalog_df = read_dataset(spark, catalog, schemas.CATALOG)
    return run_gtf_ingest(
        taxa_df, catalog_df, staging, output, mirror, list_existing, retry_wait
    ).counts


def gtf_load(
    spark: SparkSession,
    manifest: Annotated[str, "manifest of staged files, as gtf-ingest writes it"],
    table: o.TablePathOption,
    run_id: o.RunIdOption,
    output: o.OutputPathOption,
) -> dict:
    """Load staged gene files that are not yet fully loaded, and write a status for every manifest row."""
    return run_gtf_load(
        jsonl_scan(spark, manifest, schemas.GENE_MANIFEST), table, output, run_id
    ).counts


def retention(
    spark: SparkSession,
    raw: Annotated[str, "folder or pattern of raw species files"],
    cleaned: Annotated[str, "folder or pattern of cleaned species files"],
    output: o.OutputPathOption,
) -> dict:
    """Report how many raw records per species were retained after cleaning."""
    return run_retention(
        union_stage_lines(read_lines(spark, raw), read_lines(spark, cleaned)), output
    ).counts


def climate_summary(
    spark: SparkSession,
    annotated: o.AnnotatedRecordsOption,
    output: o.OutputPathOption,
    variables: o.ClimateVariablesOption = o.ALL_VARIABLES,
) -> dict:
    """Summarize the climate of each accession's annotated records."""
    return run_climate_summary(
        read_dataset(spark, annotated, schemas.annotated(variables.split(","))), output
    ).counts


def region_summary(
    spark: SparkSession,
    annotated: o.AnnotatedRecordsOption,
    output: o.OutputPathOption,
    field: Annotated[str, "name of the nested region field"] = schemas.REGIONS,
) -> dict:
    """List the realms, biomes and ecoregions of each species."""
    return run_region_summary(
        read_dataset(spark, annotated, schemas.annotated(regions=field)), output, field
    ).counts


def full_run(
    spark: SparkSession,
    catalog: o.Catalog,
    documents: o.DocumentsOption,
    backbone: o.BackboneOption,
    export: o.OccurrenceFeedOption,
    land: o.LandPolygonsOption,
    country_points: o.CountryPointsOption,
    cells: o.ClimateCellsOption,
    regions: o.EcoregionsOption,
    runs: Annotated[str, "folder that holds all run folders"],
    tables: Annotated[str, "folder that holds the gate and the other tables"],
    window_start: Annotated[
        str, "first day of the period that the run covers, as YYYY-MM-DD"
    ],
    run_ts: Annotated[
        str, "time stamp of the run, as YYYYMMDDTHHMMSS; repeat it to resume"
    ],
    until: Annotated[str, f"last stage to run: {', '.join(STAGES)}"] = STAGES[-1],
    limit: o.RecordLimitOption = RECORDS_PER_SPECIES,
    min_uncertainty: o.MinUncertaintyOption = Thresholds.min_uncertainty,
    max_uncertainty: o.MaxUncertaintyOption = Thresholds.max_uncertainty,
    max_centroid_distance: o.CentroidDistanceOption = Thresholds.max_centroid_distance,
    region_fields: o.RegionFieldsOption = o.ALL_REGION_FIELDS,
    cells_per_degree: o.CellsPerDegreeOption = Grid.cells_per_degree,
    portal_base: o.PortalBaseUrlOption = PORTAL_BASE_URL,
    names_base: o.NamesBaseUrlOption = NAMES_BASE_URL,
) -> dict:
    """Run the taxonomy, fetch, cleaning, annotation, range, provenance and audit stages as one resumable pipeline."""
    inputs = RunInputs(
        catalog=read_dataset(spark, catalog, schemas.CATALOG),
        documents=read_dataset(spark, documents, schemas.TAXON_XML),
        backbone=read_dataset(spark, backbone, schemas.BACKBONE),
        export=read_dataset(spark, export, schemas.OCCURRENCE_EXPORT),
        land=read_layer(spark, land, "land"),
        country_points=read_country_points(spark, country_points),
        layers=o.load_annotation_layers(
            spark, cells, regions, o.ALL_VARIABLES, region_fields, cells_per_degree
        ),
    )
    thresholds = Thresholds(min_uncertainty, max_uncertainty, max_centroid_distance)
    return FullRun(
        inputs,
        runs,
        tables,
        window_start,
        run_ts,
        limit,
        thresholds,
        portal_base,
        names_base,
    ).run(until)


COMMANDS = (
    taxonomy,
    occurrences,
    cleaning,
    spatial,
    buffers,
    ranges,
    provenance,
    gtf_ingest,
    gtf_load,
    retention,
    climate_summary,
    region_summary,
    full_run,
)
