"""Shared CLI option types and their help text."""

from typing import Annotated

from pyspark.sql import SparkSession

from taxaspark.grid import ZONES, Grid
from taxaspark.operators.annotation import Layers
from taxaspark.operators.cleaning import CleaningRules, Thresholds
from taxaspark.operators.overlay import ECOREGION_FIELDS
from taxaspark.schemas import CLIMATE_VARIABLES
from taxaspark.sources import raster
from taxaspark.sources.datasets import read_country_points, read_layer
from taxaspark.workspace import materialize

Catalog = Annotated[str, "genome catalog (Parquet or JSON lines)"]
DocumentsOption = Annotated[str, "table of lineage XML documents"]
BackboneOption = Annotated[str, "table of backbone names"]
OccurrenceFeedOption = Annotated[str, "occurrence feed"]
ValidatedTaxaOption = Annotated[
    str, "validated taxa: a JSON-lines list, or a gate table"
]
RecordsOption = Annotated[
    str, "folder or pattern of species files, or a Parquet table of raw records"
]
AnnotatedRecordsOption = Annotated[str, "annotated records (Parquet or JSON lines)"]
LandPolygonsOption = Annotated[str, "land polygons (GeoJSON lines or feature table)"]
CountryPointsOption = Annotated[str, "country label points (GeoJSON lines or table)"]
ClimateCellsOption = Annotated[
    str, "climate cell table, or a folder with one 'x y value' layer per variable"
]
EcoregionsOption = Annotated[str, "ecoregion polygons (GeoJSON lines or feature table)"]
ClimateVariablesOption = Annotated[
    str, "climate variables to take from a table, separated by commas"
]
RegionFieldsOption = Annotated[
    str, "output field=layer attribute pairs, separated by commas"
]
CellsPerDegreeOption = Annotated[float, "resolution of the raster"]

OutputDirOption = Annotated[str, "folder for the outputs"]
OutputPathOption = Annotated[str, "JSON-lines output; replaces an earlier one"]
TablePathOption = Annotated[str, "table to append to; created if needed"]
GateTableOption = Annotated[str, "gate table; a missing one is empty"]
RunIdOption = Annotated[
    str, "name of this run in the tables; using it again replaces the run's rows"
]
StrictOption = Annotated[bool, "fail on bad input instead of setting it aside"]

RecordLimitOption = Annotated[int, "most records per taxon; 0 takes all"]
MinRadiusOption = Annotated[
    float, "smallest radius of an area of uncertainty, in metres"
]
MinUncertaintyOption = Annotated[float, "lowest accepted uncertainty, in metres"]
MaxUncertaintyOption = Annotated[float, "highest accepted uncertainty, in metres"]
CentroidDistanceOption = Annotated[
    float, "records at most this many metres from a country point are dropped"
]
PortalBaseUrlOption = Annotated[str, "address that a taxon id is appended to"]
NamesBaseUrlOption = Annotated[str, "address that a usage key is appended to"]

ALL_VARIABLES = ",".join(CLIMATE_VARIABLES)
ALL_REGION_FIELDS = ",".join(
    f"{field}={attribute}" for field, attribute in ECOREGION_FIELDS.items()
)


def load_cleaning_rules(
    spark: SparkSession, land: str, country_points: str, *thresholds: float
) -> CleaningRules:
    """Build the cleaning rules from the layer and threshold options."""
    layers = read_layer(spark, land, "land"), read_country_points(spark, country_points)
    return CleaningRules.build(*layers, Thresholds(*thresholds))


def load_annotation_layers(
    spark: SparkSession,
    cells: str,
    regions: str,
    variables: str,
    region_fields: str,
    cells_per_degree: float,
) -> Layers:
    """Load the annotation layers specified by the raster and region options."""
    grid = Grid(cells_per_degree)
    if raster.is_cell_table(spark, cells):
        climate_df = raster.read_cells(spark, cells, variables.split(","))
    else:
        climate_df = materialize(raster.read_raster_layers(spark, cells, grid=grid))
    field_mapping = dict(pair.split("=") for pair in region_fields.split(","))
    polygons_df = read_layer(spark, regions, "ecoregion", list(field_mapping.values()))
    return Layers(
        climate_df,
        polygons_df,
        climate_df.drop(*ZONES, *ZONES.values()).columns,
        field_mapping,
        grid,
    )
