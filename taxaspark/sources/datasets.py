"""Readers for the input datasets, by individual path or from a folder of Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from taxaspark import schemas
from taxaspark.operators.catalog import get_validated_taxa
from taxaspark.sources import vector
from taxaspark.sources.jsonl import jsonl_scan
from taxaspark.sources.species_files import species_file_scan

TABLES = {
    "genome_catalog": schemas.CATALOG,
    "taxon_xml": schemas.TAXON_XML,
    "name_backbone": schemas.BACKBONE,
    "gate_log": schemas.GATE_LOG,
    "occurrence_export": schemas.OCCURRENCE_EXPORT,
    "raw_occurrences": schemas.RAW_OCCURRENCE,
    "annotated_occurrences": schemas.ANNOTATED,
    "map_polygons": schemas.POLYGONS,
    "country_points": schemas.COUNTRY_POINTS,
    "climate_cells": schemas.CLIMATE_CELLS,
    "gtf_lines": schemas.GENE_LINES,
    "run_files": schemas.FILE_LINES,
}


def is_json(path: str) -> bool:
    """Return whether the last path segment indicates a JSON Lines or line-delimited GeoJSON file."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return ".json" in name or ".geojson" in name


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset as JSON Lines if the path has a JSON extension, otherwise as Parquet."""
    return (
        jsonl_scan(spark, path, schema)
        if is_json(path)
        else spark.read.schema(schema).parquet(path)
    )


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """Read the validated taxa for downstream stages from JSON Lines or a gate table.

    For JSON Lines input, the catalog's ``species`` is replaced with the name confirmed by the lineage service.
    """
    if not is_json(path):
        return get_validated_taxa(read_dataset(spark, path, schemas.GATE_LOG))
    taxa_df = jsonl_scan(spark, path, schemas.CHECKED_TAXON)
    return taxa_df.withColumns(
        {"species": col("scientificname"), "date_seen": lit(None).cast("timestamp")}
    )


def read_records(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read occurrence records from species files, or from a raw Parquet table if the path ends in ``.parquet``."""
    if path.rstrip("/").endswith(".parquet"):
        return read_dataset(spark, path, schemas.RAW_OCCURRENCE)
    return species_file_scan(spark, path, strict)


def read_layer(
    spark: SparkSession, path: str, layer: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Read polygons from line-delimited GeoJSON or a feature table. Multi-layer tables are filtered to ``layer``."""
    if is_json(path):
        return vector.read_polygons(spark, path, attributes)
    label_schema = schemas.uniform(
        ["layer", *(name.lower() for name in attributes)], schemas.TEXT
    )
    schema = schemas.struct(
        label_schema, feature_id=schemas.LONG, rings=schemas.POLYGONS["rings"].dataType
    )
    return vector.validate_polygons(
        read_dataset(spark, path, schema).filter(coalesce("layer", lit(layer)) == layer)
    )


def read_country_points(spark: SparkSession, path: str) -> DataFrame:
    """Read country label points from line-delimited GeoJSON or a table."""
    return (
        vector.read_points(spark, path)
        if is_json(path)
        else read_dataset(spark, path, schemas.COUNTRY_POINTS)
    )


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each of ``TABLES`` as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def layer(self, name: str) -> DataFrame:
        """Return the polygons of the ``land`` or ``ecoregion`` layer."""
        return self["map_polygons"].filter(col("layer") == name)
