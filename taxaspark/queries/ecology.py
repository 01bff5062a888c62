"""Queries that derive species ranges, diversity and niches from the annotated records."""

from pyspark.sql import DataFrame, SparkSession

from taxaspark.operators import diversity, hulls, niches, proximity, ranges
from taxaspark.sources.datasets import DataFolder
from taxaspark.sources.jsonl import jsonl_sink
from taxaspark.workspace import scratch_path


def _read_annotated_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["annotated_occurrences"]


def range_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each species' convex hull as WKT, and return its vertices."""
    species_hulls = ranges.species_hulls(_read_annotated_occurrences(spark, data_dir))
    jsonl_sink(
        species_hulls.select("species", hulls.hull_wkt().alias("wkt")),
        scratch_path(spark, "hulls"),
    )
    return hulls.explode_hull_corners(species_hulls, "species")


def range_on_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total area and land area of each species' convex hull."""
    species_hulls = ranges.species_hulls(_read_annotated_occurrences(spark, data_dir))
    return ranges.range_on_land(
        species_hulls, DataFolder(spark, data_dir).layer("land")
    )


def congener_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull overlap between species in the same genus."""
    return ranges.congener_range_overlap(
        ranges.species_hulls(_read_annotated_occurrences(spark, data_dir))
    )


def isolated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each location to its nearest neighbour of the same species."""
    return proximity.find_isolated_records(_read_annotated_occurrences(spark, data_dir))


def population_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each species' locations into populations using single linkage with a 10 km threshold."""
    return proximity.cluster_populations(_read_annotated_occurrences(spark, data_dir))


def richness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness and range-weighted endemism on a half-degree grid."""
    return diversity.richness_grid(_read_annotated_occurrences(spark, data_dir))


def priority_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 grid cells to maximize species coverage."""
    return diversity.priority_cells(_read_annotated_occurrences(spark, data_dir))


def ecoregion_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report species richness, endemics and the most recorded species per ecoregion."""
    return diversity.ecoregion_richness(_read_annotated_occurrences(spark, data_dir))


def ecoregion_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between ecoregions based on shared species."""
    return diversity.ecoregion_similarity(_read_annotated_occurrences(spark, data_dir))


def congener_niche_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature and precipitation niche overlap between species in the same genus."""
    return niches.compute_congener_niche_overlap(
        _read_annotated_occurrences(spark, data_dir)
    )


def climate_envelope_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raster cells within each accession's observed temperature and precipitation envelope."""
    return niches.count_climate_envelope_cells(
        _read_annotated_occurrences(spark, data_dir),
        DataFolder(spark, data_dir)["climate_cells"],
    )
