"""Read vector layers from newline-delimited GeoJSON, as exported by ``ogr2ogr -f GeoJSONSeq``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    flatten,
    forall,
    from_json,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from taxaspark import schemas
from taxaspark.functions.geodesy import is_valid_coordinate
from taxaspark.functions.geometry import point, signed_area
from taxaspark.operators.relational import computed_once

# CRS identifiers for WGS84 coordinates in degrees.
WGS84_NAMES = (
    "EPSG:4326",
    "urn:ogc:def:crs:EPSG::4326",
    "urn:ogc:def:crs:OGC:1.3:CRS84",
    "OGC:CRS84",
)


def validate_rows(
    df: DataFrame, condition: Column, error_message: str, error_detail: Column
) -> DataFrame:
    """Return all rows unchanged, failing the job on the first row where ``condition`` is false or null."""
    message = concat_ws(": ", lit(error_message), error_detail.cast("string"))
    return df.filter(assert_true(condition, message).isNull())


def _read_features(
    spark: SparkSession, path: str, attributes: Sequence[str], geom_types: Sequence[str]
) -> DataFrame:
    string_type = schemas.TEXT
    feature_schema = schemas.struct(
        id=string_type,
        crs=schemas.struct(properties=schemas.struct(name=string_type)),
        properties=schemas.uniform(attributes, string_type),
        geometry=schemas.struct(type=string_type, coordinates=string_type),
    )
    df = spark.read.schema(feature_schema).json(path, mode="FAILFAST")
    # GeoJSON defaults to WGS84 when no CRS is declared.
    crs = coalesce("crs.properties.name", lit(WGS84_NAMES[0]))
    df = validate_rows(df, crs.isin(*WGS84_NAMES), "The layer is not in EPSG:4326", crs)
    geom_type = col("geometry.type")
    return validate_rows(
        df.filter(geom_type.isNotNull()),
        geom_type.isin(*geom_types),
        "Unexpected geometry",
        geom_type,
    )


def validate_polygons(polygons: DataFrame) -> DataFrame:
    """Fail the job if a polygon has an unclosed ring or an invalid latitude or longitude."""
    has_valid_coords = forall(
        flatten("rings"), lambda vertex: is_valid_coordinate(vertex.lat, vertex.lon)
    )
    is_closed = forall(
        "rings", lambda ring: (size(ring) >= 4) & (ring[0] == element_at(ring, -1))
    )
    polygons = validate_rows(
        polygons, has_valid_coords, "A feature is not in EPSG:4326", col("feature_id")
    )
    return validate_rows(polygons, is_closed, "A ring is not closed", col("feature_id"))


def with_bounds(polygons: DataFrame) -> DataFrame:
    """Add the bounding box of each polygon's exterior ring."""
    shell = col("rings")[0]
    bound_funcs = {"min": array_min, "max": array_max}
    return polygons.withColumns(
        {
            f"{name}_{axis}": func(shell[axis])
            for axis in ("lon", "lat")
            for name, func in bound_funcs.items()
        }
    )


def with_measures(polygons: DataFrame) -> DataFrame:
    """Add ``n_holes``, ``n_points`` and the planar ``area_deg2`` of each polygon."""
    areas = transform(
        "rings",
        lambda ring, index: F.abs(signed_area(ring))
        * when(index == 0, 1).otherwise(-1),
    )
    return polygons.withColumns(
        {
            "n_holes": (size("rings") - 1).cast("long"),
            "n_points": size(flatten("rings")).cast("long"),
            "area_deg2": aggregate(areas, lit(0.0), lambda acc, area: acc + area),
        }
    )


def read_polygons(
    spark: SparkSession, path: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Read one row per polygon: ``feature_id``, ``attributes`` with lowercased names, ``rings`` and a bounding box.

    A polygon keeps its source id if it is an integer; other polygons and multipolygon parts get a content hash. The
    job fails on a CRS other than WGS84, out-of-range coordinates or unclosed rings.
    """
    is_polygon = col("geometry.type") == "Polygon"
    coordinates = col("geometry.coordinates")
    multipolygon_json = when(
        is_polygon, concat(lit("["), coordinates, lit("]"))
    ).otherwise(coordinates)
    parts = from_json(
        multipolygon_json, "array<array<array<array<double>>>>", {"mode": "FAILFAST"}
    )
    attribute_cols = [
        col("properties")[name].alias(name.lower()) for name in attributes
    ]
    polygons = computed_once(
        _read_features(spark, path, attributes, ("Polygon", "MultiPolygon")).withColumn(
            "part", explode_outer(parts)
        ),
        feature_id=coalesce(
            when(is_polygon, col("id").try_cast("long")),
            xxhash64("id", "properties", "part"),
        ),
        rings=transform(
            "part",
            lambda ring: transform(ring, lambda coords: point(coords[0], coords[1])),
        ),
    ).select("feature_id", *attribute_cols, "rings")
    return with_bounds(validate_polygons(polygons))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``lat`` and ``lon`` of each feature in a point layer."""
    coords = from_json("geometry.coordinates", "array<double>", {"mode": "FAILFAST"})
    df = computed_once(
        _read_features(spark, path, (), ("Point",)), lon=coords[0], lat=coords[1]
    ).select("lat", "lon")
    return validate_rows(
        df,
        is_valid_coordinate(col("lat"), col("lon")),
        "A point is not in EPSG:4326",
        struct("*"),
    )
