"""Split polygon layers into map tiles, so that spatial predicates become equi-joins.

A continent's boundary is too large to replicate for every point. After tiling, a point is tested against only the few
edges that intersect its tile, and the test is still exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    when,
)

from taxaspark.functions.geometry import (
    edge,
    contains_point,
    interpolate_lon,
    ring_edges,
    signed_area,
)
from taxaspark.functions.numbers import clamp
from taxaspark.operators.relational import (
    computed_once,
    span,
    repartition_by_keys,
    get_task_count,
)

# A power of two, so that dividing a coordinate by it is exact. Smaller tiles suit more detailed boundaries.
TILE_DEGREES = 1.0
TILE_KEY = ["tile_row", "tile_col"]

_MARGIN_DEGREES = 1e-9
_OUT_OF_BOUNDS_DEGREES = 1000.0


def tile_index(degrees: Column) -> Column:
    """Return the tile row of a latitude, or the tile column of a longitude."""
    return floor(degrees / TILE_DEGREES)


def point_tile_key(lon: Column, lat: Column) -> dict[str, Column]:
    """Return the tile join key columns for a point."""
    return {"tile_row": tile_index(lat), "tile_col": tile_index(lon)}


def explode_box_tiles(boxes: DataFrame) -> DataFrame:
    """Explode each bounding box (``west``, ``east``, ``south``, ``north``) into one row per tile it intersects."""
    tile_rows = sequence(tile_index(col("south")), tile_index(col("north")))
    tile_cols = sequence(tile_index(col("west")), tile_index(col("east")))
    return boxes.withColumn("tile_row", explode(tile_rows)).withColumn(
        "tile_col", explode(tile_cols)
    )


def split_boxes_at_antimeridian(boxes: DataFrame) -> DataFrame:
    """Split boxes at the antimeridian. The part beyond it wraps around, offset by ``shift`` degrees."""
    west = col("west") + col("shift")
    east = col("east") + col("shift")
    return (
        boxes.withColumn("shift", explode(lit([-360.0, 0.0, 360.0])))
        .filter((west <= 180) & (east >= -180))
        .withColumns(
            {"west": greatest(west, lit(-180.0)), "east": least(east, lit(180.0))}
        )
    )


def extract_polygon_edges(polygons: DataFrame) -> DataFrame:
    """Return ``feature_id`` and ``edge`` for every polygon edge, oriented with the interior on its left."""
    rings = polygons.select("feature_id", posexplode("rings").alias("ring_no", "ring"))
    rings = repartition_by_keys(rings, "feature_id", "ring_no")
    is_shell = col("ring_no") == 0
    ring = col("ring")
    rings = computed_once(
        rings,
        ring=when((signed_area(ring) > 0) == is_shell, ring).otherwise(reverse(ring)),
    )
    return rings.select("feature_id", explode(ring_edges(ring)).alias("edge"))


def explode_edge_tiles(edges: DataFrame) -> DataFrame:
    """Return one row per ``edge`` and tile it intersects; ``is_first`` marks its westernmost tile in each tile row."""
    segment = col("edge")
    tile_row = col("tile_row")
    south = least(segment.y1, segment.y2)
    north = greatest(segment.y1, segment.y2)
    entry_lon = coalesce(
        interpolate_lon(segment, clamp(tile_row * TILE_DEGREES, south, north)),
        segment.x1,
    )
    exit_lon = coalesce(
        interpolate_lon(segment, clamp((tile_row + 1) * TILE_DEGREES, south, north)),
        segment.x2,
    )
    west = least(entry_lon, exit_lon) - _MARGIN_DEGREES
    east = greatest(entry_lon, exit_lon) + _MARGIN_DEGREES
    return (
        edges.withColumn(
            "tile_row", explode(sequence(tile_index(south), tile_index(north)))
        )
        .select(
            "*",
            posexplode(sequence(tile_index(west), tile_index(east))).alias(
                "offset", "tile_col"
            ),
        )
        .withColumn("is_first", col("offset") == 0)
        .drop("offset")
    )


def build_polygon_tiles(polygons: DataFrame) -> DataFrame:
    """Return ``feature_id``, the tile key and ``edges`` for every tile that intersects a polygon.

    For a point in the tile, ``contains_point(edges, ...)`` gives the same result as for the whole polygon. An eastward
    ray also crosses edges outside the tile, but only the parity of those crossings matters. That parity is known at the
    top of the tile and changes only at latitudes where the tile's edges connect to outside edges. The outside edges
    are therefore replaced with a few vertical proxy edges placed out of bounds. An interior tile has just one of them.
    """
    segment = col("edge")
    tile_row = col("tile_row")
    tile_col = col("tile_col")

    def proxy_edge(top_lat: Column | float) -> Column:
        return edge(
            _OUT_OF_BOUNDS_DEGREES,
            -_OUT_OF_BOUNDS_DEGREES,
            _OUT_OF_BOUNDS_DEGREES,
            top_lat,
        )

    def endpoint_proxy_edge(lon: Column, lat: Column) -> Column:
        return when(
            (tile_index(lon) > tile_col) & (tile_index(lat) == tile_row),
            proxy_edge(lat),
        )

    crosses_top = (tile_index(segment.y1) > tile_row) != (
        tile_index(segment.y2) > tile_row
    )
    tile_edges = array(
        segment,
        endpoint_proxy_edge(segment.x1, segment.y1),
        endpoint_proxy_edge(segment.x2, segment.y2),
    )
    boundary_tiles = (
        explode_edge_tiles(extract_polygon_edges(polygons))
        .repartition(get_task_count(polygons), "tile_row")
        .groupBy("feature_id", *TILE_KEY)
        .agg(
            flatten(collect_list(tile_edges)).alias("edges"),
            count_if(col("is_first") & crosses_top).alias("top_crossings"),
        )
    )
    east_to_west_window = Window.partitionBy("tile_row", "feature_id").orderBy(
        tile_col.desc()
    )
    boundary_tiles = boundary_tiles.select(
        "*",
        (
            (F.sum("top_crossings").over(east_to_west_window) - col("top_crossings"))
            % 2
            == 1
        ).alias("odd_beyond"),
        lag(tile_col).over(east_to_west_window).alias("next_col"),
    )
    last_fill_col = when(col("odd_beyond"), col("next_col") - 1).otherwise(tile_col)
    parity_edges = array(when(col("odd_beyond"), proxy_edge(_OUT_OF_BOUNDS_DEGREES)))
    return boundary_tiles.select(
        "*", posexplode(span(tile_col, last_fill_col)).alias("offset", "filled_col")
    ).select(
        "feature_id",
        "tile_row",
        col("filled_col").alias("tile_col"),
        when(col("offset") == 0, array_compact(concat("edges", parity_edges)))
        .otherwise(parity_edges)
        .alias("edges"),
    )


def join_points_to_polygons(
    points: DataFrame,
    tiles: DataFrame,
    lon: Column,
    lat: Column,
    pair_filter: Column | bool = True,
) -> DataFrame:
    """Join each point to the polygons in ``tiles`` that strictly contain it, testing only ``pair_filter`` matches."""
    candidates = (
        points.withColumns(point_tile_key(lon, lat))
        .join(tiles, TILE_KEY)
        .filter(lit(pair_filter))
    )
    return candidates.filter(contains_point(col("edges"), lon, lat)).drop(
        *TILE_KEY, "edges"
    )
