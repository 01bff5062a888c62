"""Compute exact polygon intersection areas by summing over edge pairs with overlapping latitude ranges.

At a given latitude a polygon is a set of intervals, with eastern endpoints on its northward edges and western endpoints
on its southward edges. The overlap length of two such sets is the negated sum, over endpoint pairs (one from each set),
of the product of their directions and the distance the first lies east of the second. Integrating over latitude gives
the area without constructing the intersection geometry, so touching and nested polygons need no special handling.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from taxaspark.functions.geometry import edge, interpolate_lon, point_orientation
from taxaspark.operators.relational import computed_once
from taxaspark.operators.tiles import (
    TILE_KEY,
    explode_edge_tiles,
    join_points_to_polygons,
    extract_polygon_edges,
    build_polygon_tiles,
)
from taxaspark.workspace import prepare_lookup_table, materialize

# Area per square degree as a function of latitude.
Density = Callable[[Column], Column]

_EPSILON_DEGREES = 1e-9
_SEGMENT_FIELDS = ("south", "north", "lon", "slope", "direction")


def _is_horizontal(line: Column) -> Column:
    return line.y1 == line.y2


def _clip_edge_to_segment(line: Column, south: Column, north: Column) -> Column:
    """Clip an edge to a latitude range and return the segment struct used in area calculations."""
    return struct(
        south.alias("south"),
        north.alias("north"),
        interpolate_lon(line, south).alias("lon"),
        try_divide(line.x2 - line.x1, line.y2 - line.y1).alias("slope"),
        signum(line.y2 - line.y1).alias("direction"),
    )


def edges_to_segments(edges: Column) -> Column:
    """Convert an array of edges to segments, dropping horizontal edges because they contribute no area."""
    return transform(
        F.filter(edges, lambda line: ~_is_horizontal(line)),
        lambda line: _clip_edge_to_segment(
            line, least(line.y1, line.y2), greatest(line.y1, line.y2)
        ),
    )


def split_edges_by_band(
    edges: DataFrame, segment_col: str, band_degrees: float
) -> DataFrame:
    """Replace each ``edge`` with one row per latitude ``band`` it crosses, with the clipped segment in ``segment_col``."""
    line, band = col("edge"), col("band")
    south = least(line.y1, line.y2)
    north = greatest(line.y1, line.y2)
    bands = sequence(floor(south / band_degrees), ceil(north / band_degrees) - 1)
    segment = _clip_edge_to_segment(
        line,
        greatest(south, band * band_degrees),
        least(north, (band + 1) * band_degrees),
    )
    crossings = edges.filter(~_is_horizontal(line)).withColumn("band", explode(bands))
    return computed_once(crossings, **{segment_col: segment}).drop("edge")


def clip_segments_to_columns(
    segments: DataFrame, segment_col: str, band_degrees: float, column_degrees: float
) -> DataFrame:
    """Clip one outline's ``split_edges_by_band`` output to longitude columns, closing it per ``band`` and ``column``.

    A geometry then only needs to be joined to segments in the columns it overlaps. All segments further west are
    replaced with vertical segments on the column's borders, whose direction is the running total of theirs. That total
    changes with latitude only where the outline crosses the border, so a fully interior column has just two segments.
    """
    segment = col(segment_col)
    column = col("column")
    north_lon = segment.lon + segment.slope * (segment.north - segment.south)
    columns = sequence(
        floor(segment.lon / column_degrees), floor(north_lon / column_degrees)
    )
    lon_bounds = column * column_degrees, (column + 1) * column_degrees
    crossing_lats = [
        segment.south + try_divide(bound - segment.lon, segment.slope)
        for bound in lon_bounds
    ]
    south = greatest(segment.south, least(*crossing_lats))
    north = least(segment.north, greatest(*crossing_lats))

    def build_segment(*values: Column) -> Column:
        return struct(
            *(
                value.alias(field)
                for value, field in zip(values, _SEGMENT_FIELDS, strict=True)
            )
        ).alias(segment_col)

    clipped_segment = build_segment(
        south,
        north,
        segment.lon + segment.slope * (south - segment.south),
        segment.slope,
        segment.direction,
    )
    exploded_df = segments.withColumn("column", explode(columns)).filter(south < north)
    clipped_df = materialize(exploded_df.select("band", column, clipped_segment))

    endpoints_expr = f"inline(array(({segment_col}.south, {segment_col}.direction), ({segment_col}.north AS south, -{segment_col}.direction AS direction)))"
    band_north = (col("band") + 1) * band_degrees
    eastward_window = Window.partitionBy("band", "south").orderBy(column)
    borders = (
        clipped_df.selectExpr("band", "column", endpoints_expr)
        .filter(col("south") < band_north)
        .groupBy("band", "south", column)
        .agg(F.sum("direction").alias("change"))
        .withColumns(
            {
                "total": F.sum("change").over(eastward_window),
                "next": lead(column).over(eastward_window),
            }
        )
        .filter("total != 0")
        .withColumn(
            "border", explode(sequence(column + 1, coalesce("next", column + 1)))
        )
        .withColumn("side", explode(lit([-1, 0])))
    )
    direction = when(col("side") == 0, col("total")).otherwise(-col("total"))
    vertical_segment = build_segment(
        col("south"), band_north, col("border") * column_degrees, lit(0.0), direction
    )
    return clipped_df.union(
        borders.select("band", col("border") + col("side"), vertical_segment)
    )


def _integrate_trapezoid(
    south: Column,
    north: Column,
    south_width: Column,
    north_width: Column,
    density: Density,
) -> Column:
    """Integrate width times density over latitude, treating both as linear."""
    south_density = density(south)
    north_density = density(north)
    return (
        (north - south)
        * (
            south_width * (2 * south_density + north_density)
            + north_width * (south_density + 2 * north_density)
        )
        / 6
    )


def planar(lat: Column) -> Column:
    """Return a constant density of 1, which gives areas in square degrees."""
    return lit(1.0)


def segment_area_term(segment: Column, density: Density = planar) -> Column:
    """Return a segment's signed contribution to the area of its polygon."""
    north_lon = segment.lon + segment.slope * (segment.north - segment.south)
    return segment.direction * _integrate_trapezoid(
        segment.south, segment.north, segment.lon, north_lon, density
    )


def compute_intersection_area_terms(
    pairs: DataFrame, passthrough_cols: Sequence[str], density: Density = planar
) -> DataFrame:
    """Compute ``shared``, the contribution of segments ``a`` and ``b`` to their two polygons' intersection area."""
    a, b = col("a"), col("b")
    south, north, south_gap, north_gap = map(
        col, ("from_lat", "to_lat", "from_gap", "to_gap")
    )

    def compute_lon_gap(lat: Column) -> Column:
        return (a.lon + a.slope * (lat - a.south)) - (b.lon + b.slope * (lat - b.south))

    overlapping = pairs.filter((a.south < b.north) & (b.south < a.north))
    overlapping = overlapping.withColumns(
        {"from_lat": greatest(a.south, b.south), "to_lat": least(a.north, b.north)}
    )
    overlapping = overlapping.withColumns(
        {"from_gap": compute_lon_gap(south), "to_gap": compute_lon_gap(north)}
    )
    crossing_lat = south + (north - south) * south_gap / (south_gap - north_gap)
    zero = lit(0.0)
    area = (
        when((south_gap <= 0) & (north_gap <= 0), zero)
        .when(
            south_gap < 0,
            _integrate_trapezoid(crossing_lat, north, zero, north_gap, density),
        )
        .when(
            north_gap < 0,
            _integrate_trapezoid(south, crossing_lat, south_gap, zero, density),
        )
        .otherwise(_integrate_trapezoid(south, north, south_gap, north_gap, density))
    )
    return overlapping.select(
        *passthrough_cols, (-a.direction * b.direction * area).alias("shared")
    )


def compute_union_edges(
    polygons: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return ``union_id`` and ``edge`` for the outlines of polygon unions, so overlapping areas are counted once.

    ``members`` maps each ``feature_id`` to any number of ``union_id`` values; by default all polygons form one union.
    Edges are split where they intersect another polygon's outline. A sub-edge is dropped if another polygon in the
    union covers its outer side, or if it duplicates the outline of one with a lower id.
    """
    tiles = prepare_lookup_table(build_polygon_tiles(polygons))
    edges = extract_polygon_edges(polygons).withColumnRenamed("feature_id", "owner")
    line, other = col("edge"), col("other")

    start_side = point_orientation(other, line.x1, line.y1)
    end_side = point_orientation(other, line.x2, line.y2)
    intersects_line = (
        point_orientation(line, other.x1, other.y1)
        * point_orientation(line, other.x2, other.y2)
        <= 0
    )
    intersections = (
        explode_edge_tiles(edges)
        .join(tiles, TILE_KEY)
        .filter(col("owner") != col("feature_id"))
        .select("owner", "edge", explode("edges").alias("other"))
        .filter((start_side * end_side < 0) & intersects_line)
        .groupBy("owner", "edge")
        .agg(collect_set(start_side / (start_side - end_side)).alias("cuts"))
    )

    def interpolate_point(fraction: Column) -> tuple[Column, Column]:
        return tuple(
            when(fraction == 1, end).otherwise(start + (end - start) * fraction)
            for start, end in ((line.x1, line.x2), (line.y1, line.y2))
        )

    endpoints = lit([0.0, 1.0])
    split_fractions = sort_array(coalesce(array_union("cuts", endpoints), endpoints))
    sub_edges = edges.join(intersections, ["owner", "edge"], "left").withColumn(
        "stops", split_fractions
    )
    sub_edges = sub_edges.select(
        "*", posexplode(F.slice("stops", 2, size("stops"))).alias("part_no", "stop")
    )
    sub_edge = edge(
        *interpolate_point(col("stops")[col("part_no")]),
        *interpolate_point(col("stop")),
    )
    sub_edges = materialize(
        sub_edges.select("owner", sub_edge.alias("edge")).filter(~_is_horizontal(line))
    )

    # The polygon's exterior is east of a northward edge.
    probes = sub_edges.withColumn("outward", explode(lit([-1, 1])))
    lon = (line.x1 + line.x2) / 2 + col("outward") * signum(
        line.y2 - line.y1
    ) * _EPSILON_DEGREES
    can_cover = expr("feature_id < owner OR (feature_id > owner AND outward = 1)")
    covered_edges = join_points_to_polygons(
        probes, tiles, lon, (line.y1 + line.y2) / 2, can_cover
    )
    members = (
        polygons.select("feature_id", lit(0).alias("union_id"))
        if members is None
        else members
    )
    sub_edge = ["union_id", "owner", "edge"]
    outlines = sub_edges.join(members.withColumnRenamed("feature_id", "owner"), "owner")
    return outlines.join(
        covered_edges.join(members, "feature_id").select(*sub_edge),
        sub_edge,
        "left_anti",
    ).select("union_id", "edge")
