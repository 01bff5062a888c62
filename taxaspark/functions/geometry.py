"""Planar geometry on coordinates in degrees.

A *ring* is an array of ``(lon, lat)`` structs whose last point repeats the first. An *edge* is a struct
``(x1, y1, x2, y2)`` directed from the first point to the second, with longitude as x.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    get,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)


def point(lon: Column, lat: Column) -> Column:
    """Build a ``(lon, lat)`` point struct."""
    return struct(lon.alias("lon"), lat.alias("lat"))


def edge(
    x1: Column | float, y1: Column | float, x2: Column | float, y2: Column | float
) -> Column:
    """Build a directed edge struct."""
    return struct(
        lit(x1).alias("x1"),
        lit(y1).alias("y1"),
        lit(x2).alias("x2"),
        lit(y2).alias("y2"),
    )


def close_ring(vertices: Column) -> Column:
    """Close a ring by appending its first vertex."""
    return concat(vertices, F.slice(vertices, 1, 1))


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring, in order."""
    return transform(
        F.slice(ring, 2, size(ring)),
        lambda end, index: edge(ring[index].lon, ring[index].lat, end.lon, end.lat),
    )


def signed_area(ring: Column) -> Column:
    """Compute the signed area of a ring, positive for counter-clockwise winding.

    Longitudes are taken relative to the first point to preserve precision for small rings. ``ring`` is evaluated many
    times, so pass a column reference rather than a computed expression.
    """
    origin = get(ring, 0).lon
    twice_area = aggregate(
        ring_edges(ring),
        lit(0.0),
        lambda acc, e: acc + ((e.x1 - origin) + (e.x2 - origin)) * (e.y2 - e.y1),
    )
    return twice_area / 2


def edge_endpoints(segment: Column) -> tuple[Column, Column, Column, Column]:
    """Unpack an edge into ``x1``, ``y1``, ``x2`` and ``y2``."""
    return segment["x1"], segment["y1"], segment["x2"], segment["y2"]


def interpolate_lon(segment: Column, lat: Column) -> Column:
    """Return the longitude where the line through an edge crosses a latitude, or null for a horizontal edge."""
    x1, y1, x2, y2 = edge_endpoints(segment)
    return x1 + (x2 - x1) * try_divide(lat - y1, y2 - y1)


def point_orientation(segment: Column, lon: Column, lat: Column) -> Column:
    """Return the cross product: positive if a point is left of a directed edge, negative if right, zero if collinear."""
    x1, y1, x2, y2 = edge_endpoints(segment)
    return (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)


def contains_point(edges: Column, lon: Column, lat: Column) -> Column:
    """Return whether a point is strictly inside the polygon defined by ``edges``. The result is never null.

    Uses ray casting: the point is inside if an eastward ray crosses an odd number of edges and the point is not on
    the boundary.
    """

    def update_parity(inside: Column, segment: Column) -> Column:
        x1, y1, x2, y2 = edge_endpoints(segment)
        orientation = point_orientation(segment, lon, lat)
        return (
            when((y1 - lat) * (y2 - lat) > 0, inside)
            .when((orientation == 0) & ((x1 - lon) * (x2 - lon) <= 0), None)
            .when(
                ((y1 > lat) != (y2 > lat)) & ((orientation > 0) == (y2 > y1)), ~inside
            )
            .otherwise(inside)
        )

    return aggregate(edges, lit(False), update_parity).eqNullSafe(True)


def polygon_wkt(rings: Column) -> Column:
    """Serialize a polygon's shell and holes as WKT, with enough precision to round-trip every coordinate."""

    def format_ring(ring: Column) -> Column:
        points = transform(
            ring, lambda p: concat_ws(" ", p.lon.cast("string"), p.lat.cast("string"))
        )
        return concat(lit("("), array_join(points, ", "), lit(")"))

    return concat(
        lit("POLYGON ("), array_join(transform(rings, format_ring), ", "), lit(")")
    )
