"""Convex hulls of large point sets per key, and the range areas derived from them.

The hull of a set equals the hull of its subsets' hulls. Each partition is therefore pre-aggregated to hull vertices,
and only those are shuffled: even a species with a third of all records shuffles a few dozen points per partition.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from taxaspark.functions.geodesy import equal_area_xy
from taxaspark.functions.geometry import close_ring, point, polygon_wkt, signed_area
from taxaspark.functions.names import species_from_path
from taxaspark.functions.numbers import is_finite, round_half_even
from taxaspark.operators.relational import computed_once
from taxaspark.schemas import LATITUDE, LONG, LONGITUDE, RING, TEXT, struct

MIN_POINTS = 3
TOO_FEW_POINTS = "Insufficient points for convex hull"

_POINTS_PER_MERGE = 200_000


def _turns_left(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Test whether each column of three points makes a left turn. Nearly collinear cases use exact arithmetic."""
    lhs = (x[1] - x[0]) * (y[2] - y[0])
    rhs = (y[1] - y[0]) * (x[2] - x[0])
    is_left_turn = lhs > rhs
    for i in np.flatnonzero(np.abs(lhs - rhs) < 1e-15 * (np.abs(lhs) + np.abs(rhs))):
        (x0, x1, x2), (y0, y1, y2) = map(Fraction, x[:, i]), map(Fraction, y[:, i])
        is_left_turn[i] = (x1 - x0) * (y2 - y0) > (y1 - y0) * (x2 - x0)
    return is_left_turn


def _compute_half_hulls(
    path: np.ndarray, group: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Drop points from each group's sorted path until only left turns remain (vectorized monotone chain, Andrew 1979).

    A hull vertex makes a left turn between any earlier and any later point, so the stride can be doubled to remove
    long concave runs quickly.
    """
    stride = 1
    while True:
        _, starts, group_idx, sizes = np.unique(
            group[path], return_index=True, return_inverse=True, return_counts=True
        )
        first = starts[group_idx]
        last = (starts + sizes - 1)[group_idx]
        idx = np.arange(len(path))
        triples = np.array(
            [np.maximum(idx - stride, first), idx, np.minimum(idx + stride, last)]
        )
        triples = triples[:, (first < idx) & (idx < last)]
        non_convex_idx = triples[1, ~_turns_left(x[path[triples]], y[path[triples]])]
        if stride == 1 and not non_convex_idx.size:
            return path
        path = np.delete(path, non_convex_idx)
        stride = 2 * stride if non_convex_idx.size else 1


def _merge_hull_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge batches into one row per key with its total point count and the hull of all its vertices."""
    keys, counts, vertices = pa.concat_batches(batches).columns
    keys = keys.dictionary_encode(null_encoding="encode")
    key_indices = keys.indices.to_numpy()
    n_keys = len(keys.dictionary)
    points = vertices.flatten()
    group = np.repeat(key_indices, vertices.value_lengths().to_numpy())
    x, y = (points.field(axis).to_numpy() for axis in ("lon", "lat"))

    path = np.lexsort((y, x, group))
    is_duplicate = (
        (np.diff(group[path]) == 0) & (np.diff(x[path]) == 0) & (np.diff(y[path]) == 0)
    )
    path = np.delete(path, np.flatnonzero(is_duplicate))
    lower = _compute_half_hulls(path, group, x, y)
    upper = _compute_half_hulls(path[::-1], group, x, y)
    ring = np.concatenate([lower, upper[~np.isin(upper, lower)]])
    ring = ring[np.argsort(group[ring], kind="stable")]

    totals = np.zeros(n_keys, np.int64)
    np.add.at(totals, key_indices, counts.to_numpy())
    offsets = np.searchsorted(group[ring], np.arange(n_keys + 1))
    hulls = pa.ListArray.from_arrays(offsets, points.take(ring), type=vertices.type)
    return pa.record_batch(
        [keys.dictionary, pa.array(totals), hulls], schema=batches[0].schema
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to hulls, keeping only the partial hulls and a bounded buffer of new points in memory."""
    pending, n_new_points = [], 0
    for batch in batches:
        pending.append(batch)
        n_new_points += len(batch.column("corners").values)
        if n_new_points >= _POINTS_PER_MERGE + len(pending[0].column("corners").values):
            pending = [_merge_hull_batches(pending)]
            n_new_points = 0
    if pending:
        yield _merge_hull_batches(pending)


def as_point_sets(records: DataFrame, key: str) -> DataFrame:
    """Convert each record with finite coordinates to a single-point hull."""
    lat, lon = col(LATITUDE), col(LONGITUDE)
    return records.filter(is_finite(lat) & is_finite(lon)).select(
        key,
        lit(1).cast("long").alias("n_points"),
        array(point(lon, lat)).alias("corners"),
    )


def merge_hulls(parts: DataFrame, key: str) -> DataFrame:
    """Merge partial hulls (``key``, ``n_points``, ``corners``) into one row per key.

    Vertices are ordered counter-clockwise from the lowest longitude and latitude; collinear points on an edge are
    excluded. Hulls are computed in unprojected degrees, without wrapping at the antimeridian.
    """
    schema = struct(**{key: TEXT}, n_points=LONG, corners=RING)
    partial_hulls = parts.select(*schema.names).mapInArrow(_merge_partition, schema)
    return partial_hulls.repartition(key).mapInArrow(_merge_partition, schema)


def compute_convex_hulls(records: DataFrame, key: str) -> DataFrame:
    """Return the number of records with finite coordinates and their convex hull vertices for each ``key``."""
    return merge_hulls(as_point_sets(records, key), key)


def with_range_km2(hulls: DataFrame) -> DataFrame:
    """Add ``range_km2``: the hull area with vertices projected to EPSG:6933, or null for fewer than three points."""
    projected = transform(
        close_ring(col("corners")),
        lambda vertex: point(*equal_area_xy(vertex.lon, vertex.lat)),
    )
    area = round_half_even(F.abs(signed_area(col("projected"))) / 1e6)
    return computed_once(hulls, projected=projected).select(
        *hulls.columns, when(col("n_points") >= MIN_POINTS, area).alias("range_km2")
    )


def compute_range_area(records: DataFrame) -> DataFrame:
    """Compute the convex hull range area for each species file. ``records`` is scanned twice."""
    files = records.select("file_name", "accession").distinct()
    files = files.groupBy("file_name").agg(F.min("accession").alias("accession"))
    return files.join(
        with_range_km2(compute_convex_hulls(records, "file_name")), "file_name", "left"
    ).select(
        "file_name",
        species_from_path(col("file_name")).alias("species"),
        "accession",
        coalesce("n_points", lit(0)).alias("n_points"),
        "range_km2",
        when(col("range_km2").isNull(), TOO_FEW_POINTS).alias("note"),
    )


def has_area() -> Column:
    """Return whether a hull is a polygon rather than a point or a line."""
    return size("corners") >= MIN_POINTS


def hull_wkt() -> Column:
    """Format a hull as a closed WKT polygon."""
    return polygon_wkt(array(close_ring(col("corners"))))


def explode_hull_corners(hulls: DataFrame, key: str) -> DataFrame:
    """Explode hulls into one row per vertex, numbered from 0."""
    return hulls.select(key, posexplode("corners").alias("corner_no", "corner")).select(
        key,
        col("corner_no").cast("long"),
        col("corner.lat").alias(LATITUDE),
        col("corner.lon").alias(LONGITUDE),
    )
