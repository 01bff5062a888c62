"""Distances between the locations of a species, without an all-pairs comparison.

Locations are bucketed into cubes in Earth-centred coordinates, so the poles and antimeridian need no special handling.
A chord is never longer than its great-circle arc, so a cube search finds every location within that surface distance.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from taxaspark.functions.geodesy import (
    SPHERE_RADIUS_M,
    haversine_m,
    sphere_xyz,
    z_order,
)
from taxaspark.operators.components import connected_components
from taxaspark.operators.ranges import located
from taxaspark.operators.relational import salted_join, get_task_count, union_all
from taxaspark.schemas import LATITUDE, LONGITUDE
from taxaspark.workspace import prepare_lookup_table, materialize, materialize_measured

OUTLIER_DISTANCE_M = 1_000_000.0
POPULATION_STEP_M = 10_000.0

_LOCATION_KEY = ["species", LATITUDE, LONGITUDE]
_AXES = ("x", "y", "z")
_TOLERANCE_M = 1e-6
# Cube size shrinks by this factor at each finer level.
_REFINEMENT_FACTOR = 4
_FINEST_LEVEL = 16
_MAX_DIRECT_COMPARISONS = 1024


def get_distinct_locations(records: DataFrame) -> DataFrame:
    """Return the distinct locations of each species, with Cartesian coordinates ``x``, ``y`` and ``z``."""
    locations = located(records).select(*_LOCATION_KEY).distinct()
    return locations.withColumns(sphere_xyz(col(LATITUDE), col(LONGITUDE)))


def _position() -> Column:
    return struct(col(LATITUDE).alias("lat"), col(LONGITUDE).alias("lon"))


def _distance_m(a: Column, b: Column) -> Column:
    return haversine_m(a.lat, a.lon, b.lat, b.lon)


def _cube_index(size: Column | float) -> Column:
    return struct(*(floor(col(axis) / size).alias(axis) for axis in _AXES))


def _explode_cubes_in_bounds(
    rows: DataFrame, bounds: dict[str, tuple[Column, Column]], size: Column | float
) -> DataFrame:
    """Explode each row into one row per ``cube`` that overlaps its bounds on every axis."""
    indexes = [
        explode(sequence(floor(low / size), floor(high / size))).alias(f"cube_{axis}")
        for axis, (low, high) in bounds.items()
    ]
    cube = struct(*(col(f"cube_{axis}").alias(axis) for axis in _AXES))
    return rows.select("*", *indexes).select(*rows.columns, cube.alias("cube"))


def find_isolated_records(
    records: DataFrame, outlier_distance_m: float = OUTLIER_DISTANCE_M
) -> DataFrame:
    """Compute each location's exact nearest-neighbour distance within its species, at any range, and flag outliers.

    Adjacent locations on a Z-order curve give an upper bound, and each location searches cubes of about that size.
    Only a few locations per cube can have a bound that large, so the cost per location stays low even in dense areas.
    A salted join splits the very large cube searched by an isolated location across many tasks.
    """
    locations = materialize(
        get_distinct_locations(records).withColumn(
            "curve", z_order(col(LATITUDE), col(LONGITUDE))
        )
    )
    # Range partitioning splits a skewed species across partitions, which only loosens the bounds at their boundaries.
    partitioned = locations.repartitionByRange(
        get_task_count(locations), "species", "curve"
    )
    curve_window = Window.partitionBy("slice", "species").orderBy(
        "curve", LATITUDE, LONGITUDE
    )
    position = col("here")
    upper_bound = col("bound")
    max_distance = lit(math.pi * SPHERE_RADIUS_M)
    bounded = materialize(
        partitioned.withColumns({"slice": spark_partition_id(), "here": _position()})
        .withColumns(
            {
                "before": lag(position).over(curve_window),
                "after": lead(position).over(curve_window),
            }
        )
        .withColumn(
            "bound",
            least(
                _distance_m(position, col("before")),
                _distance_m(position, col("after")),
                max_distance,
            ),
        )
        .select(
            "species",
            "here",
            *_AXES,
            upper_bound,
            ceil(
                log(float(_REFINEMENT_FACTOR), 2 * (upper_bound + _TOLERANCE_M))
            ).alias("level"),
        )
    )

    cube_size = F.pow(lit(_REFINEMENT_FACTOR), "level")
    search_radius = upper_bound + _TOLERANCE_M
    probes = _explode_cubes_in_bounds(
        bounded,
        {
            axis: (col(axis) - search_radius, col(axis) + search_radius)
            for axis in _AXES
        },
        cube_size,
    )
    levels = prepare_lookup_table(bounded.select("species", "level").distinct())
    candidates = bounded.drop("level").join(levels, "species")
    candidates = candidates.select(
        "species",
        "level",
        _cube_index(cube_size).alias("cube"),
        position.alias("there"),
    )
    nearest_distance = F.min(
        when(position != col("there"), _distance_m(position, col("there")))
    )
    return (
        salted_join(
            probes.select("species", "level", "cube", "here"),
            candidates,
            ["species", "level", "cube"],
            ["there"],
        )
        .groupBy("species", position.lat.alias(LATITUDE), position.lon.alias(LONGITUDE))
        .agg(
            nearest_distance.alias("nearest_m"),
            (nearest_distance > outlier_distance_m)
            .eqNullSafe(True)
            .alias("is_outlier"),
        )
    )


def _compute_bounding_boxes(locations: DataFrame, size: float) -> DataFrame:
    """Return the bounding ``box`` per species and cube, with its location count and a representative location."""
    extent_aggs = [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in _AXES
        for name, agg_func in (("min", F.min), ("max", F.max))
    ]
    boxes = locations.groupBy(
        "species",
        "cell",
        _cube_index(size * _REFINEMENT_FACTOR).alias("parent"),
        _cube_index(size).alias("cube"),
    ).agg(
        count("*").alias("n_places"),
        F.min(LATITUDE).alias("lat"),
        min_by(LONGITUDE, LATITUDE).alias("lon"),
        *extent_aggs,
    )
    return boxes.select(
        "species",
        "parent",
        struct(*boxes.drop("species", "parent").columns).alias("box"),
    )


def _expand_box_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Expand each pair of boxes ``a`` and ``b`` into all pairs of their children in ``parts``, joined on ``parent``."""
    for side in ("a", "b"):
        keyed = pairs.withColumn("parent", col(side)["cube"]).drop(side)
        pairs = keyed.join(
            parts.withColumnRenamed("box", side), ["species", "parent"]
        ).drop("parent")
    return pairs


def _find_linked_cells(
    locations: DataFrame, step_m: float, chord: float, cell_size: float
) -> DataFrame:
    """Return the pairs of cells linked by two locations at most ``step_m`` apart.

    A pair of boxes is linked if their representative locations are close enough, and pruned if the boxes are too far
    apart. Remaining pairs are compared point by point if they are small, and are otherwise subdivided and rechecked.
    At the finest level, all remaining pairs are compared point by point.
    """
    a, b, box = col("a"), col("b"), col("box")
    gaps = [
        greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            lit(0.0),
        )
        for axis in _AXES
    ]
    search_radius = chord + _TOLERANCE_M
    within_radius = sum(gap * gap for gap in gaps) <= search_radius**2
    is_linked = _distance_m(a, b) <= step_m
    link_columns = ["species", a.cell.alias("cell_a"), b.cell.alias("cell_b")]

    boxes = _compute_bounding_boxes(locations, cell_size)
    search_bounds = {
        axis: (box[f"min_{axis}"] - search_radius, box[f"max_{axis}"] + search_radius)
        for axis in _AXES
    }
    probes = _explode_cubes_in_bounds(
        boxes, search_bounds, cell_size * _REFINEMENT_FACTOR
    ).select("species", "cube", box.alias("a"))
    pairs = (
        probes.join(boxes.toDF("species", "cube", "b"), ["species", "cube"])
        .filter(a.cell < b.cell)
        .drop("cube")
    )

    links = []
    for level in range(_FINEST_LEVEL):
        cube_size = cell_size / _REFINEMENT_FACTOR**level
        max_comparisons = (
            _MAX_DIRECT_COMPARISONS if level < _FINEST_LEVEL - 1 else math.inf
        )
        needs_split = a.n_places.cast("double") * b.n_places > max_comparisons
        pairs, metrics = materialize_measured(
            pairs.filter(within_radius), crowded=count_if(needs_split & ~is_linked)
        )
        links.append(pairs.filter(is_linked).select(*link_columns))
        unresolved = (
            pairs.filter(~is_linked)
            .select(*link_columns, a, b)
            .join(links[-1], links[-1].columns, "left_anti")
        )
        unresolved = unresolved.select("species", a, b)

        point_box = struct(
            "cell", col(LATITUDE).alias("lat"), col(LONGITUDE).alias("lon")
        )
        point_boxes = locations.select(
            "species", _cube_index(cube_size).alias("parent"), point_box.alias("box")
        )
        links.append(
            _expand_box_pairs(unresolved.filter(~needs_split), point_boxes)
            .filter(is_linked)
            .select(*link_columns)
        )
        if not metrics["crowded"]:
            break
        pairs = _expand_box_pairs(
            unresolved.filter(needs_split),
            _compute_bounding_boxes(locations, cube_size / _REFINEMENT_FACTOR),
        )
    return union_all(*links).distinct()


def cluster_populations(
    records: DataFrame, step_m: float = POPULATION_STEP_M
) -> DataFrame:
    """Cluster each species' locations into populations by single linkage, with links of at most ``step_m``.

    Cells are sized so that all locations in one are within ``step_m`` of each other, so one node per cell is enough.
    """
    chord = 2 * SPHERE_RADIUS_M * math.sin(step_m / (2 * SPHERE_RADIUS_M))
    cell_size = (chord - _TOLERANCE_M) / math.sqrt(3)
    locations = materialize(
        get_distinct_locations(records).withColumn("cell", _cube_index(cell_size))
    )

    def node_id(cell_column: str) -> Column:
        return concat_ws(" ", *(col(cell_column)[axis] for axis in _AXES), "species")

    links = _find_linked_cells(locations, step_m, chord, cell_size)
    components = connected_components(
        links.select(
            col("species").alias("scope"),
            node_id("cell_a").alias("src"),
            node_id("cell_b").alias("dst"),
        )
    )
    members = locations.withColumn("node", node_id("cell")).join(
        components, "node", "left"
    )
    members = materialize(
        members.select(
            *_LOCATION_KEY, coalesce("component", "node").alias("population")
        )
    )
    populations = members.groupBy("population").agg(
        F.min(_position()).alias("anchor"), count("*").alias("n_places")
    )
    return members.join(prepare_lookup_table(populations), "population").select(
        *_LOCATION_KEY,
        col("anchor.lat").alias("anchor_lat"),
        col("anchor.lon").alias("anchor_lon"),
        "n_places",
    )
