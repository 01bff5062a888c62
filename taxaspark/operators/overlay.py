"""Spatial joins and area overlap between site buffers and polygons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from taxaspark.functions.geometry import edge, contains_point, interpolate_lon
from taxaspark.functions.numbers import clamp
from taxaspark.operators.areas import (
    segment_area_term,
    split_edges_by_band,
    compute_intersection_area_terms,
    compute_union_edges,
)
from taxaspark.operators.buffers import buffer_boxes, buffer_slabs, reach_at
from taxaspark.operators.relational import (
    unpivot_values,
    computed_once,
    repartition_by_keys,
    union_all,
)
from taxaspark.operators.tiles import (
    TILE_KEY,
    extract_polygon_edges,
    build_polygon_tiles,
    tile_index,
    explode_box_tiles,
)
from taxaspark.schemas import LATITUDE, LONGITUDE, LOCATION_COLUMNS
from taxaspark.workspace import prepare_lookup_scan, prepare_lookup_table, materialize

# Output field -> attribute of the ecoregion layer.
ECOREGION_FIELDS = {"realm": "realm", "biome": "biome_name", "ecoregion": "eco_name"}
OCCUPIED_SHARE = 0.33

# Roughly the length of a boundary edge, so that a slab is joined to few edges outside its latitude range.
_BAND_DEGREES = 1 / 32


def _find_candidate_polygons(
    sites: DataFrame, polygons: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``holds_site`` and the ``near_edges`` overlapping the buffer's bounding box per site, polygon and tile."""
    lat, lon = col(LATITUDE), col(LONGITUDE)
    is_site_tile = (col("tile_row") == tile_index(lat)) & (
        col("tile_col") == tile_index(lon)
    )
    near_edges_sql = """filter(edges, e -> least(e.x1, e.x2) <= east AND greatest(e.x1, e.x2) >= west
        AND least(e.y1, e.y2) <= north AND greatest(e.y1, e.y2) >= south)"""
    candidates = computed_once(
        explode_box_tiles(buffer_boxes(sites)).join(
            prepare_lookup_table(build_polygon_tiles(polygons)), TILE_KEY
        ),
        holds_site=is_site_tile & contains_point(col("edges"), lon, lat),
        near_edges=expr(near_edges_sql),
    )
    filtered = candidates.filter("holds_site OR size(near_edges) > 0")
    site_cols = dict.fromkeys([*key_cols, LATITUDE, "radius_m"])
    return filtered.select(
        *site_cols, "centre_lon", "feature_id", "holds_site", "near_edges"
    )


def find_buffer_intersections(
    sites: DataFrame, polygons: DataFrame, key_cols: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Return each site's ``key_cols`` with every ``feature_id`` its buffer intersects, in one or more rows per pair.

    A buffer intersects a polygon if the polygon contains the site, which sets ``holds_site`` in one of the rows, or if
    the boundary intersects one of its slabs, which sets ``is_near_outline``. Most sites are far from any boundary and
    are resolved without building their buffer.
    """
    segment = col("edge")
    contains_site = col("holds_site")
    south = greatest(least(segment.y1, segment.y2), col("bottom_lat"))
    north = least(greatest(segment.y1, segment.y2), col("top_lat"))
    slabs = buffer_slabs(
        _find_candidate_polygons(sites, polygons, key_cols), first_only=contains_site
    )
    slab_edges = computed_once(
        slabs.withColumn("edge", explode_outer("near_edges")).filter(
            contains_site | (south <= north)
        ),
        south_offset=coalesce(interpolate_lon(segment, south), segment.x1)
        - col("centre_lon"),
        north_offset=coalesce(interpolate_lon(segment, north), segment.x2)
        - col("centre_lon"),
        south_reach=reach_at(south),
        north_reach=reach_at(north),
    )
    is_east_of_slab = expr("south_offset > south_reach AND north_offset > north_reach")
    is_west_of_slab = expr(
        "south_offset < -south_reach AND north_offset < -north_reach"
    )
    intersections = slab_edges.filter(
        contains_site | ~(is_east_of_slab | is_west_of_slab)
    )
    return intersections.select(
        *key_cols,
        "radius_m",
        "feature_id",
        contains_site,
        segment.isNotNull().alias("is_near_outline")
    )


def _count_polygons() -> Column:
    return size(collect_set("feature_id")).cast("long").alias("n_polygons")


def overlay_regions(
    sites: DataFrame,
    regions: DataFrame,
    fields: Mapping[str, str] = ECOREGION_FIELDS,
    key_cols: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Collect the sorted distinct names of each field for every site whose buffer intersects or touches a region.

    ``key_cols`` identify the site, and the result is partitioned by them.
    """
    name_cols = [
        col(attribute).cast("string").alias(field)
        for field, attribute in fields.items()
    ]
    intersections = find_buffer_intersections(sites, regions, key_cols).join(
        prepare_lookup_scan(regions.select("feature_id", *name_cols)), "feature_id"
    )
    return intersections.groupBy(*key_cols).agg(
        _count_polygons(),
        *(sort_array(collect_set(field)).alias(field) for field in fields)
    )


def find_near_misses(sites: DataFrame, polygons: DataFrame) -> DataFrame:
    """Find sites not strictly inside any polygon whose buffer intersects one, with the lowest such ``feature_id``."""
    site_matches = (
        find_buffer_intersections(sites, polygons)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.min("feature_id").alias("feature_id"),
            _count_polygons(),
            bool_or("holds_site").alias("is_held"),
        )
    )
    return site_matches.filter(~col("is_held")).drop("is_held")


def _find_region_intersections(sites: DataFrame, regions: DataFrame) -> DataFrame:
    pairs = find_buffer_intersections(sites, regions).groupBy(
        *LOCATION_COLUMNS, "radius_m", "feature_id"
    )
    return materialize(pairs.agg(bool_or("is_near_outline").alias("is_near_outline")))


def _with_overlap_share(
    intersections: DataFrame, edges: DataFrame, join_key: str
) -> DataFrame:
    """Add ``share``: the fraction of each site's buffer area enclosed by the ``edges`` with the same ``join_key``."""
    pair_cols = [*LOCATION_COLUMNS, "radius_m", join_key]
    # A buffer with no boundary nearby is fully contained in its polygon, so its area calculation can be skipped.
    near_boundary = intersections.filter("is_near_outline").select(
        *pair_cols, lit(True).alias("has_buffer")
    )
    centre = col("centre_lon")
    top = col("top_lat")
    bottom = col("bottom_lat")
    sides = array(
        edge(centre + col("bottom_reach"), bottom, centre + col("top_reach"), top),
        edge(centre - col("top_reach"), top, centre - col("bottom_reach"), bottom),
    )
    slabs = buffer_slabs(buffer_boxes(repartition_by_keys(near_boundary, *pair_cols)))
    buffer_edges = slabs.select(
        *pair_cols,
        (centre == col(LONGITUDE)).alias("is_unshifted"),
        explode(sides).alias("edge")
    )
    buffer_segments = split_edges_by_band(buffer_edges, "a", _BAND_DEGREES)
    polygon_segments = prepare_lookup_table(
        split_edges_by_band(edges, "b", _BAND_DEGREES)
    )
    area_terms = union_all(
        compute_intersection_area_terms(
            buffer_segments.join(polygon_segments, [join_key, "band"]), pair_cols
        ),
        buffer_segments.filter("is_unshifted").select(
            *pair_cols,
            segment_area_term(col("a")).alias("whole"),
            lit(0.0).alias("shared")
        ),
    )
    shares = area_terms.groupBy(*pair_cols).agg(
        try_divide(F.sum("shared"), F.sum("whole")).alias("share")
    )
    share = clamp(coalesce("share", (~col("is_near_outline")).cast("double")), 0.0, 1.0)
    return intersections.join(shares, pair_cols, "left").withColumn("share", share)


def compute_overlap_shares(
    sites: DataFrame,
    regions: DataFrame,
    name_col: str = "eco_name",
    occupied_share: float = OCCUPIED_SHARE,
) -> DataFrame:
    """Compute the fraction of each site's buffer area that lies in each polygon it intersects."""
    share = col("share")
    return (
        _with_overlap_share(
            _find_region_intersections(sites, regions),
            extract_polygon_edges(regions),
            "feature_id",
        )
        .join(prepare_lookup_scan(regions.select("feature_id", name_col)), "feature_id")
        .select(
            *LOCATION_COLUMNS,
            "feature_id",
            name_col,
            share.alias("overlap_share"),
            (share >= occupied_share).alias("occupied")
        )
    )


def overlay_regions_by_share(
    sites: DataFrame,
    regions: DataFrame,
    fields: Mapping[str, str] = ECOREGION_FIELDS,
    min_share: float = OCCUPIED_SHARE,
) -> DataFrame:
    """Like ``overlay_regions``, but list a name only if its polygons cover at least ``min_share`` of the buffer.

    Polygons with the same name are unioned, so overlapping areas are counted once.
    """
    unpivoted_names = unpivot_values(
        "field",
        {
            field: [col(source).cast("string").alias("name")]
            for field, source in fields.items()
        },
    )
    region_names = regions.select("feature_id", unpivoted_names).filter(
        col("name").isNotNull()
    )
    union_members = prepare_lookup_table(
        region_names.withColumn("union_id", xxhash64("field", "name"))
    )
    intersections = _find_region_intersections(sites, regions)
    unions = intersections.join(union_members, "feature_id").groupBy(
        *LOCATION_COLUMNS, "radius_m", "union_id", "field", "name"
    )
    unions = materialize(
        unions.agg(bool_and("is_near_outline").alias("is_near_outline"))
    )
    shares = _with_overlap_share(
        unions,
        compute_union_edges(regions, union_members.select("feature_id", "union_id")),
        "union_id",
    )
    combined = union_all(intersections, shares.filter(col("share") >= min_share))
    name_sets = {
        field: collect_set(when(col("field") == field, col("name"))) for field in fields
    }
    return combined.groupBy(*LOCATION_COLUMNS).agg(
        _count_polygons(),
        *(sort_array(name_sets[field]).alias(field) for field in fields)
    )
