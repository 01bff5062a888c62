"""Occurrence record cleaning: five coordinate validation rules, then deduplication by species and location."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    exists,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    radians,
    struct,
    unix_micros,
    when,
)

from taxaspark.functions.geodesy import (
    SPHERE_RADIUS_M,
    haversine_m,
    is_valid_coordinate,
)
from taxaspark.functions.geometry import contains_point, point
from taxaspark.functions.numbers import parse_decimal, finite_or_null
from taxaspark.operators.relational import computed_once, top_n_per_key, union_all
from taxaspark.operators.tiles import (
    TILE_KEY,
    build_polygon_tiles,
    point_tile_key,
    explode_box_tiles,
    split_boxes_at_antimeridian,
)
from taxaspark.schemas import LATITUDE, LONGITUDE, LOCATION_COLUMNS, UNCERTAINTY
from taxaspark.workspace import prepare_lookup_table, materialize

LOCATION_KEY = ["file_name", LATITUDE, LONGITUDE]

# Listed in rule evaluation order.
REJECTION_REASONS = (
    "no_coordinates",
    "zero",
    "out_of_range",
    "uncertainty",
    "sea",
    "centroid",
)


@dataclass(frozen=True)
class Thresholds:
    """Configurable cleaning thresholds, in metres."""

    min_uncertainty: float = 1000.0
    max_uncertainty: float = 5000.0
    max_centroid_distance: float = 5000.0

    def __post_init__(self) -> None:
        if (
            self.min_uncertainty > self.max_uncertainty
            or self.max_centroid_distance < 0
        ):
            raise ValueError(f"No record could pass these thresholds: {self}")

    def in_band(self, uncertainty: Column) -> Column:
        """Return whether ``uncertainty`` is within the accepted range (inclusive). Never null."""
        return uncertainty.isNotNull() & uncertainty.between(
            self.min_uncertainty, self.max_uncertainty
        )


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds and their spatial lookup table. Build once and reuse across batches."""

    tiles: DataFrame
    thresholds: Thresholds

    @classmethod
    def build(
        cls,
        land: DataFrame,
        country_points: DataFrame,
        thresholds: Thresholds = Thresholds(),
    ) -> Self:
        """Build the rules with one lookup row per tile, holding its land polygon ``pieces`` and candidate ``centroids``."""
        centroid_tiles = _build_centroid_tiles(
            country_points, thresholds.max_centroid_distance
        )
        tiles = (
            union_all(build_polygon_tiles(land), centroid_tiles)
            .groupBy(*TILE_KEY)
            .agg(
                collect_list("edges").alias("pieces"),
                collect_set("centroid").alias("centroids"),
            )
        )
        return cls(prepare_lookup_table(tiles), thresholds)


def _build_centroid_tiles(country_points: DataFrame, distance_m: float) -> DataFrame:
    lat, lon = col("lat"), col("lon")
    lat_buffer = math.degrees(distance_m / SPHERE_RADIUS_M) + 1e-9
    max_abs_lat = least(F.abs(lat) + lat_buffer, lit(90.0))
    lon_buffer = least(lat_buffer / cos(radians(max_abs_lat)), lit(180.0))
    bounding_boxes = country_points.withColumns(
        {
            "south": lat - lat_buffer,
            "north": lat + lat_buffer,
            "west": lon - lon_buffer,
            "east": lon + lon_buffer,
        }
    )
    return explode_box_tiles(split_boxes_at_antimeridian(bounding_boxes)).select(
        *TILE_KEY, point(lon, lat).alias("centroid")
    )


def parse_site(raw: DataFrame) -> DataFrame:
    """Parse the coordinate and uncertainty columns as numbers. Invalid or non-finite values become null."""
    parse_exprs = {
        name: parse_decimal(col(name))
        for name, dtype in raw.dtypes
        if name in LOCATION_COLUMNS and dtype == "string"
    }
    parsed = computed_once(raw, **parse_exprs) if parse_exprs else raw
    return parsed.select(
        *(
            finite_or_null(col(name)).alias(name) if name in LOCATION_COLUMNS else name
            for name in raw.columns
        )
    )


def _has_coordinates() -> Column:
    return col(LATITUDE).isNotNull() & col(LONGITUDE).isNotNull()


def _at_origin() -> Column:
    return (col(LATITUDE) == 0) & (col(LONGITUDE) == 0)


def _with_spatial_flags(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add ``is_on_land`` and ``is_at_centroid``. The lookup has one row per tile, so the join preserves the row count."""
    lat, lon = col(LATITUDE), col(LONGITUDE)
    max_distance = rules.thresholds.max_centroid_distance
    is_on_land = exists("pieces", lambda edges: contains_point(edges, lon, lat))
    is_at_centroid = exists(
        "centroids",
        lambda centroid: haversine_m(lat, lon, centroid.lat, centroid.lon)
        <= max_distance,
    )
    return (
        records.withColumns(point_tile_key(lon, lat))
        .join(rules.tiles, TILE_KEY, "left")
        .withColumns(
            {
                "is_on_land": is_on_land.eqNullSafe(True),
                "is_at_centroid": is_at_centroid.eqNullSafe(True),
            }
        )
    )


def drop_zero_coords(records: DataFrame) -> DataFrame:
    """Drop records with a null coordinate or at (0, 0), a common placeholder for an unknown location."""
    return records.filter(_has_coordinates() & ~_at_origin())


def drop_invalid_coords(records: DataFrame) -> DataFrame:
    """Drop records whose coordinates are out of range."""
    return records.filter(is_valid_coordinate(col(LATITUDE), col(LONGITUDE)))


def filter_by_uncertainty(
    records: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Keep records whose uncertainty is non-null and in range. Records more precise than the minimum are dropped too."""
    return records.filter(thresholds.in_band(col(UNCERTAINTY)))


def filter_on_land(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Keep records strictly inside a land polygon, excluding coastlines and lakes."""
    return (
        _with_spatial_flags(records, rules)
        .filter("is_on_land")
        .select(*records.columns)
    )


def drop_near_centroids(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop records near a country centroid (label point), where country-only records are often geocoded."""
    return (
        _with_spatial_flags(records, rules)
        .filter("NOT is_at_centroid")
        .select(*records.columns)
    )


def filter_valid_records(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse coordinates and uncertainty and keep records that pass all five rules. Supports streaming DataFrames."""
    prefiltered = filter_by_uncertainty(
        drop_invalid_coords(drop_zero_coords(parse_site(raw))), rules.thresholds
    )
    return (
        _with_spatial_flags(prefiltered, rules)
        .filter("is_on_land AND NOT is_at_centroid")
        .select(*raw.columns)
    )


def dedup_order() -> list[Column]:
    """Return ascending sort keys for deduplication: lowest uncertainty, lowest ID, latest fetch, lowest taxon ID."""
    return [
        col(UNCERTAINTY),
        col("gbifid"),
        -unix_micros("run_ts"),
        col("tax_id").try_cast("long"),
    ]


def deduplicate_records(
    records: DataFrame, *extra_keys: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record by ``dedup_order`` per species file, location and ``extra_keys``.

    Null uncertainties sort last. Remaining ties are broken by the ``ties`` columns in ascending order.
    """
    return top_n_per_key(
        records,
        [*extra_keys, *LOCATION_KEY],
        [isnull(UNCERTAINTY), *dedup_order(), *ties],
    )


def clean(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the five validation rules and deduplicate by species file and location."""
    return deduplicate_records(filter_valid_records(raw, rules))


def with_rejection_reason(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse raw records and add ``fault``: the first matching entry of ``REJECTION_REASONS``, or null if valid."""
    failure_conditions = [
        ~_has_coordinates(),
        _at_origin(),
        ~is_valid_coordinate(col(LATITUDE), col(LONGITUDE)),
        ~rules.thresholds.in_band(col(UNCERTAINTY)),
        ~col("is_on_land"),
        col("is_at_centroid"),
    ]
    first_reason = coalesce(
        *(
            when(failed, reason)
            for reason, failed in zip(
                REJECTION_REASONS, failure_conditions, strict=True
            )
        )
    )
    return _with_spatial_flags(parse_site(raw), rules).select(
        *raw.columns, first_reason.alias("fault")
    )


def with_verdict(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add a ``verdict`` to each unmodified raw record: its rejection reason, ``duplicate`` or ``kept``.

    Exact duplicates can only be distinguished by a row ID. It is materialized before use so task retries cannot change
    it. Because it is unique, the join that flags retained rows has no skew, however many rows share a location.
    """
    checked = with_rejection_reason(
        raw.withColumn("as_sent", struct(*LOCATION_COLUMNS)), rules
    )
    checked = materialize(checked.withColumn("row_id", monotonically_increasing_id()))
    valid = checked.filter("fault IS NULL")
    rejected = checked.filter("fault IS NOT NULL")
    retained_ids = top_n_per_key(
        valid, LOCATION_KEY, [*dedup_order(), "row_id"]
    ).select("row_id", lit("kept").alias("won"))
    flagged = union_all(valid.join(retained_ids, "row_id", "left"), rejected)
    original_cols = [
        col("as_sent")[name].alias(name) if name in LOCATION_COLUMNS else name
        for name in raw.columns
    ]
    return flagged.select(
        *original_cols, coalesce("fault", "won", lit("duplicate")).alias("verdict")
    )
