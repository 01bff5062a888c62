import itertools
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from taxaspark.operators import hulls
from taxaspark.queries import cleaning, ecology, streams
from tests import brute_force
from tests.support import assert_same_rows, box, collect_rows, sql_rows, table


def records(spark, points_by_key: dict, key_col: str = "species"):
    rows = [
        (name, None, lon, lat)
        for name, points in points_by_key.items()
        for lon, lat in points
    ]
    return table(
        spark,
        f"{key_col} string, accession string, decimallongitude double, decimallatitude double",
        rows,
    )


def test_known_range_areas(spark):
    cases = {
        "occ_At_equator.jsonl": (box(0, 0, 1, 1) + [(0.5, 0.5), (0.5, 0)], 12308.46),
        "occ_Further_north.jsonl": (box(10, 10, 11, 11), 12108.19),
        "occ_No_wrapping.jsonl": (box(-179, 0, 179, 1), 4406430.07),
        "occ_In_line.jsonl": ([(0, 0), (30, 30), (60, 60)], 0.0),
        "occ_One_place.jsonl": ([(5, 5)] * 3, 0.0),
        "occ_Two_points.jsonl": ([(0, 0), (1, 1), (None, 2), (math.nan, 3)], None),
        "occ_No_points.jsonl": ([(None, None)], None),
    }
    areas_df = hulls.compute_range_area(
        records(
            spark, {name: points for name, (points, _) in cases.items()}, "file_name"
        )
    )
    assert_same_rows(
        areas_df.select("file_name", "range_km2", "note"),
        [
            (name, area, hulls.TOO_FEW_POINTS if area is None else None)
            for name, (_, area) in cases.items()
        ],
    )


def test_convex_hulls_are_independent_of_partitioning(spark, monkeypatch):
    rng = random.Random(3)
    points_by_species = {
        f"lattice {n}": [
            (rng.randint(0, 4) / 10, rng.randint(0, 4) / 10) for _ in range(n)
        ]
        for n in range(1, 40)
    }
    points_by_species["hot"] = [
        (rng.gauss(0, 9), rng.gauss(0, 9)) for _ in range(12_000)
    ]
    points_by_species["circle"] = [
        (math.cos(step / 16), math.sin(step / 16)) for step in range(100)
    ]
    points_by_species["arc and stray"] = [
        (x, x * x) for x in map(float, range(300))
    ] + [(301.0, 50_000.0)]
    expected = [
        (species, index, lat, lon)
        for species, points in points_by_species.items()
        for index, (lon, lat) in enumerate(brute_force.gift_wrap_hull(points))
    ]
    monkeypatch.setattr(hulls, "_POINTS_PER_MERGE", 100)
    for n_partitions in (1, 7):
        hulls_df = hulls.compute_convex_hulls(
            records(spark, points_by_species).repartition(n_partitions), "species"
        )
        assert_same_rows(hulls.explode_hull_corners(hulls_df, "species"), expected, 0)


@pytest.fixture(scope="module")
def places(data_dir):
    return brute_force.group_by_key(
        (species, (lon, lat))
        for species, lat, lon, n_rows in sql_rows(data_dir, "species_places")
        for _ in range(n_rows)
    )


@pytest.fixture(scope="module")
def outlines(places):
    return {
        species: hull
        for species, points in places.items()
        if len(hull := brute_force.gift_wrap_hull(points)) >= 3
    }


def test_range_job_query(spark, data_dir):
    rows_by_file = brute_force.group_by_key(
        (row[0], row[1:])
        for row in sql_rows(
            data_dir, "cleaned_records", "file_name, lon, lat, accession"
        )
    )
    expected = [
        (
            file_name,
            file_name[len("occ_") : -len(".jsonl")].replace("_", " "),
            min({row[2] for row in rows} - {None}, default=None),
            len(rows),
            brute_force.range_km2([row[:2] for row in rows]),
            hulls.TOO_FEW_POINTS if len(rows) < 3 else None,
        )
        for file_name, rows in rows_by_file.items()
    ]
    assert_same_rows(cleaning.range_job(spark, data_dir), expected)


def test_range_across_antimeridian_query(spark, data_dir):
    cleaned_rows = sql_rows(data_dir, "cleaned_records", "file_name, lon, lat")
    expected = []
    for name, points in brute_force.group_by_key(
        (row[0], row[1:]) for row in cleaned_rows
    ).items():
        lons = sorted({lon for lon, _ in points})
        gaps = [
            round(lon - prev_lon, 9)
            for prev_lon, lon in itertools.pairwise([lons[-1] - 360, *lons])
        ]
        start = gaps.index(max(gaps))
        shifted = [(lon + 360 * (lon < lons[start]), lat) for lon, lat in points]
        expected.append(
            (
                name,
                len(points),
                lons[start],
                lons[start - 1],
                start > 0,
                brute_force.range_km2(shifted),
            )
        )
    assert_same_rows(
        cleaning.range_across_antimeridian(spark, data_dir).drop(
            "species", "accession", "note"
        ),
        expected,
    )


def test_stream_range_updates_query(spark, data_dir, places):
    expected = [
        (species, len(points), brute_force.range_km2(points))
        for species, points in places.items()
    ]
    assert_same_rows(streams.stream_range_updates(spark, data_dir), expected)


def test_range_hulls_query(spark, data_dir, outlines):
    expected = [
        (species, index, lat, lon)
        for species, hull in outlines.items()
        for index, (lon, lat) in enumerate(hull)
    ]
    assert_same_rows(ecology.range_hulls(spark, data_dir), expected, 0)


def test_range_on_land_query(spark, data_dir, outlines):
    land = pq.read_table(
        f"{data_dir}/map_polygons.parquet", filters=[("layer", "=", "land")]
    )["rings"].to_pylist()
    land = [
        [np.array([(point["lon"], point["lat"]) for point in ring]) for ring in rings]
        for rings in land
    ]
    result = {
        species: areas
        for species, *areas in collect_rows(ecology.range_on_land(spark, data_dir))
    }
    assert result.keys() == outlines.keys()
    for species, hull in outlines.items():
        bbox_min, bbox_max = np.min(hull, 0), np.max(hull, 0)
        candidates = [
            rings
            for rings in land
            if (rings[0].min(0) <= bbox_max).all()
            and (rings[0].max(0) >= bbox_min).all()
        ]
        total_area = brute_force.surface_km2(hull)
        land_area = sum(
            brute_force.intersection_area(rings, hull, brute_force.surface_km2)
            for rings in candidates
        )
        assert result[species] == pytest.approx(
            [total_area, land_area], abs=1e-4 * total_area + 1e-4
        )


def test_congener_range_overlap_query(spark, data_dir, outlines):
    expected = [
        (
            a,
            b,
            a.split(" ")[0],
            overlap,
            overlap / min(brute_force.planar_area(outlines[name]) for name in (a, b)),
        )
        for a, b in itertools.combinations(sorted(outlines), 2)
        if a.split(" ")[0] == b.split(" ")[0]
        and (overlap := brute_force.intersection_area([outlines[a]], outlines[b]))
        > 1e-6
    ]
    assert_same_rows(ecology.congener_range_overlap(spark, data_dir), expected)
