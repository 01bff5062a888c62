import math
import random

import pytest
from pyspark.sql.functions import col

from taxaspark import schemas, workspace
from taxaspark.operators import cleaning, cleaning_reports, tiles
from taxaspark.plans import incremental
from taxaspark.plans.occurrences import run_cleaning, run_quarantine
from taxaspark.schemas import LOCATION_COLUMNS
from taxaspark.sources.species_files import species_file_scan
from taxaspark.sources.tables import Table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    box,
    executed_plan,
    read_json_lines,
    polygons,
    collect_rows,
    table,
    utc,
)


def record(
    gbifid, lat, lon, uncertainty="2000", file_name="occ_Aba_cede.jsonl", month=1
):
    return {
        "gbifid": gbifid,
        "file_name": file_name,
        "run_ts": utc(2025, month, 1),
        **dict(zip(LOCATION_COLUMNS, (lat, lon, uncertainty))),
    }


VERDICT_CASES = [
    (record("1", None, "5"), "no_coordinates"),
    (record("2", "1e999", "5"), "no_coordinates"),
    (record("3", "-0.0", "0"), "zero"),
    (record("4", "90.01", "5"), "out_of_range"),
    (record("5", "1e300", "5"), "out_of_range"),
    (record("6", "1", "1", "999"), "uncertainty"),
    (record("7", "1", "1", "NaN"), "uncertainty"),
    (record("8", "1", "1", None), "uncertainty"),
    (record("9", "10", "5"), "sea"),
    (record("10", "3.5", "3.5"), "sea"),
    (record("11", "90", "-180"), "sea"),
    (record("12", "8.044", "8"), "centroid"),
    (record("13", "60", "-179.99"), "centroid"),
    (record("14", "8.045", "8"), "kept"),
    (record("15", "0", "5", "5000"), "kept"),
    (record("16", "1.5", "2", "3000"), "duplicate"),
    (record("9", " +1.50 ", "2", "1000", month=3), "duplicate"),
    (record("17", "1.5", "2", "1000"), "duplicate"),
    (record("17", "1.5", "2", "1e3", month=2), "kept"),
    (record("17", "1.5", "2", "1e3", month=2), "duplicate"),
    (record("18", "1.5", "2", "4000", "occ_Aba_fina.jsonl"), "kept"),
]


def build_rules(spark):
    land_df = polygons(
        spark, [box(-1, -1, 10, 10), box(3, 3, 4, 4)], [box(-180, 59, -179, 61)]
    )
    return cleaning.CleaningRules.build(
        land_df, table(spark, "lat double, lon double", [(8, 8), (8, 8), (60, 179.99)])
    )


@pytest.fixture(scope="module")
def rules(spark):
    return build_rules(spark)


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, schemas.RAW_OCCURRENCE, [row for row, _ in VERDICT_CASES])


def jagged_ring(rng, lon, lat, min_radius, max_radius):
    """Generate a random star-shaped ring with vertices snapped to a grid that includes the tile boundaries."""
    polar_coords = [
        (rng.uniform(min_radius, max_radius), 2 * math.pi * step / 14)
        for step in range(14)
    ]
    return [
        (lon + round(r * math.cos(a) * 4) / 4, lat + round(r * math.sin(a) * 4) / 4)
        for r, a in polar_coords
    ]


def test_tiled_spatial_join_matches_brute_force_including_polygon_and_tile_boundaries(
    spark,
):
    rng = random.Random(1)
    shapes = [
        [
            jagged_ring(rng, 0, 0, 3, 7)[:: rng.choice((1, -1))],
            jagged_ring(rng, 0, 0, 1.5, 2.2),
        ]
        for _ in range(12)
    ]
    shapes += [
        [box(-6, -6, 6, 6)],
        [[(-7, -7), (7, 6.875), (7, 7)]],
        [box(0.125, 0.125, 0.375, 0.375)],
    ]
    points = [(x / 8, y / 8) for x in range(-60, 61) for y in range(-60, 61)]
    expected = [
        (*point, feature_id)
        for feature_id, shape in enumerate(shapes, 1)
        for point, is_inside in zip(
            points, brute_force.strictly_inside(brute_force.ring_edges(shape), points)
        )
        if is_inside
    ]
    tile_index = tiles.build_polygon_tiles(polygons(spark, *shapes))
    joined_df = tiles.join_points_to_polygons(
        table(spark, "lon double, lat double", points),
        tile_index,
        col("lon"),
        col("lat"),
    )
    assert sorted(collect_rows(joined_df)) == sorted(expected)


def test_classifies_every_record_and_quarantines_rejected_records_unmodified(
    spark, raw, rules, tmp_path
):
    classified_df = run_quarantine(raw, rules, str(tmp_path), "run").rows
    expected = [
        (row["gbifid"], row[schemas.LATITUDE], row["run_ts"], verdict)
        for row, verdict in VERDICT_CASES
    ]
    columns = ["gbifid", schemas.LATITUDE, "run_ts", "verdict"]
    assert_same_rows(classified_df.select(*columns), expected)
    quarantined_df = Table(str(tmp_path), schemas.QUARANTINE).read(spark)
    assert_same_rows(
        quarantined_df.select(*columns), [row for row in expected if row[-1] != "kept"]
    )


def test_cleaning_keeps_valid_deduplicated_records_and_is_idempotent(raw, rules):
    cleaned_df = cleaning.clean(raw, rules)
    expected = [
        (row["gbifid"], row["run_ts"])
        for row, verdict in VERDICT_CASES
        if verdict == "kept"
    ]
    assert_same_rows(cleaned_df.select("gbifid", "run_ts"), expected)
    assert_same_rows(cleaning.clean(cleaned_df, rules), collect_rows(cleaned_df))
    assert_same_rows(
        cleaning.clean(raw.union(raw).repartition(3), rules), collect_rows(cleaned_df)
    )


def test_cleaning_shuffles_once_without_python_udfs_or_cross_joins(raw, rules):
    plan = executed_plan(cleaning.clean(raw, rules))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_layers_too_large_to_broadcast_give_the_same_records(
    spark, raw, rules, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_MAX_ROWS", 0)
    shuffle_join_df = cleaning.clean(raw, build_rules(spark))
    assert "Broadcast" not in executed_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, collect_rows(cleaning.clean(raw, rules)))


def test_clears_stale_species_file_when_all_records_are_rejected(
    spark, raw, rules, tmp_path
):
    run_cleaning(raw.filter("gbifid = '18'"), rules, str(tmp_path))
    assert species_file_scan(spark, str(tmp_path)).count() == 1
    strict_rules = cleaning.CleaningRules(rules.tiles, cleaning.Thresholds(1, 1))
    run_cleaning(raw, strict_rules, str(tmp_path))
    outputs = {
        partition_dir.name: read_json_lines(partition_dir)
        for partition_dir in tmp_path.glob("[!._]*")
    }
    assert outputs == {"file_name=occ_Aba_fina.jsonl": []}


def test_threshold_sweep_returns_all_rows_for_empty_input(raw, rules):
    sweep_df = cleaning_reports.sweep_uncertainty_thresholds(raw.limit(0), rules)
    assert (
        collect_rows(sweep_df, "n_records", "n_species", "n_species_with_range")
        == [(0, 0, 0)] * 16
    )


def test_rejects_invalid_thresholds():
    with pytest.raises(ValueError):
        cleaning.Thresholds(min_uncertainty=6000)


def test_interrupted_merge_resumes_from_unfinished_run(
    spark, raw, rules, tmp_path, monkeypatch
):
    original_append = incremental.table_append

    def fail_before_second_log_entry(df, target, load_id):
        if target.schema == incremental.MERGED_RUNS_SCHEMA and load_id.endswith("1"):
            raise InterruptedError
        return original_append(df, target, load_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "table_append", fail_before_second_log_entry)
        incremental.run_cleaned_merge(raw, rules, str(tmp_path))
    assert set(
        collect_rows(incremental.read_merged_records(spark, str(tmp_path)), "run_ts")
    ) == {(utc(2025, 1, 1),)}

    resumed_result = incremental.run_cleaned_merge(raw, rules, str(tmp_path))
    assert resumed_result.counts == {"runs_merged": 2}
    assert_same_rows(
        resumed_result.rows,
        [
            (utc(2025, 1, 1), 18, 4, 0, 0, 4),
            (utc(2025, 2, 1), 2, 0, 1, 0, 4),
            (utc(2025, 3, 1), 1, 0, 0, 1, 4),
        ],
    )
    assert_same_rows(
        incremental.read_merged_records(spark, str(tmp_path)),
        collect_rows(cleaning.clean(raw, rules)),
    )

    invalid_df = table(spark, schemas.RAW_OCCURRENCE, [record("19", "0", "0", month=4)])
    next_result = incremental.run_cleaned_merge(
        raw.union(invalid_df), rules, str(tmp_path)
    )
    assert next_result.counts == {"runs_merged": 1}
    assert (utc(2025, 4, 1), 1, 0, 0, 0, 4) in collect_rows(next_result.rows)


def test_deduplication_keeps_null_uncertainty_but_ranks_it_last(spark):
    rows = [("1", 1.0, None), ("2", 1.0, 9000.0), ("3", 2.0, None), ("4", 2.0, None)]
    records = [
        {"gbifid": gbifid, **dict(zip(LOCATION_COLUMNS, (lat, 0.0, uncertainty)))}
        for gbifid, lat, uncertainty in rows
    ]
    deduplicated_df = cleaning.deduplicate_records(
        table(spark, schemas.CLEANED_OCCURRENCE, records)
    )
    assert sorted(collect_rows(deduplicated_df, "gbifid")) == [("2",), ("3",)]
