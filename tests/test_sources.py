import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit

from taxaspark import schemas
from taxaspark.sources import raster, tables, vector
from taxaspark.sources.jsonl import dead_letter_sink, jsonl_scan, jsonl_sink
from taxaspark.sources.species_files import species_file_scan, species_partitioned_sink
from taxaspark.sources.tables import Table, table_append
from tests import world
from tests.support import (
    assert_same_rows,
    box,
    read_json_lines,
    collect_rows,
    table,
    utc,
    write_lines,
)


def test_jsonl_round_trip_preserves_camel_case_keys_and_nulls(spark, tmp_path):
    export_df = world.make_dataframe(spark, "occurrence_export")
    jsonl_sink(export_df, str(tmp_path / "feed.jsonl"))
    assert_same_rows(
        jsonl_scan(spark, str(tmp_path / "*.jsonl"), schemas.OCCURRENCE_EXPORT),
        collect_rows(export_df),
    )
    record = read_json_lines(tmp_path)[0]
    assert (
        record["occurrenceID"],
        record["gadm"]["level1"],
        record["hasCoordinate"],
    ) == (None, None, True)


def test_jsonl_scan_accepts_quoted_numbers_and_fails_on_malformed_records(
    spark, tmp_path
):
    valid_path = write_lines(
        tmp_path / "good.jsonl",
        {"tax_id": 7, "gbif_usageKey": "8"},
        "",
        {"tax_id": "9", "gbif_usageKey": "x"},
    )
    assert_same_rows(
        jsonl_scan(spark, valid_path, schemas.GATE_LOG).select(
            "tax_id", "gbif_usagekey"
        ),
        [("7", 8), ("9", None)],
    )
    # The truncated line is synthetic test data.
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jsonl_scan(
            spark, write_lines(tmp_path / "cut.jsonl", '{"tax_id": 1'), schemas.GATE_LOG
        ).collect()


def test_jsonl_sink_does_not_overwrite_files_not_written_by_a_job(spark, tmp_path):
    notes_path = write_lines(tmp_path / "notes.txt", "keep me")
    spark.range(1).write.parquet(str(tmp_path / "input"))
    for path in (str(tmp_path), notes_path, str(tmp_path / "input")):
        with pytest.raises(FileExistsError):
            jsonl_sink(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


def test_dead_letter_sink_skips_empty_output_and_clears_stale_records(spark, tmp_path):
    path = tmp_path / "dead.jsonl"
    dead_letter_sink(spark.range(0), str(path))
    assert not path.exists()
    dead_letter_sink(spark.range(1), str(path))
    assert read_json_lines(path) == [{"id": 0}]
    dead_letter_sink(spark.range(0), str(path))
    assert read_json_lines(path) == []


def test_many_small_species_files_are_listed_and_read_with_few_tasks(spark, tmp_path):
    for i in range(400):
        write_lines(tmp_path / f"file_name=occ_{i}.jsonl/part-0", {"gbifID": i})
    tracker = spark.sparkContext.statusTracker()
    records_df = species_file_scan(spark, str(tmp_path))
    (listing_stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert (
        tracker.getStageInfo(listing_stage_id).numTasks <= 32
        and records_df.rdd.getNumPartitions() <= 4
    )
    assert_same_rows(
        records_df.select("file_name", "gbifid"),
        [(f"occ_{n}.jsonl", str(n)) for n in range(400)],
    )


def test_unpartitioned_species_files_are_not_overwritten_or_duplicated(spark, tmp_path):
    write_lines(tmp_path / "occ_A.jsonl", {"gbifID": "old"})
    records_df = table(
        spark, schemas.RAW_OCCURRENCE, [{"file_name": "occ_A.jsonl", "gbifid": "new"}]
    )
    with pytest.raises(FileExistsError):
        species_partitioned_sink(records_df, str(tmp_path))
    assert collect_rows(species_file_scan(spark, str(tmp_path)), "gbifid") == [("old",)]


def test_species_sink_prevents_path_traversal_via_file_name(spark, tmp_path):
    records_df = table(
        spark, schemas.RAW_OCCURRENCE, [{"file_name": "../occ_A.jsonl", "gbifid": "1"}]
    )
    species_partitioned_sink(records_df, str(tmp_path / "out"))
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    assert [record["gbifID"] for record in read_json_lines(tmp_path / "out")] == ["1"]


def test_unpartitioned_species_scan_ignores_temporary_and_unrelated_files(
    spark, tmp_path
):
    raw_dir = tmp_path / "old runs+/run_ts=20250102T030405/raw"
    # The truncated lines are synthetic test data.
    write_lines(
        raw_dir / "occ_Aba_cede.jsonl",
        {"gbifID": 1, "decimalLatitude": 1.5},
        {"decimalLatitude": " 2 "},
        '{"gbifID": ',
    )
    write_lines(raw_dir / "occ_Bea_nova.jsonl.tmp", {"gbifID": "3"})
    write_lines(raw_dir / "dead_records.jsonl", {"species": "Cea marina"})
    write_lines(raw_dir / "summary_occ_download.jsonl", {"species_failed": 1})
    file_metadata = "occ_Aba_cede.jsonl", utc(2025, 1, 2, 3, 4, 5)
    records_df = species_file_scan(spark, str(raw_dir), strict=False).select(
        "file_name", "run_ts", "gbifid", schemas.LATITUDE
    )
    assert_same_rows(
        records_df, [(*file_metadata, "1", "1.5"), (*file_metadata, None, " 2 ")]
    )


def test_table_append_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    fields = [
        {"name": "tax_id", "type": "INTEGER", "mode": "REQUIRED"},
        {
            "name": "Range",
            "type": "RECORD",
            "fields": [{"name": "realms", "type": "STRING", "mode": "REPEATED"}],
        },
    ]
    target = Table(str(tmp_path / "table"), schemas.from_field_list(fields))
    assert target.read(spark).count() == 0
    df = table(
        spark,
        "tax_id string, range struct<realms: array<string>>",
        [("1", {"realms": ["a"]}), ("x", None), (None, None)],
    )
    assert [
        table_append(df, target, load_id) for load_id in ("first", "first", "2")
    ] == [2, 2, 2]
    assert_same_rows(
        target.read(spark),
        [(1, {"realms": ["a"]}, load_id) for load_id in ("first", "2")],
    )
    assert target.rejected.read(spark).count() == 4
    with pytest.raises(ValueError, match="run id"):
        table_append(df, target, None)


@pytest.mark.parametrize("load", ["plain", "2025-01-06 10:00/a%b"])
def test_rerunning_a_load_removes_its_stale_rows(spark, tmp_path, load):
    target = Table(
        str(tmp_path / "table"),
        schemas.with_required_fields(schemas.struct(id=schemas.LONG), "id"),
    )
    table_append(table(spark, "id long", [(9,), (None,)]), target, "other")
    for ids, expected, n_rejected in (
        ([1, None], [1, 9], 2),
        ([1, 2], [1, 2, 9], 1),
        ([None], [9], 2),
        ([], [9], 1),
    ):
        table_append(table(spark, "id long", zip(ids)), target, load)
        assert_same_rows(target.read(spark).select("id"), zip(expected))
        assert target.rejected.read(spark).count() == n_rejected


def test_snapshot_reads_skip_older_changes_and_tolerate_a_repeated_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_SNAPSHOT", 2)
    target = Table(str(tmp_path), schemas.uniform(["key", "value"], schemas.LONG))
    expected = {}
    for load_number, changed_keys in [
        (0, [1, 2, 3]),
        (1, [2]),
        (2, [3]),
        (2, [3]),
        (3, [4]),
    ]:
        changes = dict.fromkeys(changed_keys, load_number)
        tables.append_changes(
            table(spark, target.schema, changes.items()),
            target,
            tables.format_load_id(load_number),
            ["key"],
        )
        expected |= changes
        assert_same_rows(target.current(spark, ["key"]), expected.items())
    assert target.next_load(spark) == tables.format_load_id(4)
    for file in tmp_path.glob(f"load_id={tables.format_load_id(0)}/part-*"):
        file.write_bytes(b"unreadable on purpose")
    assert_same_rows(target.current(spark, ["key"]), expected.items())


def test_clustered_write_sorts_rows_and_splits_hot_key_across_files(spark, tmp_path):
    df = spark.range(3000).select(
        greatest(col("id") * 7919 % 30, lit(10)).alias("key"), "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table_append(df, Table(str(tmp_path), df.schema), "load", ["key"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    keys_per_file = [
        pq.ParquetFile(file).read()["key"].to_pylist()
        for file in sorted(tmp_path.rglob("part-*"))
    ]
    assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))
    assert sum(10 in keys for keys in keys_per_file) > 1


def make_feature(geometry_type, coordinates, **members):
    return {
        "type": "Feature",
        "geometry": {"type": geometry_type, "coordinates": coordinates},
        **members,
    }


def close_ring(vertices):
    return [*vertices, vertices[0]]


def test_read_polygons_preserves_coordinates_and_selects_requested_attributes(
    spark, tmp_path
):
    shell = close_ring(box(0.1 + 0.2, -1e-7, 4, 4))
    hole = close_ring(box(1, 1, 2, 2))
    path = write_lines(
        tmp_path / "layer.geojsonl",
        make_feature(
            "Polygon", [shell, hole], id=7, properties={"ECO_NAME": "Île", "AREA": 3}
        ),
        make_feature(
            "MultiPolygon",
            [[hole], [close_ring(box(5, 5, 7, 6))]],
            id=8,
            properties={"ECO_NAME": None},
        ),
        {"type": "Feature", "geometry": None},
    )
    polygons_df = vector.with_measures(vector.read_polygons(spark, path, ["ECO_NAME"]))
    assert "area" not in polygons_df.columns
    assert polygons_df.select("feature_id").distinct().count() == 3
    assert [
        list(map(tuple, ring))
        for ring in polygons_df.filter("feature_id = 7").first().rings
    ] == [shell, hole]
    expected = [
        ("Île", 1, 4.0, 3.7 * (4 + 1e-7) - 1),
        (None, 0, 2.0, 1.0),
        (None, 0, 7.0, 2.0),
    ]
    assert_same_rows(
        polygons_df.select("eco_name", "n_holes", "max_lon", "area_deg2"), expected
    )


@pytest.mark.parametrize(
    "bad, complaint",
    [
        (
            make_feature(
                "Polygon",
                [close_ring(box(0, 0, 1, 1))],
                crs={"properties": {"name": "EPSG:3857"}},
            ),
            "EPSG:3857",
        ),
        (
            make_feature("Polygon", [close_ring(box(0, 0, 5e5, 5e6))]),
            "not in EPSG:4326",
        ),
        (make_feature("Polygon", [box(0, 0, 1, 1)]), "not closed"),
        (make_feature("Point", [0, 0]), "Unexpected geometry"),
    ],
)
def test_read_polygons_rejects_invalid_layers(spark, tmp_path, bad, complaint):
    with pytest.raises(Exception, match=complaint):
        vector.read_polygons(
            spark, write_lines(tmp_path / "layer.geojsonl", bad)
        ).collect()


def test_read_points_returns_latitude_and_longitude(spark, tmp_path):
    assert collect_rows(
        vector.read_points(
            spark, write_lines(tmp_path / "p.geojsonl", make_feature("Point", [1, 2.5]))
        )
    ) == [(2.5, 1.0)]


@pytest.mark.parametrize(
    "line",
    [
        "# crs=EPSG:3035",
        "4321000.004166667 3210000.004166667 1",
        "0.0 0.0 1",
        "not a cell",
    ],
)
def test_read_raster_layers_rejects_unsupported_crs(spark, tmp_path, line):
    write_lines(tmp_path / "climate_bio1_v1", line)
    with pytest.raises(Exception, match="EPSG:4326"):
        raster.read_raster_layers(spark, str(tmp_path)).collect()
