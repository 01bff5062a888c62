"""End-to-end tests that run the jobs through the CLI, from input files to output files."""

import gzip
import json
from pathlib import Path

import pytest

from taxaspark import cli, schemas
from taxaspark.cli.options import load_annotation_layers
from taxaspark.plans import full_run, incremental
from taxaspark.plans.backfill import get_dead_letter_table
from taxaspark.sources.tables import Table
from tests import world
from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_rows,
    table,
    write_lines,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, str]:
    paths = world.write(tmp_path_factory.mktemp("world"))
    tables = [
        "genome_catalog",
        "taxon_xml",
        "name_backbone",
        "occurrence_export",
        "map_polygons",
        "map_polygons",
    ]
    options = dict(
        zip(
            ["catalog", "documents", "backbone", "export", "land", "regions"],
            map(paths.get, tables),
        )
    )
    return options | {
        "country_points": paths["country_points"],
        "cells": paths["climate_cells"],
    }


@pytest.fixture
def run(spark, inputs, capsys, monkeypatch):
    """Provide a function that runs a command with named test inputs and extra options and parses its JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command: str, input_names: str = "", **options) -> dict:
        argv = [command]
        for name, value in (
            {name: inputs[name] for name in input_names.split()} | options
        ).items():
            argv += [
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        cli.main(argv)
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in cli.COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out


def test_table_option_requires_run_id(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run(
            "taxonomy",
            "catalog documents backbone",
            output=tmp_path,
            table=tmp_path / "table",
        )


def test_taxonomy_processes_full_catalog_and_suggests_alternatives(run, tmp_path):
    near_match = {
        "usageKey": 1,
        "canonicalName": "Dea marina",
        "taxonRank": "SPECIES",
        "taxonomicStatus": "ACCEPTED",
    }
    backbone_path = write_lines(
        tmp_path / "names.jsonl",
        near_match,
        near_match | {"usageKey": 2, "canonicalName": "Aba rare"},
    )
    counts = run(
        "taxonomy",
        "catalog documents",
        backbone=backbone_path,
        output=tmp_path,
        page_size=1,
    )
    assert counts == {"validated": 1, "to_check": 4}
    alternatives = {
        line["tax_id"]: line["gbif_alternatives"]
        for line in read_json_lines(tmp_path / "taxonomy_tocheck.jsonl")
    }
    del near_match["taxonRank"]
    assert alternatives == {
        1: None,
        2: None,
        4: None,
        6: [near_match | {"edit_distance": 1}],
    }
    assert (
        "gbif_alternatives"
        not in read_json_lines(tmp_path / "taxonomy_validated.jsonl")[0]
    )


def test_streams_sharing_a_gate_table_do_not_overwrite_each_other(spark, run, tmp_path):
    for tax_id in (1, 2):
        landing_dir = tmp_path / f"landing{tax_id}"
        table(spark, schemas.CATALOG, [world.entry(tax_id)]).write.parquet(
            str(landing_dir)
        )
        run(
            "stream-taxonomy",
            "documents backbone",
            landing=landing_dir,
            gate=tmp_path / "gate",
            store=f"{landing_dir}-store",
        )
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "gate")), "tax_id")
    ) == [("1",), ("2",)]


def test_pipeline_stages_run_as_separate_commands(run, tmp_path):
    run("taxonomy", "catalog documents backbone", output=tmp_path, page_size=3, pages=1)
    validated_path = tmp_path / "taxonomy_validated.jsonl"
    raw_dir = tmp_path / "raw"
    cleaned_dir = tmp_path / "cleaned"
    write_lines(
        validated_path / "part-added",
        {"tax_id": 8, "scientificName": " ", "gbif_usageKey": 101},
    )

    summary = run(
        "occurrences", "export", validated=validated_path, output=raw_dir, limit=0
    )
    assert [summary] == read_json_lines(raw_dir / "summary_occ_download.jsonl")
    assert summary == {
        "species_succeeded": 3,
        "species_failed": 1,
        "occurrences_written": 5,
    }
    assert [
        (dead_letter["tax_id"], dead_letter["status"])
        for dead_letter in read_json_lines(raw_dir / "dead_records.jsonl")
    ] == [("8", "FAILURE")]

    consolidated_path = tmp_path / "all.jsonl"
    assert run(
        "cleaning",
        "land country_points",
        records=raw_dir,
        output=cleaned_dir,
        consolidated=consolidated_path,
    ) == {"cleaned": 4}
    assert [len(record) for record in read_json_lines(consolidated_path)] == [22] * 4
    assert [file.name for file in cleaned_dir.rglob("part-*")] == ["part-00000.txt"]
    run(
        "retention",
        raw=raw_dir,
        cleaned=cleaned_dir,
        output=tmp_path / "retention.jsonl",
    )
    assert read_json_lines(tmp_path / "retention.jsonl") == [
        {
            "species": "Aba cede",
            "total_records": 5,
            "retained_records": 4,
            "percent_retained": 80.0,
        }
    ]

    pole_record = {
        "species": "Aba cede",
        "decimalLatitude": 90,
        "decimalLongitude": 0,
        "coordinateUncertaintyInMeters": 1,
    }
    write_lines(cleaned_dir / "occ_Odd.jsonl", pole_record, {"decimalLatitude": "n/a"})
    annotated_path = tmp_path / "annotated.jsonl"
    counts = run(
        "spatial",
        "cells regions",
        records=cleaned_dir,
        annotated_output=annotated_path,
        summary_output=tmp_path / "s.jsonl",
    )
    assert counts == {"buffers_made": 4, "buffers_over_pole": 1, "records_skipped": 1}
    run("climate-summary", annotated=annotated_path, output=tmp_path / "c.jsonl")
    run("region-summary", annotated=annotated_path, output=tmp_path / "r.jsonl")
    (merged,), (climate,), (regions,) = (
        read_json_lines(tmp_path / name) for name in ("s.jsonl", "c.jsonl", "r.jsonl")
    )
    assert (
        merged["clim_CHELSA"] == climate["clim_CHELSA"]
        and merged["biogeo_Ecoregion"] == regions["biogeo_Ecoregion"]
    )
    assert climate["clim_CHELSA"]["bio1"] == {
        "mean": 15,
        "sd": 5,
        "median": 15,
        "p5": 10.5,
        "p95": 19.5,
        "min": 10,
        "max": 20,
    }
    assert regions["biogeo_Ecoregion"]["ecoregion"] == {
        "count": 2,
        "values": ["East", "West"],
    }

    assert run("buffers", records=cleaned_dir, output=tmp_path / "b.jsonl") == {
        "records": 6
    }
    buffered = [
        (len(record), bool(record["uncertainty_geom_wkt"]))
        for record in read_json_lines(tmp_path / "b.jsonl")
    ]
    assert sorted(buffered) == [(23, False)] * 2 + [(23, True)] * 4
    assert run("ranges", records=cleaned_dir, table=tmp_path / "ranges", run_id=1) == {
        "species": 2,
        "too_few_points": 1,
        "set_aside": 1,
    }
    assert (
        run(
            "provenance",
            "catalog",
            validated=validated_path,
            output=tmp_path / "links.jsonl",
        )["links"]
        == 3
    )

    (tmp_path / "G1.1.gtf.gz").write_bytes(
        gzip.compress(b"1\ts\tgene\t1\t9\t.\t+\t.\tgene_id 1\n")
    )
    run(
        "gtf-ingest",
        "catalog",
        validated=validated_path,
        staging=tmp_path / "gtf",
        output=tmp_path,
        mirror=tmp_path,
        retry_wait=0,
    )
    counts = run(
        "gtf-load",
        manifest=tmp_path / "gtf_manifest.jsonl",
        table=tmp_path / "genes",
        run_id=1,
        output=tmp_path / "g",
    )
    assert counts == {"success": 1, "empty": 0, "failed": 0}


def test_interrupted_full_run_resumes_without_duplicating_rows(
    spark, run, inputs, tmp_path, monkeypatch
):
    options = inputs | {
        "runs": tmp_path / "runs",
        "tables": tmp_path,
        "window_start": "2025-01-06",
        "run_ts": "20250107T000000",
    }
    original_touch = full_run.filesystem.touch

    def fail_before_cleaning_marker(session, marker_path):
        if marker_path.endswith("cleaning"):
            raise InterruptedError
        original_touch(session, marker_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run.filesystem, "touch", fail_before_cleaning_marker)
        run("full-run", **options)
    counts = run("full-run", **options)
    assert {name.split(".")[0] for name in counts} == set(full_run.STAGES[2:])
    assert run("full-run", **options) == {}

    expected_counts = {
        "taxonomy": 3,
        "gate_log": 5,
        "occurrences": 4,
        "summaries": 1,
        "ranges": 1,
        "provenance": 3,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts
    (audit_summary,) = read_json_lines(
        tmp_path
        / "runs/window_start=2025-01-06/run_ts=20250107T000000/audit/audit_summary.jsonl"
    )
    assert list(audit_summary.values())[2:] == [3, 3, 0, 1, 0, 2, 0]

    next_run_counts = run("full-run", **options | {"run_ts": "20250108T000000"})
    assert {name for name, count in next_run_counts.items() if count} == {"audit.runs"}


def test_taxonomy_rerun_consumes_audit_rerun_file(run, tmp_path):
    run_dir = tmp_path / "runs/window_start=2024-01-01/run_ts=1"
    failed_taxon = {"tax_id": 3, "accession": "G3.1", "ena_error": "timeout"}
    write_lines(
        run_dir / "taxonomy/taxonomy_tocheck.jsonl",
        failed_taxon,
        {"gbif_matchType": None},
        {"ena_error": 5},
    )
    missing_taxon = {"scientificName": "Aba v-rara x", "note": "kept"}
    write_lines(
        run_dir / "taxonomy/taxonomy_validated.jsonl",
        missing_taxon,
        {"scientificName": "Aba cede fina"},
    )
    write_lines(run_dir / "occurrences/raw/occ_Aba_v_rara.jsonl.tmp")
    write_lines(run_dir / "occurrences/raw/occ_Aba_cede.jsonl")
    write_lines(
        tmp_path
        / "runs/window_start=2024-01-01/run_ts=2/occurrences/cleaned/occ_Aba_cede.jsonl"
    )

    audit_dir = tmp_path / "audit"
    assert run("audit", runs=tmp_path / "runs", output=audit_dir) == {
        "runs": 2,
        "species_missed": 5,
    }
    assert run("audit", runs=tmp_path / "runs", output=audit_dir, run_ts=1) == {
        "runs": 1,
        "species_missed": 4,
    }
    assert read_json_lines(audit_dir / "audit_rerun_download.jsonl") == [missing_taxon]
    assert read_json_lines(audit_dir / "audit_rerun_cleaning.jsonl") == [
        {"scientificName": "Aba cede fina"}
    ]

    rerun_file = audit_dir / "audit_rerun_taxonomy_validation.jsonl"
    run(
        "taxonomy-rerun",
        "documents backbone",
        rerun_file=rerun_file,
        output=tmp_path,
        gate=tmp_path / "gate",
        run_id=1,
    )
    (recovered_taxon,) = read_json_lines(tmp_path / "taxonomy_validated.jsonl")
    assert (recovered_taxon["scientificName"], recovered_taxon["ena_error"]) == (
        "Aba rara",
        None,
    )
    run("import-gate", log=tmp_path / "gate", gate=tmp_path / "copy", run_id="history")
    assert run("to-check-report", gate=tmp_path / "copy", output=tmp_path)["rows"] == 0


def test_missing_species_are_rerun_from_their_failed_stage(spark, run, tmp_path):
    def make_record(lat, lon, uncertainty=1000):
        location = {
            "decimalLatitude": lat,
            "decimalLongitude": lon,
            "coordinateUncertaintyInMeters": uncertainty,
        }
        return location | {"accession": "G3.1", "species": "Aba rara", "tax_id": 3}

    first_run_dir, second_run_dir = (
        tmp_path / f"runs/window_start=w/run_ts={run_ts}" for run_ts in (1, 2)
    )
    taxon = {
        "tax_id": 1,
        "accession": "G1.1",
        "scientificName": "Aba cede",
        "gbif_usageKey": 101,
    }
    write_lines(
        first_run_dir / "taxonomy/taxonomy_validated.jsonl",
        taxon,
        taxon,
        {"scientificName": "Bea nova"},
    )
    write_lines(
        first_run_dir / "occurrences/raw/occ_Aba_rara.jsonl",
        make_record(10, 10),
        make_record("10", 10, 2000),
        make_record(0, 0),
    )
    write_lines(
        second_run_dir / "occurrences/raw/occ_Aba_rara.jsonl", make_record(10, 10)
    )
    write_lines(
        second_run_dir / "occurrences/cleaned/occ_Aba_rara.jsonl",
        make_record(0, 0),
        make_record(0, 0),
        make_record(None, 1),
    )
    write_lines(
        second_run_dir / "occurrences/raw/occ_Cea_marina.jsonl", make_record(-40, -40)
    )

    tables = {
        "occurrence_table": tmp_path / "occurrences",
        "summary_table": tmp_path / "summaries",
    }
    options = tables | {
        "runs": tmp_path / "runs",
        "output": tmp_path / "redone",
        "run_id": 1,
    }
    counts = run("species-rerun", "export land country_points cells regions", **options)
    assert counts == {"no_records": 1, "all_dropped": 1, "recovered": 3}
    assert [spark.read.parquet(str(path)).count() for path in tables.values()] == [5, 3]
    rerun_dir = tmp_path / "redone/window_start=w"
    assert {
        str(path.relative_to(rerun_dir)): len(read_json_lines(path))
        for path in rerun_dir.glob("*/*/*")
    } == {
        "run_ts=1/stage=download/output=raw": 4,
        "run_ts=1/stage=download/output=cleaned": 4,
        "run_ts=1/stage=download/output=spatial": 4 + 1,
        "run_ts=1/stage=cleaning/output=cleaned": 1,
        "run_ts=1/stage=cleaning/output=spatial": 1 + 1,
        "run_ts=2/stage=spatial/output=spatial": 2 + 1,
    }
    (summary,) = read_json_lines(
        next(rerun_dir.glob("*/stage=download/*/*summary.jsonl"))
    )
    assert (summary["accession"], summary["clim_CHELSA"]["bio1"]["mean"]) == (
        "G1.1",
        15,
    )
    assert {file.name for file in rerun_dir.rglob("part-*")} == {"part-00000.txt"}


def test_duplicate_json_key_resolves_to_last_value(spark, run, tmp_path):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    run_dir = tmp_path / "runs/window_start=w/run_ts=1"
    input_path = write_lines(
        run_dir / "occurrences/cleaned/occ_A.jsonl",
        '{"gbifID": "1", "gadm": {"a": 1, "a": 2}, "gbifID": "2"}',
    )
    write_lines(
        run_dir / "taxonomy/taxonomy_tocheck.jsonl",
        '{"ena_error": "", "ena_error": "timeout"}',
    )
    write_lines(
        run_dir / "spatial/spatial_annotations_summary.jsonl",
        '{"species": null, "species": "A"}',
    )
    assert run(
        "occurrence-backfill", files=input_path, table=tmp_path / "table", run_id=1
    ) == {"loaded": 1, "unreadable": 0}
    assert collect_rows(spark.read.parquet(str(tmp_path / "table")), "gbifid") == [
        ("2",)
    ]
    run("retention", raw=input_path, cleaned=input_path, output=tmp_path / "retention")
    assert read_json_lines(tmp_path / "retention")[0]["total_records"] == 1
    run("audit", runs=tmp_path / "runs", output=tmp_path / "audit")
    (summary,) = read_json_lines(tmp_path / "audit/audit_summary.jsonl")
    assert (summary["taxonomy_ena_rerun"], summary["rerun_spatial_issues"]) == (1, 0)


def test_occurrence_backfill_migrates_legacy_license_key_and_replaces_runs(
    spark, run, tmp_path
):
    legacy_record = {
        "gbifID": "1",
        "licence": "old",
        "tax_id": 7,
        "decimalLatitude": " 1.5 ",
    }
    both_keys_record = {
        "gbifID": "2",
        "licence": "old",
        "license": None,
        "decimalLatitude": True,
    }
    # The truncated line is synthetic test data.
    input_path = write_lines(
        tmp_path / "window_start=w/run_ts=t/occurrences/cleaned/occ_A.jsonl",
        legacy_record,
        both_keys_record,
        "",
        '{"gbifID": "3"',
    )
    options = {
        "files": tmp_path / "*/*/occurrences/cleaned/occ_*.jsonl",
        "table": str(tmp_path / "table"),
    }
    with pytest.raises(ValueError, match="occ_A.jsonl"):
        run("occurrence-backfill", **options, run_id=0, strict=True)
    for run_id in (1, 2):
        assert run(
            "occurrence-backfill", **options, run_id=run_id, replace_runs=True
        ) == {"loaded": 2, "unreadable": 1}
    loaded_df = (
        Table(options["table"], schemas.OCCURRENCE)
        .read(spark)
        .select("gbifid", "license", "tax_id", schemas.LATITUDE)
    )
    assert_same_rows(loaded_df, [("1", "old", "7", 1.5), ("2", None, None, None)])
    ((file_path, line_text),) = collect_rows(
        get_dead_letter_table(options["table"]).read(spark), "file_path", "line_text"
    )
    assert file_path.endswith(input_path) and line_text == '{"gbifID": "3"'

    write_lines(Path(input_path))
    assert run("occurrence-backfill", **options, run_id=3, replace_runs=True) == {
        "loaded": 0,
        "unreadable": 0,
    }
    assert get_dead_letter_table(options["table"]).read(spark).isEmpty()
    assert Table(options["table"], schemas.OCCURRENCE).read(spark).isEmpty()


def test_summary_backfill_parses_json_and_python_literals_without_executing_code(
    spark, run, tmp_path
):
    regions = {
        "realm": {"count": 3, "values": ["d'Île", 'say "None"', "a\xa0b\U0001f332"]},
        "biome": None,
    }
    summary = {
        "accession": "G1",
        "species": "Aba",
        "tax_id": "7",
        "clim_CHELSA": {"bio1": {"max": 3}},
        "biogeo_Ecoregion": regions,
    }
    # These invalid lines, including the code injection attempt, are synthetic test data.
    marker_path = tmp_path / "executed"
    invalid_lines = [
        f"{{'accession': open({str(marker_path)!r}, 'w').name}}",
        summary | {"tax_id": 7.5},
        summary | {"species": 1},
        repr(summary)[:-1],
    ]
    input_path = write_lines(
        tmp_path / "summary.jsonl", summary, repr(summary), *invalid_lines
    )
    assert run(
        "summary-backfill", files=input_path, table=tmp_path / "table", run_id=1
    ) == {"loaded": 2, "unreadable": 4}
    first, second = collect_rows(
        Table(str(tmp_path / "table"), schemas.SUMMARY).read(spark)
    )
    assert (
        first == second
        and first[2] == 7
        and first[3]["bio1"]["max"] == 3.0
        and first[4]["realm"] == regions["realm"]
    )
    assert not marker_path.exists()


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, run, tmp_path):
    assert run("upsert", "export", table=tmp_path / "ordered") == {"batches": 2}
    (_, january_df), (_, february_df) = incremental.iter_monthly_batches(
        world.make_dataframe(spark, "occurrence_export")
    )
    for batch_df in (february_df, january_df, january_df):
        incremental.upsert_versions(batch_df, str(tmp_path / "shuffled"))
    in_order_df, out_of_order_df = (
        incremental.read_eligible_records(spark, str(tmp_path / name))
        for name in ("ordered", "shuffled")
    )
    assert sorted(collect_rows(in_order_df, "gbifid")) == list(zip("12346"))
    assert_same_rows(out_of_order_df, collect_rows(in_order_df))
