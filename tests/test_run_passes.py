"""Test how many times pipeline stages scan their large tables, and the counts they report for edge-case rows."""

import pytest

from taxaspark import layout, schemas
from taxaspark.operators.name_matching import match_to_backbone
from taxaspark.plans.full_run import FullRun, RunInputs
from taxaspark.plans.occurrences import run_fetch
from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_rows,
    count_rows_read,
    table,
    write_lines,
)

SPECIMEN = {
    "basisofrecord": "PRESERVED_SPECIMEN",
    "occurrencestatus": "PRESENT",
    "hascoordinate": True,
    "hasgeospatialissue": False,
}


def test_name_matching_scans_reduced_backbone_twice(spark):
    usages = [
        ("Aus bus", "SPECIES"),
        ("Aus", "GENUS"),
        *((f"Other species{n}", "SPECIES") for n in range(4998)),
    ]
    rows = [
        {"usagekey": key, "canonicalname": name, "taxonrank": rank}
        for key, (name, rank) in enumerate(usages)
    ]
    taxa_df = table(
        spark,
        "scientificname string",
        zip(["Aus bus", "Aus bus", "Aus bux", "Aus", "Zed zed", "", None]),
    )
    backbone_df = table(spark, schemas.BACKBONE, rows)
    columns = ("scientificname", "gbif_matchtype")
    matches = []
    n_read = count_rows_read(
        spark,
        lambda: matches.extend(
            collect_rows(match_to_backbone(taxa_df, backbone_df), *columns)
        ),
    )
    assert_same_rows(
        matches,
        [
            ("Aus bus", "EXACT"),
            ("Aus bux", "FUZZY"),
            ("Aus", "HIGHERRANK"),
            ("Zed zed", "NONE"),
        ],
    )
    assert n_read // 5000 == 2


def test_fetch_counts_records_once(spark, tmp_path):
    export_df = table(
        spark,
        schemas.OCCURRENCE_EXPORT,
        [SPECIMEN | {"gbifid": str(n), "taxonkey": 1} for n in range(100)],
    )
    taxa = [
        ("1", "Aus bus", 1),
        ("1", "Aus bus", 1),
        ("2", "Aus bus cus", 2),
        (None, "Dus eus", 3),
        ("4", None, 4),
    ]
    rows = [dict(zip(["tax_id", "species", "gbif_usagekey"], taxon)) for taxon in taxa]
    validated_df = table(spark, schemas.GATE_LOG, rows)
    raw_dir = tmp_path / "raw"
    counts_path = tmp_path / "tally"
    counts = {}
    n_read = count_rows_read(
        spark,
        lambda: counts.update(
            run_fetch(
                validated_df, export_df, str(raw_dir), 150, str(counts_path)
            ).counts
        ),
    )
    assert counts == {
        "species_succeeded": 3,
        "species_failed": 1,
        "occurrences_written": 100,
    }
    assert read_json_lines(raw_dir / layout.DOWNLOAD_SUMMARY_NAME) == [counts]
    assert sorted(
        len(read_json_lines(partition_dir))
        for partition_dir in raw_dir.glob("file_name=*")
    ) == [0, 100]
    assert {
        row["tax_id"]: row["n_occurrences"] for row in read_json_lines(counts_path)
    } == {"1": 100, "2": 0, None: 0}
    assert n_read // 100 == 3


@pytest.mark.parametrize("has_counts", [True, False])
def test_report_scans_each_output_at_most_once(spark, tmp_path, has_counts):
    run = FullRun(
        RunInputs(spark.range(0), *[None] * 6),
        str(tmp_path),
        "unused",
        "2025-01-06",
        "20250106T000000",
    )
    run_dir = tmp_path / run.folder
    climate, regions = schemas.to_json_file_type(schemas.ANNOTATED).names[-2:]
    typical_row = {
        "tax_id": "1",
        climate: {"bio1": 1.0},
        regions: {"ecoregion": ["a", None, "b", "a"]},
    }
    edge_cases = [
        {"tax_id": "1", climate: {"bio1": 4.0}},
        {"tax_id": "1", regions: {"ecoregion": []}},
        {"tax_id": None},
    ]
    write_lines(
        run_dir / layout.SPATIAL_RECORDS, *[typical_row, typical_row, *edge_cases] * 20
    )
    write_lines(run_dir / layout.RAW / "occ_Aus_bus.jsonl", *[{"tax_id": "1"}] * 100)
    write_lines(
        run_dir / layout.VALIDATED_TAXA,
        *({"tax_id": tax_id} for tax_id in ("1", "1", "2", None)),
    )
    write_lines(run_dir / layout.PROVENANCE)
    write_lines(run_dir / layout.RANGES)
    if has_counts:
        write_lines(run_dir / layout.RAW_COUNTS, {"tax_id": "1", "n_occurrences": 100})
    columns = ("tax_id", "n_raw", "n_cleaned", "bio1_mean", "n_ecoregions")
    report_rows = []
    n_read = count_rows_read(
        spark, lambda: report_rows.extend(collect_rows(run.report(), *columns))
    )
    assert_same_rows(
        report_rows, [(1, 100, 80, 2.0, 2), (1, 100, 80, 2.0, 2), (2, 0, 0, None, 0)]
    )
    assert n_read // 100 == (1 if has_counts else 2)
