"""Tests for the cost (query plans and rows read) and edge-case handling of annotation and summaries."""

import pytest

from taxaspark import schemas, workspace
from taxaspark.operators import summaries
from taxaspark.schemas import CLIMATE, REGIONS, LOCATION_COLUMNS
from tests.support import (
    assert_same_rows,
    box,
    executed_plan,
    collect_rows,
    count_rows_read,
    table,
)

RECORD_SCHEMA = schemas.struct(
    schemas.uniform(LOCATION_COLUMNS, schemas.DOUBLE), accession=schemas.TEXT
)
ANNOTATED_SCHEMA = schemas.annotated(["bio2", "bio3"], ["realm", "ecoregion"])
CELL_SCHEMA = "cell_row long, cell_col long, bio2 double"


@pytest.fixture
def odd_annotated(spark):
    base_row = {
        "accession": "A",
        CLIMATE: {"bio2": 1.0},
        REGIONS: {"realm": [], "ecoregion": ["b", None, "a"]},
    }
    other_rows = [
        {"accession": "A", "species": "a", "tax_id": 1, CLIMATE: {"bio2": 4.0}},
        {"accession": "B"},
    ]
    return table(
        spark,
        ANNOTATED_SCHEMA,
        [base_row, base_row, base_row | {"accession": None}, *other_rows],
    )


def test_flat_summary_handles_edge_case_records(odd_annotated):
    summary_df = summaries.summarize_by_variable(odd_annotated)
    null_stats = [None] * 7
    regions = (0, 2, ["a", "b"])
    expected = [
        ("A", "bio2", 3, 2.0, 1.41, 1.0, 1.0, 3.7, 1.0, 4.0, *regions),
        ("A", "bio3", 3, *null_stats, *regions),
    ]
    expected += [
        (accession, v, 1, *null_stats, None, None, None)
        for accession in ("B", None)
        for v in ("bio2", "bio3")
    ]
    assert_same_rows(summary_df, expected)
    assert collect_rows(summaries.summarize_by_variable(odd_annotated.limit(0))) == []


def test_flat_summary_does_not_shuffle_after_exploding_variables(odd_annotated):
    plan = executed_plan(summaries.summarize_by_variable(odd_annotated))
    after_explode = plan[: plan.index("Generate explode([bio2,bio3])")]
    assert "Exchange" not in after_explode and "Join" not in after_explode


def test_nested_summary_scans_input_twice(spark):
    rows = [
        {
            "accession": "A",
            CLIMATE: {"bio2": float(n)},
            REGIONS: {"realm": [str(n % 3)]},
        }
        for n in range(500)
    ]
    records_df = workspace.materialize(table(spark, ANNOTATED_SCHEMA, rows))
    assert (
        count_rows_read(spark, lambda: summaries.merge_summaries(records_df)) // 500
        == 2
    )


@pytest.mark.parametrize("max_gathered", [2, summaries.MAX_GATHERED_RECORDS])
def test_nested_summary_handles_edge_case_records(
    odd_annotated, monkeypatch, max_gathered
):
    monkeypatch.setattr(summaries, "MAX_GATHERED_RECORDS", max_gathered)
    stat_columns = (
        f"{CLIMATE}.bio2.mean",
        f"{CLIMATE}.bio3",
        f"{REGIONS}.realm.values",
        f"{REGIONS}.ecoregion.values",
    )
    summary_df = summaries.merge_summaries(odd_annotated).select(
        "accession", "species", "tax_id", "n_records", *stat_columns
    )
    assert_same_rows(
        summary_df,
        [
            ("A", "a", 1, 3, 2.0, None, [], ["a", "b"]),
            ("B", None, None, 1, *[None] * 4),
        ],
    )
