import math
import random

import pytest

from taxaspark import schemas
from taxaspark.operators import niches, specimens, summaries
from taxaspark.queries import ecology, occurrences
from taxaspark.sources.datasets import DataFolder
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql, sql_rows, table


def annotated(accession, regions=None, **climate):
    return {
        "accession": accession,
        "species": accession,
        "tax_id": 1,
        schemas.CLIMATE: climate or None,
        schemas.REGIONS: regions,
    }


def test_large_accessions_get_the_same_statistics_from_histograms(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(summaries, "MAX_GATHERED_RECORDS", 4)
    summary_df = summaries.climate_summary(
        DataFolder(spark, data_dir)["annotated_occurrences"]
    )
    assert_same_rows(summary_df, sql_rows(data_dir, "climate_summary"))


def test_outlier_detection_requires_ten_values_and_preserves_duplicates(spark):
    values = {"A": [5] * 12 + [5.0000005, 6, 6, -1, math.inf], "B": [5] * 8 + [99]}
    records_df = table(
        spark,
        schemas.ANNOTATED,
        [
            annotated(accession, bio7=value)
            for accession in values
            for value in values[accession]
        ],
    )
    outliers_df = summaries.find_climate_outliers(records_df).select(
        "accession", "variable", "climate_value", "side"
    )
    assert_same_rows(
        outliers_df, [("A", "bio7", 6.0, "high")] * 2 + [("A", "bio7", -1.0, "low")]
    )


def test_event_year_is_parsed_only_from_valid_dates_since_1600(spark):
    invalid_dates = [
        "1900-02-29",
        "1599",
        "2001-13",
        "2001-1-1",
        "20010101",
        "01/02/2001",
        "summer 1990",
        "2001-01-01 10:00",
        "",
        None,
    ]
    cases = {
        " 2000-02-29T10:00 ": (2000, True),
        "1600/1700": (1600, False),
        "1999-12": (1999, False),
    }
    cases |= dict.fromkeys(invalid_dates, (None, None))
    assert_same_rows(
        specimens.with_event_year(table(spark, "eventdate string", zip(cases))),
        [(text, *parsed) for text, parsed in cases.items()],
    )


def test_climate_envelope_bounds_are_inclusive_for_all_widths(spark):
    rng = random.Random(10)
    climates = [(rng.randint(-3, 3), rng.randint(-20, 300)) for _ in range(1500)]
    cells = [
        {"bio1": (temperature + 273.15) * 10, "bio12": precipitation * 10}
        for temperature, precipitation in climates
    ] + [{"bio1": 1.0}]
    bounds = {
        f"A{n}": (
            *sorted(rng.choices(range(-3, 4), k=2)),
            (low := rng.randint(-30, 300)),
            low + n * n // 9,
        )
        for n in range(60)
    }
    records = [
        annotated(accession, bio1=limits[i], bio12=limits[i + 2])
        for accession, limits in bounds.items()
        for i in (0, 0, 1, 1)
    ]
    expected_counts = {
        accession: sum(t0 <= t <= t1 and p0 <= p <= p1 for t, p in climates)
        for accession, (t0, t1, p0, p1) in bounds.items()
    }
    result_df = niches.count_climate_envelope_cells(
        table(spark, schemas.ANNOTATED, records),
        table(spark, schemas.CLIMATE_CELLS, cells),
    )
    assert_same_rows(
        result_df,
        [
            (accession, *map(float, bounds[accession]), count, count / 1500)
            for accession, count in expected_counts.items()
        ],
    )


def greedy_cover(locations):
    species_by_cell = brute_force.group_by_key(
        ((math.floor(lat * 2), math.floor(lon * 2)), species)
        for species, lat, lon, *_ in locations
    )
    selected_cells, covered = [], set()
    while len(selected_cells) < 20:
        cell = min(
            species_by_cell,
            key=lambda cell: (-len(set(species_by_cell[cell]) - covered), cell),
        )
        if not (new_species := set(species_by_cell[cell]) - covered):
            break
        covered |= new_species
        selected_cells.append(
            (
                len(selected_cells) + 1,
                *cell,
                len(set(species_by_cell[cell])),
                len(new_species),
                len(covered),
            )
        )
    return selected_cells


def test_priority_cells_query(spark, data_dir):
    assert_same_rows(
        ecology.priority_cells(spark, data_dir),
        greedy_cover(sql_rows(data_dir, "species_places")),
    )


def test_approx_country_richness_query(spark, data_dir):
    exact_counts_sql = """SELECT if(grouping(countrycode) = 1, 'world', 'country'), countrycode, count(*),
        count(DISTINCT file_name), count(DISTINCT gbifid) FROM raw_occurrences GROUP BY ROLLUP (countrycode)"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=1)
        for row in run_sql(data_dir, exact_counts_sql)[1]
    }
    assert {
        row[:3]: row[3:]
        for row in collect_rows(occurrences.approx_country_richness(spark, data_dir))
    } == expected
