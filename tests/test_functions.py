import math

import pytest
from pyspark.sql.functions import col, lit

from taxaspark.functions import dates, geodesy, json_values, links, names, numbers, text
from tests.support import collect_rows, table, utc


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = table(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(
        collect_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_species_key_keeps_first_two_words_and_sanitizes_characters(spark):
    cases = {
        "Panthera leo persica": "Panthera_leo",
        "Polygonia c-album": "Polygonia_c_album",
        "Bombus sp. 1": "Bombus_sp",
        "Mentha × piperita": "Mentha",
        " Aba　cede\tfina": "Aba_cede",
        "../etc passwd": "etc_passwd",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, names.species_key, cases) == cases


def test_species_from_path_uses_basename(spark):
    cases = {
        "occ_old/occ_Panthera_leo.jsonl": "Panthera leo",
        "occ_Rocc_occ_a.jsonl": "Rocc occ a",
        "occ_old/dead_records.jsonl": "Unknown species",
        "occ_.jsonl": "Unknown species",
        "occ_Aba.jsonl.tmp": "Unknown species",
    }
    assert evaluate(spark, names.species_from_path, cases) == cases


def test_lenient_double_parses_only_finite_ascii_decimals(spark):
    invalid_values = [
        "",
        "NaN",
        "inf",
        "1e999",
        "41,25",
        "2 km",
        "2d",
        "0x10",
        "1_0",
        "١٢",
        ".",
        "1\n",
        None,
    ]
    cases = {
        " 1.5 ": 1.5,
        "+1.5": 1.5,
        "1.5E+03": 1500.0,
        "-.5": -0.5,
        "7.": 7.0,
    } | dict.fromkeys(invalid_values)
    assert evaluate(spark, numbers.lenient_double, cases) == cases
    assert (
        math.copysign(1, evaluate(spark, numbers.lenient_double, {"-0.0": 0})["-0.0"])
        == 1
    )


def test_lenient_long_parses_integers_without_precision_loss(spark):
    cases = {
        "9007199254740993": 9007199254740993,
        "12.0": 12,
        "1.2e1": 12,
        "1.5": None,
        "9" * 20: None,
        "x": None,
    }
    assert evaluate(spark, numbers.lenient_long, cases) == cases


def test_rounding_ignores_floating_point_error_and_rounds_ties_to_even(spark):
    cases = {
        2.675: 2.68,
        2.665: 2.66,
        0.125 + 1e-12: 0.12,
        -0.135: -0.14,
        0.12501: 0.13,
        None: None,
    }
    assert evaluate(spark, numbers.round_half_even, cases, "double") == cases


def test_geodesy_matches_published_values(spark):
    x, y = geodesy.equal_area_xy(lit(180.0), lit(90.0))
    one_degree_m, antipodal_m = (
        geodesy.haversine_m(*map(lit, endpoints))
        for endpoints in ((0.0, 0.0, 1.0, 0.0), (8.0, 0.0, -8.0, 180.0))
    )
    actual = (
        spark.range(1)
        .select(x, y, one_degree_m, antipodal_m, geodesy.metres_to_pole(lit(0.0)))
        .first()
    )
    assert list(actual) == pytest.approx(
        [17367530.45, 7342230.14, 111194.93, 20015086.80, 10001965.73], abs=0.2
    )


def test_json_line_must_be_exactly_one_complete_object(spark):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        '{"a": {"b": 1}',
        "{'a': 1}",
        "[1]",
        "null",
    ]
    cases = {
        '{"a": null}': True,
        " {} \r": True,
        "": False,
        None: False,
    } | dict.fromkeys(malformed_lines, False)
    assert (
        evaluate(
            spark, lambda line: json_values.parse_json_object(line).isNotNull(), cases
        )
        == cases
    )
    cases |= dict.fromkeys(['{"a": 1, "a": 2}', '{"a": [{"é": 1, "é": "2"}]}'], True)
    cases |= dict.fromkeys(
        [
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            '{"a": "\t"}',
            '{"a": "\\x"}',
            '{"a": nul}',
        ],
        False,
    )
    assert evaluate(spark, json_values.is_json_object, cases) == cases


def test_week_and_month_use_utc_regardless_of_session_time_zone(spark):
    weeks = {
        utc(2025, 1, 5, 23, 59): utc(2024, 12, 30),
        utc(2025, 1, 6): utc(2025, 1, 6),
        utc(1969, 1, 1): utc(1968, 12, 30),
    }
    assert evaluate(spark, dates.utc_week_start, weeks, "timestamp") == weeks
    months = {utc(2024, 12, 31, 23, 59): 202412, utc(2025, 1, 1): 202501}
    assert evaluate(spark, dates.utc_month, months, "timestamp") == months


def test_gbif_url_is_null_for_null_or_zero_usage_key(spark):
    cases = {5: "n/5", 0: None, None: None}
    assert (
        evaluate(
            spark,
            lambda key: links.source_urls(key, key, "p/", "n/")["gbif_url"],
            cases,
            "long",
        )
        == cases
    )


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, text.ascii_lower, {"ÄBİc": None}) == {"ÄBİc": "Äbİc"}
