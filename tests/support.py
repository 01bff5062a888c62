"""Helpers for building test DataFrames and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxaspark import schemas
from taxaspark.queries import sql
from taxaspark.sources.datasets import TABLES

STATEMENTS = sql.load_statements()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schemas.with_required_fields(schema)
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def polygons(
    spark: SparkSession, *shapes: Sequence[Sequence[tuple]], **attributes: Sequence
) -> DataFrame:
    """Create a polygon layer with IDs starting at 1. Each shape is a list of rings of ``(lon, lat)`` vertices."""
    rows = [
        {
            "feature_id": index + 1,
            "rings": [
                [{"lon": lon, "lat": lat} for lon, lat in [*ring, ring[0]]]
                for ring in shape
            ],
            **{name: values[index] for name, values in attributes.items()},
        }
        for index, shape in enumerate(shapes)
    ]
    return table(spark, schemas.POLYGONS, rows)


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north)]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    arrow = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow.columns)))


def read_json_lines(path: Path | str) -> list[dict]:
    """Read the JSON Lines records from all part files under a path."""
    texts = (file.read_text("utf-8") for file in sorted(Path(path).rglob("part-*")))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def write_lines(path: Path, *lines: dict | str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ),
        "utf-8",
    )
    return str(path)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir: str, name: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's named SQL statements and return its rows."""
    return run_sql(data_dir, f"SELECT {columns} FROM ({STATEMENTS[name]})")[1]


def _sort_key(row: Sequence) -> tuple:
    def normalize(value):
        return value.timestamp() if isinstance(value, datetime) else value

    floats = [value for value in row if isinstance(value, float)]
    return repr([normalize(value) for value in row if not isinstance(value, float)]), [
        f"{value + 0.0:.9e}" for value in floats
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the rows its Spark jobs read from files, including intermediate tables."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, skipped stages are evicted from the status store.
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
