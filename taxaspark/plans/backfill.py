"""Jobs that backfill the current tables from the outputs of legacy runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    regexp_extract,
    replace,
    when,
)

from taxaspark import filesystem, schemas
from taxaspark.functions.text import empty_as_null, is_non_empty, strip
from taxaspark.operators.legacy import parse_occurrences, parse_summaries
from taxaspark.plans import JobResult
from taxaspark.sources.tables import Table, table_append
from taxaspark.workspace import materialize_measured


def get_dead_letter_table(table: str) -> Table:
    """Return the dead-letter table for backfills into ``table``, which stores unreadable lines and their paths."""
    return Table(f"{table.rstrip('/')}_unreadable", schemas.FILE_LINES)


def _backfill(
    parsed: DataFrame, table: Table, load_id: Column | str, strict: bool
) -> JobResult:
    is_loaded = col("is_loaded")
    failed_text = when(
        ~is_loaded & is_non_empty(strip(col("line_text"))), col("line_text")
    )
    parsed, counts = materialize_measured(
        parsed.withColumn("line_text", failed_text),
        loaded=count_if(is_loaded),
        unreadable=count("line_text"),
        loads=collect_set(lit(load_id)),
    )
    load_ids = counts.pop("loads")
    failed = parsed.filter(col("line_text").isNotNull())
    if strict and counts["unreadable"]:
        raise ValueError(
            f"{counts['unreadable']} lines cannot be loaded, one of them in {failed.first().file_path}"
        )
    dead_letter_table = get_dead_letter_table(table.path)
    if counts["unreadable"] or filesystem.exists(
        parsed.sparkSession, dead_letter_table.path
    ):
        table_append(failed, dead_letter_table, load_id, loads=load_ids)
    loaded = parsed.filter(is_loaded).drop("is_loaded", "line_text")
    table_append(loaded, table, load_id, loads=load_ids)
    return JobResult(loaded, counts)


def run_occurrence_backfill(
    lines: DataFrame,
    table: str,
    run_id: str,
    replace_runs: bool = False,
    strict: bool = False,
) -> JobResult:
    """Load the lines of cleaned species files into the occurrence table.

    With ``replace_runs``, each line's load id comes from the legacy run in its path instead of ``run_id``, so
    reloading a run overwrites its rows. With ``strict``, an unreadable line fails the job before anything is written.
    """
    legacy_run = regexp_extract("file_path", r"window_start=([^/]*/run_ts=[^/]*)/", 1)
    legacy_load_id = coalesce(
        replace(empty_as_null(legacy_run), lit("/run_ts="), lit("_")), lit(run_id)
    )
    target = Table(table, schemas.OCCURRENCE)
    return _backfill(
        parse_occurrences(lines),
        target,
        legacy_load_id if replace_runs else run_id,
        strict,
    )


def run_summary_backfill(
    lines: DataFrame, table: str, run_id: str, strict: bool = False
) -> JobResult:
    """Load legacy summaries, serialized as JSON or Python dict literals, into the nested summary table."""
    return _backfill(
        parse_summaries(lines), Table(table, schemas.SUMMARY), run_id, strict
    )
