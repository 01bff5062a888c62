"""Jobs that fetch and clean occurrence records, and compute range and retention statistics."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit, when

from taxaspark import filesystem, layout, schemas
from taxaspark.functions.names import key_from_path
from taxaspark.functions.numbers import total
from taxaspark.operators import fetch
from taxaspark.operators.cleaning import CleaningRules, clean, parse_site, with_verdict
from taxaspark.operators.cleaning_reports import summarize_retention
from taxaspark.operators.hulls import compute_range_area
from taxaspark.operators.ranges import wrapped_range_area
from taxaspark.operators.relational import union_all
from taxaspark.plans import JobResult
from taxaspark.session import together
from taxaspark.sources.jsonl import dead_letter_sink, jsonl_sink
from taxaspark.sources.species_files import (
    species_partitioned_sink,
    list_written_species,
)
from taxaspark.sources.tables import Table, table_append
from taxaspark.workspace import materialize, materialize_measured


def _write_fetch_reports(
    requests: DataFrame, tally: DataFrame, folder: str
) -> dict[str, int]:
    status = when(col("error_text").isNull(), fetch.SUCCESS).otherwise(fetch.FAILURE)
    outcomes = requests.withColumn("status", status).withColumnRenamed(
        "error_text", "error"
    )
    dead_letter_sink(
        outcomes.filter(col("status") == fetch.FAILURE),
        f"{folder}/{layout.DEAD_LETTERS_NAME}",
    )
    summary = fetch.summarize_downloads(union_all(outcomes, tally))
    observation = Observation()
    observed = summary.observe(
        observation, *(total(name).alias(name) for name in summary.columns)
    )
    jsonl_sink(observed, f"{folder}/{layout.DOWNLOAD_SUMMARY_NAME}")
    return observation.get


def run_fetch(
    validated: DataFrame,
    export: DataFrame,
    folder: str,
    limit: int = fetch.RECORDS_PER_SPECIES,
    counts_output: str | None = None,
) -> JobResult:
    """Write up to ``limit`` specimen records per validated taxon to its species file, with dead letters and a summary.

    A species with no records gets an empty output, which supersedes older records and shows the audit it was processed.
    If ``counts_output`` is set, record counts per species file and taxon are written there.
    """
    requests = materialize(fetch.request_projection(validated))
    records = materialize(fetch.fetch_species_occurrences(requests, export, limit))
    valid_requests = requests.filter(col("error_text").isNull())
    by_taxon = union_all(
        valid_requests, records.withColumn("n_occurrences", lit(1))
    ).groupBy("file_name", "tax_id")
    n_occurrences = total("n_occurrences").alias("n_occurrences")
    taxon_counts = materialize(by_taxon.agg(n_occurrences))
    empty_files = (
        taxon_counts.groupBy("file_name").agg(n_occurrences).filter("n_occurrences = 0")
    )
    write_files = partial(species_partitioned_sink, records, folder, empty_files)
    _, counts = together(
        export.sparkSession,
        write_files,
        partial(_write_fetch_reports, requests, taxon_counts, folder),
    )
    if counts_output:
        jsonl_sink(taxon_counts, counts_output)
    return JobResult(records, counts)


def _find_emptied_files(
    raw: DataFrame, cleaned: DataFrame, folder: str
) -> DataFrame | None:
    """Find species whose records were all dropped in this run and whose stale output must be cleared.

    Species with no previous output get no file, because the audit detects them by the missing file.
    """
    if not filesystem.exists(raw.sparkSession, folder):
        return None
    reprocessed = list_written_species(raw.sparkSession, folder).intersect(
        raw.select("file_name").distinct()
    )
    return materialize(reprocessed.subtract(cleaned.select("file_name").distinct()))


def run_cleaning(
    raw: DataFrame,
    rules: CleaningRules,
    folder: str,
    consolidated: str | None = None,
    table: str | None = None,
    run_id: str | None = None,
) -> JobResult:
    """Write cleaned records to species files and, optionally, a consolidated output and the occurrence table."""
    cleaned, counts = materialize_measured(clean(raw, rules), cleaned=count("*"))
    writes = [
        partial(
            species_partitioned_sink,
            cleaned,
            folder,
            _find_emptied_files(raw, cleaned, folder),
        )
    ]
    if consolidated:
        writes.append(
            partial(jsonl_sink, cleaned.select(*schemas.OCCURRENCE.names), consolidated)
        )
    if table:
        writes.append(
            partial(table_append, cleaned, Table(table, schemas.OCCURRENCE), run_id)
        )
    together(raw.sparkSession, *writes)
    return JobResult(cleaned, counts)


def run_quarantine(
    raw: DataFrame, rules: CleaningRules, table: str, run_id: str
) -> JobResult:
    """Label each raw record with a ``verdict`` and append the rejected ones, as received, to a quarantine table."""
    labelled = with_verdict(raw, rules)
    table_append(
        labelled.filter("verdict != 'kept'"), Table(table, schemas.QUARANTINE), run_id
    )
    return JobResult(labelled, {})


def run_range(
    cleaned: DataFrame,
    table: str,
    run_id: str,
    output: str | None = None,
    wrap: bool = False,
) -> JobResult:
    """Estimate the range for each species file, append it to the range table and optionally write it to ``output``.

    With ``wrap``, a range may cross the antimeridian rather than span the globe.
    """
    points = materialize(
        parse_site(cleaned.select("file_name", "accession", *schemas.LOCATION_COLUMNS))
    )
    ranges = wrapped_range_area(points) if wrap else compute_range_area(points)
    ranges, counts = materialize_measured(
        ranges, species=count("*"), too_few_points=count("note")
    )
    if output:
        jsonl_sink(ranges, output)
    counts["set_aside"] = table_append(ranges, Table(table, schemas.RANGE), run_id)
    return JobResult(ranges, counts)


def union_stage_lines(raw_lines: DataFrame, cleaned_lines: DataFrame) -> DataFrame:
    """Union lines from raw and cleaned species files, in any directory, to form the input of ``run_retention``."""
    lines = union_all(
        raw_lines.withColumn("stage", lit("raw")),
        cleaned_lines.withColumn("stage", lit("cleaned")),
    )
    path = col("file_path")
    return lines.filter(path.rlike(r"/occ_[^/]*\.jsonl\z")).withColumn(
        "species_key", key_from_path(path)
    )


def run_retention(lines: DataFrame, output: str) -> JobResult:
    """Write a per-species summary of how many raw records were retained after cleaning."""
    summary, counts = materialize_measured(
        summarize_retention(lines), species=count("*")
    )
    jsonl_sink(summary.drop("species_key"), output)
    return JobResult(summary, counts)
