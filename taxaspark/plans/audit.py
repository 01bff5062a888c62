"""The job that audits stored runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from taxaspark.functions.numbers import total
from taxaspark.operators import audit
from taxaspark.plans import JobResult
from taxaspark.session import together
from taxaspark.sources.jsonl import jsonl_sink, text_sink
from taxaspark.workspace import materialize, materialize_measured

SUMMARY_NAME = "audit_summary.jsonl"

# Output file name for each rerun list of validated taxa and each triage category of taxa to check.
LIST_NAMES = {
    audit.ALL_STAGES: "audit_missed_validated_species.jsonl",
    "download": "audit_rerun_download.jsonl",
    "cleaning": "audit_rerun_cleaning.jsonl",
    "spatial": "audit_rerun_spatial.jsonl",
    audit.RERUN: "audit_rerun_taxonomy_validation.jsonl",
    audit.TAXONOMIC_ISSUE: "audit_rerun_taxonomic_issue.jsonl",
}


def _write_lists(listed: DataFrame, column: str, names: list[str], folder: str) -> None:
    """Write the lines of each named list unchanged, so that they can be replayed through the failed stage."""
    lines_by_path = {
        f"{folder}/{LIST_NAMES[name]}": listed.filter(col(column) == name).select(
            "line_text"
        )
        for name in names
    }
    together(
        listed.sparkSession,
        *(partial(text_sink, lines, path) for path, lines in lines_by_path.items()),
    )


def write_rerun_lists(lines: DataFrame, progress: DataFrame, folder: str) -> DataFrame:
    """Write and return the validated taxa that need a rerun: one list per stage and one combined list."""
    rerun_lists = materialize(audit.build_rerun_lists(lines, progress))
    _write_lists(rerun_lists, "list_name", [audit.ALL_STAGES, *audit.STAGES], folder)
    return rerun_lists


def run_audit(lines: DataFrame, folder: str) -> JobResult:
    """Write the rerun lists, the triage lists and one summary line for every run in ``lines``."""
    progress, triaged = together(
        lines.sparkSession,
        lambda: materialize(audit.compute_species_progress(lines)),
        lambda: materialize(audit.triage_to_check(lines)),
    )

    def write_summary() -> JobResult:
        metrics = {"runs": count("*"), "species_missed": total("total_species_missed")}
        summary, counts = materialize_measured(
            audit.audit_summary(lines, progress, triaged), **metrics
        )
        jsonl_sink(summary, f"{folder}/{SUMMARY_NAME}")
        return JobResult(summary, counts)

    write_triage = partial(
        _write_lists, triaged, "triage", [audit.RERUN, audit.TAXONOMIC_ISSUE], folder
    )
    write_reruns = partial(write_rerun_lists, lines, progress, folder)
    return together(lines.sparkSession, write_summary, write_triage, write_reruns)[0]
