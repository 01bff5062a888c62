"""Reconcile run artifacts to find which species were dropped at each stage and what needs to be rerun.

The input is ``lines``, a table of ``file_path``, ``line_no`` and ``line_text`` in which an empty file is a single
row with no text. All runs are processed together but audited independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_size,
    bool_or,
    col,
    count_if,
    explode,
    get,
    length,
    lit,
    size,
    split,
    substr,
    when,
)

from taxaspark import layout
from taxaspark.functions.json_values import has_key, string_value, text_value
from taxaspark.functions.names import species_key
from taxaspark.functions.numbers import lenient_long
from taxaspark.functions.text import is_non_empty
from taxaspark.operators.legacy import with_legacy_summary_record, with_json_record
from taxaspark.operators.relational import computed_once, union_all
from taxaspark.workspace import prepare_lookup_table

RUN_KEY = ["window_start", "run_ts"]
RERUN = "rerun"
TAXONOMIC_ISSUE = "taxonomic_issue"
NEITHER = "neither"

# Stage -> the presence flags showing that a species was in its input and in its output.
STAGES = {
    "download": ("expected", "raw"),
    "cleaning": ("raw", "cleaned"),
    "spatial": ("cleaned", "summarized"),
}
ALL_STAGES = "all"

_PRESENCE_FLAGS = ("expected", "raw", "cleaned", "summarized", "dead")


def _extract_between(
    df: DataFrame, source: Column, prefix: str, suffix: str, output_col: str
) -> DataFrame:
    """Keep rows whose ``source`` has the prefix and suffix, and extract the substring between them as ``output_col``."""
    substring = substr(
        source, lit(len(prefix) + 1), length(source) - len(prefix + suffix)
    )
    return df.filter(source.startswith(prefix) & source.endswith(suffix)).withColumn(
        output_col, substring
    )


def parse_run_lines(lines: DataFrame) -> DataFrame:
    """Keep lines under ``runs/window_start=<W>/run_ts=<T>/``, adding the run key and the remaining path as ``artifact``."""
    df = computed_once(lines, folders=split("file_path", "/", 4))
    df = df.filter("size(folders) = 4 AND get(folders, 0) = 'runs'")
    for position, name in enumerate(RUN_KEY, 1):
        df = _extract_between(df, get("folders", position), f"{name}=", "", name)
    return df.withColumn("artifact", get("folders", 3)).drop("folders")


def filter_artifact_lines(lines: DataFrame, artifact: str) -> DataFrame:
    """Return the lines of the given artifact for every run."""
    return parse_run_lines(lines.filter(col("file_path").endswith(artifact))).filter(
        col("artifact") == artifact
    )


def filter_species_file_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of each run's ``occurrences/<stage>/occ_<species_key>.jsonl`` for the raw and cleaned stages."""
    df = computed_once(
        parse_run_lines(lines), folders=split("artifact", "/")
    ).withColumn("stage", get("folders", 1))
    df = df.filter(
        "size(folders) = 3 AND get(folders, 0) = 'occurrences' AND stage IN ('raw', 'cleaned')"
    )
    return _extract_between(
        df, get("folders", 2), "occ_", ".jsonl", "species_key"
    ).drop("folders")


def _parse_artifact_records(lines: DataFrame, artifact: str) -> DataFrame:
    return with_json_record(filter_artifact_lines(lines, artifact)).filter(
        col("record").isNotNull()
    )


def _with_species_key(records: DataFrame, name_field: str) -> DataFrame:
    named = computed_once(records, name=string_value(col("record"), name_field))
    return named.filter(is_non_empty(col("name"))).withColumn(
        "species_key", species_key(col("name"))
    )


def get_validated_lines(lines: DataFrame) -> DataFrame:
    """Return each run's validated taxa with their ``species_key`` and their confirmed name as ``species``."""
    record = col("record")
    return _with_species_key(
        _parse_artifact_records(lines, layout.VALIDATED_TAXA), "scientificName"
    ).select(
        *lines.columns,
        *RUN_KEY,
        "species_key",
        col("name").alias("species"),
        *(text_value(record, key).alias(key) for key in ("accession", "tax_id")),
        lenient_long(text_value(record, "gbif_usageKey")).alias("gbif_usagekey"),
    )


def list_species_files(lines: DataFrame) -> DataFrame:
    """List each run's raw and cleaned species files with their line counts, including empty files."""
    files = filter_species_file_lines(lines).groupBy(*RUN_KEY, "stage", "species_key")
    return files.agg(count_if(is_non_empty(col("line_text"))).alias("n_lines"))


def compute_species_progress(lines: DataFrame) -> DataFrame:
    """Return the ``expected`` and ``dead`` (dead-lettered) flags and the ``lost_at`` stages per run and species.

    Species names and file names are both normalized to species keys, so subspecies and hyphens cause no false
    positives. A single aggregation replaces all the set differences between stages.
    """
    sources = {
        "expected": get_validated_lines(lines),
        "dead": _with_species_key(
            _parse_artifact_records(lines, layout.DEAD_LETTERS), "species"
        ),
        "summarized": _with_species_key(
            with_legacy_summary_record(
                filter_artifact_lines(lines, layout.SPATIAL_SUMMARY)
            ),
            "species",
        ),
    }
    evidence = union_all(
        filter_species_file_lines(lines).select(
            *RUN_KEY, "species_key", col("stage").alias("evidence")
        ),
        *(
            df.select(*RUN_KEY, "species_key", lit(flag).alias("evidence"))
            for flag, df in sources.items()
        ),
    )
    presence = evidence.groupBy(*RUN_KEY, "species_key").agg(
        *(bool_or(col("evidence") == flag).alias(flag) for flag in _PRESENCE_FLAGS)
    )
    dropped_at = [
        when(col(input_flag) & ~col(output_flag), stage)
        for stage, (input_flag, output_flag) in STAGES.items()
    ]
    return presence.select(
        *RUN_KEY,
        "species_key",
        "expected",
        "dead",
        array_compact(array(*dropped_at)).alias("lost_at"),
    )


def find_missed_species(progress: DataFrame) -> DataFrame:
    """Return one row per run, stage and dropped species, flagging whether it has a dead-letter record."""
    return progress.select(
        *RUN_KEY,
        explode("lost_at").alias("stage"),
        "species_key",
        col("dead").alias("in_dead_letters"),
    )


def build_rerun_lists(lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the validated lines of dropped species, once per stage that dropped them and once for the ``all`` list."""
    dropped_species = prepare_lookup_table(
        progress.filter(size("lost_at") > 0).select(*RUN_KEY, "species_key", "lost_at")
    )
    list_name = explode(array_append("lost_at", ALL_STAGES)).alias("list_name")
    taxon_cols = col("species").alias("scientificname"), "accession", "tax_id"
    rerun_lines = get_validated_lines(lines).join(
        dropped_species, [*RUN_KEY, "species_key"]
    )
    return rerun_lines.select(
        list_name, "file_path", "line_no", "species_key", *taxon_cols, "line_text"
    )


def triage_to_check(lines: DataFrame) -> DataFrame:
    """Classify the taxa to check as retryable lookup failures, taxonomic issues, or neither."""
    record = col("record")
    triage = (
        when(is_non_empty(string_value(record, "ena_error")), RERUN)
        .when(has_key(record, "gbif_matchType"), TAXONOMIC_ISSUE)
        .otherwise(NEITHER)
    )
    taxon_cols = [
        text_value(record, key).alias(key) for key in ("tax_id", "accession", "species")
    ]
    return _parse_artifact_records(lines, layout.TAXA_TO_CHECK).select(
        "file_path",
        "line_no",
        *RUN_KEY,
        *taxon_cols,
        triage.alias("triage"),
        "line_text",
    )


def audit_summary(
    lines: DataFrame, progress: DataFrame, triaged: DataFrame
) -> DataFrame:
    """Return one row of audit counts for each run that wrote at least one file."""
    combined = union_all(
        parse_run_lines(lines).select(*RUN_KEY),
        progress.select(*RUN_KEY, "expected", "lost_at"),
        triaged.select(*RUN_KEY, "triage"),
    )
    triage = col("triage")
    return combined.groupBy(*RUN_KEY).agg(
        count_if("expected").alias("total_species_in_run"),
        count_if((array_size("lost_at") > 0) | (triage != NEITHER)).alias(
            "total_species_missed"
        ),
        count_if(triage == TAXONOMIC_ISSUE).alias("taxonomy_issues"),
        count_if(triage == RERUN).alias("taxonomy_ena_rerun"),
        count_if(array_contains("lost_at", "download")).alias("rerun_occs_download"),
        count_if(array_contains("lost_at", "cleaning")).alias("rerun_occs_cleaning"),
        count_if(array_contains("lost_at", "spatial")).alias("rerun_spatial_issues"),
    )
