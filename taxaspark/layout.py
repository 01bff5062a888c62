"""Output paths for each pipeline stage, relative to the run directory.

Each path is either a single file or a directory of part files written by Spark. Readers accept both.
"""

TAXONOMY = "taxonomy"
RAW = "occurrences/raw"
RAW_COUNTS = "occurrences/raw_counts.jsonl"
CLEANED = "occurrences/cleaned"
SPATIAL = "spatial"
RANGES = "range/range_estimates.jsonl"
PROVENANCE = "provenance/metadata_urls.jsonl"
AUDIT = "audit"

VALIDATED_NAME = "taxonomy_validated.jsonl"
TO_CHECK_NAME = "taxonomy_tocheck.jsonl"
UNANNOTATED_NAME = "taxonomy_unannotated.jsonl"
DEAD_LETTERS_NAME = "dead_records.jsonl"
DOWNLOAD_SUMMARY_NAME = "summary_occ_download.jsonl"

VALIDATED_TAXA = f"{TAXONOMY}/{VALIDATED_NAME}"
TAXA_TO_CHECK = f"{TAXONOMY}/{TO_CHECK_NAME}"
DEAD_LETTERS = f"{RAW}/{DEAD_LETTERS_NAME}"
SPATIAL_RECORDS = f"{SPATIAL}/spatial_annotations.jsonl"
SPATIAL_SUMMARY = f"{SPATIAL}/spatial_annotations_summary.jsonl"


def run_dir(root: str, window_start: str = "*", run_ts: str = "*") -> str:
    """Return the directory for one run, or a glob pattern if a partition value is omitted."""
    return f"{root}/window_start={window_start}/run_ts={run_ts}"
