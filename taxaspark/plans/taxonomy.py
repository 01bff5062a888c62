"""Jobs that validate species names and maintain the gate log."""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from taxaspark import layout, schemas
from taxaspark.operators import catalog as catalog_ops
from taxaspark.operators.name_matching import ALTERNATIVES, validate_taxa
from taxaspark.plans import JobResult
from taxaspark.session import together
from taxaspark.sources.jsonl import dead_letter_sink, jsonl_sink
from taxaspark.sources.tables import Table, table_append
from taxaspark.workspace import materialize_measured


@dataclass(frozen=True)
class TaxonomyOutputs:
    """Output directory for the validated and to-check lists, and optional taxonomy and gate log tables."""

    folder: str
    table: str | None = None
    gate: str | None = None


def store_checked_taxa(
    checked: DataFrame, outputs: TaxonomyOutputs, run_id: str
) -> JobResult:
    """Write the lists and tables, updating the gate log last so a taxon is never marked as seen before it is stored."""
    is_validated = col("status") == catalog_ops.VALIDATED
    checked, counts = materialize_measured(
        checked, validated=count_if(is_validated), to_check=count_if(~is_validated)
    )
    validated = checked.filter(is_validated)
    to_check = checked.filter(~is_validated)

    def write_list(df: DataFrame, name: str, *extra_columns: str) -> None:
        jsonl_sink(
            df.select(*schemas.CHECKED_TAXON.names, *extra_columns),
            f"{outputs.folder}/{name}",
        )

    def write_table() -> None:
        if outputs.table:
            counts["set_aside"] = table_append(
                validated, Table(outputs.table, schemas.TAXONOMY), run_id
            )

    write_validated = partial(write_list, validated, layout.VALIDATED_NAME)
    write_to_check = partial(write_list, to_check, layout.TO_CHECK_NAME, ALTERNATIVES)
    together(checked.sparkSession, write_validated, write_to_check, write_table)
    if outputs.gate:
        attempts = catalog_ops.gate_log_union(
            validated, to_check, datetime.now(timezone.utc)
        )
        table_append(attempts, Table(outputs.gate, schemas.GATE_LOG), run_id)
    return JobResult(checked, counts)


def run_taxonomy(
    catalog: DataFrame,
    documents: DataFrame,
    backbone: DataFrame,
    outputs: TaxonomyOutputs,
    run_id: str,
    page_size: int = 10,
    pages: int = 0,
    strict: bool = False,
) -> JobResult:
    """Validate the completed catalog entries that are not yet in the gate log.

    The page limit applies before the gate log filter. Completed entries without an assembly go to a dead-letter
    output. If ``strict`` is true, they instead raise ``ValueError`` before anything is written.
    """
    paged_entries = catalog_ops.limit_catalog_pages(
        catalog_ops.filter_ready_entries(catalog), page_size, pages
    )
    entries = catalog_ops.latest_annotation(paged_entries)
    unannotated = entries.filter("n_annotations = 0").select("tax_id")
    if strict and (invalid_entry := unannotated.first()):
        raise ValueError(
            f"Catalog entry {invalid_entry.tax_id} is marked as done but lists no assembly."
        )
    write_dead_letters = partial(
        dead_letter_sink, unannotated, f"{outputs.folder}/{layout.UNANNOTATED_NAME}"
    )

    taxa = entries.filter("n_annotations > 0").select(*schemas.TAXON.names)
    if outputs.gate:
        gate_log = Table(outputs.gate, schemas.GATE_LOG).read(
            catalog.sparkSession, excluding=run_id
        )
        taxa = catalog_ops.filter_unseen_taxa(taxa, gate_log)
    checked, _ = together(
        catalog.sparkSession,
        partial(validate_taxa, taxa, documents, backbone),
        write_dead_letters,
    )
    return store_checked_taxa(checked, outputs, run_id)


def run_taxonomy_rerun(
    taxa: DataFrame,
    documents: DataFrame,
    backbone: DataFrame,
    outputs: TaxonomyOutputs,
    run_id: str,
) -> JobResult:
    """Revalidate the given taxa, ignoring previous results. Appends to the gate log without filtering against it."""
    result_columns = set(schemas.CHECKED_TAXON.names) - set(schemas.TAXON.names)
    return store_checked_taxa(
        validate_taxa(taxa.drop(*result_columns), documents, backbone), outputs, run_id
    )


def write_to_check_report(
    gate_log: DataFrame, output_dir: str
) -> tuple[JobResult, str]:
    """Export the taxa that need review to a timestamped CSV path, and return the result and the path.

    Rows are sorted by species when the part files are read in file name order.
    """
    report = catalog_ops.get_taxa_to_check(gate_log)
    path = f"{output_dir}/species_to_check_{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}.csv"
    observation = Observation()
    report.observe(observation, count("*").alias("rows")).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return JobResult(report, observation.get), path
