"""The job that exports provenance links for validated taxa."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from taxaspark import schemas
from taxaspark.functions.links import NAMES_BASE_URL, PORTAL_BASE_URL
from taxaspark.functions.text import is_non_empty
from taxaspark.operators.catalog import (
    build_provenance_links,
    get_requested_entries,
    tax_id_as_string,
)
from taxaspark.operators.metrics import combine_counters
from taxaspark.plans import JobResult
from taxaspark.sources.jsonl import jsonl_sink
from taxaspark.sources.tables import Table, table_append
from taxaspark.workspace import materialize_measured


def run_provenance(
    validated: DataFrame,
    catalog: DataFrame,
    output: str,
    table: str | None = None,
    run_id: str | None = None,
    portal_base: str = PORTAL_BASE_URL,
    names_base: str = NAMES_BASE_URL,
) -> JobResult:
    """Write the portal page, gene file, genome browser and name record links for each taxon."""
    links, counts = materialize_measured(
        build_provenance_links(validated, catalog, portal_base, names_base),
        links=count("*"),
    )
    jsonl_sink(links, output)
    if table:
        counts["set_aside"] = table_append(
            links, Table(table, schemas.PROVENANCE), run_id
        )
    quality_counts = combine_counters(
        validated.agg(count_if(~is_non_empty(tax_id_as_string())).alias("bad_tax_id")),
        get_requested_entries(validated, catalog).agg(
            count_if(col("n_annotations") == 0).alias("missing_annotation")
        ),
    )
    return JobResult(links, counts | quality_counts.first().asDict())
