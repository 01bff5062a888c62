"""Genome catalog operators and the gate log, which tracks processed taxa so each is processed only once.

Taxon IDs are numeric in some sources and strings in others, so all joins cast them to strings.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    try_element_at,
    when,
)

from taxaspark.functions.links import NAMES_BASE_URL, PORTAL_BASE_URL, source_urls
from taxaspark.functions.text import empty_as_null, is_non_empty
from taxaspark.operators.relational import top_n_per_key, with_row_number
from taxaspark.schemas import GATE_LOG

VALIDATED, TO_CHECK = "validated", "to_check"

REPORT_COLUMNS = (
    "tax_id",
    "accession",
    "species",
    "gbif_usagekey",
    "gbif_matchtype",
    "gbif_confidence",
    "gbif_scientificname",
    "gbif_status",
    "gbif_rank",
    "date_seen",
)


def is_annotation_complete() -> Column:
    """Return whether a catalog entry's annotation is complete."""
    return col("annotation_complete") == "Done"


def tax_id_as_string() -> Column:
    """Cast ``tax_id`` to a string."""
    return col("tax_id").cast("string")


def filter_ready_entries(catalog: DataFrame) -> DataFrame:
    """Keep catalog entries whose annotation is complete."""
    return catalog.filter(is_annotation_complete())


def limit_catalog_pages(entries: DataFrame, page_size: int, pages: int) -> DataFrame:
    """Return the first ``page_size * pages`` entries ordered by taxon ID, or all entries if ``pages`` is 0."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one entry, not {page_size}.")
    return entries.orderBy("tax_id").limit(page_size * pages) if pages > 0 else entries


def limit_and_number_entries(
    entries: DataFrame, page_size: int, pages: int
) -> DataFrame:
    """Apply ``limit_catalog_pages`` and add a row number, ``entry_no``, ordered by taxon ID."""
    limited = limit_catalog_pages(entries, page_size, pages)
    if pages <= 0:
        return with_row_number(limited, "tax_id", "entry_no")
    return limited.withColumn(
        "entry_no", row_number().over(Window.orderBy("tax_id")).cast("long")
    )


def latest_annotation(entries: DataFrame) -> DataFrame:
    """Extract each entry's current assembly from the last ``annotation`` element; fields are null if there is none."""
    latest = try_element_at("annotation", lit(-1))
    return entries.select(
        "tax_id",
        latest.accession.alias("accession"),
        latest.species.alias("species"),
        latest.annotation.gtf.alias("gtf_url"),
        latest.view_in_browser.alias("browser_url"),
        coalesce(array_size("annotation"), lit(0)).cast("long").alias("n_annotations"),
    )


def get_gated_ids(gate: DataFrame) -> DataFrame:
    """Return the distinct taxon IDs in the gate log as ``gated_id``, regardless of status."""
    return (
        gate.filter(col("tax_id").isNotNull())
        .select(tax_id_as_string().alias("gated_id"))
        .distinct()
    )


def filter_unseen_taxa(taxa: DataFrame, gate: DataFrame) -> DataFrame:
    """Keep taxa that are not yet in the gate log."""
    return taxa.join(
        get_gated_ids(gate), tax_id_as_string() == col("gated_id"), "left_anti"
    )


def with_gated_flag(taxa: DataFrame, gate: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the taxon is in ``gate``."""
    joined = taxa.join(
        get_gated_ids(gate), tax_id_as_string() == col("gated_id"), "left"
    )
    return joined.select(*taxa.columns, col("gated_id").isNotNull().alias(name))


def filter_new_accessions(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep candidates with a non-empty accession that is not in ``existing``."""
    with_accession = candidates.filter(is_non_empty(col("accession")))
    return with_accession.join(
        existing.select("accession").distinct(), "accession", "left_anti"
    ).select(*candidates.columns)


def to_gate_rows(taxa: DataFrame, status: str, seen_at: datetime) -> DataFrame:
    """Add a status and timestamp to checked taxa and cast them to the gate log schema."""
    with_status = taxa.withColumns({"date_seen": lit(seen_at), "status": lit(status)})
    return with_status.select(
        *(col(field.name).cast(field.dataType) for field in GATE_LOG)
    )


def gate_log_union(
    validated: DataFrame, to_check: DataFrame, seen_at: datetime
) -> DataFrame:
    """Build the gate log rows for one run. ``to_check`` taxa are logged too, so only an explicit rerun retries them."""
    return to_gate_rows(validated, VALIDATED, seen_at).unionByName(
        to_gate_rows(to_check, TO_CHECK, seen_at)
    )


def get_validated_taxa(gate: DataFrame) -> DataFrame:
    """Return the gate log rows that passed validation."""
    return gate.filter(col("status") == VALIDATED)


def get_taxa_to_check(gate: DataFrame) -> DataFrame:
    """Return the distinct validation attempts that need manual review, sorted by species."""
    pending = gate.filter((col("status") == TO_CHECK) & col("species").isNotNull())
    return (
        pending.select(*REPORT_COLUMNS)
        .distinct()
        .orderBy("species", "date_seen", "tax_id")
    )


def get_current_gate_state(gate: DataFrame) -> DataFrame:
    """Return each taxon's latest status, attempt count and first and last timestamps, regardless of arrival order."""
    attempts = (
        gate.filter(col("tax_id").isNotNull())
        .groupBy("tax_id", "date_seen")
        .agg(
            bool_or(col("status") == VALIDATED).alias("is_validated"),
            F.max("accession").alias("accession"),
            F.max("gbif_usagekey").alias("gbif_usagekey"),
        )
    )
    return attempts.groupBy("tax_id").agg(
        when(max_by("is_validated", "date_seen"), VALIDATED)
        .otherwise(TO_CHECK)
        .alias("status"),
        max_by("accession", "date_seen").alias("accession"),
        max_by("gbif_usagekey", "date_seen").alias("gbif_usagekey"),
        count("*").alias("n_attempts"),
        F.min("date_seen").alias("first_seen"),
        F.max("date_seen").alias("last_seen"),
        F.min(when(col("is_validated"), col("date_seen"))).alias("first_validated"),
    )


def get_requested_entries(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the current assembly of each catalog entry with a validated taxon, one row per entry."""
    return latest_annotation(catalog).join(
        get_gated_ids(validated), tax_id_as_string() == col("gated_id"), "left_semi"
    )


def lookup_gtf_urls(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up the GTF URL of each validated taxon's current assembly, with no fallback to older assemblies."""
    with_gtf_url = get_requested_entries(validated, catalog).filter(
        is_non_empty(col("gtf_url"))
    )
    return with_gtf_url.select("tax_id", "accession", "species", "gtf_url")


def build_provenance_links(
    validated: DataFrame,
    catalog: DataFrame,
    portal_base_url: str = PORTAL_BASE_URL,
    names_base_url: str = NAMES_BASE_URL,
) -> DataFrame:
    """Build source URLs for each validated taxon that has an assembly, using its latest validation attempt."""
    latest_first = [desc(name) for name in ("date_seen", "accession", "gbif_usagekey")]
    requests = top_n_per_key(validated, ["tax_id"], latest_first).select(
        tax_id_as_string().alias("tax_id"),
        empty_as_null(col("accession")).alias("requested"),
        "gbif_usagekey",
    )
    entries = (
        latest_annotation(catalog)
        .filter("n_annotations > 0")
        .withColumn("tax_id", tax_id_as_string())
    )
    url_cols = source_urls(
        col("tax_id"), col("gbif_usagekey"), portal_base_url, names_base_url
    )
    return (
        requests.join(entries, "tax_id")
        .withColumns({**url_cols, "accession": coalesce("requested", "accession")})
        .select(
            "tax_id", "accession", "portal_url", "gtf_url", "browser_url", "gbif_url"
        )
    )
