"""Jobs that stage gene annotation files and load them into the gene table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
)

from taxaspark import schemas
from taxaspark.operators import genes
from taxaspark.operators.catalog import lookup_gtf_urls
from taxaspark.operators.relational import union_all, repartition_small_scan
from taxaspark.plans import JobResult
from taxaspark.session import together
from taxaspark.sources import gene_files
from taxaspark.sources.jsonl import jsonl_sink
from taxaspark.sources.tables import LOAD_ID, Table, table_append
from taxaspark.workspace import (
    prepare_lookup_scan,
    prepare_lookup_table,
    materialize,
    materialize_measured,
)

MANIFEST_NAME = "gtf_manifest.jsonl"
DOWNLOAD_STATUS_NAME = "download_status.jsonl"
CLUSTER_BY = ("accession", "record_type", "gene_biotype")
SKIPPED = "skipped"
LOADED = "loaded"
KEPT = "kept"
REPLACED = "replaced"
STATUS_SCHEMA = schemas.struct(
    schemas.uniform(["accession", "gtf_path", "action", "status"], schemas.TEXT),
    schemas.uniform(["n_rows", "n_genes"], schemas.LONG),
)

# Load id prefix for accessions that were first loaded from a corrupt file.
_PARTIAL_LOAD_PREFIX = "accession-"


def _materialize_with_status_counts(
    files: DataFrame, *statuses: str
) -> tuple[DataFrame, dict[str, int]]:
    return materialize_measured(
        files,
        **{status.lower(): count_if(col("status") == status) for status in statuses},
    )


def run_gtf_ingest(
    validated: DataFrame,
    catalog: DataFrame,
    staging: str,
    folder: str,
    mirror: str | None = None,
    list_existing: bool = False,
    retry_wait_seconds: float = 1.0,
) -> JobResult:
    """Stage the gene file of each validated taxon once, and write a manifest and every file's status to ``folder``.

    The manifest lists this run's downloads. After an interrupted run, set ``list_existing`` to include previously
    staged files; the load job skips any that are already loaded.
    """
    staged = gene_files.gtf_stage_files(
        lookup_gtf_urls(validated, catalog), staging, mirror, retry_wait_seconds
    )
    success_statuses = [gene_files.DOWNLOADED, gene_files.ALREADY_EXISTS]
    files, counts = _materialize_with_status_counts(
        staged, *success_statuses, gene_files.NO_URL, gene_files.FAILED
    )
    manifest = files.filter(
        col("status").isin(success_statuses if list_existing else success_statuses[:1])
    )
    jsonl_sink(
        manifest.select(*schemas.GENE_MANIFEST.names), f"{folder}/{MANIFEST_NAME}"
    )
    jsonl_sink(files, f"{folder}/{DOWNLOAD_STATUS_NAME}")
    return JobResult(files, counts)


def get_status_table(table: str) -> Table:
    """Return the table that records the load status of each manifest entry for a gene table."""
    return Table(f"{table.rstrip('/')}_status", STATUS_SCHEMA)


def _read_previous_state(manifest: DataFrame, table: str, run_id: str) -> DataFrame:
    """Return each manifest accession's existing load id (``stored_in``), if any, and its ``is_complete`` flag."""
    spark = manifest.sparkSession
    existing = (
        Table(table, schemas.GENES)
        .read(spark, excluding=run_id)
        .select("accession", LOAD_ID)
        .distinct()
    )
    replaced = (
        get_status_table(table)
        .read(spark, excluding=run_id)
        .filter(col("action") == REPLACED)
    )
    is_complete = (~col(LOAD_ID).startswith(_PARTIAL_LOAD_PREFIX)).alias("is_complete")
    combined = union_all(
        manifest.select("accession", "gtf_path", lit(True).alias("is_listed")),
        existing.select("accession", LOAD_ID, is_complete),
        replaced.select(
            "accession", (col("status") == genes.SUCCESS).alias("is_complete")
        ),
    )
    flag_aggs = (
        bool_or(name).eqNullSafe(True).alias(name)
        for name in ("is_listed", "is_complete")
    )
    location_aggs = F.min("gtf_path").alias("gtf_path"), F.min(LOAD_ID).alias(
        "stored_in"
    )
    files = combined.groupBy("accession").agg(*location_aggs, *flag_aggs)
    return prepare_lookup_table(files.filter("is_listed AND accession IS NOT NULL"))


def _compute_load_outcomes(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Determine the ``status`` of each accession's file and the resulting load ``action``."""
    is_corrupt = bool_or("is_break")
    n_features = count("record_type")
    parse_status = (
        when(is_corrupt, genes.FAILED)
        .when(n_features == 0, genes.EMPTY)
        .otherwise(genes.SUCCESS)
    )
    action = (
        when(col("is_complete"), SKIPPED)
        .when(col("stored_in").isNull(), LOADED)
        .when(col("found") == genes.FAILED, KEPT)
        .otherwise(REPLACED)
    )
    return files.join(
        parsed.groupBy("accession").agg(parse_status.alias("found")),
        "accession",
        "left",
    ).select(
        "accession",
        "stored_in",
        action.alias("action"),
        coalesce("found", lit(genes.SUCCESS)).alias("status"),
    )


def _load_genes(
    manifest: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    table: str,
    status_output: str,
    run_id: str,
) -> JobResult:
    """Parse the files once, then write both the gene rows and the statuses from the materialized result.

    Valid files go into the run's load, and rows from all its corrupt files into a separate partial load. A valid copy
    later replaces those rows in a single swap, which preserves that load's other accessions and touches no other rows.
    """
    spark = manifest.sparkSession
    target = Table(table, schemas.with_required_fields(schemas.GENES))
    files = _read_previous_state(manifest, table, run_id)
    parsed = materialize(
        genes.parse_gtf_lines(read_lines(files.filter("NOT is_complete")))
    )
    action, status = col("action"), col("status")
    initial_load_id = when(
        status == genes.FAILED, f"{_PARTIAL_LOAD_PREFIX}group-{run_id}"
    ).otherwise(run_id)
    load_id = when(action == LOADED, initial_load_id).when(
        action == REPLACED, col("stored_in")
    )
    outcomes, metrics = materialize_measured(
        _compute_load_outcomes(files, parsed).withColumn(LOAD_ID, load_id),
        loads=collect_set(LOAD_ID),
    )
    target_loads = prepare_lookup_scan(
        outcomes.filter(col(LOAD_ID).isNotNull()).select("accession", LOAD_ID)
    )
    rows = parsed.filter(col("record_type").isNotNull()).join(target_loads, "accession")
    existing_rows = target.read(spark, excluding=run_id).filter(
        col(LOAD_ID).isin(*metrics["loads"])
    )
    rows = union_all(rows, existing_rows.join(target_loads, "accession", "left_anti"))
    table_append(rows, target, col(LOAD_ID), CLUSTER_BY, [run_id, *metrics["loads"]])

    per_gene = (
        target.read(spark)
        .join(files, "accession", "left_semi")
        .groupBy("accession", "gene_id")
        .count()
    )
    per_accession = per_gene.groupBy("accession").agg(
        F.sum("count").alias("n_rows"), count("gene_id").alias("n_genes")
    )
    statuses = manifest.join(
        outcomes.join(per_accession, "accession", "left"), "accession", "left"
    )
    statuses = statuses.fillna(
        {"status": genes.FAILED, "n_rows": 0, "n_genes": 0}
    ).select(*STATUS_SCHEMA.names)
    statuses, counts = _materialize_with_status_counts(
        statuses, genes.SUCCESS, genes.EMPTY, genes.FAILED
    )
    write_table = partial(table_append, statuses, get_status_table(table), run_id)
    together(spark, write_table, partial(jsonl_sink, statuses, status_output))
    return JobResult(statuses, counts)


def run_gtf_load(
    manifest: DataFrame, table: str, status_output: str, run_id: str
) -> JobResult:
    """Load a manifest's gzip files into the gene table and return the status of every manifest row.

    A fully loaded accession is ``skipped``. One with no existing rows is ``loaded``, as far as its file can be read.
    Partial rows are ``replaced`` if the new file is valid and ``kept`` otherwise. Statuses are written to
    ``status_output`` and appended to the table returned by ``get_status_table``.
    """

    def read_lines(files: DataFrame) -> DataFrame:
        # Gzip files are not splittable, so rebalance the lines across tasks before the expensive parsing step.
        return gene_files.gtf_scan(files).hint("rebalance")

    return _load_genes(
        manifest.select("accession", "gtf_path"),
        read_lines,
        table,
        status_output,
        run_id,
    )


def run_gtf_lines_load(
    lines: DataFrame, table: str, status_output: str, run_id: str
) -> JobResult:
    """Load genes like ``run_gtf_load``, but from a DataFrame of ``accession`` and ``line_text``."""
    manifest = lines.select(
        "accession", lit(None).cast("string").alias("gtf_path")
    ).distinct()
    return _load_genes(
        manifest,
        partial(repartition_small_scan(lines).join, on="accession", how="left_semi"),
        table,
        status_output,
        run_id,
    )
