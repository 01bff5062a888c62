"""Streaming jobs. Each consumes a stream, incrementally updates an output table and returns it on termination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    col,
    count,
    count_if,
    max_by,
    stddev_pop,
)

from taxaspark import schemas
from taxaspark.functions.dates import utc_week_start
from taxaspark.functions.numbers import round_half_even
from taxaspark.operators import cleaning, hulls
from taxaspark.operators.fetch import is_eligible, prune_older_versions
from taxaspark.operators.genes import parse_gene_rows
from taxaspark.operators.ranges import located
from taxaspark.operators.relational import top_n_per_key
from taxaspark.operators.summaries import unpivot_climate_values
from taxaspark.plans.incremental import BestRecordsTable
from taxaspark.plans.taxonomy import TaxonomyOutputs, run_taxonomy
from taxaspark.sources.tables import LOAD_ID, Table, append_changes, table_append
from taxaspark.streaming.store import StreamStore
from taxaspark.workspace import materialize, scratch_scope

_RANGE_STATE_SCHEMA = schemas.struct(
    species=schemas.TEXT,
    n_points=schemas.LONG,
    corners=schemas.RING,
    range_km2=schemas.DOUBLE,
)


def gate_taxa(
    entries: DataFrame,
    documents: DataFrame,
    backbone: DataFrame,
    gate: str,
    store: StreamStore,
) -> DataFrame:
    """Run the taxonomy job on each micro-batch of catalog entries and return the rows added to the gate log.

    Load ids are prefixed with the stream id, so multiple streams can share one gate log.
    """
    stream_id = store.identity(entries.sparkSession)

    def validate_batch(batch_df: DataFrame, load_id: str) -> None:
        deduplicated_df = top_n_per_key(
            batch_df,
            ["tax_id", "annotation_complete"],
            [array_size("annotation").desc(), "annotation"],
        )
        outputs = TaxonomyOutputs(f"{store.folder}/batches/{load_id}", gate=gate)
        with scratch_scope(batch_df.sparkSession):
            run_taxonomy(
                deduplicated_df, documents, backbone, outputs, f"{stream_id}-{load_id}"
            )

    store.each_batch(entries, validate_batch)
    gate_log_df = Table(gate, schemas.GATE_LOG).read(entries.sparkSession)
    return gate_log_df.filter(col(LOAD_ID).startswith(f"{stream_id}-")).drop(LOAD_ID)


def clean_records(
    raw: DataFrame, rules: cleaning.CleaningRules, store: StreamStore
) -> DataFrame:
    """Keep the best record per species file and location across all micro-batches.

    Each batch is merged into the output table, so the streaming query itself is stateless.
    """
    table = BestRecordsTable(f"{store.folder}/table")
    store.each_batch(
        raw, lambda batch_df, load_id: table.absorb(batch_df, rules, load_id)
    )
    return table.read(raw.sparkSession)


def record_history(export: DataFrame, store: StreamStore) -> DataFrame:
    """Store each version of each record exactly once, regardless of duplicate or late delivery.

    Batches are deduplicated with an anti join against the output table. Unlike ``dropDuplicates``, this avoids
    unbounded streaming state and reduces large numbers of duplicates before the shuffle.
    """
    keys = ["gbifid", "lastinterpreted"]
    flagged_df = export.withColumn("is_eligible", is_eligible())
    table = store.table(flagged_df.schema)

    def append_new_versions(batch_df: DataFrame, load_id: str) -> None:
        existing_df = prune_older_versions(
            batch_df, table.read(batch_df.sparkSession, excluding=load_id)
        ).select(*keys)
        table_append(
            top_n_per_key(batch_df, keys, keys).join(existing_df, keys, "left_anti"),
            table,
            load_id,
        )

    store.each_batch(flagged_df, append_new_versions)
    return table.read(export.sparkSession).drop(LOAD_ID)


def summarize_history(history: DataFrame) -> DataFrame:
    """Summarize ``record_history`` output per record: version count, time span, and current and past eligibility."""
    return history.groupBy("gbifid").agg(
        count("*").alias("n_versions"),
        F.min("lastinterpreted").alias("first_seen"),
        F.max("lastinterpreted").alias("last_seen"),
        max_by("is_eligible", "lastinterpreted").alias("eligible_now"),
        bool_or("is_eligible").alias("ever_eligible"),
    )


def intake_windows(
    export: DataFrame,
    store: StreamStore,
    thresholds: cleaning.Thresholds = cleaning.Thresholds(),
) -> DataFrame:
    """Count the total, eligible, in-band and flagged rows per UTC week and publishing dataset."""
    weekly_df = export.groupBy(
        utc_week_start(col("lastinterpreted")).alias("week_start"), "datasetkey"
    ).agg(
        count("*").alias("n_rows"),
        count_if(is_eligible()).alias("n_eligible"),
        count_if(is_eligible() & thresholds.in_band(col(schemas.UNCERTAINTY))).alias(
            "n_in_band"
        ),
        count_if("hasgeospatialissue").alias("n_flagged"),
    )
    return store.update(weekly_df, ["week_start", "datasetkey"])


def climate_moments(annotated: DataFrame, store: StreamStore) -> DataFrame:
    """Maintain the count, mean, standard deviation, min and max per accession and variable in constant-size state."""
    keys = ["accession", "variable"]
    agg_funcs = {"mean": avg, "sd": stddev_pop, "min_value": F.min, "max_value": F.max}
    stats_df = (
        unpivot_climate_values(annotated)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            *(round_half_even(f("value")).alias(n) for n, f in agg_funcs.items()),
        )
    )
    return store.update(stats_df, keys)


def range_updates(records: DataFrame, store: StreamStore) -> DataFrame:
    """Update each species' convex hull range from its stored vertices, without rereading earlier records."""
    table = store.table(_RANGE_STATE_SCHEMA)

    def update_hulls(batch_df: DataFrame, load_id: str) -> None:
        points_df = hulls.as_point_sets(located(batch_df), "species")
        existing_df = table.current(
            batch_df.sparkSession, ["species"], excluding=load_id
        ).select(*points_df.columns)
        affected_df = existing_df.join(
            points_df.select("species").distinct(), "species", "left_semi"
        )
        updated_df = hulls.with_range_km2(
            hulls.merge_hulls(points_df.union(affected_df), "species")
        )
        append_changes(updated_df, table, load_id, ["species"])

    store.each_batch(records, update_hulls)
    return table.current(records.sparkSession, ["species"])


def load_genes(lines: DataFrame, store: StreamStore) -> DataFrame:
    """Parse gene annotation lines and append them to a gene table with exactly-once semantics."""
    return store.append(parse_gene_rows(lines))
