"""Jobs that update persistent tables incrementally, batch by batch.

Tables are merge-on-read: a merge appends one load of changed rows instead of rewriting the table, and readers take
the latest row per key. An interrupted merge therefore leaves the previous state intact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from taxaspark import schemas
from taxaspark.functions.dates import utc_month
from taxaspark.operators.cleaning import (
    LOCATION_KEY,
    CleaningRules,
    deduplicate_records,
    filter_valid_records,
    dedup_order,
)
from taxaspark.operators.fetch import (
    is_eligible,
    get_latest_versions,
    prune_older_versions,
)
from taxaspark.operators.relational import top_n_per_key, union_all
from taxaspark.plans import JobResult
from taxaspark.sources.tables import LOAD_ID, Table, append_changes, table_append
from taxaspark.workspace import materialize, materialize_measured

# Part of the storage layout: a table must be read and merged with the bucket count it was created with.
RECORD_BUCKETS = 16
RECORD_CHANGES_SCHEMA = schemas.struct(
    schemas.OCCURRENCE_EXPORT, is_removed=schemas.BOOLEAN
)
MERGED_RUNS_SCHEMA = schemas.struct(
    schemas.struct(run_ts=schemas.TIMESTAMP),
    schemas.uniform(
        ["n_raw", "n_inserted", "n_replaced", "n_ignored", "n_stored"], schemas.LONG
    ),
)

_BUCKETED_LOCATION_KEY = ["bucket", *LOCATION_KEY]


def upsert_versions(
    batch: DataFrame, table: str, start: datetime | None = None
) -> None:
    """Apply one batch of inserts, updates and deletes from the occurrence feed. No row may predate ``start``.

    Deletes are stored as tombstones, so a late-arriving older version cannot restore the record.
    """
    spark = batch.sparkSession
    target = Table(table, RECORD_CHANGES_SCHEMA)
    existing = prune_older_versions(batch, target.read(spark), start)
    existing = existing.selectExpr(
        "gbifid AS stored_id", "lastinterpreted AS stored_at"
    )
    is_superseded = (col("gbifid") == col("stored_id")) & (
        col("lastinterpreted") <= col("stored_at")
    )
    changes = (
        get_latest_versions(batch)
        .join(existing, is_superseded, "left_anti")
        .withColumn("is_removed", ~is_eligible())
    )
    append_changes(changes, target, target.next_load(spark), ["gbifid"])


def read_eligible_records(spark: SparkSession, table: str) -> DataFrame:
    """Read the current records, excluding tombstones, from a table maintained by ``upsert_versions``."""
    return (
        Table(table, RECORD_CHANGES_SCHEMA)
        .current(spark, ["gbifid"])
        .filter(~col("is_removed"))
        .drop("is_removed")
    )


def iter_monthly_batches(export: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the start and the rows of each UTC calendar month, using a range filter that is pushed down to the scan."""
    updated_at = col("lastinterpreted")
    for (year_month,) in sorted(
        export.select(utc_month(updated_at)).distinct().collect()
    ):
        year, month = divmod(year_month, 100)
        start = datetime(year, month, 1, tzinfo=timezone.utc)
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
        yield start, export.filter((updated_at >= start) & (updated_at < end))


def run_upsert(export: DataFrame, table: str) -> JobResult:
    """Upsert an export of the occurrence feed in monthly batches."""
    batches = list(iter_monthly_batches(export))
    for start, batch in batches:
        upsert_versions(batch, table, start)
    return JobResult(
        read_eligible_records(export.sparkSession, table), {"batches": len(batches)}
    )


@dataclass(frozen=True)
class BestRecordsTable:
    """A persistent table of the best record per species file and location.

    Loads are partitioned by a hash of the file name, so a merge reads only the buckets of its incoming species.
    """

    path: str

    @property
    def _table(self) -> Table:
        return Table(
            self.path,
            schemas.struct(schemas.CLEANED_OCCURRENCE, bucket=schemas.LONG),
            ("bucket",),
        )

    def read(self, spark: SparkSession, excluding: str | None = None) -> DataFrame:
        """Read the current best record for each species file and location."""
        return self._table.current(spark, _BUCKETED_LOCATION_KEY, excluding).drop(
            "bucket"
        )

    def holders(self, candidates: DataFrame, load_id: str) -> DataFrame:
        """Read the existing records in the candidates' buckets, as they were before ``load_id``."""
        (buckets,) = candidates.agg(collect_set(_file_name_bucket())).first()
        return self._table.current(
            candidates.sparkSession, _BUCKETED_LOCATION_KEY, load_id
        ).filter(col("bucket").isin(buckets))

    def merge(self, candidates: DataFrame, load_id: str) -> dict[str, int]:
        """Upsert candidates (one per location) that are new or outrank the existing record. They are read twice."""
        sort_key = struct(*dedup_order())
        is_new = col("holder").isNull()
        existing = self.holders(candidates, load_id).select(
            *_BUCKETED_LOCATION_KEY, sort_key.alias("holder")
        )
        joined = candidates.withColumn("bucket", _file_name_bucket()).join(
            existing, _BUCKETED_LOCATION_KEY, "left"
        )
        changes, counts = materialize_measured(
            joined.filter(is_new | (sort_key < col("holder"))),
            n_inserted=count_if(is_new),
            n_replaced=count_if(~is_new),
        )
        append_changes(changes, self._table, load_id, _BUCKETED_LOCATION_KEY)
        return counts

    def absorb(self, raw: DataFrame, rules: CleaningRules, load_id: str) -> None:
        """Clean raw records and upsert those that rank first for their location. ``raw`` is read twice.

        Unlike ``merge``, this collects no counts, so one ranking deduplicates incoming and existing records together.
        """
        ranking_cols = (schemas.UNCERTAINTY, "gbifid", "run_ts", "tax_id")
        existing = self.holders(raw, load_id).select(
            *_BUCKETED_LOCATION_KEY, *ranking_cols, lit(False).alias("is_new")
        )
        incoming = filter_valid_records(raw, rules).withColumns(
            {"bucket": _file_name_bucket(), "is_new": lit(True)}
        )
        deduplicated = deduplicate_records(
            union_all(incoming, existing), "bucket", ties=["is_new"]
        )
        append_changes(
            deduplicated.filter("is_new"), self._table, load_id, _BUCKETED_LOCATION_KEY
        )


def _file_name_bucket() -> Column:
    return pmod(xxhash64("file_name"), lit(RECORD_BUCKETS))


def read_merged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the best record per species and location across all runs committed by ``run_cleaned_merge``."""
    uncommitted_load_id = Table(f"{folder}/runs", MERGED_RUNS_SCHEMA).next_load(spark)
    return BestRecordsTable(f"{folder}/records").read(
        spark, excluding=uncommitted_load_id
    )


def run_cleaned_merge(raw: DataFrame, rules: CleaningRules, folder: str) -> JobResult:
    """Merge the pending fetch runs in ``raw``, oldest first, and return the log of all merged runs.

    All new runs are cleaned in one pass. A run is logged only after its records are written, so a restart reprocesses
    at most one incomplete run.
    """
    spark = raw.sparkSession
    target = BestRecordsTable(f"{folder}/records")
    run_log = Table(f"{folder}/runs", MERGED_RUNS_SCHEMA)
    run_micros = unix_micros("run_ts").alias("run")
    # Safe to collect: one row per fetch run, about a dozen a year.
    n_stored_by_run = dict(run_log.read(spark).select(run_micros, "n_stored").collect())
    pending = (
        raw.filter(~run_micros.isin(*n_stored_by_run).eqNullSafe(True))
        if n_stored_by_run
        else raw
    )
    n_raw_by_run = dict(pending.groupBy(run_micros).count().collect())
    if None in n_raw_by_run:
        raise ValueError(
            "Some records belong to no fetch. Species files must lie under a run_ts=<stamp> folder."
        )
    deduplicated = top_n_per_key(
        filter_valid_records(pending, rules), ["run_ts", *LOCATION_KEY], dedup_order()
    )
    candidates = materialize(
        deduplicated.withColumn("run", run_micros), partition_by=["run"]
    )
    n_candidates_by_run = dict(candidates.groupBy("run").count().collect())

    n_stored = max(n_stored_by_run.values(), default=0)
    for run in sorted(n_raw_by_run):
        load_id = run_log.next_load(spark)
        merge_counts = target.merge(candidates.filter(col("run") == run), load_id)
        n_stored += merge_counts["n_inserted"]
        n_ignored = n_candidates_by_run.get(run, 0) - sum(merge_counts.values())
        entry = {
            "n_raw": n_raw_by_run[run],
            **merge_counts,
            "n_ignored": n_ignored,
            "n_stored": n_stored,
        }
        columns = {name: lit(value) for name, value in entry.items()} | {
            "run_ts": timestamp_micros(lit(run))
        }
        table_append(
            spark.range(1, numPartitions=1).withColumns(columns), run_log, load_id
        )
    return JobResult(
        run_log.read(spark).drop(LOAD_ID), {"runs_merged": len(n_raw_by_run)}
    )
