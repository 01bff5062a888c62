"""Parquet tables partitioned by load id.

Each load is written to its own partition, ``load_id=<id>``, which Spark stages and then moves into place. Readers
never see a partial load, and writes are idempotent: rerunning a load overwrites it instead of duplicating its rows.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, desc, expr, lit, xxhash64
from pyspark.sql.types import StructType

from taxaspark import filesystem, schemas
from taxaspark.operators.relational import top_n_per_key, create_small_df

LOAD_ID = "load_id"
LOADS_PER_SNAPSHOT = 50

_SNAPSHOT_SUFFIX = "-snapshot"


def format_load_id(load_number: int) -> str:
    """Format a load number as a zero-padded id that sorts in numeric order."""
    return f"n{load_number:012d}"


def _parse_load_number(load_id: str) -> int:
    return int(load_id.removeprefix("n").removesuffix(_SNAPSHOT_SUFFIX))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the fields of ``schema`` by name. Values that cannot be cast become null."""
    return rows.selectExpr(
        *(
            f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


@dataclass(frozen=True)
class Table:
    """The path and declared schema of a table, which may not exist yet.

    ``partition_by`` subpartitions each load, enabling partition pruning on those columns.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def rejected(self) -> "Table":
        """The sibling table that quarantines rows with a null in a required field."""
        return Table(
            f"{self.path.rstrip('/')}_rejected",
            schemas.with_required_fields(self.schema),
        )

    def read(self, spark: SparkSession, excluding: str | None = None) -> DataFrame:
        """Read all rows with their ``load_id``, or return an empty DataFrame if the table does not exist.

        A job passes its own load id as ``excluding`` so that a retry reads the same data as the first attempt.
        """
        read_schema = schemas.struct(
            schemas.with_required_fields(self.schema), load_id=schemas.TEXT
        )
        paths = [self.path] if filesystem.exists(spark, self.path) else []
        df = spark.read.schema(read_schema).parquet(*paths)
        return (
            df if excluding is None else df.filter(~col(LOAD_ID).eqNullSafe(excluding))
        )

    def current(
        self, spark: SparkSession, keys: Sequence[str], excluding: str | None = None
    ) -> DataFrame:
        """Return the latest row per key from a changelog table, whose numbered loads contain the changed rows."""
        changes = self.read(spark, excluding)
        if snapshots := [
            load
            for load in self._numbered_loads(spark)
            if load.endswith(_SNAPSHOT_SUFFIX)
        ]:
            changes = changes.filter(col(LOAD_ID) >= snapshots[-1])
        return top_n_per_key(changes, keys, [desc(LOAD_ID)]).drop(LOAD_ID)

    def next_load(self, spark: SparkSession) -> str:
        """Return the next sequential load id."""
        return format_load_id(
            max(map(_parse_load_number, self._numbered_loads(spark)), default=-1) + 1
        )

    def _numbered_loads(self, spark: SparkSession) -> list[str]:
        return sorted(
            name.partition("=")[2]
            for name in filesystem.glob_names(spark, f"{self.path}/{LOAD_ID}=n*")
        )


def _check_target(
    spark: SparkSession, table: Table, load_id: Column | str | None
) -> None:
    if not isinstance(load_id, Column) and not load_id:
        raise ValueError(
            "Appending to a table needs a run id, so that a restart cannot double its rows."
        )
    if any(
        not name.startswith((f"{LOAD_ID}=", "_", "."))
        for name in filesystem.list_dir(spark, table.path)
    ):
        raise ValueError(
            f"{table.path} is not a table of loads. Import it into a new table first."
        )


def _find_load_partitions(
    spark: SparkSession, table: Table, loads: Collection[str]
) -> dict[str, str]:
    """Map each id in ``loads`` that exists in the table to its partition path."""
    names = {
        unquote(name.partition("=")[2]): name
        for name in filesystem.list_dir(spark, table.path)
        if "=" in name
    }
    return {load: f"{table.path}/{names[load]}" for load in loads if load in names}


def _overwrite_load_partitions(
    rows: DataFrame, table: Table, loads: Collection[str]
) -> None:
    """Overwrite the load partitions present in ``rows``.

    Dynamic partition overwrite skips partitions that receive no rows, so any of those in ``loads`` are truncated.
    """
    existing = _find_load_partitions(rows.sparkSession, table, loads)
    observation = Observation()
    observed_df = (
        rows.observe(observation, collect_set(LOAD_ID).alias("loads"))
        if existing
        else rows
    )
    writer = observed_df.write.partitionBy(LOAD_ID, *table.partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table.path
    )
    for load, partition_path in existing.items():
        if load not in observation.get["loads"]:
            empty_writer = create_small_df(
                rows.sparkSession, table.schema, []
            ).write.partitionBy(*table.partition_by)
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(partition_path)


def table_append(
    rows: DataFrame,
    table: Table,
    load_id: Column | str,
    cluster_by: Sequence[str] = (),
    loads: Collection[str] = (),
) -> int:
    """Write ``rows`` as one load of a table, overwriting that load even if ``rows`` is empty.

    If ``load_id`` is a column, it assigns each row to a load, and ``loads`` can list additional loads to truncate.
    Rows with a null in a required field are written to ``table.rejected``, and their count is returned. ``cluster_by``
    range-partitions and sorts the output by those columns, so that filters on them can skip most files.
    """
    _check_target(rows.sparkSession, table, load_id)
    loads = {*loads} if isinstance(load_id, Column) else {load_id}
    rows = conform_to_schema(
        rows.withColumn(LOAD_ID, lit(load_id)),
        schemas.struct(table.schema, load_id=schemas.TEXT),
    )
    n_rejected = 0
    if required_cols := [field.name for field in table.schema if not field.nullable]:
        is_incomplete = expr(" OR ".join(f"`{name}` IS NULL" for name in required_cols))
        n_rejected, incoming_load_ids = rows.agg(
            count_if(is_incomplete), collect_set(LOAD_ID)
        ).first()
        loads.update(incoming_load_ids)
        if n_rejected or _find_load_partitions(
            rows.sparkSession, table.rejected, loads
        ):
            _overwrite_load_partitions(
                rows.filter(is_incomplete), table.rejected, loads
            )
        rows = rows.filter(~is_incomplete)
    if cluster_by:
        # Salt with the row hash so that a skewed clustering key can span multiple files.
        partitioned_df = rows.repartitionByRange(
            *cluster_by, xxhash64(*table.schema.names)
        )
        rows = partitioned_df.sortWithinPartitions(
            LOAD_ID, *table.partition_by, *cluster_by
        )
    elif table.partition_by:
        rows = rows.hint("rebalance", *table.partition_by)
    _overwrite_load_partitions(rows, table, loads)
    return n_rejected


def append_changes(
    changes: DataFrame, table: Table, load_id: str, keys: Sequence[str]
) -> None:
    """Append changed rows as a numbered load of a changelog table, to be read with ``Table.current``.

    Periodically writes a full snapshot of the state before the load, so that readers can skip all earlier loads.
    """
    spark = changes.sparkSession
    load_number = _parse_load_number(load_id)
    snapshot_id = format_load_id(load_number - 1) + _SNAPSHOT_SUFFIX
    if (
        load_number
        and load_number % LOADS_PER_SNAPSHOT == 0
        and not _find_load_partitions(spark, table, [snapshot_id])
    ):
        table_append(table.current(spark, keys, excluding=load_id), table, snapshot_id)
    table_append(changes, table, load_id)
