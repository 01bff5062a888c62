"""Checkpoint and output table storage for streaming queries."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxaspark import filesystem
from taxaspark.operators.relational import SHUFFLE_PARTITIONS, get_task_count
from taxaspark.schemas import with_required_fields
from taxaspark.sources.tables import (
    LOAD_ID,
    Table,
    append_changes,
    format_load_id,
    table_append,
)


@contextmanager
def _scoped_state_partitions(stream: DataFrame) -> Iterator[None]:
    """Temporarily set the shuffle partition count to the task count, unless it is already configured.

    A query's state partition count is fixed when it first starts, so avoid locking in Spark's default of 200.
    """
    conf = stream.sparkSession.conf
    if conf.get(SHUFFLE_PARTITIONS, None):
        yield
        return
    conf.set(SHUFFLE_PARTITIONS, get_task_count(stream))
    try:
        yield
    finally:
        conf.unset(SHUFFLE_PARTITIONS)


@dataclass(frozen=True)
class StreamStore:
    """The directory holding a streaming query's checkpoint and output table.

    With ``poll_seconds`` the query runs until stopped; otherwise it processes the available data and terminates.

    Each micro-batch is written as a load numbered by its batch id. On restart, Spark replays the unfinished batch with
    the same input and id, so no rows are lost or duplicated. No watermark is used, because records can arrive weeks
    late and must not be dropped.
    """

    folder: str
    poll_seconds: float | None = None

    def table(self, schema: StructType) -> Table:
        """Return the stream's output table."""
        return Table(f"{self.folder}/table", with_required_fields(schema))

    def identity(self, spark: SparkSession) -> str:
        """Get or create a unique stream id. It is stored in the checkpoint, so it lives as long as the batch ids."""
        identity_dir = f"{self.folder}/checkpoint/identity"
        if not filesystem.list_dir(spark, identity_dir):
            filesystem.touch(spark, f"{identity_dir}/stream-{uuid.uuid4().hex}")
        return filesystem.list_dir(spark, identity_dir)[0]

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> None:
        """Run the query until it terminates, calling ``handler`` with each micro-batch and its load id."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, format_load_id(batch_id))
        )
        with _scoped_state_partitions(stream):
            query = writer.trigger(**trigger).start(
                outputMode=mode, checkpointLocation=f"{self.folder}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, stream: DataFrame) -> DataFrame:
        """Append every row of the stream to the output table and return the table's contents."""
        table = self.table(stream.schema)
        self.each_batch(
            stream, lambda batch_df, load_id: table_append(batch_df, table, load_id)
        )
        return table.read(stream.sparkSession).drop(LOAD_ID)

    def update(self, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write each micro-batch's updates to a streaming aggregation and return the latest row per key."""
        table = self.table(agg_df.schema)
        self.each_batch(
            agg_df,
            lambda batch_df, load_id: append_changes(batch_df, table, load_id, keys),
            "update",
        )
        return table.current(agg_df.sparkSession, keys)
