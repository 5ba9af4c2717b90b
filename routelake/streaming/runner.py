"""Start streaming queries that write micro-batches to the warehouse.

On restart, Spark replays the last uncommitted micro-batch from the checkpoint. All batch writers
in this package are idempotent, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routelake import settings
from routelake.sinks.warehouse import Warehouse

# Spark property holding the streaming query ID, which is stable for the life of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Takes the warehouse, a micro-batch and a load ID that is stable across replays.
BatchWriter = Callable[[Warehouse, DataFrame, str], None]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's target warehouse and checkpoint location, which must be on shared storage.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the job keeps running. Otherwise it
    processes the available data and stops, resuming when restarted with the same checkpoint.
    """

    warehouse: Warehouse
    checkpoint: str
    every: str | None = None

    def start(
        self, rows: DataFrame, batch_writer: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``rows`` to ``batch_writer``."""

        def write_batch(batch: DataFrame, epoch_id: int) -> None:
            spark = batch.sparkSession
            load_id = (
                f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{epoch_id}"
            )
            batch_writer(replace(self.warehouse, spark=spark), batch, load_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        # A query copies the session configuration when it starts.
        with settings.defaults(rows.sparkSession, settings.ROCKSDB_STATE_STORE_CONF):
            return writer.trigger(**trigger).foreachBatch(write_batch).start()
