"""Shared base for streaming jobs: checkpointing, a result table and exactly-once micro-batch processing."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from transitpulse.session import session_settings
from transitpulse.settings import POLL_INTERVAL_S, require_settings
from transitpulse.sinks.tables import OutputTable, StreamBatch
from transitpulse.workspace import cached

log = logging.getLogger(__name__)

# Unless the session overrides these, keep state in RocksDB on executor disks and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_stream_writer(
    df: DataFrame, root: str, checkpoint_name: str, interval_s: int | None
) -> DataStreamWriter:
    """Build a writer that resumes from the named checkpoint under `root` and triggers every `interval_s` seconds.

    If `interval_s` is None, the query processes all available data and stops.
    """
    trigger = (
        {"availableNow": True}
        if interval_s is None
        else {"processingTime": f"{interval_s} seconds"}
    )
    return df.writeStream.option(
        "checkpointLocation", f"{root}/checkpoints/{checkpoint_name}"
    ).trigger(**trigger)


class StreamJob(ABC):
    """Base streaming job: `plan` defines the query and `apply` writes each micro-batch to tables under `root`.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Tables skip IDs they have already
    committed, and `apply` commits `table` last, so the replay performs only the missing writes. A new checkpoint
    resets the batch IDs, so tables written by an earlier query reject the new query's batches.

    No job sets a watermark, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, root: str, table: OutputTable):
        require_settings(output_root=root)
        self.table = table
        self.name = type(self).__name__
        self._root = root

    def plan(self, source: DataFrame) -> DataFrame:
        """Define the transformations that Spark runs incrementally."""
        return source

    @contextmanager
    def holding(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Cache the batch in a single full scan, so Spark can commit its state and report an accurate input row count."""
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            yield batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        """Write one micro-batch of the plan's output."""

    def result(self) -> DataFrame:
        """Return the output published so far."""
        return self.table.read()

    def start(
        self, *sources: DataFrame, interval_s: int | None = POLL_INTERVAL_S
    ) -> StreamingQuery:
        """Start the query, triggering every `interval_s` seconds. If None, process all available data and stop."""
        writer = build_stream_writer(
            self.plan(*sources), self._root, self.name, interval_s
        )
        spark = sources[0].sparkSession
        state_defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with session_settings(spark, state_defaults):
            return (
                writer.outputMode(self.output_mode)
                .foreachBatch(self._take_batch)
                .start()
            )

    def drain(self, *sources: DataFrame) -> DataFrame:
        """Process all currently available source data and return the result."""
        self.start(*sources, interval_s=None).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = StreamBatch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # Spark disables AQE for stateful streams, but the joins within a batch need its skew handling.
        with session_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), self.holding(batch_df) as materialized_df:
            if self.table.has_applied(batch):
                log.info("batch %d is already stored", batch_id)
            else:
                self.apply(materialized_df, batch)
