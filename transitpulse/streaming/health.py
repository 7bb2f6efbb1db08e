"""Health metrics for the streaming jobs: row count, duration, backlog and success of each micro-batch."""

from collections.abc import Callable
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from transitpulse.functions.line_protocol import point_columns, identity_mapping
from transitpulse.settings import require_settings
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import OutputTable

MEASUREMENT = "stream_health"
CHECK_INTERVAL_S = 10

RowCounter = Callable[[], int]

_FIELDS = [
    "batch_id",
    "input_rows",
    "duration_ms",
    "backlog_rows",
    "state_rows",
    "success",
]
_BATCH_SCHEMA = pa.schema(
    [
        ("job", pa.string()),
        ("started_at", pa.timestamp("us", "UTC")),
        *[(name, pa.int64()) for name in _FIELDS],
    ]
)


class RunHealthMonitor:
    """Monitors a streaming job, logging each micro-batch to a table and publishing its metrics as a point.

    The backlog is the source row count from `rows_available` minus the rows read across all runs of the job. Without
    that callback, it falls back to the offset lag reported by the source (e.g. Kafka), or null if there is none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job: str,
        sink: PointSink,
        rows_available: RowCounter | None = None,
    ):
        require_settings(output_root=root, job=job, sink=sink)
        self.table = OutputTable(spark, f"{root}/run_health/{job}")
        self._job = job
        self._sink = sink
        self._rows_available = rows_available
        self._rows_read, self._last_batch = 0, -1
        if self.table.exists:
            rows_read, last_batch_id = (
                self.read()
                .filter("success = 1")
                .agg(F.sum("input_rows"), F.max("batch_id"))
                .first()
            )
            if last_batch_id is not None:
                self._rows_read = rows_read
                self._last_batch = last_batch_id

    def watch(
        self, query: StreamingQuery, check_interval_s: float = CHECK_INTERVAL_S
    ) -> None:
        """Publish batch metrics until the query terminates. If it fails, publish the failure and re-raise."""
        try:
            while not query.awaitTermination(check_interval_s):
                self._publish(self._new_batches(query))
        except StreamingQueryException:
            completed_batches = self._new_batches(query)
            failed_batch = {
                "started_at": datetime.now(timezone.utc),
                "batch_id": self._last_batch + 1,
                "success": 0,
            }
            self._publish([*completed_batches, failed_batch])
            raise
        self._publish(self._new_batches(query))

    def read(self) -> DataFrame:
        return self.table.read()

    def _new_batches(self, query: StreamingQuery) -> list[dict]:
        batches = []
        for progress in query.recentProgress:
            # While a stream is idle, Spark reports progress without running a batch.
            if (
                progress.batchId > self._last_batch
                and "addBatch" in progress.durationMs
            ):
                self._last_batch = progress.batchId
                self._rows_read += progress.numInputRows
                batches.append(
                    {
                        "started_at": datetime.fromisoformat(progress.timestamp),
                        "batch_id": progress.batchId,
                        "input_rows": progress.numInputRows,
                        "duration_ms": progress.batchDuration,
                        "backlog_rows": self._backlog(progress),
                        "state_rows": sum(
                            operator.numRowsTotal
                            for operator in progress.stateOperators
                        ),
                        "success": 1,
                    }
                )
        return batches

    def _backlog(self, progress: StreamingQueryProgress) -> int | None:
        if self._rows_available:
            return max(self._rows_available() - self._rows_read, 0)
        lags = [
            (source.metrics or {}).get("maxOffsetsBehindLatest")
            for source in progress.sources
        ]
        return sum(int(lag) for lag in lags if lag) if any(lags) else None

    def _publish(self, batches: list[dict]) -> None:
        if not batches:
            return
        metrics_table = pa.Table.from_pylist(
            [{"job": self._job, **batch} for batch in batches], _BATCH_SCHEMA
        )
        encoded_columns = point_columns(
            MEASUREMENT,
            identity_mapping("job"),
            identity_mapping(*_FIELDS),
            "started_at",
            precision="ns",
        )
        points = self.table.spark.createDataFrame(metrics_table).withColumns(
            encoded_columns
        )
        self._sink.write(points)
        self.table.append(points.select(*_BATCH_SCHEMA.names, "point"))
