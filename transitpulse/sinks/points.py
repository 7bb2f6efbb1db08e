"""Sinks for time-series points. Writes run on the executors and have upsert semantics."""

from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from transitpulse.functions.clock import utc_dt, utc_hr
from transitpulse.functions.line_protocol import point_identity, escape_newlines
from transitpulse.settings import require_settings
from transitpulse.sinks.upserts import KeyedTable
from transitpulse.tasks.store import Store, Transport, send_points, get_transports

MAX_STORE_CONNECTIONS = 16


class PointSink(Protocol):
    """Interface for writing time-series points."""

    def write(self, points: DataFrame, deletes: DataFrame | None = None) -> None:
        """Remove the points in `deletes` and upsert `points`. Both must include `line_protocol.point_columns`."""


class PointsNotConfirmedError(RuntimeError):
    """Raised when the store does not acknowledge every point."""


class FolderSink:
    """Writes deduplicated points to line-protocol files for bulk loading, partitioned by measurement and hour."""

    def __init__(self, spark: SparkSession, path: str):
        require_settings(points_folder=path)
        partition_cols = ["measurement", "precision", "day", "hr"]
        self.table = KeyedTable(
            spark,
            path,
            [point_identity("point").alias("identity")],
            partition_cols,
            file_format="text",
        )

    def write(self, points: DataFrame, deletes: DataFrame | None = None) -> None:
        self.table.upsert(
            _to_partitioned_lines(points),
            removing=None if deletes is None else _to_partitioned_lines(deletes),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class StoreSink:
    """Writes to a time-series store, using at most `max_connections` concurrent tasks to avoid overloading it."""

    def __init__(
        self,
        store: Store,
        max_connections: int = MAX_STORE_CONNECTIONS,
        transport: Transport | None = None,
    ):
        require_settings(
            store_url=store.url, organisation=store.organisation, bucket=store.bucket
        )
        if store.is_live:
            require_settings(token=store.token)
        self.store = store
        self._connections = max_connections
        write_transport, self._deleting = get_transports(store)
        self._writing = transport or write_transport

    def deliver(self, points: DataFrame) -> DataFrame:
        """Add the store's response as `status` and `confirmed` columns. Points are sent when the result is evaluated."""
        return self._send(points, self.store, self._writing)

    def write(self, points: DataFrame, deletes: DataFrame | None = None) -> None:
        receipts = self.deliver(points.select("precision", "point"))
        if deletes is not None:
            unbatched_config = replace(self.store, lines_per_request=1)
            receipts = receipts.union(
                self._send(
                    deletes.select("precision", "point"),
                    unbatched_config,
                    self._deleting,
                )
            )
        failures_by_status = dict(
            receipts.filter(~F.col("confirmed")).groupBy("status").count().collect()
        )
        if failures_by_status:
            raise PointsNotConfirmedError(
                f"points not confirmed, by status: {failures_by_status}"
            )

    def _send(self, points: DataFrame, store: Store, transport: Transport) -> DataFrame:
        num_partitions = min(
            self._connections, points.sparkSession.sparkContext.defaultParallelism
        )
        lines = points.withColumn("point", escape_newlines("point")).repartition(
            num_partitions, "point"
        )
        response_fields = [
            StructField("status", IntegerType()),
            StructField("confirmed", BooleanType()),
        ]
        return lines.mapInArrow(
            lambda batches: send_points(batches, store, transport),
            StructType([*lines.schema, *response_fields]),
        )


def _to_partitioned_lines(points: DataFrame) -> DataFrame:
    day, hour = (
        F.coalesce(partition_fn("point_time"), F.lit("untimed"))
        for partition_fn in (utc_dt, utc_hr)
    )
    lines = points.withColumns(
        {"point": escape_newlines("point"), "day": day, "hr": hour}
    )
    return lines.select("point", "measurement", "precision", "day", "hr")
