"""Sinks for the summary messages that notify consumers of landed files."""

import time
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitpulse.settings import require_settings
from transitpulse.sinks.tables import Batch, OutputTable
from transitpulse.sources.tables import TABLE_SCHEMAS
from transitpulse.sources.topic import read_topic
from transitpulse.workspace import materialize

NUM_PARTITIONS = 3
POSITION_COLUMNS = ["kafka_partition", "kafka_offset"]

# Producer settings: a message counts as sent once all in-sync replicas have acknowledged it.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "50",
    "kafka.request.timeout.ms": "60000",
}
# How far an executor or broker clock may lag behind the driver clock.
_CLOCK_SKEW_TOLERANCE_MS = 300_000


class Topic(Protocol):
    """Interface for summary message sinks."""

    def send(self, messages: DataFrame, batch: Batch = None) -> DataFrame:
        """Eagerly publish rows of `message_id`, `key`, `message` and `is_current`, each key's current message last.

        Return the acknowledged `kafka_partition` and `kafka_offset` for each `message_id`, or a `send_error`.
        """

    def read(self) -> DataFrame:
        """Read the topic with the schema of the `summary_messages` table."""


class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Replayed batches are resent, so consumers must merge by key."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        require_settings(bootstrap_servers=bootstrap_servers, topic=name)
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "topic": name,
            **_PRODUCER_OPTIONS,
        }
        self._spark = spark
        self._servers = bootstrap_servers
        self._name = name

    def send(self, messages: DataFrame, batch: Batch = None) -> DataFrame:
        """Publish messages with an ID header, then read them back because Spark's writer does not return offsets."""
        since_ms = int(time.time() * 1_000) - _CLOCK_SKEW_TOLERANCE_MS
        error = "the topic does not hold the message"
        header = F.struct(
            F.lit("message_id").alias("key"),
            F.col("message_id").cast("binary").alias("value"),
        )
        try:
            for subset_df in (
                messages.filter("NOT is_current"),
                messages.filter("is_current"),
            ):
                records = subset_df.select(
                    "key",
                    F.col("message").alias("value"),
                    F.array(header).alias("headers"),
                )
                records.write.format("kafka").options(**self.options).save()
        except Py4JJavaError as exc:
            error = exc.java_exception.toString().partition("\n")[0]
        read_options = {
            "includeHeaders": True,
            "startingTimestamp": since_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        connection_options = {
            "kafka.bootstrap.servers": self._servers,
            "subscribe": self._name,
        }
        records = (
            self._spark.read.format("kafka")
            .options(**connection_options, **read_options)
            .load()
        )
        return materialize(
            build_acknowledgements(messages, extract_message_offsets(records), error)
        )

    def read(self) -> DataFrame:
        return read_topic(self._spark, self._servers, self._name)


class FolderTopic:
    """A table-backed topic that hash-partitions messages by key, assigns offsets and skips replayed batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        num_partitions: int = NUM_PARTITIONS,
    ):
        require_settings(output_root=root, topic=name)
        self.table = OutputTable(spark, f"{root}/topics/{name}")
        self._name = name
        self._partitions = num_partitions

    def send(self, messages: DataFrame, batch: Batch = None) -> DataFrame:
        if self.table.has_applied(batch):
            return build_acknowledgements(
                messages,
                self.table.read(),
                "the topic took this batch without the message",
            )
        end_offsets = [0] * self._partitions
        if self.table.exists:
            for partition, max_offset in (
                self.table.read()
                .groupBy("kafka_partition")
                .max("kafka_offset")
                .collect()
            ):
                end_offsets[partition] = max_offset + 1
        partitioned_df = messages.withColumn(
            "kafka_partition", F.pmod(F.hash("key"), F.lit(self._partitions))
        )
        row_number = F.row_number().over(
            Window.partitionBy("kafka_partition").orderBy(
                "is_current", "key", "message_id"
            )
        )
        offset = (
            F.lit(end_offsets)[F.col("kafka_partition")].cast("long") + row_number - 1
        ).alias("kafka_offset")
        metadata_columns = F.lit(self._name).alias(
            "topic"
        ), F.current_timestamp().alias("sent_at")
        records = materialize(
            partitioned_df.select(
                offset, "kafka_partition", *metadata_columns, "message", "message_id"
            )
        )
        self.table.append(records, batch)
        return records.select(
            "message_id",
            *POSITION_COLUMNS,
            F.lit(None).cast("string").alias("send_error"),
        )

    def read(self) -> DataFrame:
        if not self.table.exists:
            return self.table.spark.createDataFrame(
                [], TABLE_SCHEMAS["summary_messages"]
            )
        return self.table.read().drop("message_id")


def extract_message_offsets(kafka_records: DataFrame) -> DataFrame:
    """Extract the `message_id` header, partition and offset from each Kafka record."""
    header = F.get(F.filter("headers", lambda header: header["key"] == "message_id"), 0)
    return kafka_records.select(
        header["value"].cast("string"), "partition", "offset"
    ).toDF("message_id", *POSITION_COLUMNS)


def build_acknowledgements(
    messages: DataFrame, offsets_df: DataFrame, error: str
) -> DataFrame:
    """Return the latest partition and offset of each message, or `error` if it is missing from the topic."""
    latest_df = offsets_df.groupBy("message_id").agg(
        F.max(F.struct(*POSITION_COLUMNS)).alias("position")
    )
    joined_df = messages.select("message_id").join(latest_df, "message_id", "left")
    return joined_df.select(
        "message_id",
        "position.*",
        F.when(F.isnull("position"), error).alias("send_error"),
    )
