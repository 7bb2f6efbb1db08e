"""Fault injection: run the real ingestion job with storage and topic failures at configured minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.jobs.ingest import Ingestion
from transitpulse.plans.measurements import build_health_points
from transitpulse.settings import SUMMARY_TOPIC
from transitpulse.sinks.points import PointSink
from transitpulse.sinks.tables import Batch
from transitpulse.sinks.topic import POSITION_COLUMNS, FolderTopic, Topic
from transitpulse.tasks.files import FileWriter, put_file

STORAGE_OUTAGE_MINUTES = range(10, 15)
TOPIC_OUTAGE_MINUTES = range(40, 45)

# Offset of the poll minute from the end of a landed file's name.
_MINUTE_FROM_END = len("mmssZ.json")


def failing_storage(minutes: Sequence[int]) -> FileWriter:
    """Return a file writer that fails for documents polled in the given minutes of each hour."""

    def write(file_system, path, content) -> None:
        if int(path[-_MINUTE_FROM_END:][:2]) in minutes:
            raise OSError("the storage refuses writes")
        put_file(file_system, path, content)

    return write


class FailingTopic:
    """A topic wrapper that rejects summaries of documents polled in the given minutes of each hour."""

    def __init__(self, topic: Topic, minutes: Sequence[int]):
        self._topic, self._minutes = topic, list(minutes)

    def send(self, messages: DataFrame, batch: Batch = None) -> DataFrame:
        is_rejected = (
            F.substring("key", -_MINUTE_FROM_END, 2).try_cast("int").isin(self._minutes)
        )
        send_errors = messages.filter(is_rejected).select(
            "message_id", F.lit("the topic refuses messages").alias("send_error")
        )
        return self._topic.send(messages.filter(~is_rejected), batch).unionByName(
            send_errors, allowMissingColumns=True
        )

    def read(self) -> DataFrame:
        return self._topic.read()


def simulate_outages(
    responses: DataFrame,
    root: str,
    sink: PointSink,
    storage_outage_minutes: Sequence[int] = STORAGE_OUTAGE_MINUTES,
    topic_outage_minutes: Sequence[int] = TOPIC_OUTAGE_MINUTES,
) -> DataFrame:
    """Ingest into a new `root` and return each response's outcome, file path, topic position and health point."""
    spark = responses.sparkSession
    topic = FailingTopic(FolderTopic(spark, root, SUMMARY_TOPIC), topic_outage_minutes)
    ingestion = Ingestion(
        spark,
        root,
        topic,
        health_sink=sink,
        write_file=failing_storage(storage_outage_minutes),
    )
    return build_health_points(ingestion.run(responses).polls).select(
        "response_id",
        "outcome",
        F.when(F.col("landed"), F.col("hdfs_path")).alias("hdfs_path"),
        *POSITION_COLUMNS,
        F.when(F.col("outcome") == "ok", F.col("point")).alias("point"),
    )
