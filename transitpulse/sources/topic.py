"""Read the summary topic from Kafka. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = False
) -> DataFrame:
    """Read the topic from its earliest offset, with the schema of the `summary_messages` table."""
    reader = spark.readStream if streaming else spark.read
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return to_summary_messages(reader.format("kafka").options(**options).load())


def to_summary_messages(kafka_records: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to those of the `summary_messages` table."""
    return kafka_records.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("message"),
    )
