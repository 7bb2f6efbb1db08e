"""Encode, decode and audit the Kafka summary topic, which has one JSON message per file written to the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import parse_instant
from transitpulse.functions.json_values import (
    decode_json,
    json_integer,
    json_string,
    parse_strictly,
    read_json,
)
from transitpulse.operators.barrier import evaluate_once
from transitpulse.operators.ranking import latest_with_totals
from transitpulse.operators.sequences import with_previous
from transitpulse.settings import FEED_URL
from transitpulse.sources.json_schemas import SUMMARY_SCHEMA
from transitpulse.sources.raw_zone import filter_valid_paths_strict

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
SENDING_ORDER = ["sent_at", *MESSAGE_KEY]
SUMMARY_COLUMNS = ["source", "feed", "ingest_time", "payload_bytes", "hdfs_path", "url"]

_OFFSETS_PER_BLOCK = 10_000


def encode_summary() -> Column:
    """Serialize a file's summary message to JSON from the columns matching its field names."""
    fields = [
        "source",
        "feed",
        "ingest_time_utc",
        "payload_bytes",
        "hdfs_path",
        F.lit(FEED_URL).alias("url"),
    ]
    return F.to_json(F.struct(*fields))


def extract_announced_paths(messages: DataFrame) -> DataFrame:
    """Extract each message's file `path` and `sent_at` without validating its other fields."""
    parsed = evaluate_once(
        messages, "named", read_json(parse_strictly("message"), member="hdfs_path")
    )
    return parsed.select(json_string(F.col("named")).alias("path"), "sent_at")


def decode_summaries(messages: DataFrame) -> DataFrame:
    """Add each message's typed fields and `is_valid`. An invalid field becomes null without affecting the others."""
    summary = F.col("summary")
    typed_fields = F.struct(
        *[
            json_string(summary[name]).alias(name)
            for name in ("source", "feed", "hdfs_path", "url")
        ],
        parse_instant(summary["ingest_time_utc"]).alias("ingest_time"),
        json_integer(summary["payload_bytes"]).alias("payload_bytes"),
    )
    parsed = evaluate_once(messages, "summary", decode_json("message", SUMMARY_SCHEMA))
    decoded = evaluate_once(parsed, "typed", typed_fields).select(
        *messages.columns, "typed.*"
    )
    is_valid = (
        F.col("source").isNotNull()
        & F.col("hdfs_path").isNotNull()
        & F.col("payload_bytes").isNotNull()
        & F.col("ingest_time").isNotNull()
    )
    return decoded.withColumn("is_valid", is_valid)


def reconcile(raw_files: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile raw zone files against valid summary messages by path."""
    files = filter_valid_paths_strict(raw_files).select(
        "path", F.col("length").alias("file_bytes")
    )
    valid_messages = decode_summaries(messages).filter("is_valid")
    deduplicated = valid_messages.select(
        F.col("hdfs_path").alias("path"), *SENDING_ORDER, "payload_bytes"
    ).distinct()
    latest_messages = latest_with_totals(
        deduplicated, ["path"], SENDING_ORDER, messages=F.count("*")
    )
    status = (
        F.when(F.col("file_bytes").isNull(), "no_file")
        .when(F.col("messages").isNull(), "no_summary")
        .when(F.col("file_bytes") != F.col("payload_bytes"), "size_differs")
        .otherwise("matched")
    )
    return files.join(latest_messages, "path", "full").select(
        "path",
        "file_bytes",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.col("payload_bytes").alias("announced_bytes"),
        status.alias("status"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps between messages in each Kafka partition, which indicate data loss on an unreplicated topic."""
    partition_keys = ["topic", "kafka_partition"]
    offset = F.col("kafka_offset")
    offset_pairs = with_previous(
        messages.select(*SENDING_ORDER).distinct(),
        keys=partition_keys,
        position=offset,
        block=F.floor(offset / _OFFSETS_PER_BLOCK),
        value=F.struct(offset, "sent_at"),
        name="before",
    )
    first_missing = F.col("before.kafka_offset") + 1
    return offset_pairs.filter(offset > first_missing).select(
        *partition_keys,
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_count"),
        F.col("before.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    )
