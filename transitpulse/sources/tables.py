"""Readers for the feed's Parquet tables. Each is a file or directory named NAME.parquet in the data directory."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitpulse.sources.raw_zone import add_path_partitions

TABLE_SCHEMAS = {
    "feed_responses": """
        response_id long, source string, ingest_time timestamp, http_status int, fetch_ms long, body string""",
    "raw_files": "path string, modification_time timestamp, length long",
    "raw_documents": "path string, modification_time timestamp, content string",
    "raw_journeys": "path string, line_no long, content string",
    "journey_records": """
        record_id long, source string, ingest_time timestamp, arrived_at timestamp, recorded_at timestamp,
        line_ref struct<value: string>, vehicle_mode array<string>, journey_ref struct<value: string>,
        operator_ref string, destination_name string, journey_note string""",
    "stop_calls": """
        report_id long, source string, ingest_time timestamp, arrived_at timestamp, line_ref string,
        direction_ref string, journey_ref string, stop_order int, stop_ref string, aimed_departure timestamp,
        expected_departure timestamp, departure_status string""",
    "summary_messages": "kafka_offset long, kafka_partition int, topic string, sent_at timestamp, message string",
    "poll_log": """
        poll_id long, source string, ingest_time timestamp, outcome string, http_status int, payload_bytes long,
        fetch_ms long, hdfs_ms long, kafka_partition int, kafka_offset long, error_text string""",
    "point_writes": """
        write_id long, received_at timestamp, measurement string, source string, feed string, dt string, hr string,
        line string, mode string, point_time timestamp, field_name string, field_value long""",
}

# Tables that store one whole document (75 MB or more) per row.
DOCUMENT_TABLES = ("feed_responses", "raw_documents")
# By default, Parquet first checks page and row group sizes after 100 rows, which would be gigabytes of documents.
PARQUET_PAGE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its explicit schema to avoid a schema inference job."""
    path = table_path(data_dir, table_name)
    return scan_with_batch_size(
        spark,
        table_name,
        lambda session: session.read.schema(TABLE_SCHEMAS[table_name]).parquet(path),
    )


def scan_with_batch_size(
    spark: SparkSession, table_name: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read_fn` with a Parquet reader batch size suited to the table.

    Spark's vectorized Parquet reader loads 4,096 rows per batch, but 30 documents overflow a column vector, and the
    batch size can only be set per session. Document tables are therefore read in a cloned session with a batch size of
    1 and exposed to the caller's session through a global temp view. The caller's other scans are unaffected.
    """
    if table_name not in DOCUMENT_TABLES:
        return read_fn(spark)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1")
    view_name = f"{table_name}_{uuid.uuid4().hex}"
    read_fn(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_with_path_partitions(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a `raw_` table and add the source and hour partition columns parsed from each path."""
    return add_path_partitions(read_table(spark, data_dir, table_name))


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for JSON parsing, repartitioning it if it would use at most half of the cores.

    JSON compresses so well that a file of a few megabytes can become a long-running task while other cores sit idle.
    Only such small tables are shuffled; large tables are parsed in their input partitions.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores // 2 else df
    )
