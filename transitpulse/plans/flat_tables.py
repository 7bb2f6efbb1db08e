"""Flatten fetched responses into the `journey_records`, `stop_calls` and `poll_log` tables for downstream analysis.

Each document is parsed and exploded in the task that reads it, without a shuffle. Row IDs combine the response ID
with the row's position in the document, so reprocessing a response produces identical rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import parse_instant
from transitpulse.functions.json_values import (
    decode_document,
    json_integer,
    json_string,
)
from transitpulse.operators.barrier import evaluate_once
from transitpulse.plans.documents import (
    extract_all_journeys,
    extract_all_numbered_journeys,
    extract_calls,
    departure_time_columns,
    entries_of,
    extract_journey_id,
    extract_line,
    extract_modes,
    extract_ref_value,
)
from transitpulse.plans.responses import has_success_status, extract_outcomes
from transitpulse.sources.json_schemas import (
    BRANCH_MEMBERS,
    CALL_LISTS,
    build_document_schema,
)

# Allows 16 million rows per response and 500 billion responses.
_POSITION_BITS = 24


def journey_records(responses: DataFrame) -> DataFrame:
    """Return one record per entry in each successful response, across all three branches."""
    document = F.col("document")
    journey = F.col("row.journey")
    recorded_times = F.concat(
        *[entries_of(document, branch)["RecordedAtTime"] for branch in BRANCH_MEMBERS]
    )
    entries = F.arrays_zip(
        recorded_times.alias("recorded"),
        extract_all_journeys(document).alias("journey"),
    )
    schema = build_document_schema(
        "RecordedAtTime", "OperatorRef", "DestinationName", "JourneyNote"
    )
    return _explode_responses(responses, schema, entries).select(
        *_lineage_columns("record_id"),
        parse_instant(F.col("row.recorded")).alias("recorded_at"),
        F.struct(extract_line(journey).alias("value")).alias("line_ref"),
        extract_modes(journey).alias("vehicle_mode"),
        F.struct(extract_journey_id(journey).alias("value")).alias("journey_ref"),
        extract_ref_value(journey["OperatorRef"]).alias("operator_ref"),
        extract_ref_value(F.get(journey["DestinationName"], 0)).alias(
            "destination_name"
        ),
        extract_ref_value(F.get(journey["JourneyNote"], 0)).alias("journey_note"),
    )


def stop_calls(responses: DataFrame) -> DataFrame:
    """Return one report per monitored or estimated call in each successful response."""
    journeys = F.transform(
        extract_all_numbered_journeys(F.col("document")), _refs_and_calls
    )
    schema = build_document_schema(
        *CALL_LISTS, "DirectionRef", "StopPointRef", "Order", "DepartureStatus"
    )
    call = F.col("row.call")
    return _explode_responses(
        responses, schema, F.flatten(F.transform(journeys, _calls_with_refs))
    ).select(
        *_lineage_columns("report_id"),
        "row.refs.*",
        json_integer(call["Order"], "int").alias("stop_order"),
        extract_ref_value(call["StopPointRef"]).alias("stop_ref"),
        *departure_time_columns(call),
        json_string(call["DepartureStatus"]).alias("departure_status"),
    )


def poll_log(responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome. `Ingestion.poll_log` also covers the write and publish stages."""
    outcome = (
        F.when(F.col("ok"), "ok")
        .when(~has_success_status(), "http_error")
        .otherwise("error")
    )
    downstream_column_types = {
        "hdfs_ms": "long",
        "kafka_partition": "int",
        "kafka_offset": "long",
    }
    return extract_outcomes(responses).select(
        F.col("response_id").alias("poll_id"),
        "source",
        "ingest_time",
        outcome.alias("outcome"),
        "http_status",
        "payload_bytes",
        "fetch_ms",
        *[
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in downstream_column_types.items()
        ],
        F.col("body_excerpt").alias("error_text"),
    )


FLAT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "journey_records": journey_records,
    "stop_calls": stop_calls,
    "poll_log": poll_log,
}


def _explode_responses(responses: DataFrame, schema: str, rows: Column) -> DataFrame:
    decoded = evaluate_once(
        responses.filter(has_success_status()),
        "document",
        decode_document("body", schema),
    )
    return decoded.select(
        "response_id",
        "source",
        "ingest_time",
        "fetch_ms",
        F.posexplode(rows).alias("place", "row"),
    )


def _lineage_columns(id_column: str) -> list[Column]:
    """Return the row ID, poll metadata and response completion time. ID overflow raises to prevent collisions."""
    base_id = F.shiftleft("response_id", _POSITION_BITS)
    in_range = (F.shiftright(base_id, _POSITION_BITS) == F.col("response_id")) & (
        F.col("place") < 1 << _POSITION_BITS
    )
    error_message = F.format_string(
        "row %d of response %d has no room in a 64-bit id", "place", "response_id"
    )
    row_id = F.when(in_range, base_id + F.col("place")).otherwise(
        F.raise_error(error_message)
    )
    arrived_at = F.timestamp_micros(
        F.unix_micros("ingest_time") + F.coalesce("fetch_ms", F.lit(0)) * 1_000
    )
    return [
        row_id.alias(id_column),
        F.col("source"),
        F.col("ingest_time"),
        arrived_at.alias("arrived_at"),
    ]


def _refs_and_calls(numbered: Column) -> Column:
    journey = numbered["entry"]
    refs = F.struct(
        extract_line(journey).alias("line_ref"),
        extract_ref_value(journey["DirectionRef"]).alias("direction_ref"),
        extract_journey_id(journey).alias("journey_ref"),
    )
    return F.struct(
        refs.alias("refs"), extract_calls(numbered["branch"], journey).alias("calls")
    )


def _calls_with_refs(journey: Column) -> Column:
    refs = journey["refs"].alias("refs")
    return F.transform(
        journey["calls"], lambda call: F.struct(refs, call.alias("call"))
    )
