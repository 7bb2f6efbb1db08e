"""Flatten nested SIRI documents.

A document has up to three branches: vehicle monitoring (VMD), stop monitoring (SMD) and estimated timetable (ETD).
An entry is one object in a branch's innermost array and describes one journey. Each document is parsed once and
exploded in the task that read it, so multi-megabyte documents are never shuffled. Malformed documents produce no
rows, and fields of the wrong type are treated as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import parse_instant, seconds_between
from transitpulse.functions.json_values import (
    decode_document,
    json_integer,
    json_number,
    json_string,
)
from transitpulse.sources.json_schemas import BRANCH_MEMBERS, build_document_schema

_ENTRY_ARRAY_PATHS = {
    "VMD": ["VehicleActivity"],
    "SMD": ["MonitoredStopVisit"],
    "ETD": ["EstimatedJourneyVersionFrame", "EstimatedVehicleJourney"],
}


def extract_deliveries(document: Column, branch: str) -> Column:
    return document["Siri"]["ServiceDelivery"][BRANCH_MEMBERS[branch]]


def entries_of(document: Column, branch: str) -> Column:
    """Return a branch's entries across all deliveries and frames, in document order. Never null."""
    items = extract_deliveries(document, branch)
    for field in _ENTRY_ARRAY_PATHS[branch]:
        items = F.flatten(F.array_compact(items[field]))
    return F.coalesce(F.array_compact(items), F.array())


def extract_journeys(document: Column, branch: str) -> Column:
    """Return each entry's journey, with null for entries that have none."""
    entries = entries_of(document, branch)
    return entries if branch == "ETD" else entries["MonitoredVehicleJourney"]


def extract_all_journeys(document: Column) -> Column:
    """Concatenate the journeys from all three branches, in branch order."""
    return F.concat(*[extract_journeys(document, branch) for branch in BRANCH_MEMBERS])


def extract_numbered_journeys(document: Column, branch: str) -> Column:
    """Return an array of structs with `branch`, a 1-based `entry_no` and the journey as `entry`."""

    def to_numbered_entry(entry: Column, index: Column) -> Column:
        return F.struct(
            F.lit(branch).alias("branch"),
            (index + 1).alias("entry_no"),
            entry.alias("entry"),
        )

    return F.transform(extract_journeys(document, branch), to_numbered_entry)


def extract_all_numbered_journeys(document: Column) -> Column:
    return F.concat(
        *[extract_numbered_journeys(document, branch) for branch in BRANCH_MEMBERS]
    )


def extract_ref_value(ref: Column) -> Column:
    return json_string(ref["value"])


def extract_line(journey: Column) -> Column:
    return extract_ref_value(journey["LineRef"])


def extract_modes(journey: Column) -> Column:
    """Return the vehicle modes in order, with null for non-string elements."""
    return F.transform(journey["VehicleMode"], json_string)


def extract_wrapped_journey_id(journey: Column) -> Column:
    """Extract the journey ID from its standard form, an object with a `value` field."""
    return json_string(
        F.try_variant_get(journey["DatedVehicleJourneyRef"], "$.value", "variant")
    )


def extract_journey_id(journey: Column) -> Column:
    """Extract the journey ID, falling back to the plain string form that some producers send."""
    return F.coalesce(
        extract_wrapped_journey_id(journey),
        json_string(journey["DatedVehicleJourneyRef"]),
    )


def journey_columns(journey: Column) -> list[Column]:
    """Return the `line`, `modes` and `journey` columns, accepting object or plain string journey IDs."""
    return [
        extract_line(journey).alias("line"),
        extract_modes(journey).alias("modes"),
        extract_journey_id(journey).alias("journey"),
    ]


def monitored_journey_columns(journey: Column) -> list[Column]:
    """Return the `line`, `modes` and `journey` columns, accepting journey IDs only in the standard object form."""
    return [
        extract_line(journey).alias("line"),
        extract_modes(journey).alias("modes"),
        extract_wrapped_journey_id(journey).alias("journey"),
    ]


def departure_time_columns(call: Column) -> list[Column]:
    """Return the `aimed_departure` and `expected_departure` columns, with null for invalid timestamps."""
    return [
        parse_instant(call["AimedDepartureTime"]).alias("aimed_departure"),
        parse_instant(call["ExpectedDepartureTime"]).alias("expected_departure"),
    ]


def extract_calls(branch: Column, journey: Column) -> Column:
    """Return an array of a stop visit's single call or an estimated journey's calls in document order. Never null."""
    monitored = F.when(branch == "SMD", F.array(journey["MonitoredCall"]))
    estimated = F.when(branch == "ETD", journey["EstimatedCalls"]["EstimatedCall"])
    return F.array_compact(F.coalesce(monitored, estimated, F.array()))


def call_delays(calls: Column) -> Column:
    """Return the delay in seconds for each call that has both departure times."""
    return F.array_compact(
        F.transform(calls, lambda call: seconds_between(*departure_time_columns(call)))
    )


def vehicle_activities(documents: DataFrame) -> DataFrame:
    """Return one row per vehicle activity, with its journey and position."""
    journey = F.col("entry.MonitoredVehicleJourney")
    return _explode_entries(
        documents, "VMD", "RecordedAtTime", "VehicleLocation"
    ).select(
        "path",
        "entry_no",
        parse_instant(F.col("entry.RecordedAtTime")).alias("recorded_at"),
        *monitored_journey_columns(journey),
        json_number(journey["VehicleLocation"]["Longitude"]).alias("longitude"),
        json_number(journey["VehicleLocation"]["Latitude"]).alias("latitude"),
    )


def stop_visits(documents: DataFrame) -> DataFrame:
    """Return one row per monitored stop visit, with its journey and departure times."""
    journey = F.col("entry.MonitoredVehicleJourney")
    return _explode_entries(documents, "SMD", "MonitoringRef", "MonitoredCall").select(
        "path",
        "entry_no",
        extract_ref_value(F.col("entry.MonitoringRef")).alias("stop_ref"),
        *monitored_journey_columns(journey),
        *departure_time_columns(journey["MonitoredCall"]),
    )


def estimated_calls(documents: DataFrame) -> DataFrame:
    """Return one row per call in the estimated timetable branch, with its delay."""
    entry = F.col("entry")
    journeys = _explode_entries(
        documents, "ETD", "EstimatedCalls", "StopPointRef", "Order"
    ).select(
        "path",
        "entry_no",
        extract_line(entry).alias("line"),
        extract_journey_id(entry).alias("journey"),
        F.array_compact(entry["EstimatedCalls"]["EstimatedCall"]).alias("calls"),
    )
    # Use an outer explode: with a plain one, Spark infers a filter that evaluates each array a second time.
    calls = journeys.select(
        "*", F.posexplode_outer("calls").alias("place", "call")
    ).filter(F.col("place").isNotNull())
    return calls.select(
        "path",
        "entry_no",
        (F.col("place") + 1).alias("call_no"),
        "line",
        "journey",
        extract_ref_value(F.col("call.StopPointRef")).alias("stop_ref"),
        json_integer(F.col("call.Order"), "int").alias("stop_order"),
        *departure_time_columns(F.col("call")),
    ).withColumn("delay_s", seconds_between("aimed_departure", "expected_departure"))


def _explode_entries(
    documents: DataFrame, branch: str, *extra_fields: str
) -> DataFrame:
    entries = entries_of(
        decode_document(
            "content", build_document_schema(*extra_fields, branches=[branch])
        ),
        branch,
    )
    exploded = documents.select("path", F.posexplode(entries).alias("place", "entry"))
    return exploded.select("path", (F.col("place") + 1).alias("entry_no"), "entry")
