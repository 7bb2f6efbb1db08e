"""Explicit schemas for the JSON produced by the feed and the pollers.

Field names follow the SIRI standard. Leaf fields are VARIANT so that `functions.json_values` can detect values of the
wrong type. Fields that are not in a schema are never decoded.
"""

from collections.abc import Iterable

BRANCH_MEMBERS = {
    "VMD": "VehicleMonitoringDelivery",
    "SMD": "StopMonitoringDelivery",
    "ETD": "EstimatedTimetableDelivery",
}
CALL_LISTS = ("MonitoredCall", "EstimatedCalls")


def _struct_type(**members: str) -> str:
    return f"struct<{', '.join(f'`{name}`: {schema}' for name, schema in members.items())}>"


def _struct_array_type(**members: str) -> str:
    return f"array<{_struct_type(**members)}>"


_LEAF_TYPE = "variant"
# Only a JSON string can parse as an ISO timestamp, so timestamp fields need no type check.
_TIME_TYPE = "string"
_REF_TYPE = _struct_type(value=_LEAF_TYPE)
_CALL_FIELDS = {"AimedDepartureTime": _TIME_TYPE, "ExpectedDepartureTime": _TIME_TYPE}
_JOURNEY_FIELDS = {
    "LineRef": _REF_TYPE,
    "VehicleMode": f"array<{_LEAF_TYPE}>",
    "DatedVehicleJourneyRef": _LEAF_TYPE,
}

JOURNEY_SCHEMA = _struct_type(**_JOURNEY_FIELDS)
SUMMARY_SCHEMA = _struct_type(
    source=_LEAF_TYPE,
    feed=_LEAF_TYPE,
    ingest_time_utc=_TIME_TYPE,
    payload_bytes=_LEAF_TYPE,
    hdfs_path=_LEAF_TYPE,
    url=_LEAF_TYPE,
)


def build_document_schema(
    *optional_fields: str, branches: Iterable[str] = tuple(BRANCH_MEMBERS)
) -> str:
    """Build the schema of a nested document with the given delivery branches.

    Journeys always include their line, modes and ID, and calls include their departure times. All other fields, which
    make up most of a document, are included only if listed in `optional_fields`.
    """

    def select_requested(**members: str) -> dict[str, str]:
        return {
            name: schema for name, schema in members.items() if name in optional_fields
        }

    call_fields = _CALL_FIELDS | select_requested(
        StopPointRef=_REF_TYPE, Order=_LEAF_TYPE, DepartureStatus=_LEAF_TYPE
    )
    journey_fields = _JOURNEY_FIELDS | select_requested(
        RecordedAtTime=_TIME_TYPE,
        DirectionRef=_REF_TYPE,
        OperatorRef=_REF_TYPE,
        DestinationName=_struct_array_type(value=_LEAF_TYPE),
        JourneyNote=_struct_array_type(value=_LEAF_TYPE),
        VehicleLocation=_struct_type(Longitude=_LEAF_TYPE, Latitude=_LEAF_TYPE),
        MonitoredCall=_struct_type(**call_fields),
        EstimatedCalls=_struct_type(EstimatedCall=_struct_array_type(**call_fields)),
    )
    monitored_fields = {
        "MonitoredVehicleJourney": _struct_type(**journey_fields)
    } | select_requested(RecordedAtTime=_TIME_TYPE, MonitoringRef=_REF_TYPE)
    delivery_schemas = {
        "VMD": _struct_array_type(
            VehicleActivity=_struct_array_type(**monitored_fields)
        ),
        "SMD": _struct_array_type(
            MonitoredStopVisit=_struct_array_type(**monitored_fields)
        ),
        "ETD": _struct_array_type(
            EstimatedJourneyVersionFrame=_struct_array_type(
                EstimatedVehicleJourney=_struct_array_type(**journey_fields)
            )
        ),
    }
    delivery_fields = {
        BRANCH_MEMBERS[branch]: delivery_schemas[branch] for branch in branches
    }
    return _struct_type(
        Siri=_struct_type(ServiceDelivery=_struct_type(**delivery_fields))
    )
