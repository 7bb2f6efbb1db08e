"""Validate raw input against the declared schemas. Each row gets the first matching `verdict`; bad rows never raise."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.json_values import (
    decode_oversized,
    is_present,
    is_well_formed,
    json_string,
    parse_strictly,
    read_json,
    stream_json,
)
from transitpulse.functions.text import non_empty, utf8_size
from transitpulse.operators.barrier import evaluate_once
from transitpulse.plans.documents import (
    extract_all_journeys,
    extract_deliveries,
    extract_journey_id,
    extract_line,
    extract_modes,
)
from transitpulse.sources.json_schemas import (
    BRANCH_MEMBERS,
    JOURNEY_SCHEMA,
    build_document_schema,
)

OK = "ok"


def with_document(documents: DataFrame) -> DataFrame:
    """Add `document` (null unless `content` is a well-formed JSON object) and `parsed` (null if oversized)."""
    parsed = evaluate_once(documents, "parsed", parse_strictly("content"))
    schema = build_document_schema()
    document = F.coalesce(
        read_json("parsed", schema), decode_oversized("content", schema)
    )
    return evaluate_once(parsed, "document", document)


def has_branch(branch: str) -> Column:
    """Return whether a row from `with_document` contains the branch, as an array or any other type."""
    field = BRANCH_MEMBERS[branch]
    as_text = stream_json(
        "content", f"Siri struct<ServiceDelivery: struct<{field}: string>>"
    )
    return (
        F.when(extract_deliveries(F.col("document"), branch).isNotNull(), True)
        .when(
            F.isnotnull("parsed"),
            is_present(read_json("parsed", member=f"Siri.ServiceDelivery.{field}")),
        )
        .otherwise(
            F.isnotnull("document") & extract_deliveries(as_text, branch).isNotNull()
        )
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Add each document's `verdict` and size. For valid documents, also count all entries and those with no line."""
    document = F.col("document")
    type_mismatches = [
        extract_deliveries(document, branch).isNull() & has_branch(branch)
        for branch in BRANCH_MEMBERS
    ]
    verdict = (
        F.when(F.col("content") == "", "empty")
        .when(
            F.isnull("parsed") & document.isNull() & ~is_well_formed("content"),
            "malformed",
        )
        .when(document["Siri"]["ServiceDelivery"].isNull(), "no_root")
        .when(~reduce(operator.or_, map(has_branch, BRANCH_MEMBERS)), "no_branch")
        .when(reduce(operator.or_, type_mismatches), "wrong_type")
        .otherwise(OK)
    )
    journeys = extract_all_journeys(document).alias("journeys")
    validated = with_document(documents).select(
        *documents.columns, verdict.alias("verdict"), journeys
    )
    valid_journeys = F.when(F.col("verdict") == OK, F.col("journeys"))
    return validated.withColumns(
        {
            "content_bytes": utf8_size("content"),
            "entries": F.array_size(valid_journeys).cast("long"),
            "entries_without_line": F.array_size(
                F.filter(valid_journeys, lambda x: ~non_empty(extract_line(x)))
            ).cast("long"),
        }
    ).drop("journeys")


def validate_journey_lines(raw_lines: DataFrame) -> DataFrame:
    """Add a `verdict` to each text line, plus typed `line`, `modes` and `journey` values for valid rows."""
    has_valid_path = F.col("hour_start").isNotNull()
    parsed = evaluate_once(
        raw_lines, "parsed", F.when(has_valid_path, parse_strictly("content"))
    )
    decoded = evaluate_once(parsed, "record", read_json("parsed", JOURNEY_SCHEMA))
    record = F.col("record")
    has_type_mismatch = (
        _is_mistyped_member("LineRef")
        | _is_mistyped_member("VehicleMode")
        | _is_non_string(record["LineRef"]["value"])
        | F.exists(record["VehicleMode"], _is_non_string)
    )
    verdict = (
        F.when(~has_valid_path, "bad_path")
        .when(F.btrim("content", F.lit(" \t")) == "", "blank")
        .when(F.col("parsed").isNull(), "malformed")
        .when(record.isNull(), "not_object")
        .when(is_present(read_json("parsed", member="Siri")), "nested")
        .when(has_type_mismatch, "wrong_type")
        .when(~non_empty(extract_line(record)), "no_line")
        .otherwise(OK)
    )
    typed_cols = {
        "line": extract_line(record),
        "modes": extract_modes(record),
        "journey": extract_journey_id(record),
    }
    return (
        decoded.withColumn("verdict", verdict)
        .withColumns(
            {
                name: F.when(F.col("verdict") == OK, value)
                for name, value in typed_cols.items()
            }
        )
        .drop("parsed", "record")
    )


def _is_mistyped_member(name: str) -> Column:
    return F.col("record")[name].isNull() & is_present(read_json("parsed", member=name))


def _is_non_string(leaf: Column) -> Column:
    return is_present(leaf) & json_string(leaf).isNull()
