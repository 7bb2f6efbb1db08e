"""Time-series points as line protocol: `measurement,tag=value field=1i time`."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitpulse.functions.text import ColumnOrName, as_column, null_if_empty

Precision = Literal["s", "ns"]

# The fields follow the first unescaped space or, if the last tag happens to end in a backslash, the last space.
_FIELDS_AND_TIME = r"(?:(?<!\\) (?:\\ |[^ ])++| [^ ]++)( -?\d+)?\z"


def point_columns(
    measurement: str | Column,
    tags: Mapping[str, ColumnOrName],
    fields: Mapping[str, ColumnOrName] | Column,
    time: ColumnOrName | None = None,
    precision: Precision = "s",
) -> dict[str, Column]:
    """Build the columns every point sink expects: `measurement`, `precision`, `point_time` and the encoded `point`.

    Tags and fields are sorted by name; empty tags and null fields are omitted. `fields` may also be an array of
    `integer_field` strings. Without `time`, the store assigns a timestamp on arrival.
    """
    measurement_name = F.lit(measurement)
    encoded_tags = [
        F.concat(F.lit(f"{tag}="), _escape(null_if_empty(tags[tag]), ", ="))
        for tag in sorted(tags)
    ]
    if not isinstance(fields, Column):
        fields = F.array(
            *[integer_field(F.lit(field), fields[field]) for field in sorted(fields)]
        )
    timestamp = F.lit(None).cast("timestamp_ltz") if time is None else as_column(time)
    series_key = F.concat_ws(",", _escape(measurement_name, ", "), *encoded_tags)
    return {
        "measurement": measurement_name,
        "precision": F.lit(precision),
        "point_time": timestamp,
        "point": F.concat_ws(
            " ", series_key, F.concat_ws(",", fields), _epoch_text(timestamp, precision)
        ),
    }


def identity_mapping(*names: str) -> dict[str, str]:
    """Map each name to itself, for tags or fields named after their source columns."""
    return {name: name for name in names}


def integer_field(name: Column, value: ColumnOrName) -> Column:
    """Format an integer field as `name=1i`; null if the value is null."""
    return F.concat(
        _escape(name, ", ="), F.lit("="), as_column(value).cast("string"), F.lit("i")
    )


def float_fields(*names: str) -> Column:
    """Format each column as `name=1.5`, for the `fields` argument of `point_columns`."""
    return F.array(
        *(
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in sorted(names)
        )
    )


def point_identity(point: ColumnOrName) -> Column:
    """Strip a point's fields to get its deduplication key. A store keeps the last write for each key."""
    return F.regexp_replace(point, _FIELDS_AND_TIME, "$1")


def escape_newlines(point: ColumnOrName) -> Column:
    """Escape line breaks, which would otherwise split a point across lines in a file or request."""
    return F.replace(
        F.replace(point, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")
    )


def _escape(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]", r"\\$0")


def _epoch_text(time: Column, precision: Precision) -> Column:
    if precision == "s":
        return F.unix_seconds(time).cast("string")
    return (F.unix_micros(time).cast("decimal(20,0)") * 1_000).cast("string")
