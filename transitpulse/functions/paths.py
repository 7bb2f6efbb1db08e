"""Raw-zone path layout, based on ingest time: source=S/dt=yyyy-MM-dd/hr=HH/feed_yyyyMMddTHHmmssZ.json."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitpulse.functions.clock import (
    file_stamp,
    hour_from_parts,
    parse_instant,
    utc_dt,
    utc_hr,
)
from transitpulse.functions.text import ColumnOrName, as_column
from transitpulse.settings import FILE_PREFIX, RAW_ZONE


def landing_path(source: ColumnOrName, ingest_time: ColumnOrName) -> Column:
    """Build the raw-zone path for a document fetched from `source` at `ingest_time`."""
    template = f"{RAW_ZONE}/source=%s/dt=%s/hr=%s/{FILE_PREFIX}%s.json"
    return F.format_string(
        template,
        source,
        utc_dt(ingest_time),
        utc_hr(ingest_time),
        file_stamp(ingest_time),
    )


def landing_folders(path: ColumnOrName, file_prefix: str = FILE_PREFIX) -> Column:
    """Extract the `S/dt=D/hr=H` partition path; '' if the end of `path` does not match the raw-zone layout."""
    pattern = rf"/source=([^/]+/dt=\d{{4}}-\d\d-\d\d/hr=\d\d?)/{re.escape(file_prefix)}[^/]*\.json\z"
    return F.regexp_extract(path, pattern, 1)


def folder_source(partition_path: ColumnOrName) -> Column:
    return F.substring_index(partition_path, "/", 1)


def folder_dt(partition_path: ColumnOrName) -> Column:
    return F.left(
        F.substring_index(partition_path, "/dt=", -1), F.lit(len("yyyy-MM-dd"))
    )


def folder_hr(partition_path: ColumnOrName) -> Column:
    """Extract the `hr` partition value as written, with one or two digits."""
    return F.substring_index(partition_path, "=", -1)


def folder_hour_start(partition_path: ColumnOrName) -> Column:
    """Return the start of the partition's hour; null if its date or hour is invalid."""
    return hour_from_parts(folder_dt(partition_path), folder_hr(partition_path))


def file_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def stamped_time(path: ColumnOrName, file_prefix: str = FILE_PREFIX) -> Column:
    """Parse the timestamp in a landed file's name; null unless the stem is exactly the prefix and a valid timestamp."""
    timestamp_str = F.regexp_extract(
        path, rf"/{re.escape(file_prefix)}(\d{{8}}T\d{{6}}Z)\.json\z", 1
    )
    return parse_instant(
        F.regexp_replace(timestamp_str, "(....)(..)(..T..)(..)(..)", "$1-$2-$3:$4:$5")
    )
