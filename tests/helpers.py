"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transitpulse.queries.catalog import get_equivalent_sql
from transitpulse.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2026, 3, 30, 8, tzinfo=timezone.utc)
START_S = int(START.timestamp())


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2026-03-30 08:00 UTC."""
    return START + timedelta(**offset)


def raw_path(
    source: str = "north",
    dt: str = "2026-03-30",
    hr: str = "08",
    name: str = "feed_1.json",
) -> str:
    return f"/data/pt/raw/source={source}/dt={dt}/hr={hr}/{name}"


def write_raw_zone(root: Path, contents_by_path: dict[str, str]) -> str:
    """Write the given files under `root` and return the raw zone's base path."""
    for path, content in contents_by_path.items():
        file = root / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode())
    return f"{root}/data/pt/raw"


def read_landed_files(root: str) -> dict[str, str]:
    files = (file for file in Path(root, "data/pt/raw").rglob("*") if file.is_file())
    return {
        str(file).removeprefix(root): file.read_text(encoding="utf-8") for file in files
    }


def data_file_mtimes(table_dir: str) -> dict[str, int]:
    """Return the modification time of each data file visible to table readers, keyed by relative path."""
    mtimes = {
        str(file.relative_to(table_dir)): file.stat().st_mtime_ns
        for file in Path(table_dir).rglob("part-*")
    }
    return {path: mtime for path, mtime in mtimes.items() if not path.startswith("_")}


def journey_json(line: str, *modes: str | None) -> dict:
    return {"LineRef": {"value": line}, "VehicleMode": list(modes)}


def document_text(*lines: str) -> str:
    """Build a SIRI JSON document whose VehicleMonitoringDelivery has one bus on each of the given lines."""
    activities = [
        {"MonitoredVehicleJourney": journey_json(line, "bus")} for line in lines
    ]
    return json.dumps(
        {
            "Siri": {
                "ServiceDelivery": {
                    "VehicleMonitoringDelivery": [{"VehicleActivity": activities}]
                }
            }
        }
    )


def response(
    response_id: int,
    seconds: float,
    body: str | None,
    status: int | None = 200,
    **overrides,
) -> dict:
    row = {
        "source": "north",
        "ingest_time": at(seconds=seconds),
        "http_status": status,
        "fetch_ms": 40,
        "body": body,
    }
    return {"response_id": response_id, **row, **overrides}


def record(
    record_id: int,
    seconds: float = 0,
    line: str | None = "A",
    journey: str | None = "j",
    **overrides,
) -> dict:
    time = at(seconds=seconds)
    refs = {"line_ref": {"value": line}, "journey_ref": {"value": journey}}
    return {
        "record_id": record_id,
        "source": "north",
        "ingest_time": time,
        "arrived_at": time,
        **refs,
        **overrides,
    }


def report(
    report_id: int,
    seconds: float = 0,
    journey: str = "j",
    order: int = 1,
    delay: float = 0,
    **overrides,
) -> dict:
    time = at(seconds=seconds)
    aimed = overrides.pop("aimed", at(minutes=30))
    call = {
        "journey_ref": journey,
        "stop_order": order,
        "line_ref": "A",
        "stop_ref": f"stop {order}",
    }
    times = {
        "aimed_departure": aimed,
        "expected_departure": aimed + timedelta(seconds=delay),
    }
    return (
        {
            "report_id": report_id,
            "source": "north",
            "ingest_time": time,
            "arrived_at": time,
        }
        | call
        | times
        | overrides
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named feed table's schema, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(name, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts with timestamps normalized to UTC."""
    return _with_utc_times(df.toArrow()).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns (all by default) as sorted tuples, or as sorted values if exactly one is given."""
    rows = _sorted_tuples(collect_dicts(df.select(*columns or "*")))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return _with_utc_times(connection.sql(sql).to_arrow_table())


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the equivalent SQL, ignoring row order."""
    actual = _with_utc_times(result_df.toArrow())
    expected = run_sql(data_dir, get_equivalent_sql()[query_name])
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    actual_rows = _sorted_tuples(actual.to_pylist())
    expected_rows = _sorted_tuples(expected.to_pylist())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _with_utc_times(pa_table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in pa_table.schema
    ]
    return pa_table.cast(pa.schema(fields))


def _sorted_tuples(rows: list[dict]) -> list[tuple]:
    return sorted((tuple(row.values()) for row in rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    """Return a sort key that orders nulls first and compares floats last, since they may differ by rounding error."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, str(value) if isinstance(value, (list, dict)) else value)
        for value in floats_last
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted
