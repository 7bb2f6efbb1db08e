"""Tests with synthetic documents at production size and above the VARIANT and Parquet batch size limits."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    journey_json,
    raw_path,
    response,
    table,
    values,
)
from transitpulse.functions import json_values
from transitpulse.jobs.dashboard import FeedToDashboard
from transitpulse.plans import documents, profiling, validation
from transitpulse.queries.catalog import get_all_queries
from transitpulse.sinks.points import FolderSink
from transitpulse.sources.tables import read_table, table_path
from transitpulse.streaming.landing import RawLanding, SilverStream
from transitpulse.streaming.sources import stream_table

MEGABYTE = 1_000_000


def padded_document(num_entries: int, note_bytes: int) -> str:
    entry = json.dumps(
        {
            "MonitoredVehicleJourney": {
                **journey_json("A", "bus"),
                "Note": "x" * note_bytes,
            }
        }
    )
    delivery = '{"VehicleActivity": [' + ",".join([entry] * num_entries) + "]}"
    return (
        '{"Siri": {"ServiceDelivery": {"VehicleMonitoringDelivery": ['
        + delivery
        + "]}}}"
    )


def write_table(data_dir: Path, name: str, arrow_data) -> str:
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir()
    pq.write_table(
        arrow_data,
        table_dir / "0.parquet",
        compression="zstd",
        write_batch_size=1,
        write_statistics=False,
    )
    return str(data_dir)


def test_reads_hour_of_production_size_documents_from_one_row_group(
    spark, root, tmp_path
):
    document = arrow_table(
        "raw_documents",
        [{"path": raw_path(), "content": padded_document(73, MEGABYTE)}],
    )
    data_dir = write_table(tmp_path, "raw_documents", pa.concat_tables([document] * 32))
    isolated_session = spark.newSession()
    assert (
        documents.vehicle_activities(
            read_table(isolated_session, data_dir, "raw_documents")
        ).count()
        == 32 * 73
    )
    assert (
        isolated_session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
    )
    assert (
        SilverStream(spark, root)
        .drain(stream_table(spark, data_dir, "raw_documents"))
        .count()
        == 32 * 73
    )


def test_stream_lands_hour_of_production_size_responses_in_one_batch(
    spark, root, tmp_path
):
    text = padded_document(73, MEGABYTE)
    duplicates = pa.concat_tables(
        [arrow_table("feed_responses", [response(1, 0, text)])] * 32
    )
    responses_df = stream_table(
        spark, write_table(tmp_path, "feed_responses", duplicates), "feed_responses"
    )
    assert values(
        RawLanding(spark, root).drain(responses_df), "documents", "total_bytes"
    ) == [(1, len(text))]


@pytest.mark.parametrize(
    ("entries", "note_bytes"), [(146, MEGABYTE), (1, 21 * MEGABYTE)]
)
def test_oversized_document_is_validated_and_ingested_without_data_loss(
    spark, root, tmp_path, entries, note_bytes
):
    text = padded_document(entries, note_bytes)
    polls = arrow_table(
        "feed_responses", [response(1, 0, text), response(2, 120, text[:-1])]
    )
    responses_df = read_table(
        spark, write_table(tmp_path, "feed_responses", polls), "feed_responses"
    )
    files_df = responses_df.selectExpr("response_id AS path", "body AS content")
    assert values(validation.judge_documents(files_df), "verdict", "entries") == [
        ("malformed", None),
        ("ok", entries),
    ]
    assert values(
        profiling.profile_members(files_df).filter("field_path LIKE '%.Note'"),
        "occurrences",
    ) == [entries]

    metrics_df = FeedToDashboard(spark, root, FolderSink(spark, f"{root}/points")).run(
        responses_df
    )
    expected = [
        ("bytes", len(text)),
        ("files", 1),
        ("mode", entries),
        ("top_line", entries),
    ]
    assert values(metrics_df, "panel", "amount") == expected


@pytest.mark.parametrize(
    "name", ["silver_journeys_job", "document_validation", "response_stop_calls"]
)
def test_chunked_decoding_matches_reference_sql(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(json_values, "_ALWAYS_FITS_BYTES", 0)
    for module in (json_values, validation):
        monkeypatch.setattr(
            module, "parse_strictly", lambda text: F.lit(None).cast("array<variant>")
        )
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_tables), name, awkward_tables
    )


def test_profile_counts_array_elements_by_type_and_preserves_unusual_keys(spark):
    content = r""" {"a:1,\"2": [{"n": -1.5e3}, {"n": 7}, null, {"n": "8"}, [], null, true, false], "e": []} """
    assert values(
        profiling.profile_members(
            table(spark, "raw_documents", [{"content": content}] * 2)
        )
    ) == [
        ('a:1,"2', "array", 2, 2),
        ('a:1,"2[]', "array", 2, 2),
        ('a:1,"2[]', "boolean", 4, 2),
        ('a:1,"2[]', "null", 4, 2),
        ('a:1,"2[]', "object", 6, 2),
        ('a:1,"2[].n', "number", 4, 2),
        ('a:1,"2[].n', "string", 2, 2),
        ("e", "array", 2, 2),
    ]


def test_profile_handles_deeply_nested_json(spark):
    nested_json = '{"a": [' * 40 + '"{}", 1, null' + "]}" * 40
    profile = values(
        profiling.profile_members(
            table(spark, "raw_documents", [{"content": nested_json}] * 70)
        )
    )
    assert len(profile) == 82 and {row[2:] for row in profile} == {(70, 70)}
    leaf_path = ".".join(["a[]"] * 40)
    assert [row[:2] for row in profile[-3:]] == [
        (leaf_path, json_type) for json_type in ("null", "number", "string")
    ]


def test_profile_skips_non_objects_and_counts_duplicate_keys(spark):
    # Synthetic inputs, some deliberately malformed.
    invalid = [
        None,
        "",
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} {"a": 2}',
        '{"a": NaN}',
    ]
    valid = [
        "{}",
        '{"a": 1e999, "": {}, "b.c": "", "b": {"c": "Infinity"}}',
        '{"a": 1, "a": 2, "a": [null]}',
    ]
    files_df = table(
        spark, "raw_documents", [{"content": text} for text in (*valid, *invalid)] * 2
    )
    assert values(profiling.profile_members(files_df.coalesce(1))) == [
        ("", "object", 2, 2),
        ("a", "array", 2, 2),
        ("a", "number", 6, 4),
        ("a[]", "null", 2, 2),
        ("b", "object", 2, 2),
        ("b.c", "string", 4, 2),
    ]


def test_profile_counts_each_document_once_around_variant_depth_limit(spark):
    depths = [profiling.VARIANT_LEVELS + offset for offset in (-1, 0, 1, 2)]
    files_df = table(
        spark,
        "raw_documents",
        [{"content": '{"a":' * depth + "1e999" + "}" * depth} for depth in depths],
    )
    number_rows = [(".".join("a" * depth), "number", 1, 1) for depth in depths]
    object_counts = {
        level: sum(depth > level for depth in depths) for level in range(1, max(depths))
    }
    object_rows = [
        (".".join("a" * level), "object", count, count)
        for level, count in object_counts.items()
    ]
    assert values(profiling.profile_members(files_df.coalesce(1))) == sorted(
        number_rows + object_rows
    )
