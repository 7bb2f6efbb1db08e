"""Tests for column expressions. The malformed JSON and invalid timestamps are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import START, START_S, at, collect_dicts, raw_path
from transitpulse.functions import clock, json_values, line_protocol, paths


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column expression and maps each input to its result."""

    def run(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        results = collect_dicts(df.select(expression(df.value).alias("result")))
        return {value: row["result"] for value, row in zip(inputs, results)}

    return run


def decode_variant_field(text):
    return json_values.decode_json(text, "struct<a: variant>")["a"]


@pytest.mark.parametrize(
    "check",
    [
        json_values.is_well_formed,
        lambda text: F.isnotnull(json_values.parse_strictly(text)),
    ],
)
def test_well_formed_json_requires_single_complete_value(evaluate, check):
    valid = [
        '{"a":1}',
        ' {"a":1}\r\n\t',
        "null",
        "12",
        '"text"',
        "[]",
        '{"a":"\\u00e9"}',
        "-0.5e+3",
    ]
    trailing = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},',
        '{"a":1}]',
        '{"a":1},0]',
        "1,2",
        "1 2",
        '1,"é"]',
    ]
    nonstandard = [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "[1,]",
        '{"a":"\t"}',
        "{a:1}",
        "/**/1",
        "﻿1",
    ]
    truncated = [None, "", " ", "[1", '{"a":', '"text']
    injections = ['1,"b":2', '1],"b":[2', '1,"seal":0}', '{"a":"\\x"}']
    actual = evaluate(check, valid + trailing + nonstandard + truncated + injections)
    assert [text for text, well_formed in actual.items() if well_formed] == valid


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            json_values.json_string,
            {
                '"5"': "5",
                '""': "",
                '"\\u00e9"': "é",
                "5": None,
                "true": None,
                '["x"]': None,
            },
        ),
        (
            json_values.json_integer,
            {"5": 5, "-0": 0, "5.0": None, "5e0": None, '"5"': None, str(2**63): None},
        ),
        (
            json_values.json_number,
            {
                "5": 5.0,
                "2.35": 2.35,
                "1e2": 100.0,
                '"5"': None,
                "true": None,
                "null": None,
            },
        ),
    ],
)
def test_scalar_readers_return_null_on_type_mismatch(evaluate, reader, expected):
    assert (
        evaluate(
            lambda text: reader(
                decode_variant_field(F.format_string('{"a":%s}', text))
            ),
            list(expected),
        )
        == expected
    )


def test_json_field_names_are_case_sensitive(evaluate):
    assert evaluate(
        lambda text: json_values.json_integer(decode_variant_field(text)), ['{"A":1}']
    ) == {'{"A":1}': None}


def test_parse_instant_requires_full_iso_timestamp_with_timezone(evaluate):
    expected = {
        "2026-03-30T08:00:00Z": START,
        "2026-03-30T10:00:00+02:00": START,
        "2026-03-30T04:30:00.1234569999-03:30": at(microseconds=123_456),
        **dict.fromkeys(
            [
                "2026-03-30T08:00:00",
                "2026-03-30 08:00:00Z",
                "2026-03-30T08:00Z",
                "2026-03-30T08:00:00Z\n",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-02-30T08:00:00Z",
                "2026-03-30T24:00:00Z",
                "2026-03-30T08:00:60Z",
                "now",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2026-03-30T08:00:00+25:00",
                "2026-03-30T08:00:00.Z",
                "0000-01-01T00:00:00Z",
            ]
        ),
    }
    assert evaluate(clock.parse_instant, list(expected)) == expected


def test_timestamps_are_formatted_in_utc(evaluate):
    before_epoch = datetime(1969, 12, 31, 23, 59, 58, 250, tzinfo=timezone.utc)
    in_local_dst_gap = datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc)
    timestamps = [START, at(microseconds=1), before_epoch, in_local_dst_gap]
    actual = evaluate(
        lambda ts: F.array(clock.iso_instant(ts), clock.file_stamp(ts)),
        timestamps,
        "timestamp",
    )
    assert actual == {ts: [ts.isoformat(), f"{ts:%Y%m%dT%H%M%SZ}"] for ts in timestamps}


def test_partition_hour_is_parsed_only_from_valid_paths(evaluate):
    invalid_paths = [
        *[raw_path(hr=hr) for hr in ("24", "008", "", "٠٨")],
        *[raw_path(dt=dt) for dt in ("2026-02-30", "latest")],
        *[raw_path(name=name) for name in ("feed_1.json._COPYING_", "old feed_1.json")],
        *[raw_path(name=name) for name in ("a/feed_1.json", "feed_.json\n")],
        raw_path(source=""),
        "",
    ]
    expected = {
        raw_path(): START,
        raw_path(hr="8"): START,
        raw_path(name="feed_.json"): START,
    } | dict.fromkeys(invalid_paths)
    assert (
        evaluate(
            lambda path: paths.folder_hour_start(paths.landing_folders(path)),
            list(expected),
        )
        == expected
    )


def test_invalid_filename_timestamps_parse_to_null(evaluate):
    invalid = ["20260230T080000Z", "20260330T080060Z", "20260330T0800Z", ""]
    timestamps = {"20260330T080000Z": START, **dict.fromkeys(invalid)}
    expected = {
        raw_path(name=f"feed_{text}.json"): ts for text, ts in timestamps.items()
    }
    assert evaluate(paths.stamped_time, list(expected)) == expected


def test_line_protocol_sorts_keys_escapes_text_and_omits_missing_values(evaluate):
    def build_point(tag):
        fields = {"z": F.lit(-1), "a b": F.lit(2), "gone": F.lit(None)}
        return line_protocol.point_columns(
            "m n,o=p", {"t": tag, "a": F.lit("x")}, fields, F.lit(START)
        )["point"]

    suffix = rf" a\ b=2i,z=-1i {START_S}"
    assert evaluate(build_point, ["1, 2=$3", "", None]) == {
        "1, 2=$3": r"m\ n\,o=p,a=x,t=1\,\ 2\=$3" + suffix,
        "": r"m\ n\,o=p,a=x" + suffix,
        None: r"m\ n\,o=p,a=x" + suffix,
    }


def test_point_identity_is_series_key_and_timestamp(evaluate):
    expected = {
        "m,t=a f=1i,g=2i 60": "m,t=a 60",
        "m,t=a f=1i": "m,t=a",
        "m f=-1i -60": "m -60",
        "m,t=a amount=1.5E7 60": "m,t=a 60",
        r"m,t=a\ 1i f\ g=1i 60": r"m,t=a\ 1i 60",
        r"m,t=a\ b\ f=1i 60": r"m,t=a\ b\ 60",
    }
    assert evaluate(line_protocol.point_identity, list(expected)) == expected
