"""Generate a small edge-case feed with nulls, ties, duplicates, fractional values and mistyped JSON.

All data is synthetic, including the corrupted payloads. Values are sampled from short lists so that rows often
collide and often fall exactly on a threshold.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import arrow_table, raw_path
from transitpulse.sources.tables import TABLE_SCHEMAS, table_path

BASE_TIME = datetime(2026, 3, 30, 21, tzinfo=timezone.utc)
SOURCES = ["north", "north", "south, zone=2", "île 100%"]
LINES = ["A"] * 8 + [
    "a",
    "A ",
    " ",
    "",
    None,
    "B,1=x",
    "Ｎ2",
    "🚋7",
    "é",
    "e\u0301",
    *[f"L{n}" for n in range(8)],
]
MODES = ["bus", "bus", "tram", "BUS", "UNKNOWN", "night bus", "", None]
STOPS = [f"S{n}" for n in range(24)] + ["Ｓ", "🚏", "", None]
STATUSES = ["onTime", "onTime", "delayed", "delayed", "cancelled", "Cancelled", None]
DELAYS_S = [
    0,
    0,
    30,
    30.25,
    30.5,
    -0.5,
    -60,
    -60.000001,
    300,
    300.000001,
    420,
    610.75,
    900,
    1_500,
    86_400,
]
FILE_SIZES = [0, 100, 100, 200, 5_000_000_000]
MISTYPED_VALUES = [
    None,
    None,
    7,
    1.5,
    True,
    "text",
    "",
    [],
    [None],
    ["x"],
    {},
    {"value": 3},
    [{"value": "x"}],
]
INVALID_TIMESTAMPS = [
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-03-30T21:00:00",
    "2026-03-30 21:00:00Z",
    "2026-03-30T24:00:00Z",
]


def make_rows(seed: int) -> dict[str, list[dict]]:
    feed = _FeedGenerator(seed)
    files = [feed.raw_file(path) for path in feed.paths(260)]
    return {
        "feed_responses": feed.with_copies(
            [feed.response(number) for number in range(90)]
        ),
        "raw_files": files,
        "raw_documents": feed.raw_documents(150),
        "raw_journeys": [
            {"path": path, "line_no": line_no, "content": feed.journey_line()}
            for path in feed.paths(50)
            for line_no in range(1, feed.choice([2, 3, 30, 60]))
        ],
        "journey_records": feed.with_copies(
            [feed.record(number) for number in range(900)]
        ),
        "stop_calls": feed.with_copies(
            [feed.report(number) for number in range(3_000)]
        ),
        "summary_messages": feed.with_copies(
            [
                feed.message(offset, feed.choice(files))
                for offset in feed.sample(range(99_700, 100_200), 420)
            ]
        ),
        "poll_log": feed.with_copies([feed.poll(number) for number in range(500)]),
        "point_writes": [feed.point_write(number) for number in range(900)],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), table_path(output_dir, name)
        )
    return str(output_dir)


class _FeedGenerator(random.Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def time(self) -> datetime:
        day_offset = self.choice([0] * 10 + [-1, -3])
        return BASE_TIME + timedelta(
            days=day_offset,
            minutes=self.randrange(300),
            seconds=self.choice([0, 0, 0, 0.000001, 0.5]),
        )

    def time_text(self, time: datetime) -> str:
        variants = [
            time.isoformat(),
            f"{time:%Y-%m-%dT%H:%M:%S.%f}Z",
            time.astimezone(timezone(timedelta(hours=2))),
        ]
        return (
            self.choice(INVALID_TIMESTAMPS)
            if self.random() < 0.08
            else str(self.choice(variants)).replace(" ", "T")
        )

    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def paths(self, count: int) -> list[str]:
        return [self.path(number) for number in range(count)]

    def path(self, number: int) -> str:
        time = self.time()
        name = f"feed_{time:%Y%m%dT%H%M%S}Z-{number}.json"
        parts = {
            "source": self.choice(SOURCES),
            "dt": f"{time:%Y-%m-%d}",
            "hr": f"{time:%H}",
            "name": name,
        }
        malformed_parts = [
            *[{"hr": hr} for hr in (str(time.hour), str(time.hour), "24", "007", "")],
            *[{"dt": dt} for dt in ("2026-02-30", "latest", "2026-3-30")],
            *[
                {"name": bad_name}
                for bad_name in (
                    f"{name}._COPYING_",
                    name.upper(),
                    f"x/{name}",
                    f"{name}\n",
                )
            ],
            {"name": f"feed_{number}.json"},
            {"source": ""},
        ]
        return raw_path(
            **parts | (self.choice(malformed_parts) if self.random() < 0.25 else {})
        )

    def mistype(self, value):
        """Randomly inject mistyped values and drop or lowercase keys at any nesting depth."""
        if self.random() < 0.04:
            return self.choice(MISTYPED_VALUES)
        if isinstance(value, dict):
            key_map = {
                key: key.lower() if self.random() < 0.02 else key for key in value
            }
            return {
                key_map[key]: self.mistype(child)
                for key, child in value.items()
                if self.random() > 0.02
            }
        return (
            [self.mistype(element) for element in value]
            if isinstance(value, list)
            else value
        )

    def json_text(self, value, indent: int | None = None) -> str:
        text = json.dumps(
            self.mistype(value), ensure_ascii=self.random() < 0.5, indent=indent
        )
        corrupted = [
            "",
            " \t",
            text[: len(text) // 2],
            text + text,
            text + " x",
            text + "]",
            f"[{text}]",
            f" {text} ",
        ]
        return (
            self.choice([*corrupted, text.replace('"', "'"), "null", "12"])
            if self.random() < 0.15
            else text
        )

    def several(self, factory, max_count: int = 3) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def call(self) -> dict:
        aimed = self.time()
        return {
            "StopPointRef": {"value": self.choice(STOPS)},
            "Order": self.choice([1, 2, 3, -1, 2.0, "3", 2**31]),
            "AimedDepartureTime": self.time_text(aimed),
            "ExpectedDepartureTime": self.time_text(
                aimed + timedelta(seconds=self.choice(DELAYS_S))
            ),
        }

    def journey(self, **extra_fields) -> dict:
        journey_ref = self.choice(["j1", "j2", "j3", "jé", ""])
        return {
            "LineRef": {"value": self.choice(LINES)},
            "VehicleMode": self.several(lambda: self.choice(MODES)),
            "DatedVehicleJourneyRef": self.choice(
                [{"value": journey_ref}, {"value": journey_ref}, journey_ref]
            ),
            **extra_fields,
        }

    def journey_line(self) -> str:
        extra_fields = self.choice(
            [{}] * 12
            + [{"Siri": {}}, {"Siri": None}, {"Note": '{"LineRef": {"value": "Z"}}'}]
        )
        return self.json_text(self.journey(**extra_fields))

    def activity(self) -> dict:
        location = {
            "Longitude": self.choice([2, 2.3522, "2.3", 1e-7]),
            "Latitude": 48.8566,
        }
        recorded_at = self.time_text(self.time())
        return {
            "RecordedAtTime": recorded_at,
            "MonitoredVehicleJourney": self.journey(VehicleLocation=location),
        }

    def visit(self) -> dict:
        journey = self.journey(MonitoredCall=self.call())
        return {
            "MonitoringRef": {"value": self.choice(STOPS)},
            "MonitoredVehicleJourney": journey,
        }

    def frame(self) -> dict:
        journeys = self.several(
            lambda: self.journey(
                EstimatedCalls={"EstimatedCall": self.several(self.call)}
            )
        )
        return {"EstimatedVehicleJourney": journeys}

    def timetable(self) -> dict:
        return {"EstimatedJourneyVersionFrame": self.several(self.frame)}

    def document(self) -> dict:
        deliveries = {
            "VehicleMonitoringDelivery": self.several(
                lambda: {"VehicleActivity": self.several(self.activity)}
            ),
            "StopMonitoringDelivery": self.several(
                lambda: {"MonitoredStopVisit": self.several(self.visit)}
            ),
            "EstimatedTimetableDelivery": self.several(self.timetable),
            "odd.member": [[1, [None]], {"": "x"}],
        }
        return {
            "Siri": {
                "ServiceDelivery": dict(
                    self.sample(list(deliveries.items()), self.randint(1, 4))
                )
            }
        }

    def response(self, number: int) -> dict:
        return {
            "response_id": number,
            "source": self.choice(SOURCES),
            "ingest_time": self.time().replace(minute=self.choice([0, 59])),
            "http_status": self.choice([200] * 8 + [399, 400, 503, None]),
            "fetch_ms": self.or_null(self.randrange(900)),
            "body": self.or_null(
                self.json_text(self.document(), self.choice([None, 1])).replace(
                    "\n", "\r\n"
                )
            ),
        }

    def raw_file(self, path: str) -> dict:
        return {
            "path": path,
            "modification_time": self.time(),
            "length": self.choice(FILE_SIZES),
        }

    def raw_documents(self, count: int) -> list[dict]:
        stale_payloads = [self.json_text(self.document())] * 3 + [""]
        return [
            {
                "path": path,
                "modification_time": self.time(),
                "content": (
                    self.choice(stale_payloads)
                    if self.random() < 0.5
                    else self.json_text(self.document())
                ),
            }
            for path in self.paths(count)
        ]

    def record(self, number: int) -> dict:
        time = self.time()
        cutoff = time.replace(minute=0, second=0, microsecond=0) + timedelta(hours=3)
        return {
            "record_id": number,
            "source": self.choice(SOURCES),
            "ingest_time": time,
            "arrived_at": self.choice(
                [
                    cutoff,
                    *(
                        time + timedelta(seconds=lag)
                        for lag in (-1, 5.5, 3_600, 40_000)
                    ),
                ]
            ),
            "recorded_at": self.or_null(
                time
                - timedelta(seconds=self.choice([-2, 0, 600, 600.5, self.random()]))
            ),
            "line_ref": self.or_null({"value": self.choice(LINES)}),
            "vehicle_mode": self.or_null(self.several(lambda: self.choice(MODES))),
            "journey_ref": self.or_null(
                {
                    "value": self.choice(
                        ["j0", "", None, *[f"j{self.randrange(60)}"] * 4]
                    )
                }
            ),
        }

    def report(self, number: int) -> dict:
        journey = self.choice([0, self.randrange(150), self.randrange(150)])
        order = self.randint(1, 5)
        aimed = BASE_TIME + timedelta(
            minutes=2 * journey + 2 * order, seconds=self.choice([0, 0, 0, 0.5, -120])
        )
        ingest_time = (
            self.time()
            if journey == 0
            else aimed - timedelta(minutes=self.choice([0, 2, 4, 10, 15, 40]))
        )
        default_stop = f"S{journey % 6 * 4 + order}"
        if journey > 140:
            stop = f"island {journey % 2} {order}"
        else:
            stop = self.choice([default_stop] * 9 + [self.choice(STOPS)])
        is_disrupted = journey % 6 == 5 and journey % 50 < 30
        delay_s = self.choice(
            DELAYS_S[8:] if is_disrupted else DELAYS_S[: 3 + journey % 13]
        )
        return {
            "report_id": number,
            "source": self.choice(SOURCES),
            "ingest_time": ingest_time,
            "arrived_at": self.time(),
            "line_ref": (
                self.choice(LINES) if self.random() < 0.2 else LINES[journey % 3 * 7]
            ),
            "direction_ref": self.choice(["outbound"] * 6 + ["inbound", "", None]),
            "journey_ref": self.choice([f"j{journey}"] * 20 + ["", None]),
            "stop_order": self.choice([order] * 40 + [None, 2**31 - 1, -(2**31)]),
            "stop_ref": stop,
            "aimed_departure": self.or_null(aimed),
            "expected_departure": self.or_null(aimed + timedelta(seconds=delay_s)),
            "departure_status": self.choice(STATUSES),
        }

    def message(self, offset: int, file: dict) -> dict:
        summary = {
            "source": self.choice(SOURCES),
            "feed": "departures",
            "ingest_time_utc": self.time_text(
                self.choice([file["modification_time"], self.time()])
            ),
            "payload_bytes": self.choice(
                [file["length"]] * 8 + [1, -1, 100.0, "100", 2**63]
            ),
            "hdfs_path": file["path"],
            "url": "timetable",
        }
        return {
            "kafka_offset": offset * self.choice([1] * 30 + [1_000_003]),
            "kafka_partition": self.choice([0] * 5 + [1]),
            "topic": self.choice(["raw"] * 5 + ["retry"]),
            "sent_at": file["modification_time"]
            + timedelta(seconds=self.choice([1, 1, 600, -600, 600.000001, -601])),
            "message": self.or_null(self.json_text(summary)),
        }

    def poll(self, number: int) -> dict:
        numeric_columns = (
            "payload_bytes",
            "fetch_ms",
            "hdfs_ms",
            "kafka_partition",
            "kafka_offset",
        )
        return {
            "poll_id": number,
            "source": self.choice(SOURCES),
            "ingest_time": self.time(),
            "outcome": self.choice(
                ["ok", "ok", "ok", "OK", "http_error", "hdfs_error", "error"]
            ),
            **{name: self.or_null(self.randrange(50)) for name in numeric_columns},
        }

    def point_write(self, number: int) -> dict:
        hour = self.time().replace(minute=0, second=0, microsecond=0)
        return {
            "write_id": number,
            "received_at": self.time().replace(minute=0),
            "measurement": self.choice(["pt_line_hourly"] * 5 + ["odd name,x=1"]),
            "source": self.choice(SOURCES[:3]),
            "feed": self.choice([None, ""]),
            "dt": f"{hour:%Y-%m-%d}",
            "hr": self.choice([f"{hour:%H}", str(hour.hour)]),
            "line": self.choice(["B,1=x", "", None]),
            "mode": self.choice([None] * 6 + ["night bus"]),
            "point_time": self.or_null(hour),
            "field_name": self.choice(["count", "count", "count2", "count =,"]),
            "field_value": self.choice([-3, 0, 5, 5, 9]),
        }
