"""Check that raw zone directories on disk can be read in the same way as the tables."""

from pathlib import Path

import pyarrow as pa
import pytest

from tests.helpers import document_text, raw_path, values, write_raw_zone
from transitpulse.session import session_settings
from transitpulse.sinks.raw_zone import land_documents
from transitpulse.sources import raw_zone
from transitpulse.streaming.landing import SilverStream
from transitpulse.tasks.files import land_files, put_file

FILES = {
    raw_path(): "one\r\n\ntwo\n",
    raw_path(name="feed_empty.json"): "",
    raw_path(source="a b+c 5%", hr="9"): "é",
    raw_path(name="feed_2.json._COPYING_"): "half",
    raw_path(name="_SUCCESS"): "",
    "/data/pt/raw/loose.json": "x",
}
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_by_path(df, folder: Path, column: str) -> dict:
    return {
        path.removeprefix(str(folder)): value
        for path, value in values(df, "path", column)
    }


def test_listing_includes_every_file_with_its_size(spark, tmp_path):
    listing = raw_zone.list_files(spark, write_raw_zone(tmp_path, FILES))
    assert collect_by_path(listing, tmp_path, "length") == {
        path: len(text.encode()) for path, text in FILES.items()
    }


def test_reads_whole_documents_and_skips_partial_and_marker_files(spark, tmp_path):
    documents = raw_zone.read_documents(
        spark, write_raw_zone(tmp_path, FILES), with_empty_files=True
    )
    complete_files = {
        path: text for path, text in FILES.items() if path.endswith(".json")
    }
    assert collect_by_path(documents, tmp_path, "content") == complete_files


def test_single_file_can_be_read_and_listed(spark, tmp_path):
    write_raw_zone(tmp_path, FILES)
    file = f"{tmp_path}{raw_path()}"
    lines = raw_zone.add_line_numbers(raw_zone.read_lines(spark, file))
    assert values(lines, "path", "line_no", "content") == [
        (file, 1, "one"),
        (file, 2, ""),
        (file, 3, "two"),
    ]
    assert values(raw_zone.list_files(spark, file), "path") == [file]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    content = "".join(f"{number}\n" for number in range(1, 20_001))
    base = write_raw_zone(tmp_path, {raw_path(hr=hr): content for hr in ("07", "08")})
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = raw_zone.add_path_partitions(raw_zone.read_lines(spark, base))
        assert len(set(values(lines, "split_start"))) > 5
        numbered = raw_zone.add_line_numbers(lines)
    assert values(numbered, "line_no", "content") == sorted(
        [(n, str(n)) for n in range(1, 20_001)] * 2
    )


def test_empty_zone_has_no_rows(spark, tmp_path):
    assert (
        raw_zone.read_documents(spark, str(tmp_path), with_empty_files=True).count()
        == 0
    )


@pytest.mark.parametrize("read", [raw_zone.read_lines, raw_zone.read_documents])
def test_files_outside_latest_hours_are_pruned(spark, tmp_path, read):
    base = write_raw_zone(
        tmp_path,
        {raw_path(hr="07"): "old", raw_path(hr="8"): "recent", raw_path(hr="09"): ""},
    )
    # Write an invalid checksum file so that Hadoop fails as soon as the old file is read.
    Path(f"{tmp_path}{raw_path(hr='07', name='.feed_1.json.crc')}").write_bytes(
        b"crc\0\0\0\2\0\1\2\3\4"
    )
    lines = raw_zone.add_path_partitions(read(spark, base))
    listing = raw_zone.add_path_partitions(raw_zone.list_files(spark, base))
    assert values(
        raw_zone.filter_by_hours(lines, raw_zone.get_latest_hours(listing, 2)),
        "content",
    ) == ["recent"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        raw_zone.filter_by_hours(lines, raw_zone.get_latest_hours(listing, 3)).collect()


@pytest.mark.parametrize("below_zone", ["", "/source=north"])
def test_reads_only_requested_date_partitions(spark, tmp_path, below_zone):
    texts = {
        raw_path(dt="2026-03-29"): "before",
        raw_path(): "wanted",
        raw_path(dt="2026-03-31"): "",
    }
    base = write_raw_zone(tmp_path, texts) + below_zone
    for dates, expected in [
        (["2026-03-30", "2026-04-01"], ["wanted"]),
        (["2026-03-31"], [""]),
        ([], []),
    ]:
        assert (
            values(
                raw_zone.read_documents(spark, base, dates, with_empty_files=True),
                "content",
            )
            == expected
        )
        assert values(raw_zone.read_lines(spark, base, dates), "content") == [
            text for text in expected if text
        ]


def test_stream_processes_each_landed_file_once(spark, root, tmp_path):
    job = SilverStream(spark, root)
    for source, lines in [("north", ["A"]), ("a b+c 5%", ["A", "B"])]:
        base = write_raw_zone(tmp_path, {raw_path(source): document_text(lines[-1])})
        journeys = job.drain(raw_zone.stream_documents(spark, base))
        assert values(journeys, "line") == lines
    assert values(journeys, "source") == ["a b+c 5%", "north"]


def test_landing_rejects_path_traversal_and_continues(spark, root, tmp_path):
    documents = spark.createDataFrame(
        [("/a/../../b", 1, "x"), ("/c", 2, "y")], ["hdfs_path", "kept_id", "content"]
    )
    results = values(land_documents(documents, root), "kept_id", "landing_error")
    assert results == [(1, "the path leads out of its folder"), (2, None)]
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [Path(root, "c")]


@pytest.mark.parametrize("own_settings", [{}, {ARROW_BATCH_BYTES_KEY: "64m"}])
def test_landing_limits_arrow_batch_size_and_restores_session_config(
    spark, root, monkeypatch, own_settings
):
    def land_with_size_check(batches, uri, write):
        for batch in batches:
            assert batch.nbytes < 5_000_000
            yield from land_files([batch], uri, write)

    monkeypatch.setattr("transitpulse.sinks.raw_zone.land_files", land_with_size_check)
    isolated_session = spark.newSession()
    documents = isolated_session.range(200, numPartitions=1).selectExpr(
        "'/' || id AS hdfs_path", "id AS kept_id", "lpad(id, 100000, 'x') AS content"
    )
    with session_settings(isolated_session, own_settings):
        results = land_documents(documents, root)
        assert isolated_session.conf.get(
            ARROW_BATCH_BYTES_KEY, None
        ) == own_settings.get(ARROW_BATCH_BYTES_KEY)
    assert values(results, "kept_id", "landing_error") == [
        (number, None) for number in range(200)
    ]
    expected = {str(number): str(number).rjust(100_000, "x") for number in range(200)}
    assert {file.name: file.read_text() for file in Path(root).iterdir()} == expected


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("texts", [["one", "", "é🚌"], ["", ""]])
def test_landing_writes_are_zero_copy(tmp_path, text_type, texts):
    contents = pa.array(["before the batch", *texts], text_type)[1:]
    batch = pa.record_batch(
        {
            "hdfs_path": [f"/{number}" for number in range(len(texts))],
            "content": contents,
        }
    )
    data_buffer = contents.buffers()[2]

    def write_with_zero_copy_check(file_system, path, content) -> None:
        assert (
            data_buffer.address
            <= content.address
            <= data_buffer.address + data_buffer.size
        )
        put_file(file_system, path, content)

    (results,) = land_files([batch], tmp_path.as_uri(), write_with_zero_copy_check)
    assert results["error"].to_pylist() == [None] * len(texts)
    assert [file.read_bytes().decode() for file in sorted(tmp_path.iterdir())] == texts
