"""Tests for output tables: plain Parquet layout, crash recovery and idempotent batch writes."""

from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_file_mtimes, values
from transitpulse.session import session_settings
from transitpulse.sinks.tables import StreamMismatchError, OutputTable, StreamBatch
from transitpulse.sinks.upserts import KeyedTable, MergingTable
from transitpulse.storage import Folder


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(
        list(data), "dt string, hr string, n long"
    ).coalesce(1)


def test_batch_writes_are_idempotent_across_runs(spark, root, rows):
    for batch_id in (0, 0, 1, 0, "named", "named", None, None):
        batch = (
            StreamBatch("first", batch_id) if isinstance(batch_id, int) else batch_id
        )
        OutputTable(spark, root).append(rows(("d1", str(batch_id), 1)), batch)
    assert values(spark.read.parquet(root), "hr") == ["0", "1", "None", "None", "named"]
    with pytest.raises(StreamMismatchError):
        OutputTable(spark, root).append(rows(), StreamBatch("second", 0))


def test_only_written_or_cleared_partitions_are_replaced(spark, root, rows):
    table = OutputTable(spark, root, ["dt", "hr"])
    table.append(
        rows(("d1", "08", 1), ("d1", "09", 1), ("d2", "08", 1), ("d2", "09", 1))
    )
    table.replace_partitions(rows(("d1", "08", 2), ("d2", "08", 2)), clearing=["d2"])
    assert values(table.read()) == [("d1", "08", 2), ("d1", "09", 1), ("d2", "08", 2)]
    assert values(table.read(["d2", "d9"])) == [("d2", "08", 2)]
    assert (
        values(table.read_since("d2")) == [("d2", "08", 2)]
        and table.read_since(None).isEmpty()
    )
    assert table.read([]).schema.names == ["dt", "hr", "n"]
    assert (
        sorted(ds.dataset(root).to_table()["n"].to_pylist())
        == values(spark.read.parquet(root), "n")
        == [1, 2, 2]
    )
    assert len(data_file_mtimes(root)) == 4 and not table.unused_folders()


def test_replace_all_preserves_unmanaged_files(spark, root, rows):
    unmanaged_file = Path(root, "dt=d1", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    for dt in ("d1", "d2"):
        OutputTable(spark, root, ["dt"]).replace_all(rows((dt, "08", 1)))
    assert unmanaged_file.read_text() == "mine"


@pytest.mark.parametrize("renames", range(5))
def test_commit_is_atomic_when_interrupted_between_renames(
    spark, root, rows, monkeypatch, renames
):
    original_move = Folder.move
    allowed_renames = iter(range(renames))

    def failing_move(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move(*args)

    before = [("d1", "08", 1), ("d2", "08", 1)]
    after = [("d1", "08", 2), ("d3", "08", 2)]
    OutputTable(spark, root, ["dt"]).append(rows(*before))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", failing_move)
        OutputTable(spark, root, ["dt"]).replace_partitions(
            rows(*after), "second", clearing=["d2"]
        )
    reopened = OutputTable(spark, root, ["dt"])
    assert (values(reopened.read()), reopened.has_applied("second")) == (
        (after, True) if renames else (before, False)
    )
    assert len(reopened.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, root, rows):
    table = OutputTable(spark, root, ["dt"])
    table.append(rows(("d1", "08", 1)), "first")
    with pytest.raises(Exception, match="stopped"):
        table.replace_partitions(
            rows(("d1", "08", 2)).withColumn(
                "n", F.raise_error("stopped").cast("long")
            ),
            "second",
        )
    reopened = OutputTable(spark, root, ["dt"])
    assert values(reopened.read()) == [("d1", "08", 1)] and not reopened.has_applied(
        "second"
    )


def test_concurrent_write_conflict_fails_later_commit(spark, root, rows):
    slow_writer, fast_writer = (OutputTable(spark, root, ["dt"]) for _ in range(2))
    with pytest.raises(FileExistsError), slow_writer.replacing_partitions(
        rows(("d1", "08", 1))
    ):
        fast_writer.append(rows(("d1", "08", 2)))
    assert values(slow_writer.read(), "n") == [2]


def test_only_large_partitions_are_split_into_multiple_files(spark, root):
    dt_col = F.when(F.col("id") % 1_000 > 0, "busy").otherwise("quiet")
    skewed_df = spark.range(200_000, numPartitions=8).withColumn("dt", dt_col)
    table = OutputTable(spark, root, ["dt"])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.append(skewed_df)
    busy_file_count, quiet_file_count = (
        len(data_file_mtimes(f"{root}/dt={dt}")) for dt in ("busy", "quiet")
    )
    assert busy_file_count >= 4 and quiet_file_count == 1
    assert table.read().count() == 200_000


def test_partition_values_with_special_characters_round_trip(spark, root, rows):
    input_df = rows(
        *[(dt, "08", 1) for dt in ("a b", "a,b=c", "a/b", "50%", "*", "{x}", "12:00")]
    )
    table = OutputTable(spark, root, ["dt"])
    for _ in range(2):
        table.replace_partitions(input_df)
        assert (
            values(table.read())
            == values(table.read(table.partitions_of(input_df)))
            == values(input_df)
        )


def test_reading_missing_table_fails(spark, root):
    with pytest.raises(FileNotFoundError):
        OutputTable(spark, root).read()


def test_upserts_and_deletes_leave_only_current_rows_on_disk(spark, root, rows):
    table = KeyedTable(spark, root, ["hr"], ["dt"])
    expected = {}
    for batch_id in range(7):
        upsert_key = str(batch_id % 4)
        delete_key = str((batch_id + 2) % 5)
        table.upsert(
            rows(("d1", upsert_key, -batch_id)),
            removing=rows(("d1", delete_key, 0), ("d1", upsert_key, 0)),
        )
        expected.pop(delete_key, None)
        expected[upsert_key] = -batch_id
        assert values(spark.read.parquet(root), "hr", "n") == sorted(expected.items())
    assert len(data_file_mtimes(root)) == 1


def test_sums_are_merged_only_into_affected_partitions(spark, root, rows):
    table = MergingTable(
        spark,
        root,
        lambda df: df.groupBy("dt", "hr").agg(F.sum("n").alias("n")),
        ["dt"],
    )
    table.upsert(rows(("quiet", "08", 1)), "first")
    initial_mtimes = data_file_mtimes(root)
    for batch_id in range(4):
        table.upsert(rows(("busy", "08", batch_id)), str(batch_id))
    assert values(table.read()) == [("busy", "08", 6), ("quiet", "08", 1)]
    assert initial_mtimes.items() < data_file_mtimes(root).items()


def test_merge_moves_key_to_new_partition_without_rewriting_unaffected_partitions(
    spark, root, rows
):
    def merge_by_key(df):
        return df.groupBy("hr").agg(F.max("dt").alias("dt"), F.sum("n").alias("n"))

    table = KeyedTable(spark, root, ["hr"], ["dt"])
    table.merge(
        rows(("d0", "quiet", 1), ("d1", "moves", 1), ("d3", "stays", 1)),
        merge_by_key,
        "first",
    )
    initial_mtimes = data_file_mtimes(f"{root}/dt=d0")
    table.merge(rows(("d2", "moves", 1), ("d2", "stays", 1)), merge_by_key, "second")
    assert values(table.read()) == [
        ("d0", "quiet", 1),
        ("d2", "moves", 2),
        ("d3", "stays", 2),
    ]
    assert data_file_mtimes(f"{root}/dt=d0") == initial_mtimes
