"""Output tables: plain partitioned directories that any tool can read, with crash-safe, idempotent writes.

Overwriting a directory in place loses data if a job fails midway, and appending to one duplicates rows when a batch is
replayed. Spark therefore writes each change to a hidden staging directory first. A small commit file then records the
batch and the target path of each file, and the files are renamed into place:

    TABLE/dt=2026-03-30/hr=08/part-*.parquet
    TABLE/_staging/<id>/
    TABLE/_commits/0000000007.json

A failure before the commit leaves the table unchanged; after it, the next reader or writer completes the renames.
A table never deletes anything at the path it is given. New files overwrite the files they replace, and any remaining
stale file is overwritten with a zero-row file. Each table supports a single writer at a time.
"""

import json
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from transitpulse.session import limit_listing_parallelism, session_settings
from transitpulse.storage import Folder, ScratchFolder


class StreamBatch(NamedTuple):
    """A micro-batch, identified by its checkpoint ID (`stream`) and a monotonically increasing batch number."""

    stream: str
    number: int


# Idempotency key of a write: a micro-batch, a run name, or None for a write that is always applied.
Batch = StreamBatch | str | None

# A partition prefix: the value of the first partition column (e.g. a date), or a tuple of leading partition values.
Period = str | tuple

# The characters that Spark percent-encodes in partition directory names, and its placeholder for null values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StreamMismatchError(RuntimeError):
    """A stream came to a table that a stream with another checkpoint has filled."""


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    stream_batch: Sequence | None = None
    staging: str = ""
    # Maps each staged file or directory to its target path in the table.
    moves: dict[str, str] = field(default_factory=dict)


class OutputTable:
    """A table that supports appends and partition overwrites.

    Rows are rebalanced by the partition columns before writing, which also splits large partitions; pass `gather=False`
    if the caller has already repartitioned them. A DataFrame returned by `read` is valid until the next commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._file_format = file_format
        self._gather = gather and bool(partition_by)
        self._folder = Folder(spark, self.path)
        self._known: _Commit | None = None

    @property
    def exists(self) -> bool:
        return self._latest().number > 0

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this batch has already been committed, in this run or an earlier one."""
        last_batch = self._latest().stream_batch
        if not isinstance(batch, StreamBatch):
            return batch is not None and self._folder.contains(_run_marker_path(batch))
        stream_id, last_number = last_batch or (batch.stream, -1)
        if stream_id != batch.stream:
            raise StreamMismatchError(
                f"{self.path} was filled from another checkpoint: resume that, or choose a new output"
            )
        return batch.number <= last_number

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Read the table. If `periods` is given, only the matching partitions are listed and read."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        folders = (
            self._top_folders(self._folder)
            if periods is None
            else self._folders_of(periods)
        )
        return self._load(
            self.path, folders, StructType.fromJson(self._latest().schema)
        )

    def read_since(self, start_date: str | None) -> DataFrame:
        """Read the partitions on or after `start_date`. Return an empty DataFrame if it is None."""
        dates = (
            [name.partition("=")[2] for name in self._top_folders(self._folder)]
            if self.exists
            else []
        )
        return self.read([date for date in dates if start_date and date >= start_date])

    def partitions_of(self, df: DataFrame) -> list[Period]:
        """Collect the distinct partition values in `df`. Partitions are time-based, so the result stays small."""
        return [
            tuple(values)
            for values in df.select(*self.partition_by).distinct().collect()
        ]

    def append(self, df: DataFrame, batch: Batch = None) -> None:
        """Append `df`, unless this batch has already been committed."""
        if not self.has_applied(batch):
            self._commit(self._latest(), self._stage(df), df.schema, batch, replaced=[])

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(self._latest(), self._stage(df), df.schema, None, replaced=[""])

    def replace_partitions(
        self, df: DataFrame, batch: Batch = None, clearing: Sequence[Period] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any other partitions that match `clearing`."""
        if not self.has_applied(batch):
            base_commit = self._latest()
            staging = self._stage(df)
            self._commit(
                base_commit,
                staging,
                df.schema,
                batch,
                self._replaced_by(staging, clearing),
            )

    @contextmanager
    def replacing_partitions(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage `df` and yield the staged rows for validation. Commit only if the block exits without an error."""
        base_commit = self._latest()
        staging = self._stage(df)
        yield self._load(staging.path, self._top_folders(staging), df.schema)
        self._commit(
            base_commit, staging, df.schema, None, self._replaced_by(staging, ())
        )

    def unused_folders(self) -> list[str]:
        """List staging directories orphaned by interrupted jobs. They are safe to delete when no writer is active."""
        self._latest()
        return [f"{self.path}/{name}" for name in self._folder.glob("_staging/*")]

    def _stage(self, df: DataFrame) -> ScratchFolder:
        staging = ScratchFolder(self.spark, f"{self.path}/_staging")
        settings = {}
        if self._gather:
            df = df.hint("rebalance", *self.partition_by)
            # Opening a file has a fixed cost regardless of row count, so spread small partitions across tasks too.
            settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        with session_settings(df.sparkSession, settings):
            writer = (
                df.write.format(self._file_format)
                .partitionBy(*self.partition_by)
                .mode("append")
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).save(staging.path)
        return staging

    def _replaced_by(self, staging: Folder, clearing: Sequence[Period]) -> list[str]:
        if not self.exists:
            return []
        return [
            *self._folders_of(clearing),
            *map(posixpath.dirname, self._files(staging, "")),
        ]

    def _commit(
        self,
        base_commit: _Commit,
        staging: ScratchFolder,
        schema: StructType,
        batch: Batch,
        replaced: list[str],
    ) -> None:
        schema = StructType(
            [StructField(column.name, column.dataType) for column in schema]
        )
        # Files that predate the first commit do not belong to the table, so they must not be replaced.
        moves = self._moves(staging, schema, replaced if base_commit.number else [])
        if isinstance(batch, str):
            staging.write("run", batch.encode())
            moves["run"] = _run_marker_path(batch)
        stream_batch = (
            batch if isinstance(batch, StreamBatch) else base_commit.stream_batch
        )
        commit = _Commit(
            base_commit.number + 1,
            schema.jsonValue(),
            stream_batch,
            f"_staging/{staging.name}",
            moves,
        )
        staging.write("commit", json.dumps(asdict(commit)).encode())
        if self._folder.contains(_commit_path(commit.number)):
            raise FileExistsError(f"another run has written to {self.path} meanwhile")
        self._folder.move(f"{commit.staging}/commit", _commit_path(commit.number))
        self._finish(commit)
        staging.remove()

    def _moves(
        self, staging: Folder, schema: StructType, replaced: list[str]
    ) -> dict[str, str]:
        stale_files = defaultdict(set)
        for file in (
            file
            for folder in set(replaced)
            for file in self._files(self._folder, folder)
        ):
            stale_files[posixpath.dirname(file)].add(file)
        moves = {}
        for folder in self._top_folders(staging):
            if folder and not self._folder.contains(folder):
                moves[folder] = folder
                continue
            for file in self._files(staging, folder):
                overwrite_targets = stale_files[posixpath.dirname(file)]
                moves[file] = overwrite_targets.pop() if overwrite_targets else file
        if files_to_truncate := sorted(set().union(*stale_files.values())):
            empty_file_bytes = self._file_without_rows(staging, schema)
            for index, file in enumerate(files_to_truncate):
                staging.write(f"emptied-{index}", empty_file_bytes)
                moves[f"emptied-{index}"] = file
        return moves

    def _file_without_rows(self, staging: Folder, schema: StructType) -> bytes:
        empty_df = self._load(self.path, [], schema).drop(*self.partition_by)
        empty_df.write.format(self._file_format).save(f"{staging.path}/nothing")
        return staging.read(staging.glob("nothing/part-*")[0])

    def _finish(self, commit: _Commit) -> None:
        if self._folder.contains(commit.staging):
            for source, target in commit.moves.items():
                if self._folder.contains(f"{commit.staging}/{source}"):
                    self._folder.move(f"{commit.staging}/{source}", target)
        self._known = commit

    def _latest(self) -> _Commit:
        """Return the latest commit, completing pending renames. List the log once, then probe for newer commits."""
        if self._known is None:
            self._known = _Commit()
            number = max(
                (
                    int(re.sub(r"\D", "", name))
                    for name in self._folder.glob("_commits/[0-9]*")
                ),
                default=0,
            )
        else:
            number = self._known.number
        while self._folder.contains(_commit_path(number + 1)):
            number += 1
        if number != self._known.number:
            self._finish(_Commit(**json.loads(self._folder.read(_commit_path(number)))))
        return self._known

    def _load(
        self, base_path: str, folders: list[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *[
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        reader = (
            self.spark.read.format(self._file_format)
            .schema(schema)
            .option("basePath", base_path)
        )
        with limit_listing_parallelism(self.spark):
            return reader.load([f"{base_path}/{folder}" for folder in folders]).select(
                *schema.names
            )

    def _top_folders(self, root: Folder) -> list[str]:
        return root.glob(f"{self.partition_by[0]}=*") if self.partition_by else [""]

    def _folders_of(self, periods: Sequence[Period]) -> list[str]:
        prefixes = (
            period if isinstance(period, tuple) else (period,) for period in periods
        )
        partition_paths = {
            "/".join(map(_partition_name, self.partition_by, prefix))
            for prefix in prefixes
        }
        return sorted(filter(self._folder.contains, partition_paths))

    def _files(self, root: Folder, folder: str) -> list[str]:
        subpartition_globs = [
            f"{column}=*" for column in self.partition_by[folder.count("=") :]
        ]
        return root.glob(posixpath.join(folder, *subpartition_globs, "part-*"))


def list_output_tables(spark: SparkSession, root: str) -> list[OutputTable]:
    """List the tables under an output directory. The returned tables are for inspection only; do not write to them."""
    staging_dirs = [
        name
        for prefix in ("", "*/", "*/*/")
        for name in Folder(spark, root).glob(f"{prefix}_staging")
    ]
    return [
        OutputTable(spark, f"{root.rstrip('/')}/{name}".removesuffix("_staging"))
        for name in staging_dirs
    ]


def collect_distinct_dates(df: DataFrame, column: str = "dt") -> list[str]:
    """Collect the sorted distinct dates in `df` for partition pruning. One value per day keeps the result small."""
    return sorted(str(date) for (date,) in df.select(column).distinct().collect())


def _partition_name(column: str, value: object) -> str:
    text = _NULL_PARTITION if value in (None, "") else str(value)
    return f"{column}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', text)}"


def _commit_path(number: int) -> str:
    return f"_commits/{number:010d}.json"


def _run_marker_path(run_name: str) -> str:
    return f"_commits/run-{quote(run_name, safe='')}"
