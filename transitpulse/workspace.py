"""Fault-tolerant materialization of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from transitpulse.session import session_settings
from transitpulse.settings import MissingSetting
from transitpulse.storage import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Reading a written table back truncates its lineage, so the upstream shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise MissingSetting(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="transitpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate lineage with a reliable checkpoint in the shared directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared directory and read it back to allow column pruning."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory under the shared directory and delete it on exit."""
    folder = ScratchFolder(spark, get_shared_folder(spark))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize_as_table` whose tables are deleted on exit."""
    with passing_folder(spark) as folder:
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` across actions and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
