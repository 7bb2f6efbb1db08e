"""Check that jobs recover from task failures and write intermediate results to storage shared by all executors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext

from tests.helpers import assert_matches_sql, read_landed_files, values
from transitpulse.jobs.compaction import compact_raw_zone
from transitpulse.jobs.ingest import Ingestion
from transitpulse.jobs.validation import validate_documents
from transitpulse.settings import MissingSetting
from transitpulse.sinks.topic import FolderTopic
from transitpulse.sources.raw_zone import add_path_partitions
from transitpulse.sources.tables import read_table
from transitpulse.storage import Folder
from transitpulse.workspace import (
    materialize,
    new_scratch_path,
    scratch_tables,
    get_shared_folder,
)


@pytest.fixture
def unreliable(spark, awkward_tables):
    """Return a table reader whose tasks fail on their first attempt, after yielding all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task ended by the test")

    def read(name):
        df = read_table(spark, awkward_tables, name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    return read


def test_retried_tasks_land_documents_and_publish_summaries_once(
    spark, root, awkward_tables, unreliable
):
    topic = FolderTopic(spark, root, "summaries")
    successes = (
        Ingestion(spark, root, topic).run(unreliable("feed_responses")).successes
    )
    assert_matches_sql(successes, "ingest_polls_job", awkward_tables)
    sizes = {path: len(text.encode()) for path, text in read_landed_files(root).items()}
    assert sizes == dict(values(successes.filter("kept"), "hdfs_path", "payload_bytes"))
    assert values(topic.read(), "message") == values(successes, "summary")


def test_retried_tasks_write_each_row_once(root, awkward_tables, unreliable):
    validated = validate_documents(unreliable("raw_documents"), f"{root}/documents")
    assert_matches_sql(
        validated.everything().drop("content"), "document_validation", awkward_tables
    )
    compacted = compact_raw_zone(
        add_path_partitions(unreliable("raw_journeys")), f"{root}/lines"
    )
    assert_matches_sql(compacted.hours, "raw_zone_compaction", awkward_tables)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = urlsplit(get_shared_folder(spark)).path
    checkpoints = Folder(spark, spark.sparkContext.getCheckpointDir())
    existing_files = set(checkpoints.glob("*/part-*"))
    materialized = materialize(spark.range(5, numPartitions=2))
    assert (
        len(set(checkpoints.glob("*/part-*")) - existing_files) == 2
        and materialized.count() == 5
    )
    assert all(
        urlsplit(uri).path.startswith(shared_dir)
        for uri in (checkpoints.uri, new_scratch_path(spark, "test"))
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as write_scratch:
        materialized = write_scratch(spark.range(5).repartition(1))
        file = Path(urlsplit(materialized.inputFiles()[0]).path)
        assert materialized.count() == 5 and file.is_relative_to(
            urlsplit(get_shared_folder(spark)).path
        )
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_cluster_requires_checkpoint_dir_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSetting, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
