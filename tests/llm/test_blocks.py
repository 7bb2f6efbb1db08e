"""Test that partitions are passed to Python in size-bounded blocks."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import values
from transitpulse.llm.blocks import map_blocks
from transitpulse.session import session_settings

ROW_BYTES = 100_000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def block_row_counts(spark, block_bytes: int) -> list[int]:
    df = spark.range(200, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), ROW_BYTES, "x").alias("text")
    )
    return values(
        map_blocks(df, lambda block: [(block.num_rows,)], "n long", block_bytes), "n"
    )


@pytest.mark.parametrize(
    ("block_bytes", "largest"), [(1, 1), (10 * ROW_BYTES, 15), (1_000 * ROW_BYTES, 45)]
)
def test_blocks_cover_all_rows_within_block_and_batch_limits(
    spark, block_bytes, largest
):
    row_counts = block_row_counts(spark, block_bytes)
    assert sum(row_counts) == 200 and max(row_counts) <= largest


def test_respects_user_configured_arrow_batch_size(spark):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "64m"}):
        assert block_row_counts(spark, 1_000 * ROW_BYTES) == [200]
