"""Deduplicate a stream, regardless of how many duplicates a row has or how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import dt_and_hr
from transitpulse.sinks.tables import OutputTable, StreamBatch
from transitpulse.workspace import materialize


class FirstSeenKeys:
    """Deduplication state: the `keys` seen so far in a stream, in a table partitioned by the hour of `time_column`.

    Spark's state store would have to retain every key indefinitely or drop late rows. Here, each batch reads only the
    keys in its own hourly partitions. Rows with the same hour and keys must be exact duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str, *keys: str):
        self.table = OutputTable(spark, path, ["dt", "hr"])
        self._time = time_column
        self._keys = ["dt", "hr", *keys]

    def news(self, df: DataFrame, batch: StreamBatch) -> DataFrame:
        """Return distinct rows not seen in earlier batches and record their keys. A replay returns the same rows."""
        deduped_df = materialize(df.distinct().select("*", *dt_and_hr(self._time)))
        if self.table.exists:
            seen_keys_df = self.table.read(self.table.partitions_of(deduped_df)).filter(
                F.col("batch") < batch.number
            )
            deduped_df = materialize(
                deduped_df.join(seen_keys_df, self._keys, "left_anti")
            )
        self.table.append(
            deduped_df.select(
                *self._keys, F.lit(batch.number).cast("long").alias("batch")
            ),
            batch,
        )
        return deduped_df.select(*df.columns)
