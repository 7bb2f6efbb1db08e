"""Copy-on-write tables of current values. An upsert rewrites the affected partitions, so reads need no merge."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.text import ColumnOrName
from transitpulse.operators.lookup import join_lookup
from transitpulse.sinks.tables import Batch, OutputTable
from transitpulse.workspace import materialize

# Reduces rows to one per key. Must be associative and commutative.
MergeFunction = Callable[[DataFrame], DataFrame]


class MergingTable(OutputTable):
    """A table that merges rows by key with a caller-supplied function. The key must determine the partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFunction,
        partition_by: Sequence[str],
    ):
        super().__init__(spark, path, partition_by)
        self._merge = merge_fn

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Merge `df`, which must have unique keys, into the table."""
        if self.exists and not self.has_applied(batch):
            df = materialize(df)
            df = self._merge(df.unionByName(self.read(self.partitions_of(df)))).select(
                *df.columns
            )
        self.replace_partitions(df, batch)


class KeyedTable(OutputTable):
    """A partitioned table with one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[ColumnOrName],
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, partition_by, file_format)
        # Struct comparison treats null fields as equal, which makes the join key null-safe.
        self._key = F.struct(*keys).alias("_key")

    def upsert(
        self, df: DataFrame, batch: Batch = None, removing: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removing` and `df` from their partitions and insert `df`, in a single commit."""
        affected_partitions = []
        if self.exists and not self.has_applied(batch):
            changes = df.select("*", self._key, F.lit(True).alias("_stays"))
            if removing is not None:
                changes = changes.unionByName(
                    removing.select(*self.partition_by, self._key),
                    allowMissingColumns=True,
                )
            changes = materialize(changes)
            affected_partitions = self.partitions_of(changes)
            unchanged_df = (
                self.read(affected_partitions)
                .select("*", self._key)
                .join(changes, "_key", "left_anti")
                .drop("_key")
            )
            df = changes.filter("_stays").select(*df.columns).unionByName(unchanged_df)
        self.replace_partitions(df, batch, clearing=affected_partitions)

    def merge(self, df: DataFrame, merge_fn: MergeFunction, batch: Batch) -> None:
        """Merge `df`, which must have unique keys, with the existing rows for those keys in any partition.

        The whole table is scanned for matching keys, but only partitions that gain or lose rows are rewritten.
        """
        existing_df = None
        if self.exists and not self.has_applied(batch):
            df = materialize(df)
            matched_df = join_lookup(
                self.read().select("*", self._key),
                df.select(self._key),
                ["_key"],
                "inner",
            )
            existing_df = materialize(matched_df.drop("_key"))
            df = merge_fn(df.unionByName(existing_df)).select(*df.columns)
        self.upsert(df, batch, removing=existing_df)


def add_up(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns. Used as the merge function for tables of running totals."""
    return amounts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in amounts.columns if name not in keys]
    )
