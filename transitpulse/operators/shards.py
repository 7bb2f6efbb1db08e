"""Partition by a coarse key so that several steps share one shuffle, sharding large keys to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.operators.hot_keys import MAX_HOT_KEYS

SHARD_COLUMN = "_shard"

# Shards are hash-partitioned, so balancing the load takes several shards per partition.
_SHARDS_PER_PARTITION = 4


class KeyShards:
    """Shard counts for each value of `keys`, proportional to its share of the rows.

    The counts only affect partitioning. At most the 1,000 largest keys are tracked, which bounds the broadcast size;
    any other key holds less than 0.1% of the rows and is not sharded.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.columns = [*keys, SHARD_COLUMN]
        # Steps that share a shuffle also share task memory, so double the partitions to halve the rows per task.
        self._partitions = 2 * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._key = F.xxhash64(*keys).alias("_key")
        counts = rows.groupBy(self._key).count()
        total = counts.agg(F.sum("count").alias("total"))
        largest_keys = (
            counts.orderBy(F.desc("count"), "_key")
            .limit(MAX_HOT_KEYS)
            .crossJoin(F.broadcast(total))
        )
        num_shards = F.ceil(
            F.col("count") / F.col("total") * self._partitions * _SHARDS_PER_PARTITION
        )
        self._large = largest_keys.select("_key", num_shards.alias("_shards")).filter(
            "_shards > 1"
        )

    def spread(self, rows: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Repartition `rows` by key and an added `SHARD_COLUMN`, which is null for unsharded keys.

        Rows with the same key and the same values in `hash_cols` are assigned to the same shard.
        """
        with_shard_counts = rows.select("*", self._key).join(
            F.broadcast(self._large), "_key", "left"
        )
        shard = F.pmod(F.hash(*hash_cols), F.col("_shards")).alias(SHARD_COLUMN)
        return with_shard_counts.select(*rows.columns, shard).repartition(
            self._partitions, *self.columns
        )
