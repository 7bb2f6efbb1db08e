"""Detect hot keys, which have too many rows for one task, and choose skew-aware plans."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
MAX_SHARDS = 10_000

# Expected sample count for a key with MAX_KEY_ROWS rows: high enough that a key a tenth that size is never flagged.
_MIN_SAMPLE_HITS = 20


class HotKeys:
    """Skewed values of `keys`, detected from a small random sample of the key columns.

    The sample only selects between plans that read every row and return the same result. At most the 1,000 largest
    keys are tracked, which bounds the broadcast size; any other key holds less than 0.1% of the rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        # Struct equality is null-safe, so skewed null keys are detected and salted like any other key.
        self._key = F.struct(*keys)
        fraction = min(_MIN_SAMPLE_HITS / MAX_KEY_ROWS, 1.0)
        num_shards = F.least(
            F.ceil(F.count("*") / (fraction * MAX_KEY_ROWS)), F.lit(MAX_SHARDS)
        ).alias("_shards")
        shard_counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(self._key.alias("_key"))
            .agg(num_shards)
        )
        self._hot = (
            shard_counts.filter("_shards > 1")
            .orderBy(F.desc("_shards"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )

    @property
    def found(self) -> bool:
        return self._hot.num_rows > 0

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that all downstream per-key steps share one shuffle.

        Otherwise return the rows unchanged, leaving each step to reduce and shuffle by its own finer-grained keys.
        """
        return rows if self.found else rows.repartition(*self._keys)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: Literal["left", "inner"] = "inner",
    ) -> DataFrame:
        """Join a large `lookup` with few rows per key, salting each hot key in proportion to its size.

        The salt is a row hash rather than a random number, so partitioning is deterministic across task retries.
        """
        if not self.found:
            return rows.join(lookup.hint("merge"), self._keys, how)
        num_shards = F.coalesce("_shards", F.lit(1))
        salt = F.pmod(F.hash(*rows.columns), num_shards)
        all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
        salted = self._with_shards(rows).select(*rows.columns, salt.alias("_salt"))
        replicated_lookup = self._with_shards(lookup).select(
            *lookup.columns, all_salts.alias("_salt")
        )
        return salted.join(
            replicated_lookup.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _with_shards(self, rows: DataFrame) -> DataFrame:
        hot_keys = F.broadcast(rows.sparkSession.createDataFrame(self._hot))
        return rows.withColumn("_key", self._key).join(hot_keys, "_key", "left")
