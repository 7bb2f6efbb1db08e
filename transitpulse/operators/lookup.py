"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.operators.hot_keys import HotKeys

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast-join `lookup` if its measured size allows; otherwise shuffle both sides and salt the hot keys.

    `lookup` is read twice, so materialize it first if it is expensive to compute.
    """
    lookup_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup), list(keys), how)
    return HotKeys(df, keys).join(df, lookup, how)
