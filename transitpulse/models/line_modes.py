"""Infer a line's vehicle mode from its pace, the typical scheduled time between consecutive stops.

A metro reaches its next stop in about a minute, a train in five. Pace is bucketed into narrow log-scale bins, and
each line with a stated mode votes for that mode in its own bin and, with lower weight, in nearby bins. A line is
assigned the top mode in its bin excluding its own vote, falling back to the most frequent mode among all other lines.
Every prediction is therefore leave-one-out, so accuracy against the stated modes is free of label leakage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import seconds_between
from transitpulse.functions.text import non_empty
from transitpulse.operators.lookup import join_lookup
from transitpulse.operators.ranking import most_frequent, top_per_group
from transitpulse.plans.activity import is_named_mode
from transitpulse.plans.calls import get_final_reports, with_next_call
from transitpulse.workspace import materialize

BINS_PER_DOUBLING = 16
VOTE_RADIUS_BINS = 4

# Sentinel bin in which all lines vote, regardless of pace. Real bins are never negative.
_GLOBAL_PACE_BIN = -1_000


def classify_lines(journeys: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each line with its `stated_mode`, if any, and the `predicted_mode` inferred from the other lines."""
    lines = materialize(
        _get_stated_modes(journeys)
        .withColumn("spelling", _normalize_line("line"))
        .join(_compute_pace_bins(reports), "spelling", "left")
    )
    line_bins = lines.select("line", "stated_mode", F.inline(_weighted_votes(reach=0)))
    own_vote = F.when(F.col("mode") == F.col("stated_mode"), F.col("weight")).otherwise(
        0
    )
    top_modes = materialize(_get_top_modes_per_bin(lines))
    candidates = join_lookup(line_bins, top_modes, ["bin"]).withColumn(
        "votes", F.col("votes") - own_vote
    )
    sort_key = F.struct(F.col("bin") == _GLOBAL_PACE_BIN, -F.col("votes"), "mode")
    best_mode = F.min_by("mode", F.when(F.col("votes") > 0, sort_key))
    return candidates.groupBy("line", "stated_mode").agg(
        best_mode.alias("predicted_mode")
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy over lines with a stated mode, or None if there are none."""
    labeled = predictions.filter(F.col("stated_mode").isNotNull())
    return labeled.agg(
        F.avg(F.col("stated_mode").eqNullSafe(F.col("predicted_mode")).cast("int"))
    ).first()[0]


def _get_stated_modes(journeys: DataFrame) -> DataFrame:
    line_journeys = journeys.filter(non_empty("line"))
    named_modes = line_journeys.select(
        "line", F.explode("modes").alias("stated_mode")
    ).filter(is_named_mode(F.col("stated_mode")))
    return (
        line_journeys.select("line")
        .distinct()
        .join(most_frequent(named_modes, ["line"], "stated_mode"), "line", "left")
    )


def _normalize_line(line_col: str) -> Column:
    """Trim and lowercase a line id. Padded and lowercase variants are rare and have the same pace as the line."""
    return F.lower(F.trim(line_col))


def _compute_pace_bins(reports: DataFrame) -> DataFrame:
    calls = get_final_reports(reports, "line_ref", "aimed_departure").filter(
        non_empty("line_ref")
    )
    hops = with_next_call(calls).withColumn(
        "hop_s", seconds_between("aimed_departure", "next.aimed_departure")
    )
    # Round before averaging so that the bin does not depend on floating-point summation order.
    hop_bin = F.round(F.log2("hop_s") * BINS_PER_DOUBLING)
    return (
        hops.filter(F.col("hop_s") >= 1)
        .groupBy(_normalize_line("line_ref").alias("spelling"))
        .agg(F.round(F.avg(hop_bin)).cast("int").alias("pace_bin"))
    )


def _weighted_votes(reach: int) -> Column:
    """Return a line's vote `weight` for each `bin` within `reach` of its own, and for the global bin."""
    neighbor_weights = [
        (F.col("pace_bin") + offset, VOTE_RADIUS_BINS + 1 - abs(offset))
        for offset in range(-reach, reach + 1)
    ]
    bin_weights = [(F.lit(_GLOBAL_PACE_BIN), 1), *neighbor_weights]
    return F.array(
        *[
            F.struct(bin_id.alias("bin"), F.lit(weight).alias("weight"))
            for bin_id, weight in bin_weights
        ]
    )


def _get_top_modes_per_bin(lines: DataFrame) -> DataFrame:
    """Return the top two modes by votes in each bin. Excluding one line's vote cannot make a third mode win."""
    votes = lines.select(
        F.col("stated_mode").alias("mode"), F.inline(_weighted_votes(VOTE_RADIUS_BINS))
    ).dropna()
    vote_totals = votes.groupBy("bin", "mode").agg(F.sum("weight").alias("votes"))
    return top_per_group(
        vote_totals, ["bin"], [F.desc("votes"), "mode"], 2, "place"
    ).drop("place")
