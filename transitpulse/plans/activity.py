"""Line and mode activity.

These functions take journeys with the columns `source`, `hour_start`, `line`, `modes` and `journey`.
`from_records`, `from_raw_lines` and `from_documents` normalize the three input formats to this schema. All counts
use map-side partial aggregation, so a line that dominates the feed does not skew the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import dt_and_hr, start_of_hour
from transitpulse.functions.json_values import decode_document, decode_json
from transitpulse.functions.text import ColumnOrName, non_empty, null_if_empty
from transitpulse.operators.barrier import evaluate_once
from transitpulse.operators.lookup import join_lookup
from transitpulse.operators.ranking import most_frequent, top_per_group
from transitpulse.plans.documents import extract_all_journeys, journey_columns
from transitpulse.settings import TOP_N, UNKNOWN_MODE
from transitpulse.sources.json_schemas import JOURNEY_SCHEMA, build_document_schema
from transitpulse.workspace import materialize

_ROLLUP_LEVELS = {
    "hour": ["dt", "hr"],
    "day": ["dt"],
    "line_day": ["dt", "line"],
    "line": ["line"],
    "total": [],
}
_ROLLUP_COLUMNS = ("dt", "hr", "line")


def from_records(records: DataFrame) -> DataFrame:
    """Convert rows of the `journey_records` table to journeys, preserving their other columns."""
    return records.withColumns(
        {
            "hour_start": start_of_hour("ingest_time"),
            "line": F.col("line_ref.value"),
            "modes": F.col("vehicle_mode"),
            "journey": F.col("journey_ref.value"),
        }
    )


def from_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse raw JSON lines into journeys. Input that is not a JSON object yields null `line`, `modes` and `journey`."""
    decoded = evaluate_once(raw_lines, "record", decode_json("content", JOURNEY_SCHEMA))
    return decoded.select("source", "hour_start", *journey_columns(F.col("record")))


def from_documents(documents: DataFrame) -> DataFrame:
    """Flatten the entries from all three branches of nested documents into journeys."""
    decoded = evaluate_once(
        documents, "document", decode_document("content", build_document_schema())
    )
    entries = decoded.select(
        "source",
        "hour_start",
        F.explode(extract_all_journeys(F.col("document"))).alias("entry"),
    )
    return entries.select("source", "hour_start", *journey_columns(F.col("entry")))


def normalize_modes(modes: ColumnOrName) -> Column:
    """Replace nulls in an array of modes with UNKNOWN and drop empty strings."""
    return F.array_remove(
        F.transform(modes, lambda mode: F.coalesce(mode, F.lit(UNKNOWN_MODE))), ""
    )


def explode_modes(journeys: DataFrame) -> DataFrame:
    """Explode `modes` to one row per `mode`, cleaned as in `normalize_modes`. Journeys without modes are dropped."""
    exploded = journeys.withColumn("mode", F.explode("modes"))
    return exploded.withColumn("mode", F.coalesce("mode", F.lit(UNKNOWN_MODE))).filter(
        F.col("mode") != ""
    )


def is_named_mode(mode: Column) -> Column:
    """Return true if `mode` is not null, empty or UNKNOWN."""
    return non_empty(mode) & (mode != UNKNOWN_MODE)


def with_dt_and_hr(hourly: DataFrame) -> DataFrame:
    """Replace `hour_start` with leading `dt` and `hr` columns. Grouping by the timestamp first is cheaper."""
    return hourly.select(
        *dt_and_hr("hour_start"),
        *[name for name in hourly.columns if name != "hour_start"]
    )


def count_by_line(
    journeys: DataFrame, keys: Sequence[ColumnOrName] = ("hour_start",)
) -> DataFrame:
    """Compute `events_count` for each non-empty line."""
    return (
        journeys.filter(non_empty("line"))
        .groupBy(*keys, "line")
        .agg(F.count("*").alias("events_count"))
    )


def count_journeys_by_line(
    journeys: DataFrame, keys: Sequence[str] = ("hour_start",)
) -> DataFrame:
    """Compute `events_count` and `distinct_journeys` per line. They differ because journeys repeat across polls."""
    return (
        journeys.filter(non_empty("line"))
        .groupBy(*keys, "line")
        .agg(
            F.count("*").alias("events_count"),
            F.count_distinct(null_if_empty("journey")).alias("distinct_journeys"),
        )
    )


def rank_top_lines(
    counts: DataFrame,
    keys: Sequence[str] = ("hour_start",),
    top_n: int = TOP_N,
    measure: str = "events_count",
) -> DataFrame:
    """Return the `top_n` lines per group with their `line_rank`, breaking ties by ascending line name."""
    ranked = top_per_group(counts, keys, [F.desc(measure), "line"], top_n, "line_rank")
    return ranked.select(
        *keys, "line_rank", *[name for name in counts.columns if name not in keys]
    )


def count_by_mode(
    journeys: DataFrame, keys: Sequence[str] = ("hour_start",)
) -> DataFrame:
    """Compute `events_count` for each mode, excluding journeys without modes."""
    return (
        explode_modes(journeys)
        .groupBy(*keys, "mode")
        .agg(F.count("*").alias("events_count"))
    )


def explode_lines_and_modes(journeys: DataFrame) -> DataFrame:
    """Explode each journey into one row of `kind` line (null `name` if the line is missing) and one row per mode."""
    names = F.array_prepend(
        F.coalesce(normalize_modes("modes"), F.array()), null_if_empty("line")
    )
    events = journeys.select(
        "source", "hour_start", F.posexplode(names).alias("place", "name")
    )
    kind = F.when(F.col("place") == 0, "line").otherwise("mode")
    return events.select("source", "hour_start", kind.alias("kind"), "name")


def count_lines_and_modes(journeys: DataFrame) -> DataFrame:
    """Compute `journeys_count` per source, hour, `kind` and `name` in a single pass over the journeys."""
    events = explode_lines_and_modes(journeys)
    return events.groupBy(*events.columns).agg(F.count("*").alias("journeys_count"))


def top_lines_and_modes(counts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Filter `count_lines_and_modes` output for the dashboard: the `top_n` lines and all modes per source and hour."""
    lines = counts.filter("kind = 'line' AND name IS NOT NULL")
    top_lines = top_per_group(
        lines,
        ["source", "hour_start"],
        [F.desc("journeys_count"), "name"],
        top_n,
        "rank",
    )
    return top_lines.drop("rank").unionByName(counts.filter("kind = 'mode'"))


def count_by_mode_including_missing(journeys: DataFrame) -> DataFrame:
    """Count events per hour and mode. Journeys without modes count as UNKNOWN and also add to `missing_count`."""
    events = journeys.select(
        "hour_start", F.posexplode_outer("modes").alias("place", "mode")
    )
    return events.groupBy(
        "hour_start", F.coalesce("mode", F.lit(UNKNOWN_MODE)).alias("mode")
    ).agg(
        F.count("*").alias("events_count"),
        F.count_if(F.col("place").isNull()).alias("missing_count"),
    )


def rank_top_lines_overall(journeys: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each source's busiest lines overall and report how much of their volume the hourly rankings cover."""
    hourly = count_by_line(journeys, ["source", "hour_start"])
    by_line = hourly.groupBy("source", "line").agg(
        F.sum("events_count").alias("events_count")
    )
    by_source = by_line.groupBy("source").agg(
        F.sum("events_count").alias("source_events")
    )
    published = (
        rank_top_lines(hourly, ["source", "hour_start"], top_n)
        .groupBy("source", "line")
        .agg(
            F.count("*").alias("hours_in_top"),
            F.sum("events_count").alias("published_count"),
        )
    )
    return (
        rank_top_lines(by_line, ["source"], top_n)
        .join(by_source, "source")
        .join(published, ["source", "line"], "left")
        .fillna(0, ["hours_in_top", "published_count"])
        .withColumn("share", F.col("events_count") / F.col("source_events"))
        .select(
            "source",
            "line_rank",
            "line",
            "events_count",
            "share",
            "hours_in_top",
            "published_count",
        )
    )


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate over named grouping sets of `dt`, `hr` and `line`. Columns outside a level's set are filled with ''."""
    grouped = df.groupingSets(
        [[F.col(name) for name in cols] for cols in levels.values()], *_ROLLUP_COLUMNS
    )
    level_names = [
        F.when(F.grouping_id() == _grouping_id(cols), level)
        for level, cols in levels.items()
    ]
    return (
        grouped.agg(
            F.coalesce(*level_names).alias("level"),
            *[value.alias(name) for name, value in measures.items()]
        )
        .fillna("", list(_ROLLUP_COLUMNS))
        .select("level", *_ROLLUP_COLUMNS, *measures)
    )


def rollup(journeys: DataFrame) -> DataFrame:
    """Count events, distinct lines and distinct journeys by hour, day, line and day, line, and in total."""
    event_counts = aggregate_grouping_sets(
        with_dt_and_hr(count_by_line(journeys)).withColumn(
            "counted_line", F.col("line")
        ),
        _ROLLUP_LEVELS,
        events_count=F.sum("events_count"),
        distinct_lines=F.count_distinct("counted_line"),
    )
    # Two distinct counts in one aggregate would make Spark triple the rows, so count journeys separately.
    deduplicated = (
        journeys.filter(non_empty("line", "journey"))
        .select("hour_start", "line", "journey")
        .distinct()
    )
    journey_counts = aggregate_grouping_sets(
        with_dt_and_hr(deduplicated),
        _ROLLUP_LEVELS,
        distinct_journeys=F.count_distinct("journey"),
    )
    return event_counts.join(
        journey_counts, ["level", *_ROLLUP_COLUMNS], "left"
    ).fillna(0, ["distinct_journeys"])


def fill_missing_modes(journeys: DataFrame) -> DataFrame:
    """Set `mode` from the record, else its line's most frequent mode, else UNKNOWN. `origin` records which was used."""
    own_mode = F.get(F.filter("modes", is_named_mode), 0)
    records = journeys.select(
        "record_id", "line", own_mode.alias("own_mode")
    ).distinct()
    line_modes = most_frequent(
        records.filter(non_empty("line")), ["line"], "own_mode"
    ).toDF("line", "usual_mode")
    origin = F.when(F.col("own_mode").isNotNull(), "record").when(
        F.col("usual_mode").isNotNull(), "line"
    )
    return join_lookup(records, materialize(line_modes), ["line"]).select(
        "record_id",
        "line",
        F.coalesce("own_mode", "usual_mode", F.lit(UNKNOWN_MODE)).alias("mode"),
        origin.otherwise("none").alias("origin"),
    )


def _grouping_id(group_cols: Sequence[str]) -> int:
    """Return Spark's `grouping_id` for a grouping set: one bit per column, set if the column is excluded."""
    return int(
        "".join("0" if name in group_cols else "1" for name in _ROLLUP_COLUMNS), 2
    )
