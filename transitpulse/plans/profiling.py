"""Profile the raw feed: branch presence, field paths, JSON types and schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.json_values import (
    decode_json,
    is_json_object,
    parse_strictly,
    starts_as_object,
    stream_json,
)
from transitpulse.operators.barrier import bind, evaluate_once
from transitpulse.operators.ranking import top_per_group
from transitpulse.plans.documents import (
    entries_of,
    monitored_journey_columns,
    extract_numbered_journeys,
)
from transitpulse.plans.validation import has_branch, with_document
from transitpulse.sources.json_schemas import BRANCH_MEMBERS
from transitpulse.sources.raw_zone import filter_valid_paths
from transitpulse.workspace import materialize

SAMPLE_SIZE = 5
LEVELS_PER_PASS = 14
# SIRI call fields are nested up to 14 levels deep; the extra levels allow for extensions.
VARIANT_LEVELS = 18
_SAMPLED_BRANCHES = ("VMD", "SMD")

# Matches an object key with its colon (group 1), or a string value (closing quote in group 2).
_NAME_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|"(?:[^"\\]++|\\.)*+(")'
# Matches through the next number outside a key, capturing the text before it.
_UP_TO_NUMBER = r'\G(?<before>(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)[\d.eE+-]++'
# Maps a value's type marker (its first character after strings are emptied) to its JSON type.
_TYPE_BY_START = {
    "{": "object",
    "[": "array",
    "": "string",
    "t": "boolean",
    "f": "boolean",
}


def summarize_documents(
    documents: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return one row per document with a `readable` flag, per-branch statistics and its `leading` journeys."""
    document = F.col("document")
    branches = {
        name: F.struct(
            has_branch(name).alias("present"),
            F.array_size(entries_of(document, name)).alias("entries"),
        )
        for name in BRANCH_MEMBERS
    }
    leading = F.concat(
        *[
            F.slice(extract_numbered_journeys(document, name), 1, sample_size)
            for name in _SAMPLED_BRANCHES
        ]
    )
    summary_cols = {"readable": document.isNotNull(), **branches, "leading": leading}
    return (
        with_document(documents).withColumns(summary_cols).select("path", *summary_cols)
    )


def count_branch_presence(document_summaries: DataFrame) -> DataFrame:
    """Count the documents and entries for each of the three branches in a single pass."""
    branches = [
        F.struct(
            F.lit(branch).alias("branch"),
            F.count("*").alias("documents"),
            F.count_if("readable").alias("readable"),
            F.count_if(f"{branch}.present").alias("present"),
            F.coalesce(F.sum(f"{branch}.entries"), F.lit(0)).alias("entries"),
        )
        for branch in BRANCH_MEMBERS
    ]
    return document_summaries.agg(F.array(*branches).alias("branches")).select(
        F.inline("branches")
    )


def get_first_journeys(
    document_summaries: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `size` journeys of the vehicle and stop branches, ordered by path and entry position."""
    entries = document_summaries.select("path", F.inline_outer("leading")).filter(
        F.col("branch").isNotNull()
    )
    sample = top_per_group(entries, ["branch"], ["path", "entry_no"], size, "sample_no")
    return sample.select(
        "branch", "sample_no", "path", *monitored_journey_columns(F.col("entry"))
    )


def profile_members(
    documents: DataFrame, levels_per_pass: int = LEVELS_PER_PASS
) -> DataFrame:
    """Count occurrences and documents per field path and JSON type, without assuming a schema.

    Each document is parsed once into a VARIANT and traversed by the task that read it. Documents that are too large,
    too deeply nested or have duplicate keys fall back to a second, text-based scan, `levels_per_pass` levels at a time.
    Distinct documents are counted with 64-bit bitmaps to avoid an extra shuffle.
    """
    counts = _count_as_variants(documents)
    is_root = F.col("path") == ""
    if not counts.filter(is_root & F.isnull("text")).isEmpty():
        counts = counts.union(
            _count_as_texts(documents.filter(_root_variant().isNull()), levels_per_pass)
        )
    type_cases = (
        F.when(F.col("text") == marker, name) for marker, name in _TYPE_BY_START.items()
    )
    json_type = F.coalesce(
        *type_cases, F.when(F.isnull("text"), "null").otherwise("number")
    ).alias("json_type")
    blocks = counts.filter(~is_root).groupBy(
        F.substr("path", F.lit(2)).alias("field_path"), json_type, "block"
    )
    totals = F.sum("occurrences").alias("occurrences"), F.sum(
        F.bit_count("holders")
    ).alias("documents")
    return (
        blocks.agg(*_block_aggregates()).groupBy("field_path", "json_type").agg(*totals)
    )


def schema_tree(profile: DataFrame) -> DataFrame:
    """Format a field profile as an indented tree with one `node` per path. Top-level fields have depth 0."""
    fields = profile.groupBy("field_path").agg(
        F.array_join(F.sort_array(F.collect_set("json_type")), " | ").alias(
            "json_types"
        ),
        F.sum("occurrences").alias("occurrences"),
    )
    depth = F.regexp_count("field_path", F.lit(r"\.|\[\]"))
    name = F.when(F.col("field_path").endswith("[]"), "[]").otherwise(
        F.substring_index("field_path", ".", -1)
    )
    node = F.concat(F.repeat(F.lit("  "), depth), name, F.lit(": "), "json_types")
    sort_key = F.split("field_path", r"\.|(?=\[\])")
    return fields.withColumns({"depth": depth, "node": node}).orderBy(sort_key)


def detect_schema_drift(raw_lines: DataFrame) -> DataFrame:
    """Find top-level journey fields and types added or removed between a source's consecutive days with data."""
    records = evaluate_once(
        filter_valid_paths(raw_lines),
        "members",
        decode_json("content", "map<string, variant>"),
    )
    fields = records.filter(F.col("members").isNotNull()).select(
        "source", "dt", F.explode_outer("members").alias("member", "value")
    )
    daily_counts = fields.groupBy(
        "source", "dt", "member", _json_type(F.col("value")).alias("json_type")
    ).count()
    return _diff_adjacent_days(daily_counts)


def _build_root_rows(
    documents: DataFrame, number: Column, *columns: Column
) -> DataFrame:
    """Build a root row (empty path) per document, encoding its `number` as a bitmap block and bit."""
    return documents.withColumn("number", number).select(
        F.shiftright("number", 6).alias("block"),
        F.expr("shiftleft(1L, int(number & 63))").alias("holders"),
        F.lit(1).cast("long").alias("occurrences"),
        F.lit("").alias("path"),
        *columns,
    )


def _block_aggregates() -> list[Column]:
    return [
        F.bit_or("holders").alias("holders"),
        F.sum("occurrences").alias("occurrences"),
    ]


def _root_variant() -> Column:
    """Parse `content` as a VARIANT; null unless it is an object within the VARIANT size limit and VARIANT_LEVELS."""
    return F.when(
        starts_as_object("content"),
        F.get(parse_strictly("content", VARIANT_LEVELS + 1), 0),
    )


def _count_as_variants(documents: DataFrame) -> DataFrame:
    """Count values by block, path and type marker. Objects that fail VARIANT parsing yield only a null root."""
    objects = evaluate_once(documents, "node", _root_variant()).filter(
        F.isnotnull("node") | is_json_object("content")
    )
    empty_ancestors = (
        F.array().cast("array<struct<path: string, text: string>>").alias("above")
    )
    nodes = _build_root_rows(
        objects, F.monotonically_increasing_id(), F.col("node"), empty_ancestors
    )
    children = documents.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    passthrough_cols = ["block", "holders", "occurrences"]
    next_level_cols = _member_or_leaf()
    for _ in range(VARIANT_LEVELS):
        nodes = nodes.lateralJoin(children).select(*passthrough_cols, *next_level_cols)
    leaves = nodes.withColumn("kind", F.schema_of_variant("node"))
    leaf = F.struct("path", _json_type_marker(F.col("kind")).alias("text"))
    values = leaves.select(
        *passthrough_cols, F.inline(F.concat("above", F.array(leaf)))
    )
    return materialize(
        values.groupBy("block", "path", "text").agg(*_block_aggregates())
    )


def _member_or_leaf() -> list[Column]:
    """Return columns that descend from an exploded `node` to its child, leaving leaf nodes unchanged.

    Objects and arrays need no separate row during traversal: each is recorded in its first child's `above` column.
    """
    path = F.col("path")
    ancestors = F.col("above")
    is_leaf = F.isnull("pos")
    in_array = F.isnull("key")
    parent = F.struct(path, F.when(in_array, "[").otherwise("{").alias("text"))
    child_ancestors = F.when(
        F.col("pos") == 0, F.concat(ancestors, F.array(parent))
    ).otherwise(F.array())
    child_path = F.when(in_array, F.concat(path, F.lit("[]"))).otherwise(
        F.concat(path, F.lit("."), "key")
    )
    return [
        F.when(is_leaf, ancestors).otherwise(child_ancestors).alias("above"),
        F.when(is_leaf, path).otherwise(child_path).alias("path"),
        F.coalesce("value", "node").alias("node"),
    ]


def _json_type_marker(kind: Column) -> Column:
    """Return the type marker for the VARIANT type `kind`, or null for JSON null."""
    return (
        F.when(kind == "STRING", "")
        .when(kind == "BOOLEAN", "t")
        .when(kind.startswith("OBJECT"), "{")
        .when(kind.startswith("ARRAY"), "[")
        .when(kind != "VOID", "0")
    )


def _count_as_texts(documents: DataFrame, levels_per_pass: int) -> DataFrame:
    """Count values like `_count_as_variants`, at any size and depth but several times the cost. Block ids are negative.

    Objects and arrays are expanded level by level into their children's JSON text. Values are masked first, so the
    first character identifies the type and large arrays collapse to a few distinct structures. Each pass expands
    `levels_per_pass` levels without a shuffle, and passes repeat until every value is expanded.
    """
    masked_json = F.when(is_json_object("content"), _mask_json_values("content")).alias(
        "text"
    )
    unexpanded = _build_root_rows(
        documents, -1 - F.monotonically_increasing_id(), masked_json
    )
    next_level = F.inline(_value_and_members())
    pass_results = []
    while not pass_results or not unexpanded.isEmpty():
        for _ in range(levels_per_pass):
            unexpanded = unexpanded.select("block", "holders", next_level)
        counts = materialize(
            unexpanded.groupBy("block", "path", "text").agg(*_block_aggregates())
        )
        pass_results.append(counts.filter(~_is_unexpanded()))
        unexpanded = counts.filter(_is_unexpanded())
    return reduce(DataFrame.union, pass_results)


def _mask_json_values(content: str) -> Column:
    """Replace every string value in well-formed JSON with an empty string and every number with 0."""
    strings_masked = F.regexp_replace(
        F.btrim(content, F.lit(" \t\r\n")), _NAME_OR_STRING, "$1$2$2"
    )
    return F.regexp_replace(strings_masked, _UP_TO_NUMBER, "${before}0")


def _is_unexpanded() -> Column:
    return F.coalesce(F.octet_length("text") > 1, F.lit(False))


def _value_and_members() -> Column:
    """Expand a value into its type marker and its children. Identical array elements merge into one counted row."""
    path, text = F.col("path"), F.col("text")

    def build_row(
        path_suffix: Column, value_text: Column, count: Column | int = 1
    ) -> Column:
        occurrences = (F.col("occurrences") * count).alias("occurrences")
        return F.struct(
            occurrences,
            F.concat(path, path_suffix).alias("path"),
            value_text.alias("text"),
        )

    def run_length_encode(items: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return index.isin(0, F.size(items)) | ~F.get(items, index).eqNullSafe(
                F.get(items, index - 1)
            )

        def build_runs(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends,
                lambda end, i: build_row(
                    F.lit("[]"), items[end - 1], end - boundaries[i]
                ),
            )

        return bind(
            F.filter(F.sequence(F.lit(0), F.size(items)), is_boundary), build_runs
        )

    fields = F.transform(
        F.map_entries(stream_json(text, "map<string, string>")),
        lambda field: build_row(F.concat(F.lit("."), field["key"]), field["value"]),
    )
    elements = bind(F.sort_array(stream_json(text, "array<string>")), run_length_encode)
    children = F.coalesce(
        F.when(text.startswith("{"), fields).when(text.startswith("["), elements),
        F.array(),
    )
    expanded = F.concat(F.array(build_row(F.lit(""), F.left(text, F.lit(1)))), children)
    return F.when(_is_unexpanded(), expanded).otherwise(
        F.array(F.struct("occurrences", path, text))
    )


def _diff_adjacent_days(daily_counts: DataFrame) -> DataFrame:
    # The counts feed both sides of a join; materialize them to avoid parsing all the JSON twice.
    daily_counts = materialize(daily_counts)
    source_window = Window.partitionBy("source").orderBy("dt")
    calendar = (
        daily_counts.select("source", "dt")
        .distinct()
        .withColumns(
            {
                "day_before": F.lag("dt").over(source_window),
                "day_after": F.lead("dt").over(source_window),
            }
        )
    )
    field_window = Window.partitionBy("source", "member", "json_type").orderBy("dt")
    field_history = (
        daily_counts.filter(F.col("json_type").isNotNull())
        .join(calendar, ["source", "dt"])
        .withColumns(
            {
                "shown_before": F.lag("dt").over(field_window),
                "shown_after": F.lead("dt").over(field_window),
            }
        )
    )
    changes = F.array(
        F.when(
            ~F.col("day_before").eqNullSafe(F.col("shown_before")),
            _drift_struct("added", "day_before", "dt"),
        ),
        F.when(
            ~F.col("day_after").eqNullSafe(F.col("shown_after")),
            _drift_struct("removed", "dt", "day_after"),
        ),
    )
    return field_history.withColumn(
        "change", F.explode(F.array_compact(changes))
    ).select(
        "source",
        "change.dt",
        "member",
        "json_type",
        "change.previous_dt",
        "change.drift",
        F.col("count").alias("record_count"),
    )


def _drift_struct(drift: str, previous_dt: str, dt: str) -> Column:
    return F.struct(
        F.lit(drift).alias("drift"),
        F.col(previous_dt).alias("previous_dt"),
        F.col(dt).alias("dt"),
    )


def _json_type(value: Column) -> Column:
    """Return the JSON type name of a VARIANT, or null for JSON null."""
    kind = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return F.when(kind.isin("object", "array", "string", "boolean"), kind).when(
        kind != "void", "number"
    )
