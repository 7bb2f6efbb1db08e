"""Column expressions for text spans. Offsets are zero-based and counted in code points, with exclusive ends.

They use only built-in Spark functions and run in near-linear time in the text length, regardless of the span count.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitpulse.operators.barrier import bind

CONTEXT_CHARS = 40

# The byte order mark of big-endian UTF-32.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(value, acc[index - stride])
            ),
        )

    return bind(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), _floor_log2(F.size(array))), array, scan_step
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (`start`, `end`, `text`, `before` context), or null if none."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("text"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            )

        end_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(prefix_scan(end_deltas, operator.add), build_span)

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            bind(F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)),
        ),
    )


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end before each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, sorted by start, with `replacement(span)`. Overlapping spans get only the first replacement."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_utf32(utf32, max_ends[index], span["start"]), replacement(span)
            )
            return F.when(span["start"] >= max_ends[index], segment)

        suffix = slice_utf32(utf32, max_ends[F.size(spans)], F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # Slicing UTF-8 rescans from the start every time, whereas UTF-32 has a fixed four bytes per code point.
    replaced = bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(
            running_max_end(spans), lambda ends: rebuild_text(utf32, ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _floor_log2(count: Column) -> Column:
    return F.log2(F.greatest(count, F.lit(1))).cast("int")
