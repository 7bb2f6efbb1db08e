"""Format conversations with any chat template and compute the loss mask without inspecting the template.

The template is treated as a black box from turns to text. Diffing the renderings before and after a turn gives the
text that the turn appended, or shows that the template rewrote earlier output. Rendering the turn with two placeholder
texts separates the turn's content from the template markup.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import batched, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm import chat_template
from transitpulse.llm.blocks import map_partitions, iter_rows
from transitpulse.llm.chat_template import Turn

Template = Callable[[Sequence[Turn]], str]

SEGMENT_TURNS = 4_096
CONTEXT_EXCHANGES = 8
LOSS_ROLES = ("assistant",)

_OPENING_TURNS = 2
_OUTPUT_ROWS = 1_000


class FormattedTurn(NamedTuple):
    """The formatted output of one turn. Concatenating an `example`'s turns by `position` gives one training text."""

    position: int
    role: str
    example: int
    start: int
    formatted: str
    # Offsets of the turn's content within `formatted`, in code points, end exclusive.
    text_start: int
    text_end: int
    in_loss: bool
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = LOSS_ROLES,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Map each (`conv_id`, `turn`, `role`, `text`) row to its `conv_id`, `segment` and `FormattedTurn` fields.

    A new segment starts every `segment_turns` turn numbers, far more than fit in a model's context window. Each
    segment is rendered as a separate conversation, so a very long conversation is spread over many tasks.

    If the template rewrites history at a turn, that turn cannot be appended to the existing text. It starts a new
    `example`, and its row holds the full new rendering, with only its own content under the loss mask.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty
    input gives empty output.
    """

    def format_segment(rows: Iterable[tuple]) -> Iterator[FormattedTurn]:
        return map(IncrementalRenderer(template, loss_roles).add, starmap(Turn, rows))

    segment = F.floor(F.greatest("turn", F.lit(0)) / segment_turns).alias("segment")
    segmented = turns.select(
        F.col("conv_id").cast("long"), segment, "turn", "role", "text"
    ).fillna("", ["role", "text"])
    schema = """position long, role string, example int, start long, formatted string, text_start long, text_end long,
        in_loss boolean, rewrites_history boolean"""
    return _map_sorted_groups(
        segmented,
        ["conv_id", "segment"],
        ["turn", "role", "text"],
        ["role", "text"],
        format_segment,
        schema,
    )


def parse_and_digest(formatted_turns: DataFrame) -> DataFrame:
    """Parse turns formatted with the default template and compute digests per conversation.

    `turns_sha256` covers role, newline, text, newline of each parsed turn; `loss_chars` and `loss_sha256` cover the
    unescaped text under the loss mask. They match the digests of the input if formatting round-trips exactly.
    SHA-256 cannot be parallelized, so each conversation is streamed through a single task in constant memory.
    """

    def compute_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for formatted, text_start, text_end, in_loss in rows:
            formatted_chars += len(formatted)
            for role, text in chat_template.parse(formatted):
                n_turns += 1
                turns_digest.update(f"{role}\n{text}\n".encode())
            if in_loss:
                loss_text = chat_template.unescape(formatted[text_start:text_end])
                loss_chars += len(loss_text)
                loss_digest.update(loss_text.encode())
        yield n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars

    columns = ["formatted", "text_start", "text_end", "in_loss"]
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_sorted_groups(
        formatted_turns,
        ["conv_id"],
        ["segment", "position"],
        columns,
        compute_digests,
        schema,
    )


class IncrementalRenderer:
    """Renders the successive prefixes of one conversation.

    Rendering every full prefix would take quadratic time, so a long history is truncated to its opening turns and its
    last `context_exchanges` pairs of turns. This only happens if the template has never rewritten history and
    truncation does not change how the latest turn is rendered. Otherwise all turns are kept.
    """

    def __init__(
        self,
        template: Template,
        loss_roles: Collection[str] = LOSS_ROLES,
        context_exchanges: int = CONTEXT_EXCHANGES,
    ):
        self._template = template
        self._loss_roles = loss_roles
        self._context = 2 * context_exchanges
        self._history: list[Turn] = []
        self._rendered = ""
        self._position = self._example = self._length = 0

    def add(self, turn: Turn) -> FormattedTurn:
        rendered, probe_a, probe_b = (
            self._template([*self._history, Turn(turn.role, text)])
            for text in (turn.text, "a", "b")
        )
        rewrites_history = not rendered.startswith(self._rendered)
        if rewrites_history:
            self._example, self._length, self._rendered = self._example + 1, 0, ""
        formatted, probe_a, probe_b = (
            output[len(self._rendered) :] for output in (rendered, probe_a, probe_b)
        )
        text_start = min(_common_prefix_length(probe_a, probe_b), len(formatted))
        text_end = max(
            text_start,
            len(formatted) - _common_prefix_length(probe_a[::-1], probe_b[::-1]),
        )
        metadata = self._position, turn.role, self._example, self._length
        self._history.append(turn)
        self._rendered, self._position, self._length = (
            rendered,
            self._position + 1,
            self._length + len(formatted),
        )
        self._forget_middle(formatted)
        return FormattedTurn(
            *metadata,
            formatted,
            text_start,
            text_end,
            turn.role in self._loss_roles,
            rewrites_history,
        )

    def _forget_middle(self, last_formatted: str) -> None:
        if (
            not self._example
            and len(self._history) == _OPENING_TURNS + 2 * self._context
        ):
            truncated = self._history[:_OPENING_TURNS] + self._history[-self._context :]
            rendered = self._template(truncated)
            if rendered == self._template(truncated[:-1]) + last_formatted:
                self._history, self._rendered = truncated, rendered


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix."""
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))


def _map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    func: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each sorted group's `columns` through `func` without buffering the group. Prefix results with its keys."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        keyed_rows = (
            row
            for batch in batches
            for row in zip(iter_rows(batch, *keys), iter_rows(batch, *columns))
        )
        for key, group in groupby(keyed_rows, itemgetter(0)):
            for result in func(map(itemgetter(1), group)):
                yield *key, *result

    sorted_df = (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, *columns)
    )
    output_schema = ", ".join([*(f"{key} long" for key in keys), schema])
    return map_partitions(
        sorted_df,
        lambda batches: batched(process_groups(batches), _OUTPUT_ROWS),
        output_schema,
    )
