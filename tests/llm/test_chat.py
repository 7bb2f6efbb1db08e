"""Test chat formatting round trips and custom templates. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm.helpers import with_conflicting_columns
from transitpulse.llm.chat import (
    IncrementalRenderer,
    format_conversations,
    parse_and_digest,
)
from transitpulse.llm.chat_template import Turn, parse, render, unescape

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<|im_end|>", "<|im_start|>", "assistant", *"<|>\\n\nab "])
).map("".join)
LONG_CONVERSATION = [
    Turn("assistant" if n % 2 else "user", f"thought. answer {n}") for n in range(60)
]


def numbered(turns):
    return "BEGIN " + "".join(
        f"[{n} {role}] {text.upper()} " for n, (role, text) in enumerate(turns)
    )


def alternating(turns):
    return "<s>" + "".join(
        f"{text}</s>" if n % 2 else f"[INST] {text} [/INST]"
        for n, (_, text) in enumerate(turns)
    )


def make_conversations(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    chunks = list(map(IncrementalRenderer(render, context_exchanges=1).add, turns))
    formatted = "".join(chunk.formatted for chunk in chunks)
    assert formatted == render(turns) and parse(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)
    texts = [
        formatted[chunk.start + chunk.text_start : chunk.start + chunk.text_end]
        for chunk in chunks
    ]
    assert list(map(unescape, texts)) == [turn.text for turn in turns]


@pytest.mark.parametrize("template", [numbered, alternating])
def test_supports_position_dependent_templates(template):
    chunks = list(
        map(IncrementalRenderer(template, context_exchanges=2).add, LONG_CONVERSATION)
    )
    assert "".join(chunk.formatted for chunk in chunks) == template(LONG_CONVERSATION)
    loss_texts = [
        chunk.formatted[chunk.text_start : chunk.text_end].lower()
        for chunk in chunks
        if chunk.in_loss
    ]
    assert loss_texts == [turn.text for turn in LONG_CONVERSATION[1::2]]
    assert not any(chunk.rewrites_history for chunk in chunks)


def test_renders_long_conversation_with_bounded_context():
    lengths = []
    renderer = IncrementalRenderer(
        lambda turns: lengths.append(len(turns)) or render(turns), context_exchanges=2
    )
    assert "".join(
        renderer.add(turn).formatted for turn in LONG_CONVERSATION * 20
    ) == render(LONG_CONVERSATION * 20)
    assert max(lengths) == 10


def test_history_rewriting_template_starts_new_example(spark):
    def render_without_prior_reasoning(turns):
        *history, latest = (f"{role}: {text}\n" for role, text in turns)
        return "".join(history).replace("assistant: thought.", "assistant:") + latest

    turns = make_conversations(
        spark, [(1, n, *turn) for n, turn in enumerate(LONG_CONVERSATION[:4])]
    )
    chunks = (
        format_conversations(turns, render_without_prior_reasoning)
        .orderBy("position")
        .collect()
    )
    assert [(chunk.example, chunk.rewrites_history) for chunk in chunks] == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 0),
    ]
    assert chunks[0].formatted + chunks[1].formatted == render_without_prior_reasoning(
        LONG_CONVERSATION[:2]
    )
    assert chunks[2].formatted + chunks[3].formatted == render_without_prior_reasoning(
        LONG_CONVERSATION[:4]
    )
    assert [chunk.formatted[chunk.text_start : chunk.text_end] for chunk in chunks] == [
        text for _, text in LONG_CONVERSATION[:4]
    ]


def test_edge_case_rows_round_trip_in_turn_order(spark):
    long_text = "😀<|" * 100_000
    ordered = [
        (0, None, "x"),
        (1, "assistant", long_text),
        (1, "user", None),
        (2, "assistant", "b"),
        (2, "assistant", "b"),
    ]
    ordered.insert(0, (None, "user", "first"))
    rows = [(conv_id, *turn) for turn in reversed(ordered) for conv_id in (None, 5)]
    turns = [Turn(role or "", text or "") for _, role, text in ordered]
    digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
    expected = (
        6,
        digest,
        len(long_text) + 2,
        sha256(f"{long_text}bb"),
        len(render(turns)),
    )
    for segment_turns, expected_segments in ((100, 1), (1, 3)):
        formatted_df = format_conversations(
            make_conversations(spark, rows), segment_turns=segment_turns
        )
        assert values(parse_and_digest(formatted_df)) == [
            (None, *expected),
            (5, *expected),
        ]
        assert len(set(values(formatted_df, "segment"))) == expected_segments
    assert (
        parse_and_digest(format_conversations(make_conversations(spark, []))).count()
        == 0
    )
