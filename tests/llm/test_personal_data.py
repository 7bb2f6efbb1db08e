"""Tests for PII detection and masking against reference regexes. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.helpers import values
from tests.llm.helpers import make_corpus, edge_case_rows
from transitpulse.llm import queries
from transitpulse.llm.label_model import estimate_reliabilities
from transitpulse.llm.personal_data import (
    VALIDATED_KINDS,
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)

MASKING_CASES = {
    "😀 Write to a.b@mail.example.org, ﻿not 10.0.0.7.": "😀 Write to [EMAIL], ﻿not [IP].",
    "Pay 4111 1111 1111 1111﻿ or call +44 (20) 5550-0123": "Pay [CARD]﻿ or call [PHONE]",
    "Overlap +12.34.56.78 9 here": "Overlap [PHONE] here",
    "Contact Mary Johnson or Dr. Quux Zorblat": "Contact [NAME] or Dr. [NAME]",
    "phone: (202) 555-0143, ssn 000-12-3456": "phone: [NUMBER], ssn [NUMBER]",
    "They live at 12 Imaginary Street now": "They live at [ADDRESS] now",
    "mail jo [at] example [dot] com": "mail [MASKED_EMAIL]",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "IBAN DE00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
}
TEXTS_WITHOUT_PII = [
    "Licensed under the Apache License, Version 2.0, or the GNU General Public License.",
    "On 2026-03-30 the town had 1 250 000 people; pi is 3.14159265.",
    "Order 123456789012 shipped with commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.",
    "New Harbour lies past Robert Station, at 999.1.1.1.",
]


def find_validated_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        make_corpus(spark, list(enumerate([*MASKING_CASES, *TEXTS_WITHOUT_PII])))
    )


def test_validated_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"@@...--+ ()_aé😀\n07",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "x@y.z",
        "+1 555",
        "4111111111111111",
        "5550 ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    for row in find_personal_data(
        make_corpus(spark, list(enumerate(texts))), classifier
    ).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in VALIDATED_KINDS
        ]
        assert sorted(actual) == sorted(find_validated_spans(row.text)), row.text


def test_masks_pii_and_leaves_clean_and_edge_case_rows_unchanged(spark, classifier):
    rows = [*enumerate([*MASKING_CASES, *TEXTS_WITHOUT_PII]), *edge_case_rows()]
    documents_df = make_corpus(spark, rows)
    masked_df = mask_personal_data(documents_df, classifier)
    assert masked_df.columns == documents_df.columns
    assert [(row.doc_id, row.text) for row in masked_df.collect()] == [
        (n, MASKING_CASES.get(text, text)) for n, text in rows
    ]


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(
    spark, classifier
):
    unchanged = [
        "1 " * 200_000,
        "7" * 400_000,
        "@" + "a" * 400_000,
        "+1" + "-" * 400_000,
        "Aa " * 20_000,
    ]
    expected = {**{text: text for text in unchanged}, "a@b" + ".c" * 200_000: "[EMAIL]"}
    expected["é a@b.c " * 50_000] = "é [EMAIL] " * 50_000
    masked_df = mask_personal_data(
        make_corpus(spark, list(enumerate(expected))), classifier
    )
    assert [row.text for row in masked_df.collect()] == list(expected.values())


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.6)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.8)) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_untrained_classifier_masks_only_validated_spans(spark):
    untrained_classifier = fit_span_classifier(make_corpus(spark, []))
    assert mask_personal_data(make_corpus(spark, []), untrained_classifier).count() == 0
    masked_df = mask_personal_data(
        make_corpus(spark, [(1, "Mary Johnson a@b.c")]), untrained_classifier
    )
    assert values(masked_df, "text") == ["Mary Johnson [EMAIL]"]


def test_query_lists_validated_spans_first_without_python_udfs_or_shuffles(
    spark, sample_tables, capsys
):
    report_df = queries.personal_data_report(spark, sample_tables)
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = dict(
        values(queries.read_corpus_table(spark, sample_tables), "doc_id", "text")
    )
    for row in report_df.collect():
        validated_spans = find_validated_spans(texts[row.doc_id])
        assert row.spans.startswith(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in validated_spans)
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(validated_spans)
        assert ("secret:" in row.spans) == bool(
            re.search('token = "[0-9a-f]{40}', texts[row.doc_id], re.IGNORECASE)
        )
        assert "name:" not in row.spans
