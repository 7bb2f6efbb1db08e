"""Tests for main-text extraction on synthetic and held-out pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import values
from tests.llm.helpers import CONFLICTING_COLUMNS, random_text, with_conflicting_columns
from tests.llm.made_up_site import STYLES, PageGenerator
from transitpulse.llm import queries
from transitpulse.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
    main_text,
)

TITLE = "A made up headline here"
FIRST = random_text(60, 1)
SECOND = random_text(50, 2)
NOISE = random_text(25, 3)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = f"<p>{FIRST}</p>\n<p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><div class="cookie-notice">{NOISE}</div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad">{NOISE}</div><p>{SECOND}
        <footer>{NOISE}</footer></article><section id="comments"><article><p>{NOISE * 9}</article></section></main>
        <aside><p>{NOISE}</p></aside><form><label>{NOISE}</label><input></form>""",
    "named boxes": f"""<div class="page with-sidebar"><div id="menu"><ul>{MENU}</ul></div><div class="post">
        <h1>{TITLE}</h1>{BODY}</div><div class="comment-list"><p>{NOISE * 9}</p></div></div>""",
    "unnamed boxes": f"""<div class="a"><ul>{MENU}</ul></div><div class="b"><p>{NOISE}</p></div><div class="c">
        <h1>{TITLE}</h1><div class="d">{BODY}</div></div><div class="e"><h3>Replies</h3>
        <div><p>{NOISE}</p></div><div><p>{NOISE}</p></div></div><div class="f">{NOISE}</div>""",
    "teasers": f"<div><h1>{TITLE}</h1>{BODY}</div><div><article><p>{NOISE}</p></article></div>",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<td>{NOISE}</table>""",
    "sections": f"""<form id="page"><ul>{MENU}</ul><h1>{TITLE}</h1><section><p>{FIRST}</p></section>
        <section><p>{SECOND}</p><ul>{MENU}</ul></section></form>""",
}


def extract_article(markup: str) -> str:
    inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def pages(spark, sample_tables):
    return queries.read_corpus_table(spark, sample_tables, "pages")


@pytest.fixture(scope="module")
def weights(pages):
    return fit_weights(label_by_markup(pages.filter("page_id < 150")))


@given(st.lists(st.integers(-5, 5)))
def test_max_sum_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[max_sum_subarray(scores)]) == max(
        sum(scores[start:end]) for start in bounds for end in bounds
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(weights, layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><script>var p = "<p>no</p>";</script></head><body>'
    assert main_text(head + LAYOUTS[layout], weights) == f"{TITLE}\n{FIRST}\n{SECOND}"


def test_handles_html_entities_inline_markup_and_whitespace(weights):
    markup = """<article><P title="a > b">Fish &amp;\n <B>chi</B>ps &lt;p&gt; <a href=/x/>caf&#233;</a> 1 < 2
        <!-- <p>hidden --><style>p {}</style><ul><li>one<li>two</ul></article>"""
    assert main_text(markup, weights) == "Fish & chips <p> café 1 < 2\none\ntwo"


def test_extracts_held_out_pages_without_semantic_markup(pages, weights):
    held_out_df = pages.filter("page_id >= 150").withColumn("marked", F.col("html"))
    stripped_html = F.regexp_replace(
        F.replace("html", F.lit(' class="ad"')), "(article|nav|footer)>", "div>"
    )
    actual = values(
        extract_main_text(held_out_df.withColumn("html", stripped_html), weights),
        "text",
        "marked",
    )
    assert (
        sum(text == extract_article(original_html) for text, original_html in actual)
        >= 0.95 * len(actual)
        > 0
    )


def test_held_out_precision_and_recall_on_partially_labelled_site(spark):
    training_rows = [
        PageGenerator(seed, style).make()[:1] for seed in range(100) for style in STYLES
    ]
    weights = fit_weights(
        label_by_markup(spark.createDataFrame(training_rows, "html string"))
    )
    for style, min_precision in zip(STYLES, (1, 1, 0.99)):
        n_correct = n_expected = n_extracted = 0
        for markup, article in (
            PageGenerator(seed, style).make() for seed in range(100, 200)
        ):
            actual = Counter(main_text(markup, weights).split())
            expected = Counter(article.split())
            n_correct = n_correct + (actual & expected).total()
            n_expected = n_expected + expected.total()
            n_extracted = n_extracted + actual.total()
        assert (
            n_correct >= 0.99 * n_expected and n_correct >= min_precision * n_extracted
        ), style


def test_trained_weights_recover_text_outside_densest_element(spark):
    unlabelled_html = f"<div><h1>{TITLE}</h1>{BODY}</div><div><div><blockquote>{NOISE}</blockquote></div></div>"
    training_rows = [
        (f"<article>{unlabelled_html}</article><!-- page {n} -->",) for n in range(200)
    ]
    trained_weights = fit_weights(
        label_by_markup(spark.createDataFrame(training_rows, "html string"))
    )
    assert main_text(unlabelled_html, TokenWeights()) == f"{TITLE}\n{FIRST}\n{SECOND}"
    assert (
        main_text(unlabelled_html, trained_weights)
        == f"{TITLE}\n{FIRST}\n{SECOND}\n{NOISE}"
    )


def test_training_labels_determine_extracted_text(spark):
    markup = f"<article><h1>{TITLE}</h1>{BODY}</article><div><blockquote>{NOISE}</blockquote></div>"
    for article in (f"{TITLE}\n{FIRST}\n{SECOND}\n{NOISE}", f"{FIRST}\n{SECOND}"):
        labelled_df = spark.createDataFrame(
            [(markup, article)] * 200 + [(None, None)], "html string, article string"
        )
        assert main_text(markup, fit_weights(labelled_df)) == article


def test_handles_edge_case_pages_and_empty_input(spark):
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "</p>no markup<script>cut off": "no markup",
        "<div>" * 20_000 + "deep": "deep",
        "<p>" + "long " * 200_000 + '<a href="': " ".join(["long"] * 200_000),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(page, "old") for page in [*expected] * 2], "html string, text string"
        )
    )
    extracted_df = extract_main_text(pages_df, fit_weights(label_by_markup(pages_df)))
    assert extracted_df.columns == [*CONFLICTING_COLUMNS, "text"]
    assert [row.text for row in extracted_df.collect()] == [*expected.values()] * 2
    assert (
        extract_main_text(
            pages_df.limit(0), fit_weights(label_by_markup(pages_df.limit(0)))
        ).count()
        == 0
    )


def test_query_extracts_every_article(spark, sample_tables, pages):
    articles = [
        (page_id, extract_article(markup))
        for page_id, markup in values(pages, "page_id", "html")
    ]
    actual = values(
        queries.page_main_texts(spark, sample_tables), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in articles]
