"""Extract the main text of web pages with maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores. If a token type appears inside the article with probability p
in the labelled pages, it scores -log(1 - p) as a word and log(p) as a tag. Paragraphs are therefore dominated by their
word scores and menus by their tag penalties. A single linear scan finds the highest-scoring token span of a page.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitpulse.llm.blocks import map_blocks, iter_rows
from transitpulse.llm.html_tokens import Page, Token

TRAINING_PAGES = 2_000

# Prior probability that a token is inside the article, keyed by (place, zone).
_PRIOR_PROBABILITIES = {
    ("marked", "prose"): 0.99,
    ("marked", "furniture"): 0.8,
    ("marked", "links"): 0.3,
    ("dense", "prose"): 0.95,
    ("dense", "furniture"): 0.8,
    ("dense", "links"): 0.3,
    ("headline", "prose"): 0.99,
    ("margin", "prose"): 0.05,
}
_MIN_PROBABILITY = 0.01
_PRIOR_WEIGHT = 20


class TokenWeights:
    """Token scores estimated from (place, zone, is_word, name, inside, total) counts.

    Estimates for rare names are smoothed towards those of their place and zone.
    """

    def __init__(self, counts: Iterable[tuple[str, str, bool, str, int, int]] = ()):
        self._inside, self._total = Counter(), Counter()
        for *feature, inside, total in counts:
            for key in (tuple(feature), tuple(feature[:-1])):
                self._inside[key] += inside
                self._total[key] += total
        self._known: dict[tuple, float] = {}

    def score(self, token: Token) -> float:
        feature = _token_features(token)
        if feature not in self._known:
            prob = _PRIOR_PROBABILITIES.get((token.place, token.zone), _MIN_PROBABILITY)
            for key in (feature[:-1], feature):
                prob = (self._inside[key] + _PRIOR_WEIGHT * prob) / (
                    self._total[key] + _PRIOR_WEIGHT
                )
            prob = min(max(prob, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
            self._known[feature] = (
                math.log(prob) if token.text is None else -math.log(1 - prob)
            )
        return self._known[feature] * _token_size(token)


def label_by_markup(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Build (`html`, `article`) training rows from pages that mark their content with <article> or <main>.

    The rows come from a hash-based sample of at most `max_pages` distinct pages.
    """

    def label_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        for html in batch["html"].to_pylist():
            page = Page(html)
            if page.marks_article:
                yield html, _text(
                    [token for token in page.tokens() if token.place == "marked"]
                )

    sample_key = F.xxhash64("html") / 2.0**64 + 0.5
    oversampled = pages.select("html").filter(
        F.isnotnull("html") & (sample_key * pages.count() <= 2 * max_pages)
    )
    sampled = oversampled.distinct().orderBy(sample_key).limit(max_pages)
    return map_blocks(
        sampled.repartition("html"), label_batch, "html string, article string"
    )


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on pages (`html`) with known main text (`article`, one block per line).

    Rows with nulls are ignored. A page with article markup is counted a second time with that markup ignored, to
    train the weights for unmarked pages.
    """

    def count_features(batch: pa.RecordBatch) -> Iterator[tuple]:
        inside, total = Counter(), Counter()
        for html, article in iter_rows(batch, "html", "article"):
            page, lines = Page(html), set(article.split("\n"))
            variants = (
                [page.tokens(), page.tokens(heed_marks=False)]
                if page.marks_article
                else [page.tokens()]
            )
            matched_spans = [
                span for text, span in _text_blocks(variants[0]) if text in lines
            ]
            article_span = (
                range(matched_spans[0].start, matched_spans[-1].stop)
                if matched_spans
                else range(0)
            )
            for i, token in chain(*map(enumerate, variants)):
                total[_token_features(token)] += _token_size(token)
                inside[_token_features(token)] += _token_size(token) * (
                    i in article_span
                )
        return ((*feature, inside[feature], total[feature]) for feature in total)

    schema = "place string, zone string, is_word boolean, name string, inside long, total long"
    counts = map_blocks(
        labelled_pages.select("html", "article").dropna(), count_features, schema
    )
    # Safe to collect: feature values come from fixed lists, so there are fewer than 3,000 combinations.
    return TokenWeights(
        counts.groupBy("place", "zone", "is_word", "name")
        .sum("inside", "total")
        .collect()
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace `html` with `text`: the highest-scoring span, one block per line, excluding boilerplate such as ads.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string, and ties resolve to the earliest span. Each input row produces one output row, with
    no shuffle. Other columns pass through, except that an existing `text` column is overwritten.
    """
    pages = pages.drop("text")
    schema = StructType(
        [*pages.drop("html").schema, *StructType.fromDDL("text string")]
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html or "", weights) for html in batch["html"].to_pylist()]
        return dict(zip(batch.schema.names, batch.columns), text=texts)

    return map_blocks(pages, extract_batch, schema)


def main_text(html: str, weights: TokenWeights) -> str:
    tokens = Page(html).tokens()
    return _text(tokens[max_sum_subarray(map(weights.score, tokens))])


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the contiguous slice with the largest sum, or an empty slice if no score is positive."""
    best_slice, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _token_features(token: Token) -> tuple[str, str, bool, str]:
    return token.place, token.zone, token.text is not None, token.name


def _token_size(token: Token) -> int:
    return 1 if token.text is None else token.words


def _text(tokens: Sequence[Token]) -> str:
    return "\n".join(text for text, _ in _text_blocks(tokens))


def _text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, range]]:
    """Yield each block's text, excluding boilerplate, and the token range from its first word to its last."""
    parts, word_indices = [], []
    for i, token in enumerate([*tokens, None]):
        if token is None or token.ends_block:
            if word_indices:
                yield " ".join("".join(parts).split()), range(
                    word_indices[0], word_indices[-1] + 1
                )
            parts, word_indices = [], []
        elif token.text is not None and token.zone != "furniture":
            parts.append(token.text)
            if token.words:
                word_indices.append(i)
