"""Detect and mask personal data (PII) with weak supervision, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and international phone numbers are always treated as PII once validated.
Names, addresses, secrets and other numbers are voted on by pattern, gazetteer and context labelers. Labeler
reliabilities are estimated from their agreement across the corpus, and a classifier trained on the resulting labels
makes the final prediction.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.label_model import SpanClassifier, train_classifier
from transitpulse.llm.pii_rules import (
    ENTITY_TYPES,
    LABELERS,
    EntityType,
    extract_span_features,
)
from transitpulse.llm.spans import running_max_end, find_all, replace_spans
from transitpulse.operators.barrier import bind

VALIDATED_KINDS = tuple(entity.name for entity in ENTITY_TYPES if entity.proof)

_SPAN_FIELDS = ("start", "end", "kind")


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Train the span classifier on corpus-wide counts of each (`votes`, `traits`) combination.

    Only a few thousand combinations are possible, which bounds the number of rows collected to the driver.
    """

    def extract_features(entity: EntityType, spans: Column) -> Column:
        return F.transform(spans, lambda span: extract_span_features(entity.name, span))

    features = _flat_map_matches(
        F.col("text"),
        [entity for entity in ENTITY_TYPES if not entity.proof],
        extract_features,
    )
    feature_counts = sorted(
        documents.select(F.inline(features))
        .groupBy("votes", "traits")
        .count()
        .collect()
    )
    votes = np.array([row["votes"] for row in feature_counts]).reshape(
        len(feature_counts), len(LABELERS)
    )
    traits = [row["traits"] for row in feature_counts]
    counts = np.array([row["count"] for row in feature_counts])
    return train_classifier(
        votes,
        traits,
        counts,
        np.array([labeler.assumed_reliability for labeler in LABELERS]),
    )


def personal_data_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return all PII spans in `text` as (`start`, `end`, `kind`), sorted by start. A null text has no spans.

    Validated spans are always kept, even where entity types overlap. A span predicted by the classifier is dropped
    if earlier spans cover it.
    """

    def select_pii_spans(entity: EntityType, spans: Column) -> Column:
        def is_pii(span: Column) -> Column:
            if entity.proof:
                return entity.proof(span["text"])
            return (
                bind(
                    extract_span_features(entity.name, span),
                    lambda features: _log_odds(features, classifier),
                )
                > 0
            )

        label_cols = F.lit(entity.proof is None).alias("voted"), F.lit(
            entity.name
        ).alias("kind")
        return F.transform(
            F.filter(spans, is_pii),
            lambda span: F.struct(
                span["start"].alias("start"), *label_cols, span["end"].alias("end")
            ),
        )

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        retained_spans = F.filter(
            spans, lambda span, i: ~span["voted"] | (span["end"] > max_ends[i])
        )
        return F.transform(
            retained_spans,
            lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
        )

    sorted_spans = F.sort_array(_flat_map_matches(text, ENTITY_TYPES, select_pii_spans))
    return bind(
        sorted_spans,
        lambda spans: bind(
            running_max_end(spans), lambda max_ends: drop_covered_spans(spans, max_ends)
        ),
    )


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or overwrite the `spans` column. Each input row produces one output row, based only on its own `text`."""
    return documents.withColumn("spans", personal_data_spans(F.col("text"), classifier))


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with its entity type, e.g. `[EMAIL]`. Null and PII-free texts are unchanged."""
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        return replace_spans(
            text,
            spans,
            lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )

    return documents.withColumn(
        "text", bind(personal_data_spans(text, classifier), mask_spans)
    )


def _flat_map_matches(
    text: Column,
    entity_types: Sequence[EntityType],
    func: Callable[[EntityType, Column], Column],
) -> Column:
    """Apply `func` to each entity type's matches and flatten the results. Shared triggers are evaluated only once."""
    triggers = sorted({entity.trigger for entity in entity_types})

    def map_matches(triggered: Column) -> Column:
        parts = (
            F.when(
                triggered[triggers.index(entity.trigger)],
                func(entity, find_all(text, entity.pattern)),
            )
            for entity in entity_types
        )
        return F.flatten(F.filter(F.array(*parts), lambda part: part.isNotNull()))

    return bind(F.array(*(text.rlike(trigger) for trigger in triggers)), map_matches)


def _log_odds(features: Column, classifier: SpanClassifier) -> Column:
    votes = features["votes"]
    traits = features["traits"]
    terms = [votes[i] * weight for i, weight in enumerate(classifier.vote_weights)]
    terms.append(
        F.forall(votes, lambda vote: vote == 0).cast("int") * classifier.silence_weight
    )
    weights = F.from_json(
        F.lit(json.dumps(classifier.trait_weights)), "map<string, double>"
    )
    return F.aggregate(
        traits,
        sum(terms),
        lambda acc, trait: acc + F.coalesce(weights[trait], F.lit(0.0)),
    )
