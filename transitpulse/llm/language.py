"""Language identification: assign each text the language whose PPM model encodes it in the fewest bits."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitpulse.llm.blocks import map_blocks, map_partitions
from transitpulse.llm.ppm import (
    MAX_ORDER,
    ContextTree,
    compute_code_lengths,
    count_ngrams,
)
from transitpulse.operators.lookup import join_lookup
from transitpulse.workspace import materialize

UNDETERMINED = "und"
ORDER = 4
TRAINING_BYTES = 4 << 20
MIN_SCORE = 0.65
MAX_BITS_PER_BYTE = 8.0


class LanguageModel(NamedTuple):
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int


def fit_languages(
    labeled_df: DataFrame, order: int = ORDER, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Fit a model for each non-null `lang` on a sample of its deduplicated, untruncated texts.

    Texts are sampled in hash order until a language reaches `training_bytes`, which bounds the model size regardless
    of corpus size. If there is no labeled text, the model contains no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, counts in count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    yield {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }

    partial_counts = map_partitions(
        _sample_training_texts(labeled_df, training_bytes),
        count_partition_ngrams,
        "lang string, gram long, n long",
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` and its `bits_per_byte`, based only on the full `text`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    Ties go to the language name that sorts first. Each input row gives one output row; other columns pass through, or
    are replaced on a name collision.
    """
    prediction_schema = StructType.fromDDL(
        "lang_pred string, score double, bits_per_byte double"
    )
    df = df.drop(*prediction_schema.names)
    return map_blocks(
        df,
        lambda batch: dict(
            zip(batch.schema.names, batch.columns), **_predict(batch["text"], model)
        ),
        StructType([*df.schema, *prediction_schema]),
    )


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Drop documents that are `und`, low-confidence or poorly compressed by every model. Return the rest unchanged."""
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    predictions = identify_languages(documents.select(row_without_text, "text"), model)
    accepted = predictions.filter(
        (F.col("score") >= min_score) & (F.col("bits_per_byte") <= max_bits_per_byte)
    )
    return accepted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _sample_training_texts(labeled_df: DataFrame, training_bytes: int) -> DataFrame:
    sample_key = (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    texts = labeled_df.filter(F.col("lang").isNotNull() & (F.col("text") != "")).select(
        "lang", "text", sample_key
    )
    text_bytes = F.octet_length("text")
    # Pre-sample with a generous margin, so that only a few times `training_bytes` is shuffled and ranked.
    cutoff = F.greatest(4 * training_bytes / F.sum(text_bytes), F.min("lot")).alias(
        "cutoff"
    )
    sampled = join_lookup(
        texts, materialize(texts.groupBy("lang").agg(cutoff)), ["lang"]
    ).filter("lot <= cutoff")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("lang").orderBy("lot", "text"))
        - text_bytes
    )
    ranked = sampled.distinct().withColumn("earlier", preceding_bytes)
    return ranked.filter(F.col("earlier") < training_bytes).select("lang", "text")


def _predict(texts: pa.Array, model: LanguageModel) -> dict:
    if not model.trees:
        n_texts = len(texts)
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": [0.0] * n_texts,
            "bits_per_byte": [None] * n_texts,
        }
    has_letters = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    bits = compute_code_lengths(texts, list(model.trees.values()), model.order)
    min_bits = bits.min(axis=1)
    return {
        "lang_pred": pc.if_else(
            has_letters,
            pa.array(list(model.trees)).take(bits.argmin(axis=1)),
            UNDETERMINED,
        ),
        "score": has_letters / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits_per_byte": pa.array(
            min_bits / pc.binary_length(texts).fill_null(0).to_numpy().clip(1),
            mask=~has_letters,
        ),
    }
