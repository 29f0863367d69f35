"""Document quality classifier: an additive model over text features that require no word lists.

Features are extracted from full texts on the executors. The model is fitted on a bounded sample and consists of
a few kilobytes of lookup tables, so scoring a corpus takes a single pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gatehouse.llm.additive_model import AdditiveModel
from gatehouse.llm.ragged import Ragged, ngram_hashes
from gatehouse.llm.texts import (
    WHITE_SPACE,
    Words,
    map_texts,
    translate_bytes,
    encode_utf8,
)
from gatehouse.llm.training import MAX_TRAINING_ROWS, sample_labelled_documents

THRESHOLD = 0.5

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit the model on at most `max_rows` documents, where `label` is 1 for high quality and 0 for low quality.

    See `sample_labelled_documents` for how null and duplicate labels are handled. With no labels, every text
    scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_rows)
    features = sample.select(
        "doc_id",
        "label",
        map_texts("text", _feature_lists, "array<double>").alias("measures"),
    )
    table = features.toArrow().sort_by("doc_id")
    return AdditiveModel.fit(
        np.array(table["measures"].to_pylist()), table["label"].to_numpy()
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text (all features 0)."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))),
        "double",
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if `score` >= `threshold`, otherwise 0).

    Only `text` is read, so every row is scored regardless of nulls or duplicates in other columns.
    """
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows with a quality score of at least `threshold`, leaving their columns unchanged."""
    return docs.where(quality_score("text", model) >= threshold)


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the features, keyed by name and ordered to match the feature indices in the model's terms."""
    words = Words.split(pc.ascii_lower(texts), WHITE_SPACE)
    lines = Words.split(texts, b"\r\n")
    n_words = words.codes.lengths
    n_lines = lines.codes.lengths
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    distinct_words, word_counts = words.codes.counted()
    trigrams = ngram_hashes(
        words.codes.holding(words.codes.values.astype(np.uint64)), 3
    )
    return _character_ratios(texts) | {
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(_safe_ratio(n_words, n_lines)),
        "log_word_length": np.log1p(_row_means(words.each(word_lengths))),
        "short_words": _row_means(words.each(word_lengths <= 3)),
        "words_without_letters": _row_means(
            words.each(pc.match_substring_regex(words.vocabulary, r"^\PL+$"))
        ),
        "commonest_word": _safe_ratio(
            distinct_words.holding(word_counts - 1).reduce(np.maximum), n_words
        ),
        "stuttered_words": _row_means(_equals_previous(words.codes)),
        "repeated_words": _safe_ratio(n_words - distinct_words.lengths, n_words),
        "repeated_trigrams": _duplicate_ratio(trigrams),
        "repeated_lines": _duplicate_ratio(lines.codes),
        "finished_lines": _row_means(
            lines.each(pc.match_substring_regex(lines.vocabulary, r"[.!?\"]\s*$"))
        ),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(measures(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))


def _character_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data = encode_utf8(texts)
    n_chars = pc.utf8_length(texts).to_numpy()

    def count_chars(chars: str) -> np.ndarray:
        return data.where(
            translate_bytes(
                data.values, bytes(chr(code) in chars for code in range(256))
            )
        ).lengths

    return {
        name: _safe_ratio(count_chars(chars), n_chars)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _equals_previous(items: Ragged) -> Ragged:
    is_repeat = np.zeros(len(items.values) + 1, bool)
    is_repeat[1:-1] = items.values[1:] == items.values[:-1]
    is_repeat[items.offsets] = False
    return items.holding(is_repeat[:-1])


def _duplicate_ratio(items: Ragged) -> np.ndarray:
    distinct, _ = items.counted()
    return _safe_ratio(items.lengths - distinct.lengths, items.lengths)


def _row_means(items: Ragged) -> np.ndarray:
    return _safe_ratio(items.reduce(), items.lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
