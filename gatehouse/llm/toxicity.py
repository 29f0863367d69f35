"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's features are the word itself and its character n-grams. A text is represented by the mean of its subword
embeddings, which is fed to a linear softmax classifier trained jointly with the embeddings. An unseen misspelling
still shares most of its n-grams, and therefore their embeddings, with the original word.

Spark counts the subwords in the sample, and only those most associated with toxic texts get embeddings. The rest
map to the zero vector. This bounds the size of a training row regardless of text length and keeps the model small.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, log, when

from gatehouse.llm.ragged import Ragged, ngram_hashes
from gatehouse.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    code_points,
    map_texts,
    encode_utf8,
)
from gatehouse.llm.training import (
    MAX_TRAINING_ROWS,
    Adam,
    SparseRows,
    sample_labelled_documents,
    softmax,
)
from gatehouse.session import cached
from gatehouse.store.scratch import materialize_and_measure

THRESHOLD = 0.3

_NGRAM_SIZES = (3, 4, 5, 6)
_BUCKETS = 1 << 22
# Relative subword frequencies are tiny. Expressing them per thousand keeps embeddings near unit length.
_PER_THOUSAND = 1000.0
# Pad every text with this many zero vectors to limit the weight of a spurious n-gram in a very short text.
_PADDING = 1000
# During feature selection, a subword's count is capped at this value per text.
_MIN_EVIDENCE_COUNT = 3
_TRAINING_STEPS = 100
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class SubwordModel:
    """Subword classifier. `vectors` has one row per entry in `buckets`; `weights` and `bias`, one column per class."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        means = SparseRows(
            *_build_subword_bags(texts, self.buckets), len(self.buckets)
        ).times(self.vectors)
        return softmax(means @ self.weights + self.bias)[:, 1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_vectors: int = 2048,
    dimensions: int = 8,
) -> SubwordModel:
    """Train on at most `max_rows` documents, where `label` is 1 for toxic and 0 for non-toxic.

    See `sample_labelled_documents` for how null and duplicate labels are handled. If there are no toxic examples,
    every text scores near 0.
    """
    with cached(sample_labelled_documents(docs, labels, max_rows)) as sample:
        selected = (
            _log_likelihood_ratios(sample)
            .orderBy(desc("evidence"), "bucket")
            .limit(n_vectors)
            .toArrow()
        )
        buckets = selected["bucket"].to_numpy()
        bag = map_texts(
            "text",
            partial(_build_bag_structs, buckets=buckets),
            "places array<int>, shares array<float>",
        )
        table = (
            sample.select("doc_id", "label", bag.alias("bag"))
            .toArrow()
            .flatten()
            .sort_by("doc_id")
        )
    bags = SparseRows(
        Ragged.of_arrow(table["bag.places"]),
        Ragged.of_arrow(table["bag.shares"]).values,
        len(buckets),
    )
    return SubwordModel(
        buckets,
        *_train(
            bags, table["label"].to_numpy(), selected["evidence"].to_numpy(), dimensions
        )
    )


def toxicity_score(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability that the whole text is toxic. Nulls and texts with no words embed as the zero vector."""
    return map_texts(text, lambda texts: pa.array(model.probabilities(texts)), "double")


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score` >= `threshold`), replacing any existing columns with those names.

    Only `text` is used, so every row is scored regardless of nulls or duplicates in other columns.
    """
    scored = docs.withColumn("score", toxicity_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _log_likelihood_ratios(sample: DataFrame) -> DataFrame:
    """Compute Dunning's log-likelihood ratio for each bucket that is over-represented in toxic texts."""
    bucket_counts = map_texts(
        "text", _count_buckets, "array<struct<bucket: int, uses: bigint>>"
    )
    toxic_count = col("toxic")
    total_count = col("uses")
    counts, totals = materialize_and_measure(
        sample.select("label", inline(bucket_counts))
        .groupBy("bucket")
        .agg(
            F.sum(total_count * col("label")).alias("toxic"),
            F.sum(total_count).alias("uses"),
        ),
        toxic=F.sum(toxic_count),
        uses=F.sum(total_count),
    )
    base_rate = ((totals["toxic"] or 0) + 1) / ((totals["uses"] or 0) + 2)

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (total_count * expected_rate))
        ).otherwise(0)

    llr = llr_term(toxic_count, base_rate) + llr_term(
        total_count - toxic_count, 1 - base_rate
    )
    return counts.where(toxic_count > total_count * base_rate).select(
        "bucket", llr.alias("evidence")
    )


def _train(
    bags: SparseRows, labels: np.ndarray, llr_scores: np.ndarray, dimensions: int
) -> list[np.ndarray]:
    """Jointly fit the embeddings, weights and bias by gradient descent on the cross-entropy loss.

    Embeddings with a lower log-likelihood ratio get a lower learning rate and stronger weight decay. This avoids
    overfitting to subwords that occur in a few toxic examples by chance.
    """
    scale = np.maximum(llr_scores / llr_scores.max(initial=1.0), 1e-3)[:, None]
    targets = np.eye(2)[labels]
    vectors = np.zeros((bags.width, dimensions))
    weights = np.random.default_rng(0).normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log(targets.sum(axis=0) + [1, 0.01])
    optimisers = [
        Adam(vectors, _LEARNING_RATE * scale),
        Adam(weights, _LEARNING_RATE / 4),
        Adam(bias, _LEARNING_RATE),
    ]
    for _ in range(_TRAINING_STEPS):
        means = bags.times(vectors)
        error = (softmax(means @ weights + bias) - targets) / max(len(labels), 1)
        vector_gradient = (
            bags.transposed_times(error) @ weights.T + _WEIGHT_DECAY * vectors / scale
        )
        for optimiser, gradient in zip(
            optimisers, (vector_gradient, means.T @ error, error.sum(axis=0))
        ):
            optimiser.step(gradient)
    return [vectors, weights, bias]


def _extract_words_and_subwords(texts: pa.Array) -> tuple[Words, Ragged]:
    """Return the words in the texts and the subword hash buckets of each distinct word."""
    words = Words.split(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    delimited = pc.binary_join_element_wise(
        "<", words.vocabulary.cast(pa.string()), ">", ""
    )
    characters = code_points(encode_utf8(delimited).values.tobytes().decode()).astype(
        np.uint64
    )
    word_chars = Ragged.of_lengths(characters, pc.utf8_length(delimited).to_numpy())
    ngrams = [ngram_hashes(word_chars, size) for size in _NGRAM_SIZES]
    hashes = np.concatenate(
        [words.vocabulary_hashes(), *(grams.values for grams in ngrams)]
    )
    word_indices = np.concatenate(
        [np.arange(len(delimited)), *(grams.rows for grams in ngrams)]
    )
    return words, Ragged.of_rows(
        (hashes & np.uint64(_BUCKETS - 1)).astype(np.int32),
        word_indices,
        len(delimited),
    )


def _gather_word_rows(words: Words, word_rows: Ragged) -> Ragged:
    """Look up each word's row in `word_rows` and concatenate the rows for each text."""
    gathered = word_rows.take(words.codes.values)
    return Ragged(gathered.values, gathered.offsets[words.codes.offsets])


def _count_buckets(texts: pa.Array) -> pa.Array:
    buckets, counts = _gather_word_rows(*_extract_words_and_subwords(texts)).counted()
    fields = [buckets.values, np.minimum(counts, _MIN_EVIDENCE_COUNT)]
    return buckets.to_arrow(pa.StructArray.from_arrays(fields, ["bucket", "uses"]))


def _build_subword_bags(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return each text's indices into `buckets` and their frequencies per thousand subwords, including padding."""
    words, subwords = _extract_words_and_subwords(texts)
    bucket_to_index = np.full(_BUCKETS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    indices = bucket_to_index[subwords.values]
    features, counts = _gather_word_rows(
        words, subwords.holding(indices).where(indices >= 0)
    ).counted()
    return (
        features,
        _PER_THOUSAND
        * counts
        / (words.each(subwords.lengths).reduce() + _PADDING)[features.rows],
    )


def _build_bag_structs(texts: pa.Array, buckets: np.ndarray) -> pa.Array:
    features, frequencies = _build_subword_bags(texts, buckets)
    fields = [
        features.to_arrow(),
        features.holding(frequencies.astype(np.float32)).to_arrow(),
    ]
    return pa.StructArray.from_arrays(fields, ["places", "shares"])
