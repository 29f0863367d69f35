"""Licence notice detection using a paragraph classifier confirmed by template matching.

A logistic regression on sparse word n-grams labels each paragraph with a licence family or `unknown`. Positive
examples are randomly masked templates embedded in background text; `unknown` examples come from a bounded sample of
corpus paragraphs. A held-out set is used to calibrate the model's confidence and its bias towards `unknown`. A
prediction is confirmed if the paragraph contains most of a template from that family, including most of the wording
that distinguishes the template from other families.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gatehouse.llm.licence_templates import HARD_NEGATIVES, TEMPLATES
from gatehouse.llm.ragged import Ragged, find_indices
from gatehouse.llm.texts import NON_ALPHANUMERIC, Words, map_texts
from gatehouse.llm.training import Adam, SparseRows, sample_by_hash, softmax

UNKNOWN = "unknown"
MAX_PARAGRAPHS = 2000
MIN_SIMILARITY = 0.6

# Split on blank lines or lines that end a sentence, so that line-wrapped notices stay in one paragraph.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?][\r \"')]\n)|[ \t\r#*/]*+\n)\s*+"

_MAX_NGRAM_SIZE = 3
_COPIES_PER_TEMPLATE = 40
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Ngrams:
    """Word n-gram vocabulary. Each n-gram is encoded as an integer with word ids as digits, avoiding collisions."""

    words: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Ngrams":
        words = _tokenize(pa.array(texts)).vocabulary.unique()
        return cls(words, np.unique(_encode_ngrams(pa.array(texts), words)[0]))

    def found_in(self, texts: pa.Array) -> Ragged:
        """Return the vocabulary indices of the distinct n-grams present in each text."""
        ngram_ids, rows = _encode_ngrams(texts, self.words)
        indices = find_indices(self.numbers, ngram_ids)
        rows, indices = np.divmod(
            np.unique((rows * len(self.numbers) + indices)[indices >= 0]),
            len(self.numbers),
        )
        return Ragged.of_rows(indices, rows, len(texts))

    def matrix(self, ngram_indices: Ragged) -> SparseRows:
        return SparseRows(ngram_indices, 1.0, len(self.numbers))


@dataclass(frozen=True)
class Templates:
    """N-gram weights summing to 1 per template column: uniform (`evenly`) or inverse family frequency (`by_rarity`)."""

    classes: np.ndarray
    evenly: np.ndarray
    by_rarity: np.ndarray

    @classmethod
    def of(cls, features: SparseRows, classes: np.ndarray) -> "Templates":
        incidence = features.transposed_times(np.eye(len(classes)))
        family_counts = np.count_nonzero(
            incidence @ np.eye(classes.max() + 1)[classes], axis=1, keepdims=True
        )
        rarity_weights = incidence / np.maximum(family_counts, 1)
        return cls(
            classes,
            incidence / incidence.sum(axis=0),
            rarity_weights / rarity_weights.sum(axis=0),
        )

    def similarities(self, paragraphs: SparseRows) -> np.ndarray:
        """Return each paragraph's coverage of each template. A bare or substituted licence name scores low."""
        return np.minimum(
            paragraphs.times(self.evenly), paragraphs.times(self.by_rarity)
        )


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier. `weights` and `bias` have one column per entry in `families`, starting with `unknown`."""

    families: tuple[str, ...]
    ngrams: Ngrams
    weights: np.ndarray
    bias: np.ndarray
    templates: Templates

    def classify(self, paragraphs: pa.Array) -> pa.Array:
        ngram_indices = self.ngrams.found_in(paragraphs)
        probabilities = softmax(
            self.ngrams.matrix(ngram_indices).times(self.weights) + self.bias
        )
        classes = probabilities.argmax(axis=1)
        notice_indices = np.flatnonzero(classes)
        template_scores = self.templates.similarities(
            self.ngrams.matrix(ngram_indices.take(notice_indices))
        )
        similarity = np.zeros(len(paragraphs))
        similarity[notice_indices] = (
            (
                template_scores
                * (self.templates.classes == classes[notice_indices, None])
            )
            .max(axis=1)
            .round(9)
        )
        fields = [
            pa.array(self.families).take(classes),
            probabilities.max(axis=1),
            similarity,
        ]
        return pa.StructArray.from_arrays(
            fields, ["family", "probability", "similarity"]
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = MAX_PARAGRAPHS,
) -> LicenceModel:
    """Train a licence classifier on the templates, using up to `max_paragraphs` corpus paragraphs as negatives.

    Only in-vocabulary n-grams are collected, regardless of paragraph length. Paragraphs similar to a template are
    excluded from the negatives. If `docs` is empty, the model is trained on templates and hard negatives only.
    """
    texts = [text for family in templates.values() for text in family]
    classes = np.repeat(
        np.arange(1, len(templates) + 1), [len(family) for family in templates.values()]
    )
    ngrams = Ngrams.of([*texts, *HARD_NEGATIVES])
    template_matcher = Templates.of(
        ngrams.matrix(ngrams.found_in(pa.array(texts))), classes
    )

    background = _sample_paragraph_ngrams(docs, ngrams, max_paragraphs)
    background = background.take(
        np.flatnonzero(
            template_matcher.similarities(ngrams.matrix(background)).max(axis=1)
            < MIN_SIMILARITY
        )
    )
    negative_texts = ["", *HARD_NEGATIVES]
    examples, labels = _build_training_examples(
        ngrams,
        texts + negative_texts,
        np.append(classes, [0] * len(negative_texts)),
        background,
    )
    train_indices, holdout_indices = (
        np.flatnonzero((np.arange(len(labels)) % 5 == 4) == is_holdout)
        for is_holdout in (False, True)
    )
    weights, bias = _fit_logistic_regression(
        ngrams.matrix(examples.take(train_indices)),
        labels[train_indices],
        len(templates) + 1,
    )
    logit_scale, logit_offset = _calibrate(
        ngrams.matrix(examples.take(holdout_indices)).times(weights) + bias,
        labels[holdout_indices],
    )
    return LicenceModel(
        (UNKNOWN, *templates),
        ngrams,
        weights * logit_scale,
        bias * logit_scale + logit_offset,
        template_matcher,
    )


def find_licence_notices(
    docs: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Scan full texts and return paragraphs not classified as `unknown`, by `doc_id` and zero-based `position`.

    Each row has the `paragraph` text, `family`, `probability`, `similarity` to the family's closest template, and a
    `confirmed` flag based on that similarity. Each paragraph gets one family, with ties going to the first listed.
    Null text yields no paragraphs, duplicate rows yield duplicate notices, and other columns are ignored.
    """
    prediction = map_texts(
        "paragraph",
        model.classify,
        "family string, probability double, similarity double",
    )
    # Filters on a generator's output are not pushed down, so each paragraph is classified only once.
    notices = inline(
        F.filter(array(prediction), lambda result: result["family"] != UNKNOWN)
    )
    return (
        _split_paragraphs(docs)
        .select("*", notices)
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each document's confirmed `families` and the `licence` and `probability` of its top confirmed notice.

    Ties go to the earliest notice. With no confirmed notice, the licence is `unknown` and the probability is null.
    `n_confirmed` and `n_unconfirmed` count the notices. Rows are grouped by `doc_id`, with nulls forming one group.
    """
    is_confirmed = col("confirmed")
    ranking_key = struct("probability", (-col("position")).alias("earliness"), "family")
    summaries = (
        find_licence_notices(docs, model, min_similarity)
        .groupBy(col("doc_id").alias("owner"))
        .agg(
            F.max(when(is_confirmed, ranking_key)).alias("surest"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            count_if(is_confirmed).alias("n_confirmed"),
            count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    doc_ids = docs.select("doc_id").distinct()
    return doc_ids.join(
        summaries, col("doc_id").eqNullSafe(col("owner")), "left"
    ).select(
        "doc_id",
        coalesce("surest.family", lit(UNKNOWN)).alias("licence"),
        "surest.probability",
        coalesce("families", array()).alias("families"),
        *(
            zeroifnull(col_name).alias(col_name)
            for col_name in ("n_confirmed", "n_unconfirmed")
        ),
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        posexplode(split("text", _PARAGRAPH_END_PATTERN)).alias(
            "position", "paragraph"
        ),
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split into lowercase words, normalize "licence" spellings, and map digits to 0 to match across versions."""
    words = Words.split(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    normalized_vocabulary = pc.replace_substring(words.vocabulary, "licenc", "licens")
    return Words(
        pc.replace_substring_regex(normalized_vocabulary, "[0-9]", "0"), words.codes
    )


def _encode_ngrams(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer id and row index of every n-gram whose words are all in `vocabulary`."""
    words = _tokenize(texts)
    word_ids = words.each(
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
    )
    positions = np.flatnonzero(word_ids.values)
    rows = np.searchsorted(word_ids.offsets, positions, "right") - 1
    ngram_ids = np.zeros(len(positions), np.int64)
    ngrams_by_size = []
    for _ in range(_MAX_NGRAM_SIZE):
        can_extend = (positions < word_ids.offsets[rows + 1]) & (
            word_ids.values.take(positions, mode="clip") > 0
        )
        positions = positions[can_extend]
        rows = rows[can_extend]
        ngram_ids = (
            ngram_ids[can_extend] * (len(vocabulary) + 1) + word_ids.values[positions]
        )
        ngrams_by_size.append(np.stack([ngram_ids, rows]))
        positions = positions + 1
    return tuple(np.hstack(ngrams_by_size))


def _sample_paragraph_ngrams(
    docs: DataFrame, ngrams: Ngrams, max_paragraphs: int
) -> Ragged:
    """Sample up to `max_paragraphs` documents by hash, then as many of their paragraphs, and return the n-grams."""
    sampled_docs = sample_by_hash(
        docs.select("doc_id", "text"), xxhash64("doc_id", "text"), max_paragraphs
    )
    sample_key = xxhash64("doc_id", "position", "paragraph").alias("lot")
    sampled_paragraphs = (
        _split_paragraphs(sampled_docs)
        .select(sample_key, "paragraph")
        .orderBy("lot")
        .limit(max_paragraphs)
    )
    ngram_indices = map_texts(
        "paragraph", lambda texts: ngrams.found_in(texts).to_arrow(), "array<bigint>"
    )
    return Ragged.of_arrow(
        sampled_paragraphs.select("lot", ngram_indices.alias("found"))
        .toArrow()
        .sort_by("lot")["found"]
    )


def _build_training_examples(
    ngrams: Ngrams, texts: list[str], classes: np.ndarray, background: Ragged
) -> tuple[Ragged, np.ndarray]:
    """Label background paragraphs and masked copies of each text, mixing half the copies with background text."""
    rng = np.random.default_rng(0)
    masked_texts = [
        _mask_random_words(text, rng)
        for text in texts
        for _ in range(_COPIES_PER_TEMPLATE)
    ]
    augmented = ngrams.found_in(pa.array(masked_texts))
    mixed_indices = np.arange(0, len(augmented) if len(background) else 0, 2)
    contexts = background.take(
        rng.integers(max(len(background), 1), size=len(mixed_indices))
    )
    values = np.concatenate([augmented.values, contexts.values, background.values])
    rows = np.concatenate(
        [augmented.rows, mixed_indices[contexts.rows], len(augmented) + background.rows]
    )
    examples, _ = Ragged.of_rows(
        values, rows, len(augmented) + len(background)
    ).counted()
    return examples, np.append(
        np.repeat(classes, _COPIES_PER_TEMPLATE), np.zeros(len(background), int)
    )


def _mask_random_words(text: str, rng: np.random.Generator) -> str:
    """Replace up to 20% of the words with an out-of-vocabulary token."""
    words = text.split()
    masked_indices = rng.choice(
        len(words), rng.integers(len(words) // 5 + 1), replace=False
    )
    return " ".join(
        "\N{REPLACEMENT CHARACTER}" if index in masked_indices else word
        for index, word in enumerate(words)
    )


def _fit_logistic_regression(
    features: SparseRows, labels: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((features.width, n_classes))
    bias = np.zeros(n_classes)
    targets = np.eye(n_classes)[labels]
    weight_optimizer = Adam(weights, _LEARNING_RATE)
    bias_optimizer = Adam(bias, _LEARNING_RATE)
    for _ in range(_TRAINING_STEPS):
        error = (softmax(features.times(weights) + bias) - targets) / len(labels)
        weight_optimizer.step(
            features.transposed_times(error) + _WEIGHT_DECAY * weights
        )
        bias_optimizer.step(error.sum(axis=0))
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and `unknown` logit offset that minimize cross-entropy on held-out examples.

    Targets are smoothed as in Platt scaling, so a perfectly classified sample does not cause overconfidence.
    """
    one_hot = np.eye(logits.shape[1])
    smoothed_targets = (one_hot[labels] * len(labels) + 1) / (
        len(labels) + len(one_hot)
    )
    param_grid = product(
        np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17)[:, None] * one_hot[0]
    )
    return min(
        param_grid,
        key=lambda params: -(
            smoothed_targets * np.log(softmax(logits * params[0] + params[1]) + 1e-300)
        ).sum(),
    )
