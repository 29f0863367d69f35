"""Tests for training, scoring and edge-case handling in the quality and toxicity classifiers."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod

from gatehouse.llm.additive_model import AdditiveModel
from gatehouse.llm.quality import (
    drop_low_quality_documents,
    fit_quality,
    measures,
    score_quality,
)
from gatehouse.llm.toxicity import fit_toxicity, score_toxicity
from gatehouse.llm.training import sample_labelled_documents
from tests.llm.support import collect_by_id, documents, random_prose
from tests.support import make_dataframe, rows_of

# Invented words used as placeholders for insults in these tests.
INSULTS = ["snarkwit", "grumblox", "vexwombat"]


def junk(random: Random) -> str:
    """Generate low-quality text by corrupting random prose."""
    corrupt_word = random.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 9,
        ]
    )
    return " ".join(
        map(corrupt_word, random_prose(random, random.randint(2, 9)).split())
    )


def random_toxic_text(random: Random, insults: list[str]) -> str:
    return " ".join(
        f"{random_prose(random, 3)} {random.choice(insults)}"
        for _ in range(random.randint(1, 4))
    )


def train_classifier(spark, fit, make_positive, make_negative):
    random = Random(1)
    docs = documents(
        spark,
        [
            make_text(random)
            for _ in range(150)
            for make_text in (make_negative, make_positive)
        ],
        label=[0, 1] * 150,
    )
    return fit(docs, docs)


def clean(random: Random) -> str:
    return random_prose(random, random.randint(1, 20))


@pytest.fixture(scope="module")
def quality_model(spark):
    return train_classifier(spark, fit_quality, clean, junk)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return train_classifier(
        spark, fit_toxicity, lambda random: random_toxic_text(random, INSULTS), clean
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], pairs=n_pairs)
        for n_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        main_effects_model.probabilities(features[3000:]).round() == labels[3000:]
    ).mean() < 0.6
    assert (
        pairwise_model.probabilities(features[3000:]).round() == labels[3000:]
    ).mean() > 0.97


def test_additive_model_fits_non_monotonic_function():
    features = np.linspace(0, 3, 600)[:, None]
    model = AdditiveModel.fit(
        features, ((features[:, 0] > 1) & (features[:, 0] < 2)).astype(int)
    )
    assert model.probabilities(
        np.array([[-9], [0.9], [1.1], [1.9], [2.1], [9]])
    ).round().tolist() == [0, 0, 1, 1, 0, 0]


def test_quality_features_match_hand_computed_values():
    features = measures(pa.array(["", "Go go é\n12 #!\n12 #!"]))
    expected = {
        "capitals": 1 / 19,
        "stuttered_words": 1 / 7,
        "repeated_words": 3 / 7,
        "repeated_lines": 1 / 3,
    }
    expected |= {
        "words_without_letters": 4 / 7,
        "finished_lines": 2 / 3,
        "symbols": 2 / 19,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] for values in features.values())


def test_drops_unseen_low_quality_text_even_with_clean_prefix(spark, quality_model):
    random = Random(2)
    texts = [make_text(random) for _ in range(50) for make_text in (clean, junk)]
    texts.append(
        clean(random)
        + " "
        + " ".join(f"{word}###" for word in random_prose(random, 400).split())
    )
    assert sorted(
        collect_by_id(
            drop_low_quality_documents(documents(spark, texts), quality_model)
        )
    ) == list(range(0, 100, 2))


def test_detects_unseen_misspellings_via_shared_ngrams(toxicity_model):
    random = Random(3)
    misspelled = [
        random_toxic_text(random, ["snarkwitt", "GRUMBL0X", "vexxwombat"])
        for _ in range(50)
    ]
    assert (toxicity_model.probabilities(pa.array(misspelled)) >= 0.3).all()
    assert (
        toxicity_model.probabilities(pa.array([clean(random) for _ in range(200)]))
        < 0.3
    ).all()


def test_flags_single_insult_and_weights_incidental_ngrams_by_frequency(toxicity_model):
    assert (toxicity_model.probabilities(pa.array(INSULTS)) >= 0.3).all()
    baseline_score, single_score, repeated_score = toxicity_model.probabilities(
        pa.array(["", "dark", "dark " * 100])
    )
    assert single_score - baseline_score < (repeated_score - baseline_score) / 2


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, ["text"] * 50)
    labels = [(0, 0), (0, 1), (1, None), (2, 7), (99, 1), (None, 1)]
    assert rows_of(
        sample_labelled_documents(
            docs, make_dataframe(spark, labels, doc_id="bigint", label="int"), 9
        )
    ) == [(0, 1, "text")]
    assert (
        sample_labelled_documents(
            docs.union(docs), docs.withColumn("label", lit(1)), 9
        ).count()
        == 9
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_fit_and_score_handle_edge_case_rows(odd_docs, no_docs, fit, score):
    model = fit(odd_docs, odd_docs.withColumn("label", pmod("doc_id", lit(2))))
    scored_df = score(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    assert [0 <= value <= 1 for (value,) in rows_of(scored_df, "score")] == [
        True
    ] * odd_docs.count()
    assert collect_by_id(scored_df)[3]["score"] == collect_by_id(scored_df)[4]["score"]
    assert score(no_docs, model).toArrow().num_rows == 0


@pytest.mark.parametrize(
    ("fit", "score", "verdict"),
    [(fit_quality, score_quality, 1), (fit_toxicity, score_toxicity, 0)],
)
def test_model_trained_without_labels_flags_no_documents(
    odd_docs, no_docs, fit, score, verdict
):
    model = fit(no_docs, no_docs.withColumn("label", lit(1)))
    assert set(rows_of(score(odd_docs, model), "predicted")) == {(verdict,)}
