"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gatehouse.llm import jaccard_join
from gatehouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from gatehouse.llm.token_groups import Group, compute_link_matrix
from tests.llm.support import documents, words
from tests.support import rows_of


def brute_force_jaccard_join(
    texts: list[str], n: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    component_ids, link_counts = list(range(len(texts))), Counter()
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            link_counts.update([left_id, right_id])
            min_id, max_id = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles), component_ids[doc_id], link_counts[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_corpus(seed: int) -> list[str]:
    """Generate a large near-threshold cluster, a long chain, shared boilerplate, duplicates and very short texts."""
    random = Random(seed)
    base_words = words(random, 120)
    chain = words(random, 400)
    boilerplate = words(random, 60)

    def perturb(text: list[str]) -> list[str]:
        return [
            word if random.random() > 0.012 else words(random, 1)[0] for word in text
        ]

    texts = [perturb(base_words) for _ in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        words(random, random.choice([1, 3, 5, 8, 200])) + boilerplate for _ in range(80)
    ]
    texts += [words(random, random.randint(0, 6)) for _ in range(60)]
    texts += [
        [word.upper() for word in text] for text in random.choices(texts, k=40)
    ] + random.choices(texts, k=40)
    random.shuffle(texts)
    return [random.choice([" ", "\n", " \t"]).join(text) for text in texts]


@pytest.mark.parametrize(
    ("n", "percent", "group_sets"),
    [(4, 85, 256), (5, 80, 7), (1, 50, 3), (2, 100, 256)],
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, group_sets):
    texts = make_corpus(n)
    components_df = jaccard_components(
        documents(spark, texts), n, percent / 100, group_sets
    )
    assert rows_of(components_df) == brute_force_jaccard_join(texts, n, percent)


@pytest.fixture
def searched_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate group pairs in each search pass of the join."""
    original_links = jaccard_join._links
    pair_counts = []

    def links_spy(groups, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_links(groups, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("n", "percent", "group_sets"), [(5, 80, 7), (4, 90, 3), (1, 50, 2)]
)
def test_components_match_brute_force_when_large_clusters_are_connected_first(
    spark, searched_pairs, n, percent, group_sets
):
    texts = make_corpus(n) + make_corpus(n + 10)
    components_df = jaccard_components(
        documents(spark, texts), n, percent / 100, group_sets, count_links=False
    )
    assert rows_of(components_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, n, percent)
    ]
    assert len(searched_pairs) == 2


def test_large_cluster_is_connected_with_few_comparisons_per_group(
    spark, searched_pairs
):
    random = Random(0)
    base_words = words(random, 200)
    texts = [
        " ".join([*base_words[: i % 200], f"w{i}", *base_words[i % 200 :]])
        for i in range(1600)
    ]
    components_df = jaccard_components(
        documents(spark, texts), group_sets=8, count_links=False
    )
    assert set(rows_of(components_df, "component_id")) == {(0,)}
    assert sum(searched_pairs) < 10 * len(texts) / 8


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in zip("aabb", (100, 85, 100, 84))
    ]
    assert rows_of(
        jaccard_components(documents(spark, texts), 1, 0.85), "component_id"
    ) == [(0,), (0,), (2,), (3,)]


def test_group_is_pruned_when_token_union_rules_out_all_queries():
    queries = Group(
        np.array([[0, 0, 10, 1]]), np.arange(10), np.full((10, 1), 128, np.uint8)
    )
    group_without_bitmap = Group(np.array([[1, 1, 10, 1]]), np.arange(3, 13), None)
    assert not compute_link_matrix(queries, group_without_bitmap, Fraction(4, 5)).any()
    with pytest.raises(TypeError):
        compute_link_matrix(queries, group_without_bitmap, Fraction(7, 10))


def test_returns_one_result_per_edge_case_row(odd_docs):
    assert rows_of(
        jaccard_components(odd_docs), "doc_id", "component_id", "n_links"
    ) == [
        *[(None, None, 0)] * 2,
        (-(2**63), -(2**63), 0),
        *[(1, 1, 2), (1, 1, 2), (2, 1, 2)],
        *((doc_id, doc_id, 0) for doc_id in (3, 4, 5, 6, 2**63 - 1)),
    ]


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(
    odd_docs, no_docs
):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        2**63 - 1,
    ]
    assert drop_near_duplicates(no_docs).count() == 0
