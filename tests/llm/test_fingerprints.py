"""Tests that winnowing matches its definition and respects its guarantee and noise thresholds."""

from random import Random

import numpy as np
import pytest

from gatehouse.llm.fingerprints import (
    WINDOW,
    K,
    find_duplicate_positions,
    fingerprint_documents,
    likeness,
    rightmost_minima,
    winnow,
)
from tests.llm.support import collect_by_id, documents
from tests.support import rows_of


@pytest.mark.parametrize("window", [1, 2, 5, 8, 35])
def test_selects_rightmost_minimum_of_each_window(window):
    random = np.random.default_rng(window)
    for length in range(80):
        hashes = random.integers(-3, 4, length)
        spans = [
            range(start, min(start + window, length))
            for start in range(max(length - window + 1, 1))
            if length
        ]
        expected = {
            min(span, key=lambda position: (hashes[position], -position))
            for span in spans
        }
        assert rightmost_minima(hashes, window).tolist() == sorted(expected)


@pytest.mark.parametrize(("length", "matches"), [(WINDOW + K - 1, 100), (K - 1, 0)])
def test_long_passages_always_match_and_short_passages_never_match(
    spark, length, matches
):
    random = Random(1)

    def random_string(alphabet: str, size: int) -> str:
        return "".join(random.choices(alphabet, k=size))

    texts = []
    for passage in (random_string("abcdéfgh😀", length) for _ in range(100)):
        texts += [
            random_string(alphabet, random.randint(0, 300))
            + passage
            + random_string(alphabet, 200)
            for alphabet in ("ijklmnopq", "rstuvwxyz")
        ]
    duplicates = rows_of(
        find_duplicate_positions(fingerprint_documents(documents(spark, texts)))
    )
    assert {(doc_id, origin_id) for doc_id, _, origin_id, _ in duplicates} == {
        (2 * i + 1, 2 * i) for i in range(matches)
    }
    assert all(
        texts[doc_id][pos : pos + K] == texts[origin_id][origin_pos : origin_pos + K]
        for doc_id, pos, origin_id, origin_pos in duplicates
    )


def test_case_and_spacing_change_positions_but_not_hashes(spark):
    rows_by_id = collect_by_id(
        documents(spark, ["éabcd", " É a\nbCd"]).select(
            "doc_id", winnow("text", 2, 1).alias("print")
        )
    )
    assert rows_by_id[0]["print"]["hashes"] == rows_by_id[1]["print"]["hashes"]
    assert [rows_by_id[doc_id]["print"]["positions"] for doc_id in (0, 1)] == [
        [0, 1, 2, 3],
        [1, 3, 5, 6],
    ]


def test_likeness_is_jaccard_similarity_of_hashes(spark):
    docs = documents(spark, ["abcab", "abc", None, ""], other=["bcd", "abc", "", "a"])
    similarity_df = docs.select(
        "doc_id",
        likeness(winnow("text", 1, 1), winnow("other", 1, 1)).alias("likeness"),
    )
    assert rows_of(similarity_df) == [(0, 0.5), (1, 1.0), (2, 1.0), (3, 0.0)]


def test_fingerprints_cover_full_text_of_edge_case_rows(odd_docs, no_docs):
    rows_by_id = collect_by_id(fingerprint_documents(odd_docs))
    assert rows_by_id[1]["fingerprint"] == rows_by_id[2]["fingerprint"]
    assert [
        len(rows_by_id[doc_id]["fingerprint"]["hashes"]) for doc_id in (3, 4, 5, 6)
    ] == [0, 0, 0, 1]
    longest_doc = rows_by_id[-(2**63)]
    assert np.diff(
        [0, *longest_doc["fingerprint"]["positions"], len(longest_doc["text"])]
    ).max() < 2 * (WINDOW + K)
    assert find_duplicate_positions(fingerprint_documents(no_docs)).count() == 0
