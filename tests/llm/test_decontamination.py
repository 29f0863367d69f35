"""Tests for benchmark contamination detection against a brute-force reference."""

import re
from random import Random

import numpy as np
import pytest

from gatehouse.llm.decontamination import drop_contaminated, find_contamination
from gatehouse.llm.wu_manber import Patterns
from tests.llm.support import collect_by_id, documents, edge_case_rows
from tests.support import make_dataframe, rows_of


def benchmark(spark, *items: tuple):
    return make_dataframe(spark, list(items), item_id="bigint", text="string")


def brute_force_matches(
    text: str, items: list[str], window: int
) -> tuple[set[int], list[str]]:
    words = re.findall(r"\w+", text.lower())
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(
        re.findall(r"\w+", item.lower()) for item in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(str(item_id))
    return matched_positions, sorted(matched_item_ids)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force(spark, pass_bytes):
    random = Random(1)

    def make_text(length: int) -> str:
        return "".join(
            random.choice("abcC") + random.choice([" ", ", ", "\n"])
            for _ in range(length)
        )

    items = [make_text(random.randint(4, 14)) for _ in range(40)] + [
        "",
        "?",
        "z",
        "y z",
        "a a a",
    ]
    texts = [make_text(random.choice([0, 3, 9, 40, 900])) for _ in range(200)] + [
        "Z",
        "y",
        "z y z",
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, *enumerate(items)), 7, 5, pass_bytes
    )
    for doc_id, row in collect_by_id(result_df).items():
        expected_positions, expected_item_ids = brute_force_matches(
            texts[doc_id], items, 7
        )
        assert [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ] == sorted(expected_positions)
        assert all(span["end"] not in expected_positions for span in row["spans"])
        assert (row["n_hit"], row["items"]) == (
            len(expected_positions),
            expected_item_ids,
        )


def test_shift_table_skips_most_positions_in_unrelated_text():
    random = np.random.default_rng(0)
    pattern_tokens = random.integers(1000, size=2000)
    text_tokens = random.integers(1000, size=50_000)
    text_tokens[250:263] = pattern_tokens[7:20]
    patterns = Patterns.compile(pattern_tokens, np.arange(1988), 13)
    assert len(patterns.stops(text_tokens)) < len(text_tokens) / 50
    assert [indices.tolist() for indices in patterns.find(text_tokens)] == [[250], [7]]


def test_contamination_requires_five_percent_overlap_and_thirteen_word_match(spark):
    item_words = [f"w{i}" for i in range(20)]
    word_lists = [
        item_words[:13] + ["x"] * 247,
        item_words[:13] + ["x"] * 248,
        item_words[:12],
        item_words[12:],
    ]
    docs = documents(spark, [" ".join(doc_words) for doc_words in word_lists]).coalesce(
        1
    )
    assert sorted(
        collect_by_id(
            drop_contaminated(docs, benchmark(spark, (1, " ".join(item_words))))
        )
    ) == [1, 2, 3]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, no_docs):
    normal_text = edge_case_rows()[0][1]
    benchmark_df = benchmark(
        spark,
        (10, normal_text),
        (9, normal_text),
        (9, normal_text),
        (8, None),
        (None, "漢字"),
    )
    result_df = find_contamination(odd_docs, benchmark_df)
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    expected = [
        (None, ["10", "9"]),
        (1, ["10", "9"]),
        (1, ["10", "9"]),
        (2, ["10", "9"]),
        (6, []),
    ]
    assert rows_of(result_df.where("contaminated"), "doc_id", "items") == expected
    assert drop_contaminated(odd_docs, benchmark_df).dtypes == odd_docs.dtypes
    assert drop_contaminated(odd_docs, benchmark(spark)).count() == odd_docs.count()
    assert drop_contaminated(no_docs, benchmark_df).count() == 0
