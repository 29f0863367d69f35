"""Test the array helpers against pure Python reference implementations."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, unhex

from gatehouse.llm.ragged import Ragged, ngram_hashes
from gatehouse.llm.texts import NON_ALPHANUMERIC, WHITE_SPACE, Words, map_texts
from tests.llm.support import documents
from tests.support import rows_of

quick = settings(database=None, deadline=None, derandomize=True)
number_lists = st.lists(st.lists(st.integers(1, 3), max_size=8), max_size=6)


def to_ragged(lists: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array(sum(lists, []), np.uint64),
        np.array([len(row) for row in lists], np.int64),
    )


def to_lists(ragged: Ragged) -> list[list]:
    return [
        ragged.values[start:end].tolist() for start, end in pairwise(ragged.offsets)
    ]


@quick
@given(st.lists(st.text("aB1é😀 \n\x0b\x00_ ", max_size=12), min_size=1, max_size=6))
def test_word_split_matches_regex(texts):
    for separators, pattern in {
        WHITE_SPACE: r"[^ \t-\r]+",
        NON_ALPHANUMERIC: r"[0-9A-Za-z\x80-\U0010ffff]+",
    }.items():
        words = Words.split(pa.array(texts).slice(1), separators)
        assert to_lists(words.each(words.vocabulary)) == [
            re.findall(pattern, text) for text in texts[1:]
        ]


@quick
@given(number_lists)
def test_value_counts_and_sums_are_computed_per_row(lists):
    distinct, counts = to_ragged(lists).counted()
    pairs = [
        list(zip(*row))
        for row in zip(to_lists(distinct), to_lists(distinct.holding(counts)))
    ]
    assert pairs == [sorted(Counter(row).items()) for row in lists]
    assert to_ragged(lists).reduce().tolist() == [sum(row) for row in lists]


@quick
@given(number_lists, st.integers(1, 5))
def test_ngram_hashes_match_iff_ngrams_match(lists, n):
    ngrams = [
        tuple(row[start : start + n])
        for row in lists
        if row
        for start in range(max(len(row) - n + 1, 1))
    ]
    hashes = ngram_hashes(to_ragged(lists), n).values.tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_map_texts_preserves_row_order_and_replaces_invalid_utf8(spark):
    docs = documents(
        spark, [None, *("é" * length for length in range(1, 40))]
    ).coalesce(1)
    invalid_utf8 = concat("text", unhex(lit("ff")).cast("string"))
    lengths_df = docs.select(
        "doc_id",
        map_texts(invalid_utf8, pc.utf8_length, "int", slice_bytes=50).alias("length"),
    )
    assert rows_of(lengths_df) == [
        (0, 0),
        *((length, length + 1) for length in range(1, 40)),
    ]
