"""Detect benchmark contamination in documents using a word-level Wu-Manber search.

The benchmark is compiled into a search index that is sent to the executors, so documents are scanned without a
shuffle. A benchmark too large for a single index is searched in multiple passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from gatehouse.llm.ragged import Ragged, ranges
from gatehouse.llm.texts import NON_ALPHANUMERIC, Words, map_texts
from gatehouse.llm.wu_manber import Patterns
from gatehouse.store.scratch import materialize

WINDOW_WORDS = 13
MIN_PERCENT = 5

# Maximum benchmark text per search pass. The index uses about eight times as much memory.
MAX_BYTES_PER_PASS = 16 << 20

_MATCH_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    bytes_per_pass: int = MAX_BYTES_PER_PASS,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and `benchmark`, which has `item_id` and `text`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark items are matched
    by their n-grams of `window` words, or in full if they are shorter. These columns are added, replacing any
    with the same name:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `spans`: runs of matched words, as zero-based word offsets from `start` (inclusive) to `end` (exclusive);
    - `items`: the sorted ids of the matched benchmark items, as strings;
    - `contaminated`: whether there are matched words and they make up at least `min_percent` of the total.

    Null document or item text is treated as empty. Items with a null id still match but are not listed, and
    duplicate items are listed once. Rows are evaluated independently, so null or duplicate document ids have no effect.
    """
    matches_df = _find_matches(docs, benchmark, window, min_percent, bytes_per_pass)
    added_cols = ["n_words", "n_hit", "spans", "items", "contaminated"]
    return matches_df.withColumn("row", col("row").dropFields(*added_cols)).select(
        "row.*", *added_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    return (
        _find_matches(docs, benchmark, window, min_percent, MAX_BYTES_PER_PASS)
        .where(~col("contaminated"))
        .select("row.*")
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """An inverted index from distinct n-grams to the benchmark items containing them, grouped by n-gram length."""

    vocabulary: pa.Array
    item_ids: pa.Array
    tables: tuple[tuple[Patterns, Ragged], ...]

    @classmethod
    def build(
        cls, item_ids: pa.Array, texts: pa.Array, window: int
    ) -> "BenchmarkIndex":
        words = Words.split(pc.ascii_lower(texts), NON_ALPHANUMERIC)
        token_ids = words.codes.values
        offsets = words.codes.offsets
        ngram_lengths = np.minimum(words.codes.lengths, window)
        tables = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            item_indices = np.flatnonzero(ngram_lengths == length)
            starts = ranges(
                offsets[item_indices], offsets[item_indices + 1] - length + 1
            )
            # Build n-gram ids one word at a time so identical n-grams get the same id.
            ngram_ids = np.zeros(len(starts.values), np.int64)
            for position in range(length):
                prefix_keys = (
                    ngram_ids * len(words.vocabulary)
                    + token_ids[starts.values + position]
                )
                _, first_indices, ngram_ids = np.unique(
                    prefix_keys, return_index=True, return_inverse=True
                )
            postings = Ragged.of_rows(
                item_indices[starts.rows].astype(np.int32),
                ngram_ids,
                len(first_indices),
            )
            tables.append(
                (
                    Patterns.compile(token_ids, starts.values[first_indices], length),
                    postings,
                )
            )
        return cls(words.vocabulary, item_ids, tuple(tables))

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts), NON_ALPHANUMERIC)
        token_ids = words.each(
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1)
        )
        match_mask = np.zeros(len(token_ids.values), bool)
        item_row_pairs = [np.empty((2, 0), np.int64)]
        for patterns, postings in self.tables:
            starts, ngram_ids = patterns.find(token_ids.values)
            row_indices = np.searchsorted(token_ids.offsets, starts, "right") - 1
            is_within_doc = (
                starts + patterns.length <= token_ids.offsets[row_indices + 1]
            )
            for position in range(patterns.length):
                match_mask[starts[is_within_doc] + position] = True
            row_indices, ngram_ids = np.divmod(
                np.unique((row_indices * len(postings) + ngram_ids)[is_within_doc]),
                len(postings),
            )
            matched_postings = postings.take(ngram_ids)
            item_row_pairs.append(
                np.stack([matched_postings.values, row_indices[matched_postings.rows]])
            )
        matched_items, _ = Ragged.of_rows(
            *np.hstack(item_row_pairs), len(token_ids)
        ).counted()
        fields = [
            token_ids.lengths,
            _mask_to_spans(token_ids.holding(match_mask)),
            matched_items.to_arrow(self.item_ids.take(matched_items.values)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "items"])


def _mask_to_spans(mask: Ragged) -> pa.Array:
    """Convert each row's boolean mask to spans of consecutive true values."""
    continues_span = np.zeros(len(mask.values) + 1, bool)
    continues_span[1:-1] = mask.values[1:] & mask.values[:-1]
    continues_span[mask.offsets] = False
    starts = np.flatnonzero(mask.values & ~continues_span[:-1])
    ends = np.flatnonzero(mask.values & ~continues_span[1:]) + 1
    spans = Ragged(starts, np.searchsorted(starts, mask.offsets))
    row_offsets = mask.offsets[spans.rows]
    return spans.to_arrow(
        pa.StructArray.from_arrays(
            [starts - row_offsets, ends - row_offsets], ["start", "end"]
        )
    )


def _build_indexes(
    benchmark: DataFrame, window: int, bytes_per_pass: int
) -> Iterator[BenchmarkIndex]:
    """Yield an index per batch of up to `bytes_per_pass` bytes, or per oversized item. Always yields at least one."""
    items_df = benchmark.where(isnotnull("text")).select(
        col("item_id").cast("string"), make_valid_utf8("text"), octet_length("text") + 1
    )
    ids, texts, batch_bytes = [], [], 0
    for item_id, text, item_bytes in items_df.toLocalIterator():
        if ids and batch_bytes + item_bytes > bytes_per_pass:
            yield BenchmarkIndex.build(
                pa.array(ids, pa.string()), pa.array(texts, pa.string()), window
            )
            ids, texts, batch_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        batch_bytes += item_bytes
    yield BenchmarkIndex.build(
        pa.array(ids, pa.string()), pa.array(texts, pa.string()), window
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    bytes_per_pass: int,
) -> DataFrame:
    """Compute the `find_contamination` columns, keeping the original document in the `row` struct."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    match_exprs = (
        map_texts("row.text", index.search, _MATCH_SCHEMA)
        for index in _build_indexes(benchmark, window, bytes_per_pass)
    )
    matches_df = (
        docs.select(struct("*").alias("row"))
        .withColumn("found", next(match_exprs))
        .select("row", "found.*")
    )
    for match_expr in match_exprs:
        pass_df = materialize(matches_df).withColumn("found", match_expr)
        spans = _merge_spans(concat("spans", "found.spans"))
        items = concat("items", "found.items")
        matches_df = pass_df.withColumns({"spans": spans, "items": items}).drop("found")

    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    matches_df = matches_df.withColumns(
        {"n_hit": n_hit, "items": sort_array(array_distinct(array_compact("items")))}
    )
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return matches_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(span["start"] <= last_span["end"], merged_spans).otherwise(
            array_append(acc, span)
        )

    return aggregate(
        sort_array(spans),
        array().cast("array<struct<start: bigint, end: bigint>>"),
        merge_or_append,
    )
