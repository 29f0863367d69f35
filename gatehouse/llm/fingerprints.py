"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Case and whitespace are ignored. Each character k-gram is hashed, and the minimum of every `window` consecutive
hashes is selected along with its position, taking the rightmost on ties. Two texts that share a substring of
`window + k - 1` characters are guaranteed to share a hash from it, and matches shorter than `k` are ignored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
)

from gatehouse.llm.ragged import HASH_MULTIPLIER
from gatehouse.llm.texts import code_points, map_texts
from gatehouse.operators.lookups import lookup

K = 16
WINDOW = 35

_BASE = 0xD6E8FEB86659FD93
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def winnow(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """Return the full text's fingerprint: the selected `hashes` and their zero-based code point `positions`.

    A text shorter than `k` characters is treated as one k-gram, and fewer than `window` k-grams as one window, so
    only null or blank text has an empty fingerprint. A run of one repeated character ties in every window and
    produces one position per window.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")
    return map_texts(
        text,
        partial(_compute_fingerprints, k=k, window=window),
        "hashes array<bigint>, positions array<int>",
    )


def fingerprint_documents(
    docs: DataFrame, k: int = K, window: int = WINDOW
) -> DataFrame:
    """Add or replace the `fingerprint` column. It depends only on `text`, so it is populated for every row."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left_hashes = left["hashes"]
    right_hashes = right["hashes"]
    similarity = try_divide(
        size(array_intersect(left_hashes, right_hashes)),
        size(array_union(left_hashes, right_hashes)),
    )
    return coalesce(similarity, lit(1.0))


def find_duplicate_positions(fingerprinted_docs: DataFrame) -> DataFrame:
    """Return each `doc_id` and `position` whose hash also occurs under a lower id, with its first occurrence.

    A passage shared by many documents produces rows per document, not per pair. Rows with a null id are excluded.
    """
    occurrences = fingerprinted_docs.where(isnotnull("doc_id")).select(
        "doc_id",
        inline(arrays_zip("fingerprint.hashes", "fingerprint.positions")).alias(
            "hash", "position"
        ),
    )
    first_occurrences = occurrences.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("origin")
    )
    return (
        lookup(occurrences, first_occurrences, "hash", "inner")
        .where(col("origin.doc_id") < col("doc_id"))
        .select("doc_id", "position", "origin.*")
        .toDF("doc_id", "position", "origin_id", "origin_position")
    )


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the indices that are the rightmost minimum of at least one sliding window, in ascending order."""
    window = min(window, len(hashes))
    if not window:
        return np.empty(0, np.int64)
    minima, span = hashes, 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    # The selected index only changes when the incoming hash is a minimum or the previous minimum leaves the window.
    selection_changed = hashes[window - 1 :] == minima
    selection_changed[1:] |= minima[1:] != minima[:-1]
    selection_changed[0] = True
    starts = np.flatnonzero(selection_changed)
    return (
        starts
        + window
        - 1
        - sliding_window_view(hashes, window)[starts, ::-1].argmin(axis=1)
    )


class _RollingHash:
    """Karp-Rabin rolling hash modulo 2**64. Uses prefix sums, so the cost is independent of k."""

    def __init__(self, max_length: int):
        self.powers, self.inverses = (
            np.full(max_length, base, np.uint64).cumprod()
            for base in (_BASE, _INVERSE_BASE)
        )

    def of(self, characters: np.ndarray, k: int) -> np.ndarray:
        k = max(min(k, len(characters)), 1)
        prefix_sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum(characters * self.powers[: len(characters)], out=prefix_sums[1:])
        hashes = (prefix_sums[k:] - prefix_sums[:-k]) * self.inverses[
            : len(prefix_sums) - k
        ]
        return ((hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER).view(np.int64)


def _compute_fingerprints(texts: pa.Array, k: int, window: int) -> pa.Array:
    lowercase_texts = pc.utf8_lower(texts).to_pylist()
    rolling_hash = _RollingHash(max(map(len, lowercase_texts), default=0))
    selected_hashes, selected_positions = [], []
    for characters in map(code_points, lowercase_texts):
        non_whitespace_positions = np.flatnonzero(characters > ord(" "))
        hashes = rolling_hash.of(characters[non_whitespace_positions], k)
        selected_indices = rightmost_minima(hashes, window)
        selected_hashes.append(hashes[selected_indices])
        selected_positions.append(
            non_whitespace_positions[selected_indices].astype(np.int32)
        )
    fields = [
        pa.array(selected_hashes, pa.list_(pa.int64())),
        pa.array(selected_positions, pa.list_(pa.int32())),
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])
