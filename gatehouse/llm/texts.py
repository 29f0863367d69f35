"""Helpers for applying NumPy functions to a text column and for vectorized word tokenization."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from gatehouse.llm.ragged import Ragged

# Word separator sets. Non-ASCII characters are always treated as part of a word.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BATCH_BYTES = 2 << 20


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in batches of roughly `slice_bytes` bytes.

    Nulls are treated as empty strings, and invalid UTF-8 is replaced with U+FFFD. A text is never split across
    batches, so task memory scales with the batch size or the longest text, whichever is larger.
    """

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _iter_batches(texts, slice_bytes)]
        )

    return apply_in_batches(make_valid_utf8(coalesce(text, lit(""))))


def encode_utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text as a ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table. This is several times faster than NumPy indexing."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` has one row per text, with indices into the `vocabulary` of distinct words."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split each text into non-empty words on any of the ASCII `separators`."""
        data = encode_utf8(texts)
        in_word = translate_bytes(
            data.values, bytes(code not in separators for code in range(256))
        ).view(bool)
        prev_in_word = np.append(False, in_word)
        prev_in_word[data.offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        row_offsets = np.searchsorted(np.flatnonzero(is_word_start), data.offsets)
        word_bytes = data.values.tobytes().translate(None, separators)
        return cls.cut(
            word_bytes, Ragged(np.flatnonzero(is_word_start[in_word]), row_offsets)
        )

    @classmethod
    def cut(cls, data: bytes, starts: Ragged) -> "Words":
        """Split `data` into words at the byte offsets in `starts`."""
        offsets = pa.py_buffer(np.append(starts.values, len(data)))
        words = pa.LargeStringArray.from_buffers(
            len(starts.values), offsets, pa.py_buffer(data)
        ).dictionary_encode()
        return cls(words.dictionary, starts.holding(words.indices.to_numpy()))

    def each(self, vocabulary_values: np.ndarray | pa.Array) -> Ragged:
        """Look up a value for every word occurrence, given one value per vocabulary entry."""
        return self.codes.holding(np.asarray(vocabulary_values)[self.codes.values])

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _iter_batches(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    boundaries = (
        np.flatnonzero(np.diff(encode_utf8(texts).offsets[:-1] // slice_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts.slice(start, end - start)
