"""Token counting with a unigram language model (Kudo, 2018), reusing work across pre-tokens with a common prefix.

The best segmentation of a string's first n bytes does not depend on the remaining bytes. Each task therefore
inserts the distinct pre-tokens of a batch of texts into a trie, runs the Viterbi forward pass once per node, and
reads each pre-token's token count from its terminal node. The trie is built level by level so that it can be
vectorised with numpy. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from gatehouse.llm.ragged import Ragged, find_indices, ranges
from gatehouse.llm.texts import Words, map_texts, encode_utf8

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# A segmentation's weight packs two values: (cost in millionths of a nat) * _COUNT_SPAN + token count.
# Integer weights sum exactly, and the minimum is the most likely segmentation, with ties broken by fewest tokens.
_UNITS_PER_NAT = 10**6
_COUNT_SPAN = 1 << 10

# Longer pre-tokens, such as encoded data, would add single-node levels, so they use a scalar forward pass instead.
_TRIE_DEPTH = 256

# Larger batches benefit more from deduplicating pre-tokens.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary stored as a byte-level automaton. State 0 is the initial state, and edge e leads to state e + 1.

    `edges` holds the sorted values of state * 256 + byte. `weights` holds the weight of the piece ending in each
    state, or -1 if there is none. Out-of-vocabulary bytes become fallback tokens, less likely than any piece.
    """

    edges: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_pieces(cls, log_probabilities: dict[str, float]) -> "UnigramModel":
        fallback_score = min(log_probabilities.values(), default=0.0) - 10
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {
            piece.replace(_SPACE_MARK, " ").encode(): score
            for piece, score in log_probabilities.items()
        }
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: state for state, prefix in enumerate(sorted_prefixes)}
        weights = np.full(len(sorted_prefixes), -1, np.int64)
        for piece, score in pieces.items():
            weights[state_ids[piece]] = round(-score * _UNITS_PER_NAT) * _COUNT_SPAN + 1
        return cls(
            np.array(
                [
                    state_ids[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in sorted_prefixes[1:]
                ]
            ),
            weights,
        )

    def segment(self, pre_tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and token count of the best segmentation of each pre-token."""
        costs, counts = np.divmod(self._through_trie(pre_tokens), _COUNT_SPAN)
        if long_rows := np.flatnonzero(pre_tokens.lengths > _TRIE_DEPTH).tolist():
            transitions = {
                edge: state for state, edge in enumerate(self.edges.tolist(), start=1)
            }
            piece_costs = (self.weights // _COUNT_SPAN).tolist()
            for row in long_rows:
                data = pre_tokens.values[
                    pre_tokens.offsets[row] : pre_tokens.offsets[row + 1]
                ]
                costs[row], counts[row] = _forward_pass(
                    data.tobytes(), transitions, piece_costs
                )
        return costs, counts

    def _through_trie(self, pre_tokens: Ragged) -> np.ndarray:
        """Return the terminal node weight of each pre-token within the trie's depth limit.

        Each node in a level has a forward weight in `best_weights` and a row of partial piece matches, tracked
        by their automaton states and the forward weights of the nodes where they started.
        """
        lengths = pre_tokens.lengths
        terminal_weights = np.zeros(len(pre_tokens), np.int64)
        active_rows = np.flatnonzero(lengths <= _TRIE_DEPTH)
        nodes = np.zeros(len(active_rows), np.int64)
        matches = Ragged(np.zeros(1, np.int64), np.arange(2))
        start_weights = np.zeros(1, np.int64)
        for depth in range(lengths[active_rows].max(initial=0)):
            edge_keys = (
                nodes * 256 + pre_tokens.values[pre_tokens.offsets[active_rows] + depth]
            )
            children, nodes = np.unique(edge_keys, return_inverse=True)
            parents, edge_bytes = np.divmod(children, 256)

            indices = ranges(matches.offsets[parents], matches.offsets[parents + 1])
            states = (
                find_indices(
                    self.edges,
                    matches.values[indices.values] * 256 + edge_bytes[indices.rows],
                )
                + 1
            )
            extended = indices.holding(states).where(states > 0)
            start_weights = start_weights[indices.values[states > 0]]
            weights = self.weights[extended.values]
            candidate_weights = np.where(
                weights >= 0, start_weights + weights, np.iinfo(np.int64).max
            )
            best_weights = extended.holding(candidate_weights).reduce(np.minimum)

            # A new piece can start at any node.
            row_ends = extended.offsets[1:]
            matches = Ragged.of_lengths(
                np.insert(extended.values, row_ends, 0), extended.lengths + 1
            )
            start_weights = np.insert(start_weights, row_ends, best_weights)

            is_terminal = lengths[active_rows] == depth + 1
            terminal_weights[active_rows[is_terminal]] = best_weights[
                nodes[is_terminal]
            ]
            active_rows = active_rows[~is_terminal]
            nodes = nodes[~is_terminal]
        return terminal_weights


def read_pieces(model_file: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece from a SentencePiece model.

    Unigram models store log-probabilities directly. BPE models only store integer ranks, so their probabilities
    are estimated with Zipf's law, and the resulting counts only approximate those of the original tokenizer.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and `log_probability`, replacing any existing columns with those names.

    As in SentencePiece, a space is prepended to the text, and a pre-token is a run of spaces plus the non-space
    characters after it. Ties between segmentations are broken by fewest tokens. Null or empty text has no tokens.
    Only `text` is used, so every row is processed regardless of nulls or duplicates in other columns.
    """
    return_type = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    counts = map_texts("text", partial(_counts, model=model), return_type, _SLICE_BYTES)
    base_df = docs.drop("n_pre_tokens", "n_tokens", "log_probability")
    return base_df.select(struct("*").alias("row"), counts.alias("counts")).select(
        "row.*", "counts.*"
    )


def _counts(texts: pa.Array, model: UnigramModel) -> pa.Array:
    words = _pre_tokenize(texts)
    costs, counts = model.segment(encode_utf8(words.vocabulary))
    fields = [
        words.codes.lengths,
        words.each(counts).reduce(),
        -words.each(costs).reduce() / _UNITS_PER_NAT,
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_pre_tokens", "n_tokens", "log_probability"]
    )


def _pre_tokenize(texts: pa.Array) -> Words:
    utf8 = encode_utf8(pc.replace_substring(texts, _SPACE_MARK, " "))
    non_empty = utf8.lengths > 0
    data = Ragged.of_lengths(
        np.insert(utf8.values, utf8.offsets[:-1][non_empty], ord(" ")),
        utf8.lengths + non_empty,
    )
    is_space = data.values == ord(" ")
    follows_space = np.append(False, is_space)
    follows_space[data.offsets] = False
    starts = np.flatnonzero(is_space & ~follows_space[:-1])
    return Words.cut(
        data.values.tobytes(), Ragged(starts, np.searchsorted(starts, data.offsets))
    )


def _forward_pass(
    data: bytes, transitions: dict[int, int], piece_costs: list[int]
) -> tuple[int, int]:
    """Return the cost and token count of one pre-token. Equivalent to the trie pass along a single branch."""
    best, matches = (0, 0), []
    for byte in data:
        matches.append((0, *best))
        matches = [
            (target, *start)
            for state, *start in matches
            if (target := transitions.get(state * 256 + byte))
        ]
        best = min(
            (cost + piece_costs[state], n + 1)
            for state, cost, n in matches
            if piece_costs[state] >= 0
        )
    return best
