"""Token-group matrix encoding and Jaccard similarity search between groups of token sets.

A group is stored as the sorted union of its members' tokens, plus a bitmap with one bit per (token, member) pair.
The union gives an upper bound on any member's overlap with a query, so most groups are pruned without reading
their bitmaps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatehouse.llm.ragged import find_indices

PACKED_SCHEMA = "tokens array<bigint>, bits binary"
LINKS_SCHEMA = "set_id bigint, node bigint, root bigint, links bigint"

# Maximum number of tokens whose bitmap rows are unpacked at once.
_TOKENS_PER_PRODUCT = 8192


def pack(groups: pa.Array) -> pa.Array:
    """Encode each group of token sets as its token union and a membership bitmap."""
    unions, bitmaps = [], []
    for token_sets in groups:
        member_indices = pc.list_parent_indices(token_sets.values).to_numpy()
        union, token_indices = np.unique(
            token_sets.values.flatten().to_numpy(), return_inverse=True
        )
        bits = np.zeros((len(union), (len(token_sets) + 7) // 8), np.uint8)
        np.add.at(
            bits,
            (token_indices, member_indices // 8),
            (128 >> member_indices % 8).astype(np.uint8),
        )
        unions.append(union)
        bitmaps.append(bits.tobytes())
    fields = [pa.array(unions, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())]
    return pa.StructArray.from_arrays(fields, ["tokens", "bits"])


@dataclass(frozen=True)
class Group:
    """Packed token sets. `members` has one (set id, node, size, copies) row per set; `bits` has one row per token."""

    members: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_arrow(cls, group: pa.StructScalar) -> "Group":
        tokens = group["tokens"].values.to_numpy()
        bits = np.frombuffer(group["bits"].as_buffer(), np.uint8).reshape(
            len(tokens), -1
        )
        return cls(np.column_stack(group["members"].values.flatten()), tokens, bits)

    @property
    def nodes(self) -> np.ndarray:
        return self.members[:, 1]

    @property
    def sizes(self) -> np.ndarray:
        return self.members[:, 2]

    @property
    def copies(self) -> np.ndarray:
        return self.members[:, 3]

    def holders(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield chunks of the binary token-by-member matrix for the given indices into `tokens`."""
        for start in range(0, len(indices), _TOKENS_PER_PRODUCT):
            yield np.unpackbits(
                self.bits[indices[start : start + _TOKENS_PER_PRODUCT]],
                axis=1,
                count=len(self.members),
            )


def compute_link_matrix(
    queries: Group, group: Group, threshold: Fraction
) -> np.ndarray:
    """Return a boolean query-by-member matrix marking the pairs whose Jaccard similarity meets the threshold."""
    linked = np.zeros((len(queries.members), len(group.members)), bool)
    indices = find_indices(group.tokens, queries.tokens)
    query_indices = np.flatnonzero(indices >= 0)
    group_indices = indices[indices >= 0]

    overlap_bound = sum(
        query_bits.sum(axis=0, dtype=np.int64)
        for query_bits in queries.holders(query_indices)
    )
    is_candidate = (
        overlap_bound * threshold.denominator >= queries.sizes * threshold.numerator
    )
    if not is_candidate.any():
        return linked

    overlap = sum(
        (
            query_bits[:, is_candidate].T.astype(np.float32)
            @ member_bits.astype(np.float32)
        ).astype(np.int64)
        for query_bits, member_bits in zip(
            queries.holders(query_indices), group.holders(group_indices)
        )
    )
    union_sizes = queries.sizes[is_candidate, None] + group.sizes - overlap
    linked[is_candidate] = (
        overlap * threshold.denominator >= union_sizes * threshold.numerator
    )
    return linked


def search(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare `queries` with `group` in each input row and emit one `LINKS_SCHEMA` row per linked set.

    Individual links are not emitted. Each set reports its linked document count and the minimum node id reachable
    within the two groups, which is enough to preserve connected components.
    """
    for batch in batches:
        link_rows = [np.empty((0, 4), np.int64)]
        for queries, group in zip(
            map(Group.of_arrow, batch["queries"]), map(Group.of_arrow, batch["group"])
        ):
            linked = compute_link_matrix(queries, group, threshold)
            is_same_group = np.array_equal(queries.members, group.members)
            if is_same_group:
                np.fill_diagonal(linked, False)
            if linked.any():
                query_roots, member_roots = _propagate_min_labels(
                    linked, queries.nodes, group.nodes
                )
                link_rows.append(
                    _build_link_rows(queries, query_roots, linked @ group.copies)
                )
                if not is_same_group:
                    link_rows.append(
                        _build_link_rows(group, member_roots, queries.copies @ linked)
                    )
        yield pa.record_batch(
            list(np.concatenate(link_rows).T), ["set_id", "node", "root", "links"]
        )


def _propagate_min_labels(
    linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        right = np.minimum(right, np.where(linked, left[:, None], right).min(axis=0))
        next_left = np.minimum(left, np.where(linked, right, left[:, None]).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _build_link_rows(
    group: Group, roots: np.ndarray, link_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack([group.members[:, :2], roots, link_counts])[link_counts > 0]
