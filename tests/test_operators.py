"""Test the generic operators against plain Python reference implementations on small random inputs."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, least, length

from gatehouse.functions.times import MINUTE, SECOND, utc
from gatehouse.operators.graphs import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from gatehouse.operators.hierarchy import ancestors, paths_to_root, subtree_totals
from gatehouse.operators.intervals import find_overlapping_pairs
from gatehouse.operators.itemsets import find_frequent_itemsets
from gatehouse.operators.quantiles import (
    exact_medians,
    percentile_rank,
    values_at_ranks,
)
from gatehouse.operators.sequences import (
    rolling_counts,
    with_next_match,
    with_neighbours,
    with_running_totals,
)
from gatehouse.reports.movement import gate_flow_rank
from tests.support import make_dataframe, query, rows_of

EVENT_COLUMNS = {"key": "bigint", "event_ts": "timestamp", "id": "string"}


@pytest.fixture(params=["spark", "crowded_spark"])
def session(request):
    """Run each test twice: with no skewed keys, and with the most frequent key treated as skewed."""
    return request.getfixturevalue(request.param)


def events(seed: int, count: int = 600) -> list[tuple]:
    """Generate sorted events spanning the Unix epoch, with tied timestamps and long gaps. About half have key 0."""
    rng, start = Random(seed), utc("1969-12-31 23:55")
    timestamps = (
        start + rng.choice([1, 1, 500]) * rng.randrange(600) * SECOND
        for _ in range(count)
    )
    return sorted(
        (rng.choice([0, rng.randrange(20)]), ts, f"e{n}")
        for n, ts in enumerate(timestamps)
    )


def test_with_neighbours_deduplicates_and_returns_adjacent_rows_per_key(session):
    rows = events(1)
    neighbours_df = with_neighbours(
        make_dataframe(session, rows + rows[::3], **EVENT_COLUMNS), ["key"], ["id"]
    )
    previous_ids = {b[2]: a[2] for a, b in pairwise(rows) if a[0] == b[0]}
    next_ids = {earlier: later for later, earlier in previous_ids.items()}
    actual_df = neighbours_df.select(
        "id", col("previous.id").alias("before"), col("next.id").alias("after")
    )
    assert rows_of(actual_df) == sorted(
        (event_id, previous_ids.get(event_id), next_ids.get(event_id))
        for *_, event_id in rows
    )


def test_next_match_is_strictly_later_and_within_max_gap(session):
    rows = events(2)
    candidates = events(3)
    max_gap = 15 * SECOND
    matched_df = with_next_match(
        make_dataframe(session, rows, **EVENT_COLUMNS),
        make_dataframe(session, candidates * 2, **EVENT_COLUMNS),
        ["key"],
        max_gap,
        "first",
        ["id"],
    )
    expected = {
        event_id: next(
            (
                match_id
                for k, match_ts, match_id in candidates
                if k == key and ts < match_ts <= ts + max_gap
            ),
            None,
        )
        for key, ts, event_id in rows
    }
    assert rows_of(matched_df.select("id", col("first.id").alias("first"))) == sorted(
        expected.items()
    )


def test_rolling_counts_include_ties_and_exclude_window_start(session):
    rows = events(4)
    expected = {
        (
            key,
            ts,
            sum(k == key and ts - MINUTE < other_ts <= ts for k, other_ts, _ in rows),
        )
        for key, ts, _ in rows
    }
    assert rows_of(
        rolling_counts(
            make_dataframe(session, rows, **EVENT_COLUMNS), ["key"], MINUTE, "load"
        )
    ) == sorted(expected)


def test_running_totals_accumulate_across_minute_boundaries(session):
    rows = events(5)
    totals_df = with_running_totals(
        make_dataframe(session, rows, **EVENT_COLUMNS),
        ["key"],
        ["event_ts", "id"],
        {"sum": length("id")},
    )
    expected = []
    for key in range(20):
        event_ids = [event_id for k, _, event_id in rows if k == key]
        expected += zip(event_ids, accumulate(map(len, event_ids)), strict=True)
    assert rows_of(totals_df, "id", "sum") == sorted(expected)


def test_order_statistics_are_exact(session):
    rng, groups = Random(6), defaultdict(list)
    for _ in range(3000):
        value = rng.choice(
            [
                0,
                7,
                rng.randint(-50, 50),
                2**60 + rng.randrange(99),
                -rng.getrandbits(62),
            ]
        )
        groups[rng.choice([0, None, rng.randrange(60)])].append(value)
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    df = make_dataframe(session, rows, key="bigint", amount="bigint")
    percentiles_df = values_at_ranks(
        df, ["key"], "amount", {"p1": percentile_rank(1), "p90": percentile_rank(90)}
    )
    assert {key: percentiles for key, *percentiles in rows_of(percentiles_df)} == {
        key: [
            sorted(values)[(len(values) * percent + 99) // 100 - 1]
            for percent in (1, 90)
        ]
        for key, values in groups.items()
    }
    medians = dict(rows_of(exact_medians(df, ["key"], "amount", "median")))
    assert medians == pytest.approx(
        {key: median(values) for key, values in groups.items()}, rel=1e-15
    )


@pytest.mark.parametrize("crowded_cell", [3, 500])
def test_overlapping_pairs_are_found_once(spark, crowded_cell):
    rng = Random(7)
    starts = [rng.randint(-60, 60) for _ in range(150)]
    rows = [
        (n % 3, n, start, start + rng.choice([-1, 0, 1, 5, 90]))
        for n, start in enumerate(starts)
    ]
    rows.append((0, 999, -(2**63), 2**63 - 1))
    intervals_df = make_dataframe(
        spark, rows, key="bigint", name="bigint", low="bigint", high="bigint"
    )
    pairs_df = find_overlapping_pairs(
        intervals_df, "key", "name", "low", "high", crowded_cell
    )
    name_cols = ("earlier.name", "later.name")
    assert rows_of(pairs_df.select(least(*name_cols), greatest(*name_cols))) == [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]


@pytest.mark.parametrize("wide_basket", [3, 64])
def test_frequent_itemsets_are_exact_with_wide_baskets(spark, wide_basket):
    rng = Random(8)
    baskets = [
        sorted(rng.sample(range(16), rng.choice([1, 2, 3, 5, 7]))) for _ in range(60)
    ] + [range(16)] * 2
    support = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        make_dataframe(spark, basket_items, basket="bigint", item="bigint"),
        4,
        wide_basket,
    )
    assert rows_of(itemsets_df, "items", "support", "item_support") == sorted(
        (list(items), count, max(support[item,] for item in items))
        for items, count in support.items()
        if len(items) > 1 and count >= 4
    )


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a parent map with a deep chain, a long cycle with a tail, a self-loop, an orphan and random links."""
    rng = Random(9)
    random_parents = {
        node: rng.choice([None, *range(200, 290)]) for node in range(200, 280)
    }
    chain = {node: node - 1 for node in (*range(1, 70), *range(101, 131))}
    return {0: None, 100: 110, 150: 150, 151: 999, 152: 151} | chain | random_parents


def ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_paths_to_root_handles_roots_orphans_and_cycles(spark, parents):
    expected = []
    for node in sorted(parents):
        path = ancestor_path(parents, node)
        status = (
            "looped"
            if parents[path[-1]] in parents
            else "rooted" if parents[path[-1]] is None else "orphaned"
        )
        expected.append((node, status, None if status == "looped" else path[::-1]))
    assert (
        rows_of(
            paths_to_root(
                make_dataframe(
                    spark, list(parents.items()), node="bigint", parent="bigint"
                )
            )
        )
        == expected
    )


def test_subtree_totals_count_each_node_once(spark, parents):
    nodes_df = make_dataframe(
        spark, list(parents.items()), node="bigint", parent="bigint"
    ).withColumn("amount", col("node") - 9)
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(ancestor_path(parents, node), node - 9))
    assert rows_of(
        subtree_totals(nodes_df, ["amount"]), "node", "subtree_amount"
    ) == sorted(totals.items())


def test_ancestors_include_self_and_missing_parent(spark, parents):
    paths = {node: ancestor_path(parents, node) for node in parents}
    expected = {
        (node, ancestor)
        for node, path in paths.items()
        for ancestor in (*path, parents[path[-1]])
        if ancestor is not None
    }
    assert rows_of(
        ancestors(
            make_dataframe(spark, list(parents.items()), node="bigint", parent="bigint")
        )
    ) == sorted(expected)


def test_connected_components_of_long_chains_and_stars(spark):
    nodes = Random(10).sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    components_df = connected_components(
        make_dataframe(spark, edges, source="bigint", target="bigint")
    )
    assert rows_of(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


def test_earliest_arrivals_follow_only_time_respecting_paths(spark):
    contacts = [
        (0, 1, 5),
        (0, 1, 9),
        (0, 2, 6),
        (2, 1, 7),
        (1, 3, 8),
        (1, 4, 7),
        (3, 5, 10),
        (3, 6, 2),
    ]
    arrivals_df = earliest_arrivals(
        make_dataframe(spark, contacts, source="bigint", target="bigint", at="bigint"),
        make_dataframe(spark, [(0, 5)], node="bigint", reached_at="bigint"),
        max_hops=3,
    )
    assert rows_of(arrivals_df, "node", "hops", "reached_at") == [
        (0, 0, 5),
        (1, 1, 7),
        (2, 1, 6),
        (3, 3, 8),
    ]


def exact_pagerank(edges: list[tuple]) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, ranks / len(nodes), strict=True))


def test_page_rank_converges_with_directed_cycles_and_dangling_nodes(session):
    edges = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (3, 0, 1),
        (4, 0, 9),
        (4, 5, 1),
        (6, 0, 1),
        (7, 7, 2),
        (7, 4, 1),
    ]
    edges += [(4, 6, 1), (4, 8, 1)]
    ranks_df = page_rank(
        make_dataframe(
            session, edges, source="bigint", target="bigint", weight="bigint"
        )
    )
    assert dict(rows_of(ranks_df)) == pytest.approx(exact_pagerank(edges), rel=1e-3)


def test_gate_flow_rank_matches_page_rank_of_gate_moves(spark, medium_dir):
    edges = query(
        medium_dir, "SELECT from_gate, to_gate, count(*) FROM gate_move GROUP BY ALL"
    )
    assert rows_of(gate_flow_rank(spark, medium_dir)) == [
        (
            gate,
            sum(moves for _, to_gate, moves in edges if to_gate == gate),
            sum(moves for from_gate, _, moves in edges if from_gate == gate),
            pytest.approx(rank, rel=1e-3),
        )
        for gate, rank in exact_pagerank(edges).items()
    ]
