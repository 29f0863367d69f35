"""Tests comparing sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from gatehouse.functions.times import utc
from gatehouse.reports.estimates import (
    approx_active_cards,
    approx_heavy_hitters,
    approx_stay_quantiles,
)
from tests.support import landed, make_passage, query, rows_of, write_tables


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write more cards and stays than any sketch can track exactly, with a few cards near the heavy-hitter threshold."""
    rooms = [(str(gate), gate % 2, 1, gate, 1, 0, "hall") for gate in range(3)]
    folder = write_tables(
        tmp_path_factory.mktemp("busy"), location_landing=landed(("2024-01-01", rooms))
    )
    stay_id = F.floor(col("id") / 2)
    is_exit = col("id") % 2
    card_key = (
        when(stay_id % 199 == 0, -1)
        .when(stay_id % 260 == 1, -2)
        .otherwise(stay_id % 90_000)
    )
    epoch_seconds = (
        int(utc("2024-02-05").timestamp())
        + 25 * stay_id
        + is_exit * pmod(xxhash64(stay_id), lit(4000))
    )
    spark.range(300_000).select(
        col("id").cast("string"),
        (stay_id % 3).alias("dm_gate_key"),
        card_key.alias("dm_passcard_key"),
        lit(1).alias("dm_status_id"),
        (1 + is_exit).cast("int").alias("dm_direction_id"),
        timestamp_seconds(epoch_seconds).alias("event_ts"),
        timestamp_seconds(epoch_seconds).alias("published_at"),
    ).write.mode("append").parquet(f"{folder}/passages.parquet")
    return folder


@pytest.fixture(params=["odd_dir", "busy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_cards_are_within_five_percent(spark, data_dir):
    cards = defaultdict(list)
    for building, day, card in query(
        data_dir,
        "SELECT building_id, event_ts::DATE, dm_passcard_key FROM granted_passage JOIN place USING (dm_gate_key) "
        "WHERE building_id IS NOT NULL",
    ):
        cards[building, day].append(card)

    def expected_distinct_count(building, day, window_days):
        daily_cards = (
            cards.get((building, day - timedelta(offset)), [])
            for offset in range(window_days)
        )
        return pytest.approx(len(set().union(*daily_cards)), rel=0.05, abs=2)

    assert rows_of(approx_active_cards(spark, data_dir)) == [
        (
            *key,
            len(cards[key]),
            *(expected_distinct_count(*key, days) for days in (1, 7, 28)),
        )
        for key in sorted(cards)
    ]


def test_stay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    durations_sql = "list((epoch_us(left_at) - epoch_us(entered_at)) // 1000000)"
    durations_by_gate = dict(
        query(
            data_dir,
            f"SELECT dm_gate_key, list_sort({durations_sql}) FROM stay GROUP BY ALL",
        )
    )
    estimates = rows_of(approx_stay_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == list(durations_by_gate)
    for gate, stay_count, shortest, *quantiles, longest in estimates:
        durations = durations_by_gate[gate]
        assert (stay_count, shortest, longest) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((q - 0.01) * stay_count), 1)
            max_rank = min(ceil((q + 0.01) * stay_count) + 1, stay_count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    counts = {
        (kind, key): row_count
        for kind, column in (("gate", "dm_gate_key"), ("card", "dm_passcard_key"))
        for key, row_count in query(
            data_dir, f"SELECT {column}, count(*) FROM passages GROUP BY ALL"
        )
    }
    total = sum(counts.values()) // 2
    heavy_hitters = rows_of(approx_heavy_hitters(spark, data_dir))
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, row_count in counts.items() if row_count >= 0.005 * total
    }
    for kind, key, estimate, total_rows in heavy_hitters:
        assert counts[kind, key] >= 0.004 * total
        assert (estimate, total_rows) == (
            pytest.approx(counts[kind, key], abs=0.001 * total),
            total,
        )


def test_sketch_scales_for_small_share_and_rejects_unsupported_share(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        passages=[make_passage(str(n), "2024-03-01", card=n) for n in range(20_000)],
    )
    assert (
        approx_heavy_hitters(spark, data_dir, share=0.00005)
        .where("kind = 'card'")
        .count()
        == 20_000
    )
    with pytest.raises(ValueError, match="cannot serve"):
        approx_heavy_hitters(spark, data_dir, share=0.00001)
