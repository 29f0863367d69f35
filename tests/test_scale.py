"""Test query plan properties that matter at scale but are not visible in results on small inputs."""

import re
from math import comb

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    when,
    xxhash64,
)

from gatehouse.entities import GATE
from gatehouse.functions.times import MINUTE
from gatehouse.operators.history import latest_rows, versions
from gatehouse.operators.itemsets import find_frequent_itemsets
from gatehouse.operators.lookups import lookup, lookup_as_of
from gatehouse.operators.passages import deduplicate_hot_keys
from gatehouse.operators.sequences import (
    rolling_counts,
    with_next_match,
    with_neighbours,
    with_running_totals,
)
from gatehouse.operators.skew import find_skewed_key_hashes
from gatehouse.reports.buildings import evacuation_roll_call
from gatehouse.reports.gates import gate_silence_gaps
from gatehouse.reports.messages import message_field_drift
from gatehouse.reports.stays import passage_stays
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse
from tests.support import get_query_plan

NUM_ROWS = 300_000

# No partition may hold more than about twice the average number of rows.
MAX_PARTITION_SHARE = 0.06


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large inputs by using many partitions and disabling automatic broadcast joins."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": "32",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "50k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def events(cluster) -> DataFrame:
    """Generate about eight hours of skewed events, a third of them at gate 1."""
    row_id = col("id")
    return cluster.range(NUM_ROWS, numPartitions=32).select(
        row_id.cast("string"),
        when(row_id % 3 == 0, 1).otherwise(row_id % 5000).alias("gate_key"),
        timestamp_millis(100 * row_id).alias("event_ts"),
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the row count of the largest output partition as a fraction of `NUM_ROWS`."""
    partition_ids = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns)
    ).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / NUM_ROWS


def test_skew_detection_finds_only_hot_key(events):
    hot_hash = events.where("gate_key = 1").select(xxhash64("gate_key")).first()[0]
    assert find_skewed_key_hashes(events, ["gate_key"]) == [hot_hash]
    assert find_skewed_key_hashes(events, ["id"]) == []


@pytest.mark.parametrize(
    "frozen",
    [(), ("event_ts",), ("event_ts", "id")],
    ids=["busy", "stuck clock", "copies"],
)
def test_window_operators_distribute_hot_key_across_partitions(events, frozen):
    first_row = events.first()
    events = events.withColumns(
        {
            name: when(col("gate_key") == 1, lit(first_row[name])).otherwise(col(name))
            for name in frozen
        }
    )
    neighbours_df = with_neighbours(events, ["gate_key"], ["id"])
    assert largest_partition_share(neighbours_df) < MAX_PARTITION_SHARE
    assert neighbours_df.where("gate_key = 1").count() == (
        1 if "id" in frozen else events.where("gate_key = 1").count()
    )
    assert (
        largest_partition_share(
            with_running_totals(events, ["gate_key"], ["event_ts"], {"so_far": lit(1)})
        )
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize(
    ("join", "dimension"), [(lookup, latest_rows), (lookup_as_of, versions)]
)
def test_lookups_use_skew_join_when_dimension_is_too_large_to_broadcast(
    events, odd_dir, join, dimension
):
    joined_df = join(
        events,
        dimension(InputTables(events.sparkSession, odd_dir).landed(GATE), GATE),
        "gate_key",
    )
    assert joined_df.toArrow().num_rows == NUM_ROWS
    assert "skew=true" in get_query_plan(joined_df)


def test_deduplicates_hot_keys_and_skips_shuffle_for_few_duplicates(events):
    def make_landed_df(is_duplicate: Column) -> DataFrame:
        row_id = when(is_duplicate, 0).otherwise(col("id").cast("bigint"))
        return events.select(
            row_id.alias("id"), timestamp_seconds(row_id).alias("published_at")
        )

    skewed_df = make_landed_df(col("gate_key") == 1)
    assert deduplicate_hot_keys(skewed_df).count() == skewed_df.distinct().count()
    assert "Exchange" not in get_query_plan(
        deduplicate_hot_keys(make_landed_df(col("gate_key") == 2))
    )


def test_passage_stays_uses_one_shuffle_without_skew(spark, small_dir):
    plan_tree = get_query_plan(passage_stays(spark, small_dir)).split("\n\n")[0]
    assert plan_tree.count("Exchange") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "LessThanOrEqual(event_ts," in get_query_plan(
        evacuation_roll_call(spark, small_dir)
    )
    assert (
        "ReadSchema: struct<dm_gate_key:bigint,event_ts:timestamp>"
        in get_query_plan(gate_silence_gaps(spark, small_dir))
    )


def test_burst_at_one_gate_is_distributed_across_partitions(events):
    burst_df = events.withColumn("event_ts", timestamp_micros(col("id").cast("bigint")))
    assert (
        largest_partition_share(rolling_counts(burst_df, ["gate_key"], MINUTE, "load"))
        < MAX_PARTITION_SHARE
    )
    matched_df = with_next_match(
        burst_df, burst_df, ["gate_key"], MINUTE, "first", ["id"]
    )
    assert "shufflepartitionidpassthrough" in get_query_plan(matched_df).lower()
    assert matched_df.where("gate_key = 1 AND first IS NULL").count() == 1


def test_wide_basket_triples_are_generated_in_chunks(cluster):
    basket_items_df = cluster.range(24).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    itemsets_df = find_frequent_itemsets(basket_items_df, min_support=1, wide_basket=4)
    assert re.search(
        r"hashpartitioning\(basket#\w+, a#\w+, piece#", get_query_plan(itemsets_df)
    )
    assert itemsets_df.where("support = 2").count() == comb(12, 2) + comb(12, 3)


def test_bucketed_index_lookup_does_not_shuffle_or_sort_stored_ids(
    cluster, events, tmp_path
):
    warehouse = Warehouse(cluster, str(tmp_path))
    table = warehouse.table(TableLayout("test", "ids", {"id": "string"}))
    index = warehouse.index("ids", table.columns, table)
    batch_df = cluster.range(NUM_ROWS - 2, NUM_ROWS + 2).select(
        col("id").cast("string")
    )
    for appended_df, expected_unseen in ((events, 2), (batch_df, 0)):
        table.append(appended_df)
        assert index.unseen(batch_df).count() == expected_unseen
    plan = get_query_plan(index.matching(batch_df))
    plan_above_scan = plan.partition("Scan parquet")[0]
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan_above_scan
        and "Sort" not in plan_above_scan
    )


def test_raw_payload_is_not_a_shuffle_key(spark, small_dir):
    assert not re.search(
        r"hashpartitioning\(.*payload",
        get_query_plan(message_field_drift(spark, small_dir)),
    )
