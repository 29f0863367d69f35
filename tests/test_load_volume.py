"""Tests that loads avoid shuffling most passages while still producing exact results. All passages are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, upper, xxhash64

from gatehouse.entities import GATE, PASSCARD
from gatehouse.operators import facts as fact_operators
from gatehouse.operators import lookups
from gatehouse.plans import dimensions, erasure, facts, full_run, marts
from gatehouse.schemas import FACT_ERRORS, FACTS, STAGED_PASSAGES, dimension_of
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse
from tests.records import card, gate, monthly_landing_rows, make_swipe
from tests.support import assert_matches_spec, rows_of, write_tables
from tests.volume import (
    SYNTHETIC_ID_LENGTH,
    assert_ids_not_shuffled,
    measure_shuffle_and_spill_bytes,
    shuffled_rows,
    write_uniform_traffic,
)

DIMENSION_INPUTS = {
    "gate_landing": monthly_landing_rows([gate(1)]),
    "passcard_landing": monthly_landing_rows([card(1)]),
}


@pytest.mark.parametrize(
    ("words", "most_doubtful"), [(2**19, 100), (2, 999)], ids=["sparse", "crowded"]
)
def test_hash_filter_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_doubtful
):
    monkeypatch.setattr(lookups, "_SIEVE_WORDS", words)
    df = spark.range(1000)
    lookup_df = spark.range(0, 1000, 10)
    candidates, unmatched = map(
        rows_of,
        lookups.split_by_hash_filter(
            df, xxhash64("id"), lookup_df.select(xxhash64("id").alias("hash"))
        ),
    )
    assert sorted(candidates + unmatched) == rows_of(df)
    assert (
        set(rows_of(lookup_df)) <= set(candidates) and len(candidates) <= most_doubtful
    )


def test_deduplication_handles_id_hash_collisions(
    spark, tmp_path, warehouse, monkeypatch
):
    for module in (fact_operators, facts):
        monkeypatch.setattr(module, "id_hash", lambda: length("id").cast("bigint"))
    first_batch = [
        make_swipe("a", "02-05"),
        make_swipe("a", "02-05"),
        make_swipe("b", "02-05"),
        make_swipe("e", None),
    ]
    second_batch = [
        make_swipe("a", "03-20"),
        make_swipe("c", "02-05"),
        make_swipe("e", None),
        make_swipe("f", None),
        make_swipe("new", "03-20"),
    ]
    write_tables(tmp_path / "data", **DIMENSION_INPUTS)
    for passages in (first_batch, second_batch):
        facts.fact_error_table(
            spark,
            write_tables(tmp_path / "data", passages=passages),
            warehouse.folder.path,
        )
    assert rows_of(warehouse.read(FACTS), "id") == [("a",), ("b",), ("c",), ("new",)]
    assert rows_of(warehouse.read(FACT_ERRORS), "id") == [("e",), ("f",)]
    facts.reconcile_fact_ids(warehouse)


def test_reconciliation_detects_wrong_ids_when_row_counts_match(
    spark, tmp_path, warehouse
):
    passages = [make_swipe("a", "02-05"), make_swipe("e", None), make_swipe("f", None)]
    facts.fact_error_table(
        spark,
        write_tables(tmp_path / "data", passages=passages, **DIMENSION_INPUTS),
        warehouse.folder.path,
    )
    error_table = warehouse.table(FACT_ERRORS)
    original_df = error_table.read()
    for wrong_id in (upper("id"), lit("a"), lit("e")):
        error_table.overwrite(original_df.withColumn("id", wrong_id))
        with pytest.raises(ValueError, match="disagree"):
            facts.reconcile_fact_ids(warehouse)


def test_erasure_shuffles_only_leaver_passages(spark, tmp_path):
    assert_ids_not_shuffled(spark, tmp_path, erasure.leaver_data_erasure, copies=6)


def test_full_run_does_not_shuffle_passages(spark, tmp_path):
    assert_ids_not_shuffled(spark, tmp_path, full_run.warehouse_full_run, copies=3)


def test_fact_load_does_not_shuffle_passages(spark, tmp_path):
    assert_ids_not_shuffled(spark, tmp_path, facts.fact_passage_load, copies=3)


def test_facts_reference_stored_dimension_versions_without_broadcast(
    spark, odd_dir, warehouse
):
    session = spark.newSession()
    session.conf.set(facts.MAX_BROADCAST_KEYS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_spec(
        facts.fact_passage_load(session, odd_dir, warehouse.folder.path),
        "fact_passage_load",
        odd_dir,
    )
    for entity in (GATE, PASSCARD):
        referenced_keys = rows_of(
            warehouse.read(FACTS), f"dm_{entity.key}", entity.surrogate_key
        )
        current_df = warehouse.read(dimension_of(entity)).where("current_flag = 'Y'")
        assert (
            set()
            < set(referenced_keys)
            <= set(rows_of(current_df, entity.key, entity.surrogate_key))
        )


def test_days_spread_across_input_files_are_written_to_one_file_each(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data", **DIMENSION_INPUTS)
    for file_id in "abc":
        write_tables(
            tmp_path / "data",
            passages=[
                make_swipe(f"{file_id}{day}", f"03-{day:02d}") for day in range(1, 31)
            ],
        )
    assert (
        facts.fact_passage_load(
            spark, data_dir, warehouse.folder.path, cutoffs=()
        ).count()
        == 90
    )
    assert len(warehouse.read(FACTS).inputFiles()) == 30


def test_throughput_refresh_does_not_shuffle_passages(spark, tmp_path):
    assert_ids_not_shuffled(spark, tmp_path, marts.throughput_mart_refresh, copies=3)


def test_gate_analysis_refresh_does_not_shuffle_passages(spark, tmp_path):
    assert_ids_not_shuffled(spark, tmp_path, marts.gate_analysis_mart_refresh, copies=3)


def test_fact_error_table_does_not_shuffle_passages(spark, tmp_path):
    assert_ids_not_shuffled(spark, tmp_path, facts.fact_error_table, copies=3)


def test_high_volume_days_sharing_an_input_file_are_not_shuffled(
    spark, tmp_path, warehouse
):
    days, rows_per_day = 17, 21_000
    data_dir = write_uniform_traffic(spark, tmp_path / "data", days, rows_per_day)
    shuffle_spill_bytes = measure_shuffle_and_spill_bytes(
        spark,
        tmp_path,
        lambda: full_run.warehouse_full_run(spark, data_dir, warehouse.folder.path),
    )
    assert warehouse.read(FACTS).count() == days * rows_per_day
    assert len(warehouse.read(FACTS).inputFiles()) == days
    assert 0 < shuffle_spill_bytes < 0.5 * days * rows_per_day * SYNTHETIC_ID_LENGTH


def test_evenly_spaced_timestamps_compress_below_one_byte_per_row_in_every_layer(
    spark, tmp_path, warehouse
):
    data_dir = write_uniform_traffic(spark, tmp_path / "data", days=1, per_day=7_001)
    assert_matches_spec(
        facts.fact_passage_load(spark, data_dir, warehouse.folder.path),
        "fact_passage_load",
        data_dir,
    )
    for layer in ("landing", "staging", "target"):
        file_metadata = map(
            pq.read_metadata,
            Path(warehouse.folder.path, layer, "fk_passage").rglob("part-*.parquet"),
        )
        timestamp_chunks = [
            metadata.row_group(group).column(metadata.schema.names.index("event_ts"))
            for metadata in file_metadata
            for group in range(metadata.num_row_groups)
        ]
        assert (
            0 < sum(chunk.total_compressed_size for chunk in timestamp_chunks) < 7_001
        )


def test_error_replay_above_broadcast_threshold_does_not_shuffle_stored_ids(
    spark, tmp_path, warehouse
):
    data_dir = write_uniform_traffic(spark, tmp_path / "data", days=1, per_day=5_000)
    write_tables(tmp_path / "data", passages=[make_swipe("early", "02-01", gate=7)])
    assert rows_of(
        facts.fact_error_table(spark, data_dir, warehouse.folder.path), "id"
    ) == [("early",)]
    delivery_dir = write_tables(
        tmp_path / "delivery", gate_landing=monthly_landing_rows([gate(0)], [gate(7)])
    )
    dimensions.import_dimension(warehouse, InputTables(spark, delivery_dir), GATE)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_spill_bytes = measure_shuffle_and_spill_bytes(
        session,
        tmp_path,
        lambda: facts.replay_errors(Warehouse(session, warehouse.folder.path)),
    )
    assert (warehouse.read(FACTS).count(), warehouse.read(FACT_ERRORS).count()) == (
        5_001,
        0,
    )
    assert 0 < shuffle_spill_bytes < 0.1 * 5_000 * SYNTHETIC_ID_LENGTH


def test_throughput_refresh_shuffles_each_new_fact_once(spark, tmp_path, warehouse):
    data_dir = write_uniform_traffic(
        spark, tmp_path / "data", days=3, per_day=1_000, gates=20
    )
    facts.fact_error_table(spark, data_dir, warehouse.folder.path)
    shuffled_row_count = shuffled_rows(
        spark, tmp_path, lambda: marts.refresh_throughput_mart(warehouse)
    )
    assert_matches_spec(
        marts.throughput_mart(warehouse).drop("dm_date_id"),
        "throughput_mart_refresh",
        data_dir,
    )
    assert 0 < shuffled_row_count <= 3_000


def test_daily_gate_partial_aggregates_do_not_multiply_with_partition_count(
    spark, tmp_path, warehouse
):
    passage_count = 1_000
    gate_count = 200
    partition_count = 8
    data_dir = write_uniform_traffic(
        spark, tmp_path / "data", days=1, per_day=passage_count, gates=gate_count
    )
    facts.fact_error_table(spark, data_dir, warehouse.folder.path)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partition_count)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uncoalesced_warehouse = Warehouse(session, warehouse.folder.path)
    shuffled_row_count = shuffled_rows(
        session,
        tmp_path,
        lambda: marts.refresh_gate_analysis_mart(uncoalesced_warehouse),
    )
    assert_matches_spec(
        marts.gate_analysis_mart(warehouse), "gate_analysis_mart_refresh", data_dir
    )
    assert 0 < shuffled_row_count <= passage_count + 2 * gate_count + partition_count


def test_derived_keys_are_omitted_from_staging_and_recomputed_on_publish(
    spark, odd_dir, warehouse
):
    assert_matches_spec(
        facts.fact_error_table(spark, odd_dir, warehouse.folder.path),
        "fact_error_table",
        odd_dir,
    )
    key_columns = list(fact_operators.derived_keys())
    facts_df = warehouse.read(FACTS)
    assert set(key_columns).isdisjoint(warehouse.read(STAGED_PASSAGES).columns)
    assert facts_df.dropna(subset=key_columns).count() == facts_df.count() > 0
