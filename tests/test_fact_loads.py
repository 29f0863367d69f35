"""Tests that fact loads, mart refreshes and the full run are incremental, complete and restartable."""

import pytest

from gatehouse.functions.times import utc
from gatehouse.plans import full_run
from gatehouse.plans.facts import (
    fact_error_replay,
    fact_passage_load,
    import_passages,
    load_facts,
)
from gatehouse.plans.full_run import warehouse_full_run
from gatehouse.plans.marts import gate_analysis_mart_refresh, throughput_mart_refresh
from gatehouse.plans.restatement import HOLDER_FACTS, late_delivery_restatement
from gatehouse.reports.star import fact_asof_enrichment
from gatehouse.reports.stays import passage_stays
from gatehouse.schemas import FACT_ERRORS, FACTS, STAGED_PASSAGES, THROUGHPUT_MART
from gatehouse.sources.tables import InputTables
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_spec,
    landed,
    make_passage,
    payload,
    query,
    rows_of,
    write_tables,
)

DIMENSION_INPUTS = {
    "gate_landing": landed(("2024-01-01", [(1, None, "working", "30")])),
    "passcard_landing": landed(("2024-01-01", [(1, "p", 1, 20240101, None)])),
}


@pytest.mark.parametrize(
    "job", [fact_passage_load, throughput_mart_refresh, gate_analysis_mart_refresh]
)
def test_incremental_load_with_restarts_matches_full_build(
    spark, tmp_path, warehouse, with_stops, job
):
    tables = make_edge_case_tables()
    cutoff = utc("2024-03-06 10:30:30")
    passages = tables.pop("passages")
    data_dir = write_tables(tmp_path / "data", **tables)
    for batch in (
        [row for row in passages if row[-1] < cutoff],
        [row for row in passages if row[-1] >= cutoff],
    ):
        write_tables(tmp_path / "data", passages=batch)
        assert_matches_spec(
            with_stops(lambda: job(spark, data_dir, warehouse.folder.path)),
            job.__name__,
            data_dir,
        )
    assert_matches_spec(
        job(spark, data_dir, warehouse.folder.path), job.__name__, data_dir
    )


def test_load_routes_all_passages_to_facts_or_errors_and_stages_only_new_rows(
    spark, odd_dir, warehouse
):
    facts_df = fact_passage_load(spark, odd_dir, warehouse.folder.path)
    stored_ids_df = facts_df.select("id").union(
        warehouse.read(FACT_ERRORS).select("id")
    )
    assert rows_of(stored_ids_df) == query(odd_dir, "SELECT id FROM passage")
    assert facts_df.dropna().count() == facts_df.count()
    second_run_ids = query(
        odd_dir, "SELECT id FROM passage WHERE published_at >= '2024-03-18'"
    )
    assert rows_of(warehouse.read(STAGED_PASSAGES), "id") == second_run_ids


@pytest.mark.parametrize("job", [throughput_mart_refresh, gate_analysis_mart_refresh])
def test_late_arriving_fact_rewrites_only_its_date_partition(
    spark, tmp_path, warehouse, job
):
    passages = [
        make_passage("a", "2024-02-05 08:00"),
        make_passage("b", "2024-02-06 08:00"),
    ]
    data_dir = write_tables(tmp_path / "data", passages=passages, **DIMENSION_INPUTS)
    files_before = {
        file
        for file in job(spark, data_dir, warehouse.folder.path).inputFiles()
        if "/datamart/" in file
    }
    write_tables(
        tmp_path / "data",
        passages=[make_passage("late", "2024-02-05 08:00:30", published="2024-02-20")],
    )
    mart_df = job(spark, data_dir, warehouse.folder.path)
    assert_matches_spec(mart_df, job.__name__, data_dir)
    assert [
        "20240206" in file for file in files_before & set(mart_df.inputFiles())
    ] == [True]


def test_mart_refresh_then_full_run_does_not_double_count_facts(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        passages=[make_passage("a", "2024-02-05")],
        **DIMENSION_INPUTS,
    )
    throughput_mart_refresh(spark, data_dir, warehouse.folder.path)
    warehouse_full_run(spark, data_dir, warehouse.folder.path)
    assert rows_of(warehouse.read(THROUGHPUT_MART), "throughput") == [(1,)]


@pytest.mark.parametrize(("ids_may_be_reused", "facts"), [(True, 1), (False, 2)])
def test_deduplicates_across_days_only_if_ids_may_be_reused(
    spark, tmp_path, warehouse, ids_may_be_reused, facts
):
    first = make_passage("a", "2024-02-05")
    reused = make_passage("a", "2024-03-20")
    fact_passage_load(
        spark,
        write_tables(tmp_path / "data", passages=[first], **DIMENSION_INPUTS),
        warehouse.folder.path,
        (),
    )
    import_passages(
        warehouse, InputTables(spark, write_tables(tmp_path / "data", passages=[first]))
    )
    load_facts(warehouse, ids_may_be_reused)
    import_passages(
        warehouse,
        InputTables(spark, write_tables(tmp_path / "data", passages=[reused])),
    )
    load_facts(warehouse, ids_may_be_reused)
    assert warehouse.read(FACTS).count() == facts


def test_replay_loads_each_resolved_passage_exactly_once(
    spark, odd_dir, warehouse, with_stops
):
    replay_df = with_stops(
        lambda: fact_error_replay(spark, odd_dir, warehouse.folder.path)
    )
    assert_matches_spec(replay_df, "fact_error_replay", odd_dir)
    assert rows_of(warehouse.read(FACTS), "id") == query(odd_dir, "SELECT id FROM fact")
    assert rows_of(warehouse.read(FACT_ERRORS), "id") == rows_of(
        replay_df.where("resolved_run IS NULL"), "id"
    )


def test_restated_facts_match_in_order_delivery(spark, odd_dir, warehouse, with_stops):
    corrections_df = with_stops(
        lambda: late_delivery_restatement(spark, odd_dir, warehouse.folder.path)
    )
    assert_matches_spec(corrections_df, "late_delivery_restatement", odd_dir)
    columns = ("id", "passcard_since", "person_id")
    assert rows_of(warehouse.read(HOLDER_FACTS), *columns) == rows_of(
        fact_asof_enrichment(spark, odd_dir), *columns
    )


def test_full_run_resumes_at_failed_step_and_is_idempotent(
    spark, odd_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(full_run, "load_facts", lambda *args, **kwargs: 1 / 0)
        warehouse_full_run(spark, odd_dir, warehouse.folder.path)
    assert not warehouse.table(THROUGHPUT_MART).version()
    run = warehouse.log.last_run(full_run.FULL_RUN)

    assert_matches_spec(
        warehouse_full_run(spark, odd_dir, warehouse.folder.path),
        "warehouse_full_run",
        odd_dir,
    )
    steps = rows_of(
        warehouse.log.read().where(f"run_id = '{run.id}'"), "step", "outcome"
    )
    assert [outcome for step, outcome in steps if step == "facts"] == [
        "failed",
        "started",
        "started",
        "succeeded",
    ]
    assert [outcome for step, outcome in steps if step == "merge_persons"] == [
        "started",
        "succeeded",
    ]

    assert_matches_spec(
        warehouse_full_run(spark, odd_dir, warehouse.folder.path),
        "warehouse_full_run",
        odd_dir,
    )
    assert warehouse.log.last_run(full_run.FULL_RUN).id != run.id


def test_next_full_run_ingests_new_files_and_messages_and_retries_errors(
    spark, tmp_path, warehouse
):
    entry_message = (1, utc("2024-04-01 08:00"), payload(id="in", dm_gate_key=2))
    data_dir = write_tables(
        tmp_path / "data", passage_messages=[entry_message], **DIMENSION_INPUTS
    )
    warehouse_full_run(spark, data_dir, warehouse.folder.path)
    assert rows_of(warehouse.read(FACT_ERRORS), "id", "reasons") == [("in", "gate")]

    exit_payload = payload(
        id="out", dm_gate_key=2, dm_direction_id=2, timestamp="2024-04-01 08:00:30 UTC"
    )
    lines = [
        ("gates/new.csv", line_no, utc("2024-04-02"), line)
        for line_no, line in ((1, "header"), (2, "2,,,"))
    ]
    write_tables(
        tmp_path / "data",
        passage_messages=[entry_message, (2, utc("2024-04-02"), exit_payload)],
        inbox_lines=lines,
    )
    warehouse_full_run(spark, data_dir, warehouse.folder.path)
    assert rows_of(warehouse.read(FACTS), "id") == [("in",), ("out",)]
    assert warehouse.read(FACT_ERRORS).isEmpty()
    assert rows_of(warehouse.read(THROUGHPUT_MART), "gate_key", "throughput") == [
        (2, 2)
    ]
    assert rows_of(
        passage_stays(spark, warehouse.folder.path), "id", "stay_seconds"
    ) == [("in", 30)]
