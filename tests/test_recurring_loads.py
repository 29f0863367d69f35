"""One warehouse that is continued while its input grows, by jobs that share its tables."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from gatehouse import schemas
from gatehouse.entities import ENTITIES, PERSON
from gatehouse.plans import dimensions
from gatehouse.plans.dead_letters import dead_letter_repair
from gatehouse.plans.facts import (
    reconcile_fact_ids,
    fact_error_replay,
    fact_error_table,
    fact_passage_load,
)
from gatehouse.plans.full_run import warehouse_full_run
from gatehouse.plans.intake import person_file_landing
from gatehouse.plans.marts import gate_analysis_mart_refresh, throughput_mart_refresh
from gatehouse.plans.restatement import HOLDER_FACTS, late_delivery_restatement
from gatehouse.reports.load_quality import stale_dimension_keys
from gatehouse.session import run_concurrently
from gatehouse.store.tables import StoredTable
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.landing import passage_stream_landing
from tests.records import (
    FEB,
    JAN,
    MAR,
    at,
    card,
    make_csv_lines,
    department,
    gate,
    monthly_landing_rows,
    person,
    make_location,
    make_swipe,
)
from tests.support import assert_matches_spec, payload, rows_of, write_tables

LANDINGS = {
    "department_landing": monthly_landing_rows(
        *([department("A", name=name)] for name in "abcd")
    ),
    "person_landing": monthly_landing_rows(
        [person("p")],
        [person("p", salary=20)],
        [person("p"), person("q")],
        [person("r")],
    ),
    "passcard_landing": monthly_landing_rows(
        [card(1)], [card(1, "q")], [card(1), card(3)], [card(2)]
    ),
    "gate_landing": monthly_landing_rows(
        [gate(1)], [gate(1, "closed")], [gate(1)], [gate(1, rating="60"), gate(2)]
    ),
    "location_landing": monthly_landing_rows(
        [make_location("a", 1)],
        [make_location("a", 2)],
        [make_location("a", 1), make_location("b", 1)],
        [make_location("c", 2)],
    ),
}

# January and March come first. February then reaches back into the history, and April continues it.
FIRST_LOAD_INPUTS = {
    name: [row for row in rows if row[2] in (JAN, MAR)]
    for name, rows in LANDINGS.items()
} | {
    "passages": [
        make_swipe("a", "08:00"),
        make_swipe("late gate", "03-05", gate=2),
        make_swipe("late card", "03-04", card=2),
    ]
}
SECOND_LOAD_INPUTS = {
    name: [row for row in rows if row not in FIRST_LOAD_INPUTS[name]]
    for name, rows in LANDINGS.items()
} | {
    "passages": [
        make_swipe("a", "08:00"),
        make_swipe("earlier", "02-10"),
        make_swipe("equal", "08:00"),
        make_swipe("later", "03-20"),
    ]
}


def data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_a_second_call_on_grown_input_equals_a_fresh_build_and_a_third_changes_nothing(
    spark, tmp_path
):
    def check(job) -> None:
        data_dir = tmp_path / job.__name__ / "data"
        warehouse_dir = str(tmp_path / job.__name__ / "warehouse")
        job(spark, write_tables(data_dir, **FIRST_LOAD_INPUTS), warehouse_dir)
        assert_matches_spec(
            job(spark, write_tables(data_dir, **SECOND_LOAD_INPUTS), warehouse_dir),
            job.__name__,
            str(data_dir),
        )
        files = data_files(warehouse_dir)
        assert_matches_spec(
            job(spark, str(data_dir), warehouse_dir), job.__name__, str(data_dir)
        )
        assert (
            data_files(warehouse_dir) == files
            or job is dimensions.person_history_backfill
        )

    jobs = [getattr(dimensions, f"{entity.name}_dimension_load") for entity in ENTITIES]
    jobs += [
        dimensions.person_history_backfill,
        fact_passage_load,
        fact_error_table,
        warehouse_full_run,
    ]
    run_concurrently(
        spark,
        *(
            partial(check, job)
            for job in [*jobs, throughput_mart_refresh, gate_analysis_mart_refresh]
        ),
    )


def test_holder_facts_follow_new_passages_and_new_cards(spark, tmp_path, warehouse):
    for tables in (FIRST_LOAD_INPUTS, SECOND_LOAD_INPUTS):
        late_delivery_restatement(
            spark, write_tables(tmp_path / "data", **tables), warehouse.folder.path
        )
    holders = dict(rows_of(warehouse.read(HOLDER_FACTS), "id", "passcard_since"))
    assert holders == {"earlier": FEB, "late card": None} | dict.fromkeys(
        ["a", "equal", "later", "late gate"], MAR
    )


def test_a_fresh_export_of_the_input_adds_only_its_new_rows(spark, tmp_path, warehouse):
    fact_passage_load(
        spark,
        write_tables(tmp_path / "old", **FIRST_LOAD_INPUTS),
        warehouse.folder.path,
        cutoffs=(),
    )
    everything = {
        name: FIRST_LOAD_INPUTS[name] + SECOND_LOAD_INPUTS[name]
        for name in FIRST_LOAD_INPUTS
    }
    data_dir = write_tables(tmp_path / "new", **everything)
    assert_matches_spec(
        fact_passage_load(spark, data_dir, warehouse.folder.path, ()),
        "fact_passage_load",
        data_dir,
    )

    # The file is now written over under its old name.
    longer = write_tables(
        tmp_path / "longer",
        passages=[*everything["passages"], make_swipe("last", "01-05")],
    )
    (source,), (target,) = (
        data_files(f"{folder}/passages.parquet") for folder in (longer, data_dir)
    )
    shutil.copy(source, target)
    assert fact_passage_load(spark, data_dir, warehouse.folder.path, ()).count() == 7
    assert warehouse.read(schemas.LANDED_PASSAGES).count() == 8


def test_jobs_that_share_tables_agree_in_either_order(spark, tmp_path):
    unresolved = payload(id="message", dm_gate_key=7)
    data_dir = write_tables(
        tmp_path / "data",
        passage_messages=[
            (1, at("08:00"), unresolved),
            *[(2, at("08:00"), "{")] * 2,
            (3, at("08:00"), payload()),
        ],
        inbox_lines=make_csv_lines(
            "persons/bad.csv", "08:00", "intruder,,,,,,,,", "too,short"
        ),
        **FIRST_LOAD_INPUTS,
    )
    jobs = [
        person_file_landing,
        dimensions.person_dimension_load,
        dead_letter_repair,
        passage_stream_landing,
    ]
    jobs += [
        fact_error_replay,
        fact_error_table,
        throughput_mart_refresh,
        warehouse_full_run,
    ]

    def check(name: str, order: list) -> None:
        warehouse = Warehouse(spark, str(tmp_path / name))
        results = {
            job: job(spark, data_dir, warehouse.folder.path).toArrow() for job in order
        }
        reconcile_fact_ids(warehouse)
        assert_matches_spec(
            warehouse_full_run(spark, data_dir, warehouse.folder.path),
            "warehouse_full_run",
            data_dir,
        )
        assert rows_of(results[fact_error_table], "id") == [
            ("late card",),
            ("late gate",),
            ("message",),
        ]
        assert rows_of(results[person_file_landing], "person_key") == [("intruder",)]
        assert rows_of(warehouse.read(schemas.dimension_of(PERSON)), "person_key") == [
            ("p",),
            ("q",),
        ]
        assert warehouse.read(schemas.quarantine_of(PERSON)).count() == 1

    run_concurrently(
        spark, partial(check, "forward", jobs), partial(check, "backward", jobs[::-1])
    )


def test_the_balance_check_notices_a_lost_passage(spark, tmp_path, warehouse):
    fact_error_table(
        spark,
        write_tables(tmp_path / "data", **FIRST_LOAD_INPUTS),
        warehouse.folder.path,
    )
    errors = warehouse.table(schemas.FACT_ERRORS)
    errors.overwrite(errors.read().where("id <> 'late gate'"))
    with pytest.raises(ValueError, match="late gate"):
        reconcile_fact_ids(warehouse)


def test_a_refresh_reads_only_the_facts_of_touched_days(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", **FIRST_LOAD_INPUTS)
    gate_analysis_mart_refresh(spark, data_dir, warehouse.folder.path, cutoffs=())
    scan, scanned = StoredTable.scan, []

    def recording_scan(table, paths):
        scanned.extend(
            scan(table, paths).inputFiles()
            if table.columns == schemas.FACTS.columns
            else []
        )
        return scan(table, paths)

    fact_passage_load(
        spark,
        write_tables(tmp_path / "data", passages=[make_swipe("b", "02-10")]),
        warehouse.folder.path,
        (),
    )
    monkeypatch.setattr(StoredTable, "scan", recording_scan)
    assert (
        gate_analysis_mart_refresh(spark, data_dir, warehouse.folder.path).count() == 2
    )
    assert {Path(file).parent.name for file in scanned} == {"dm_date_id=20240210"}


def test_a_partial_file_makes_no_key_stale(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        gate_landing=monthly_landing_rows([gate(1), gate(2), gate(3)], [gate(1)]),
        inbox_lines=make_csv_lines("gates/one.csv", "08:00", "3,,working,30"),
    )
    dimensions.gate_dimension_load(spark, data_dir, warehouse.folder.path)
    assert rows_of(stale_dimension_keys(spark, warehouse.folder.path)) == [
        ("gates", "2", JAN, 1)
    ]
