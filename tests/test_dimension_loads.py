"""Test loading CSV files into SCD Type 2 dimensions. All records are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gatehouse.entities import DEPARTMENT, GATE, PASSCARD, PERSON
from gatehouse.functions.times import utc
from gatehouse.operators.history import (
    END,
    START,
    find_invalid_history_keys,
    merge_versions,
)
from gatehouse.plans import dimensions, intake
from gatehouse.plans.dimensions import (
    load_dimension,
    merge_landed_rows,
    rebuild_dimension,
)
from gatehouse.schemas import dimension_of, landing_of, ledger_of, quarantine_of
from gatehouse.sources.inbox import FolderInbox
from gatehouse.sources.tables import InputTables
from tests.support import assert_matches_spec, make_dataframe, rows_of, write_tables

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (utc(f"2024-04-0{day}") for day in range(1, 5))


@pytest.fixture
def inbox(spark, tmp_path) -> FolderInbox:
    return FolderInbox(spark, str(tmp_path / "in box"))


def write_inbox_file(inbox: FolderInbox, name: str, arrived_at, *records: str) -> None:
    file = Path(inbox.folder.path, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\r\n".join(["any,header", *records, ""]), encoding="utf-8")
    os.utime(file, (arrived_at.timestamp(), arrived_at.timestamp()))


def list_inbox_files(inbox: FolderInbox) -> list[str]:
    return sorted(
        str(file.relative_to(inbox.folder.path))
        for file in Path(inbox.folder.path).glob("*/*")
    )


def test_files_load_in_arrival_order_and_failed_file_stays_in_inbox_until_fixed(
    warehouse, inbox, caplog
):
    write_inbox_file(
        inbox, "gates/z.csv", MONDAY, '1,"desk, left",working,30', "2,,working,30"
    )
    write_inbox_file(
        inbox, "gates/damaged.csv", TUESDAY, "3,,working,30", "x,,working,30"
    )
    write_inbox_file(
        inbox, "gates/a b+ü%.csv", WEDNESDAY, "1,,working,30", "1,,Working,30"
    )
    write_inbox_file(inbox, "gates/empty.csv", WEDNESDAY)
    load_dimension(warehouse, GATE, inbox)

    assert rows_of(
        warehouse.read(dimension_of(GATE)),
        "gate_key",
        START,
        END,
        "contact_information",
        "state",
    ) == [
        (1, MONDAY, WEDNESDAY, "desk, left", "working"),
        (1, WEDNESDAY, None, None, "Working"),
        (2, MONDAY, None, None, "working"),
    ]
    assert rows_of(warehouse.read(quarantine_of(GATE)), "line_no", "reason") == [
        (3, "type")
    ]
    assert "gates/damaged.csv failed" in caplog.text
    archived = [f"processed_gates/{name}.csv" for name in ("a b+ü%", "empty", "z")]
    assert list_inbox_files(inbox) == ["gates/damaged.csv", *archived]

    write_inbox_file(inbox, "gates/damaged.csv", THURSDAY, "3,,working,30")
    write_inbox_file(inbox, "gates/z.csv", THURSDAY, "2,,working,30")
    load_dimension(warehouse, GATE, inbox)
    current_df = warehouse.read(dimension_of(GATE)).where("current_flag = 'Y'")
    assert rows_of(current_df, "gate_key", START) == [
        (1, WEDNESDAY),
        (2, MONDAY),
        (3, THURSDAY),
    ]
    assert [
        path.startswith("processed_gates/") for path in list_inbox_files(inbox)
    ] == [True] * 5


def test_single_file_loads_track_previous_department_and_resolve_department_version(
    warehouse, inbox
):
    write_inbox_file(inbox, "departments/1.csv", MONDAY, "A,1,Sales,,", "B,1,Stores,,A")
    write_inbox_file(inbox, "departments/2.csv", WEDNESDAY, "B,1,Stock,,A")
    load_dimension(warehouse, DEPARTMENT, inbox)
    for day, department, salary in (
        (MONDAY, "A", 10),
        (TUESDAY, "B", 10),
        (THURSDAY, "B", 20),
    ):
        write_inbox_file(
            inbox,
            f"persons/{day:%A}.csv",
            day,
            f"p,{department},1,Ann,Lee,{salary},,1987-3-7,",
        )
    for files_loaded in (1, 2, 3):
        load_dimension(warehouse, PERSON, inbox, max_files=1)
        assert warehouse.read(ledger_of(PERSON)).count() == files_loaded

    persons_df = warehouse.read(dimension_of(PERSON))
    departments_df = warehouse.read(dimension_of(DEPARTMENT)).select(
        "dm_department_id", col("name").alias("department")
    )
    assert rows_of(
        persons_df.join(departments_df, "dm_department_id"),
        START,
        "department",
        "prev_department_id",
    ) == [
        (MONDAY, "Sales", None),
        (TUESDAY, "Stores", "A"),
        (THURSDAY, "Stock", "A"),
    ]
    assert set(rows_of(persons_df, "start_date_id", "end_date_id")) == {
        (19870307, None)
    }


def test_passcard_files_load_in_one_run_and_unmatched_files_are_ignored(
    warehouse, inbox
):
    write_inbox_file(inbox, "passcards/backup.csv", MONDAY, "9,p,1,20240101,")
    write_inbox_file(inbox, "passcards/passcards_9.csv.tmp", MONDAY, "9,p,1,20240101,")
    load_dimension(warehouse, PASSCARD, inbox)
    assert not list(Path(warehouse.folder.path).rglob("*.parquet"))

    write_inbox_file(
        inbox,
        "passcards/passcards_2.csv",
        MONDAY,
        "1,p,1,20240101,20240630",
        "2,p,1,20240101,",
    )
    write_inbox_file(
        inbox, "passcards/passcards_1.csv", TUESDAY, "1,q,1,20240101,20240630"
    )
    load_dimension(warehouse, PASSCARD, inbox)
    assert rows_of(
        warehouse.read(dimension_of(PASSCARD)),
        "passcard_key",
        "person_id",
        "expires_at",
        START,
    ) == [
        (1, "q", 20240630, TUESDAY),
        (2, "p", 21000101, TUESDAY),
    ]
    assert list_inbox_files(inbox)[:2] == [
        "passcards/backup.csv",
        "passcards/passcards_9.csv.tmp",
    ]


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    inbox = FolderInbox(session, str(tmp_path))
    write_inbox_file(
        inbox,
        "gates/large.csv",
        MONDAY,
        *(f"{line_no},,working,30" for line_no in range(2, 2000)),
    )
    lines = rows_of(inbox.lines(GATE).where("line_no > 1"), "line_no", "line_text")
    assert lines == [(line_no, f"{line_no},,working,30") for line_no in range(2, 2000)]


@pytest.mark.parametrize(
    "job", [dimensions.person_dimension_load, dimensions.passcard_dimension_load]
)
def test_load_recovers_from_failure_at_every_write(
    spark, odd_dir, warehouse, with_stops, job
):
    assert_matches_spec(
        with_stops(lambda: job(spark, odd_dir, warehouse.folder.path)),
        job.__name__,
        odd_dir,
    )
    files_before = set(Path(warehouse.folder.path).rglob("*.parquet"))
    job(spark, odd_dir, warehouse.folder.path)
    assert set(Path(warehouse.folder.path).rglob("*.parquet")) == files_before
    for entity in (PERSON, PASSCARD):
        for df in map(
            warehouse.read,
            (landing_of(entity), quarantine_of(entity), ledger_of(entity)),
        ):
            assert df.count() == df.distinct().count()


@pytest.mark.parametrize(
    "job",
    [
        intake.person_file_landing,
        intake.delivery_load_audit,
        intake.delivery_record_quarantine,
    ],
)
def test_rerun_does_not_reingest_files(spark, odd_dir, warehouse, job):
    job(spark, odd_dir, warehouse.folder.path)
    assert_matches_spec(
        job(spark, odd_dir, warehouse.folder.path), job.__name__, odd_dir
    )


def test_out_of_order_incremental_loads_match_full_rebuild(spark, odd_dir, warehouse):
    landing_df = InputTables(spark, odd_dir).landed(PERSON)
    load_times = [
        time for (time,) in rows_of(landing_df.select("loaded_at").distinct())
    ]
    for batch_times in (
        load_times[0:1],
        load_times[2:4],
        load_times[1:2],
        load_times[4:],
    ):
        warehouse.table(landing_of(PERSON)).append(
            landing_df.where(col("loaded_at").isin(batch_times))
        )
        merge_landed_rows(warehouse, PERSON, warehouse.log.new_run("test"))
    merged = rows_of(warehouse.read(dimension_of(PERSON)))
    rebuild_dimension(warehouse, PERSON)
    assert merged == rows_of(warehouse.read(dimension_of(PERSON)))


def test_detects_gaps_overlaps_and_invalid_current_versions(spark):
    histories = {
        "sound": [(MONDAY, TUESDAY, "N"), (TUESDAY, None, "Y")],
        "gap": [(MONDAY, TUESDAY, "N"), (WEDNESDAY, None, "Y")],
        "overlap": [(MONDAY, WEDNESDAY, "N"), (TUESDAY, None, "Y")],
        "two open": [(MONDAY, None, "Y"), (TUESDAY, None, "Y")],
        "none open": [(MONDAY, TUESDAY, "N")],
        "wrong flag": [(MONDAY, None, "N")],
    }
    columns = {
        "key": "string",
        START: "timestamp",
        END: "timestamp",
        "current_flag": "string",
    }
    history_df = make_dataframe(
        spark,
        [
            (key, *version)
            for key, versions in histories.items()
            for version in versions
        ],
        **columns,
    )
    assert {
        key for (key,) in rows_of(find_invalid_history_keys(history_df, "key"))
    } == histories.keys() - {"sound"}


def test_records_hidden_and_zero_byte_files_and_supports_separate_archive_dir(
    spark, warehouse, tmp_path, caplog
):
    inbox = FolderInbox(spark, str(tmp_path / "inbox"), str(tmp_path / "archive"))
    for name in ("a.csv", "_b.csv", ".c.csv"):
        write_inbox_file(inbox, f"gates/{name}", MONDAY, f"{len(name)},,working,30")
    (tmp_path / "inbox/gates/zero.csv").touch()
    load_dimension(warehouse, GATE, inbox)
    load_dimension(warehouse, GATE, inbox)
    outcomes = {
        ".c.csv": "hidden",
        "_b.csv": "hidden",
        "a.csv": "loaded",
        "zero.csv": "empty",
    }
    ledger = rows_of(warehouse.read(ledger_of(GATE)), "file_path", "outcome")
    assert ledger == [(f"gates/{name}", outcome) for name, outcome in outcomes.items()]
    assert "gates/_b.csv is hidden" in caplog.text
    assert list_inbox_files(inbox) == ["gates/.c.csv", "gates/_b.csv"]
    assert sorted(
        file.name for file in (tmp_path / "archive/processed_gates").iterdir()
    ) == ["a.csv", "zero.csv"]

    (tmp_path / "inbox/gates/_b.csv").rename(tmp_path / "inbox/gates/b.csv")
    load_dimension(warehouse, GATE, inbox)
    assert rows_of(warehouse.read(dimension_of(GATE)), "gate_key") == [(5,), (6,)]


def test_every_unrouted_file_is_logged(spark, tmp_path, caplog):
    lines = [(f"lost/{i}.csv", 1, MONDAY, "header") for i in range(150)]
    intake.inbox_file_routing(spark, write_tables(tmp_path, inbox_lines=lines))
    assert caplog.text.count("has no route") == 150
    assert "150 such files are listed in audit/unrouted_files" in caplog.text


def test_only_staged_keys_are_merged(warehouse, inbox, monkeypatch):
    write_inbox_file(
        inbox, "gates/all.csv", MONDAY, *(f"{key},,working,30" for key in range(20))
    )
    load_dimension(warehouse, GATE, inbox)
    merged_keys = []

    def merge_spy(stored, staged, entity):
        merged_keys.extend(rows_of(stored, entity.key) + rows_of(staged, entity.key))
        return merge_versions(stored, staged, entity)

    monkeypatch.setattr(dimensions, "merge_versions", merge_spy)
    write_inbox_file(inbox, "gates/one.csv", TUESDAY, "7,,closed,30")
    load_dimension(warehouse, GATE, inbox)
    assert merged_keys == [(7,), (7,)]
    assert warehouse.read(dimension_of(GATE)).count() == 21
