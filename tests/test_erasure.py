"""Test PII erasure for former employees. All personal data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatehouse import schemas
from gatehouse.entities import PERSON
from gatehouse.plans.dimensions import person_staging_hash
from gatehouse.plans.erasure import erase_leavers, leaver_data_erasure
from gatehouse.plans.facts import reconcile_fact_ids
from gatehouse.plans.full_run import warehouse_full_run
from tests.records import (
    card,
    make_csv_lines,
    gate,
    monthly_landing_rows,
    person,
    make_swipe,
)
from tests.support import make_passage, rows_of, write_tables

LAST_DAY = date(2024, 2, 29)

EXPECTED_REPORT = [("p", True, 3, 3, 0, 4, 2, 1, 0), ("q", False, 1, 1, 6, 0, 0, 0, 1)]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write tables where card 1 is reassigned from the leaver to someone whose end date just misses the erasure cutoff."""
    return write_tables(
        tmp_path / "data",
        person_landing=monthly_landing_rows(
            [person("p", name="Secret"), person("q", end=date(2024, 3, 1))],
            [person("p", name="Secret", salary=20)],
            [person("p", name="Secret", end=LAST_DAY)],
        ),
        passcard_landing=monthly_landing_rows([card(1, "p")], [], [card(1, "q")]),
        gate_landing=monthly_landing_rows([gate(1)]),
        passages=[
            make_passage("before the card", "2023-12-31"),
            *[make_swipe("last", "02-29 23:59:59.999999")] * 2,
            make_swipe("untimed", None, published="02-15"),
            make_swipe("next holder", "03-01"),
        ],
    )


def find_files_with_pii(spark, data_dir: str, warehouse) -> list[Path]:
    """Return current or stale data files containing the leaver's name, a hash of it, or a passage linked to their card."""
    hashes = rows_of(
        person_staging_hash(spark, data_dir).where("person_key = 'p'"), "hash_key"
    )
    pii_values = {"Secret", *(value for (value,) in hashes)}

    def contains_pii(row: dict) -> bool:
        is_linked = row.get("id") in ("before the card", "last", "untimed") and row.get(
            "dm_passcard_key"
        )
        return bool(is_linked or pii_values.intersection(row.values()))

    files = (
        file
        for file in Path(warehouse.folder.path).rglob("*.parquet")
        if file.stat().st_size < 100_000
    )
    return [
        file
        for file in files
        if any(map(contains_pii, pq.ParquetFile(file).read().to_pylist()))
    ]


def test_erasure_removes_all_pii_and_is_idempotent(spark, data_dir, warehouse):
    assert (
        rows_of(leaver_data_erasure(spark, data_dir, warehouse.folder.path))
        == EXPECTED_REPORT
    )
    assert not find_files_with_pii(spark, data_dir, warehouse)
    assert (
        len(
            set(
                rows_of(
                    warehouse.read(schemas.FACTS).where("dm_passcard_key = 0"),
                    "dm_passcard_id",
                )
            )
        )
        == 1
    )
    files_before = set(Path(warehouse.folder.path).rglob("*.parquet"))
    assert (
        rows_of(leaver_data_erasure(spark, data_dir, warehouse.folder.path))
        == EXPECTED_REPORT
    )
    assert set(Path(warehouse.folder.path).rglob("*.parquet")) == files_before


def test_erasure_recovers_from_failure_at_every_write(
    spark, data_dir, warehouse, with_stops
):
    assert (
        rows_of(
            with_stops(
                lambda: leaver_data_erasure(spark, data_dir, warehouse.folder.path)
            )
        )
        == EXPECTED_REPORT
    )


def test_erasure_reports_stale_dirs_and_loads_succeed_after_cleanup(
    spark, data_dir, warehouse
):
    table_sizes = rows_of(warehouse_full_run(spark, data_dir, warehouse.folder.path))
    stale_dirs = erase_leavers(warehouse, date(2024, 3, 1))
    assert (
        set()
        < {str(file.parent) for file in find_files_with_pii(spark, data_dir, warehouse)}
        <= set(stale_dirs)
    )
    for stale_dir in stale_dirs:
        for file in Path(stale_dir).glob("part-*"):
            file.unlink()
    assert (
        rows_of(warehouse_full_run(spark, data_dir, warehouse.folder.path))
        == table_sizes
    )

    rehire_lines = make_csv_lines("persons/1.csv", "08:00", "p,B,,,,,,,")
    write_tables(
        Path(data_dir),
        passages=[make_swipe("new", "08:00"), make_swipe("next holder", "03-01")],
        inbox_lines=rehire_lines,
    )
    warehouse_full_run(spark, data_dir, warehouse.folder.path)
    reconcile_fact_ids(warehouse)
    assert (
        sum(
            count
            for (count,) in rows_of(
                warehouse.read(schemas.THROUGHPUT_MART), "throughput"
            )
        )
        == 4
    )
    assert (
        warehouse.read(schemas.dimension_of(PERSON)).where("person_key = 'p'").count()
        == 4
    )
