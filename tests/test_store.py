"""Test stored tables, the catalog, the run log and the scratch directory."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from gatehouse.operators.graphs import connected_components
from gatehouse.plans.bootstrap import set_up, catalog_row_counts
from gatehouse.schemas import BUILDINGS, TableLayout
from gatehouse.session import run_concurrently
from gatehouse.sources.tables import InputTables
from gatehouse.store import tables
from gatehouse.store.catalog import database_name, register_tables
from gatehouse.store.files import Folder
from gatehouse.store.scratch import (
    materialize,
    scratch_space,
    get_scratch_root,
    temporary_table,
)
from gatehouse.store.tables import SourceOffset
from gatehouse.store.warehouse import Warehouse
from tests.support import assert_matches_spec, make_dataframe, rows_of

COLUMNS = {"name": "string", "day": "int"}
UNPARTITIONED_LAYOUT = TableLayout("test", "plain", COLUMNS)
DAY_PARTITIONED_LAYOUT = TableLayout("test", "by_day", COLUMNS, partition_by="day")


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, list(values), **COLUMNS)


def test_append_at_or_below_committed_offset_is_noop(warehouse, rows):
    table = warehouse.table(UNPARTITIONED_LAYOUT)
    assert rows_of(table.read()) == []
    assert table.append(rows(("a", 1)), SourceOffset("source", 5)) == 1
    assert table.append(rows(("repeated", 1)), SourceOffset("source", 5)) == 0
    assert table.append(rows(("older", 1)), SourceOffset("source", 4)) == 0
    assert table.append(rows(("b", 2)), SourceOffset("other", 1)) == 1
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]
    assert rows_of(table.read_written(1, table.version())) == [("b", 2)]


def test_failed_overwrite_leaves_table_and_offset_unchanged(warehouse, rows):
    table = warehouse.table(UNPARTITIONED_LAYOUT)
    table.append(rows(("a", 1), ("b", 0)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            table.read().withColumn("day", 1 / col("day")), SourceOffset("source", 1)
        )
    assert rows_of(table.read()) == [("a", 1), ("b", 0)]
    table.overwrite(table.read().where("day > 0"), SourceOffset("source", 1))
    assert rows_of(table.read()) == [("a", 1)]
    assert rows_of(table.read(version=1)) == [("a", 1), ("b", 0)]


def test_writes_commit_when_success_markers_are_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = Warehouse(session, str(tmp_path)).table(UNPARTITIONED_LAYOUT)
    table.append(make_dataframe(session, [("a", 1)], **COLUMNS))
    assert rows_of(table.read()) == [("a", 1)]


def test_partition_overwrite_preserves_other_partitions_in_table_and_catalog(
    warehouse, rows
):
    table = warehouse.table(DAY_PARTITIONED_LAYOUT)
    table.append(rows(("a", 1), ("b", 2)))
    register_tables(warehouse, [DAY_PARTITIONED_LAYOUT])
    table.overwrite_partitions(rows(("c", 2), ("d", 3)))
    table.append(rows(("e", 2)))
    register_tables(warehouse, [DAY_PARTITIONED_LAYOUT])
    catalog_df = warehouse.spark.table(f"{database_name(warehouse, 'test')}.by_day")
    assert (
        rows_of(table.read())
        == rows_of(catalog_df, *COLUMNS)
        == [("a", 1), ("c", 2), ("d", 3), ("e", 2)]
    )
    assert all("day=2" in file for file in table.read([2, 9]).inputFiles())
    assert table.partitions_written(1, 2) == {2, 3}


def test_keyed_table_keeps_latest_row_after_compaction(warehouse, rows):
    table = warehouse.keyed_table(UNPARTITIONED_LAYOUT, ["name"])
    table.compact_every = 2
    batches = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", None), ("b", -1)],
        [("c", -1), ("d", 1)],
        [("b", 4)],
    ]
    expected = {}
    for offset, batch in enumerate(batches, start=1):
        table.upsert(
            rows(*batch),
            SourceOffset("stream", offset),
            remove_if=col("day").eqNullSafe(-1),
        )
        expected = {
            name: day for name, day in (expected | dict(batch)).items() if day != -1
        }
        assert rows_of(table.read()) == sorted(expected.items())
    assert len(table.changes.live_paths()) == 2
    assert table.upsert(rows(("replayed", 1)), SourceOffset("stream", 3)) == 0


def test_set_up_does_not_overwrite_existing_tables(warehouse, small_dir, odd_dir):
    set_up(warehouse, InputTables(warehouse.spark, small_dir))
    files_before = warehouse.read(BUILDINGS).inputFiles()
    set_up(warehouse, InputTables(warehouse.spark, odd_dir))
    assert warehouse.read(BUILDINGS).inputFiles() == files_before
    assert_matches_spec(catalog_row_counts(warehouse), "warehouse_bootstrap", small_dir)


def test_run_log_records_counts_and_failures(warehouse):
    run = warehouse.log.new_run("job")
    with run.step("first") as counts:
        counts["rows"] = 3
    with pytest.raises(KeyError), run.step("second"):
        raise KeyError("lost")
    assert rows_of(
        warehouse.log.read().where("started_at <= ended_at"),
        "run_id",
        "step",
        "outcome",
        "details",
    ) == [
        (run.id, "first", "succeeded", [("rows", "3")]),
        (run.id, "second", "failed", [("error", "KeyError('lost')")]),
    ]
    assert warehouse.log.last_run("job").succeeded_steps() == {"first"}


def test_scratch_tables_use_checkpoint_dir_and_clean_up_only_their_own_files(
    spark, rows
):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    materialize(rows(("kept", 1)))
    files_before = list_checkpoint_files()
    with scratch_space(spark):
        materialize(rows(("a", 1)))
        files_in_scope = list_checkpoint_files()
        with temporary_table(rows(("b", 1)), "test"):
            assert list_checkpoint_files() > files_in_scope > files_before
        assert list_checkpoint_files() == files_in_scope
    assert list_checkpoint_files() == files_before


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_read_lists_few_directories_regardless_of_write_count(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "_WRITES_PER_SUMMARY", 3)
    table = warehouse.table(DAY_PARTITIONED_LAYOUT)
    for day in range(1, 11):
        table.append(rows(("a", day)), SourceOffset("source", day))
    original_glob, listings = Folder.glob, []
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: listings.append(original_glob(folder, pattern))
        or listings[-1],
    )
    assert rows_of(table.read([2, 10])) == [("a", 2), ("a", 10)]
    assert (
        len(listings) == 2
        and len({path.partition("/")[0] for path in listings[1]}) <= 3
    )
    assert table.marks() == {"source": 10}


def test_compaction_rewrites_only_frequently_updated_partitions(warehouse, rows):
    table = warehouse.keyed_table(DAY_PARTITIONED_LAYOUT, ["name"])
    table.compact_every = 2
    table.upsert(rows(("old", 1), ("new", 2)), SourceOffset("stream", 1))
    cold_partition_files = table.read([1]).inputFiles()
    table.upsert(rows(("new", 2)), SourceOffset("stream", 2))
    table.upsert(rows(("new", 2)), SourceOffset("stream", 3), remove_if=lit(True))
    assert len(table.changes.live_paths()) == 2
    assert (rows_of(table.read()), table.read([1]).inputFiles()) == (
        [("old",)],
        cold_partition_files,
    )


def test_iterative_operator_keeps_only_last_checkpoint(spark):
    with scratch_space(spark):
        edges_df = spark.range(40).select(
            col("id").alias("source"), (col("id") + 1).alias("target")
        )
        assert set(rows_of(connected_components(edges_df), "component")) == {(0,)}
        assert len(get_scratch_root(spark).glob("*")) == 1
