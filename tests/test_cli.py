"""Test the CLI in-process, using the shared Spark session."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from gatehouse.cli import main
from gatehouse.jobs import get_all_jobs
from gatehouse.reports.gates import gate_silence_gaps
from gatehouse.schemas import DEAD_LETTERS, FACTS
from tests.support import assert_matches_spec, payload, rows_of, write_tables


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(capsys.readouterr().out.split()) >= get_all_jobs().keys()


def test_run_passes_typed_options_and_writes_full_result(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "gaps")
    main(
        [
            "run",
            "gate_silence_gaps",
            "--data-dir",
            odd_dir,
            "--longest-pause",
            "5h",
            "--output-dir",
            output_dir,
        ]
    )
    assert rows_of(spark.read.parquet(output_dir)) == rows_of(
        gate_silence_gaps(spark, odd_dir, timedelta(hours=5))
    )


def test_mart_is_independent_of_refresh_cutoffs(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "mart")
    cutoffs = ["2024-03-02T01:00+01:00", "2024-02-16", "2030-01-01"]
    main(
        [
            "run",
            "throughput_mart_refresh",
            "--data-dir",
            odd_dir,
            "--cutoffs",
            *cutoffs,
            "--output-dir",
            output_dir,
        ]
    )
    assert_matches_spec(
        spark.read.parquet(output_dir), "throughput_mart_refresh", odd_dir
    )


def test_warehouse_job_logs_start_and_outcome(spark, odd_dir, tmp_path, warehouse):
    command = [
        "run",
        "dimension_run_audit",
        "--warehouse-dir",
        warehouse.folder.path,
        "--data-dir",
    ]
    with pytest.raises(AnalysisException):
        main([*command, str(tmp_path / "nowhere")])
    main([*command, odd_dir])
    outcomes = [
        outcome for _, outcome in rows_of(warehouse.log.read(), "run_id", "outcome")
    ]
    assert outcomes == ["failed", "started", "started", "succeeded"]


def test_rejects_invalid_option_value(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "gate_silence_gaps",
                "--data-dir",
                "anywhere",
                "--longest-pause",
                "long",
            ]
        )
    assert "invalid duration" in capsys.readouterr().err


def test_loads_facts_from_json_and_csv_files(tmp_path, warehouse, capsys):
    # Synthetic deliveries and messages; one message is deliberately truncated.
    files = {
        "topic/1.json": f"{payload()}\n{payload()}\n{payload()[:20]}\n",
        "inbox/gates/1.csv": "header\n1,,working,30\n",
        "inbox/passcards/passcards_1.csv": "header\n1,p,1,20240101,\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    target_args = ["--warehouse-dir", warehouse.folder.path]
    main(["land", *target_args, "--json-dir", str(tmp_path / "topic")])
    source_args = [
        "--data-dir",
        write_tables(tmp_path / "data"),
        "--inbox-dir",
        str(tmp_path / "inbox"),
    ]
    with pytest.raises(ValueError, match="no job named letters"):
        main(["load", *target_args, *source_args, "--skip", "letters"])
    main(["load", *target_args, *source_args, "--skip", "messages"])
    assert "messages" not in warehouse.log.last_run("full_run").succeeded_steps()
    assert rows_of(warehouse.read(FACTS), "id", "dm_date_id", "dm_time_id") == [
        ("a", 20240401, "080000")
    ]
    assert rows_of(warehouse.read(DEAD_LETTERS), "reason") == [("malformed",)]
    assert (tmp_path / "inbox/processed_gates/1.csv").exists()
    assert "throughput_datamart" in capsys.readouterr().out

    star_join = "fk_passage JOIN dm_gate USING (dm_gate_id) JOIN dm_date ON dm_date.id = dm_date_id"
    main(["sql", *target_args, f"SELECT state, day_name FROM {star_join}"])
    assert "|working|  Monday|" in capsys.readouterr().out
    main(
        [
            "sql",
            *target_args,
            "SELECT concat_ws(' ', facts, errors, minutes, rated_throughput) FROM gate_status",
        ]
    )
    assert "1 0 1 30|" in capsys.readouterr().out
