"""Test that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from gatehouse.functions.times import utc
from gatehouse.jobs import get_package_jobs
from gatehouse.schemas import DEAD_LETTERS, LANDED_PASSAGES
from gatehouse.sources.tables import MAX_BATCH_BYTES_SETTING
from gatehouse.streaming.card_sessions import stream_card_sessions
from gatehouse.streaming.denial_recovery import stream_denial_recovery
from gatehouse.streaming.gate_windows import (
    GATE_THROUGHPUT,
    stream_denial_alerts,
    stream_gate_throughput,
)
from gatehouse.streaming.landing import (
    passage_stream_landing,
    stream_deduplicated_landing,
)
from gatehouse.streaming.passage_log import side_output_layout
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_spec,
    make_passage,
    payload,
    rows_of,
    write_tables,
)

STREAMING_JOBS = get_package_jobs("streaming")

SOURCE_TABLE_BY_JOB = dict.fromkeys(STREAMING_JOBS, "passages") | {
    "passage_stream_landing": "passage_messages",
    "stream_deduplicated_landing": "passage_messages",
    "stream_fact_enrichment": "passage_messages",
    "stream_passcard_upsert": "passcard_landing",
}


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a function that appends passages to the input and runs a job to process them."""

    def append_and_run(job, *passages):
        return job(
            spark,
            write_tables(tmp_path / "data", passages=list(passages)),
            warehouse.folder.path,
        )

    return append_and_run


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_with_restarts_match_single_batch(
    spark, tmp_path, warehouse, with_stops, name
):
    tables = make_edge_case_tables()
    source_table = SOURCE_TABLE_BY_JOB[name]
    rows = tables.pop(source_table)
    Random(2).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)

    def run_job():
        return STREAMING_JOBS[name](spark, data_dir, warehouse.folder.path)

    write_tables(tmp_path / "data", **{source_table: rows[::2]})
    run_job()
    write_tables(tmp_path / "data", **{source_table: rows[1::2]})
    assert_matches_spec(with_stops(run_job), name, data_dir)


def test_landing_logs_counts_per_batch(spark, tmp_path, warehouse):
    for message_id in (1, 2):
        messages = [(message_id, utc("2024-04-01"), payload())] * 2 + [
            (-message_id, utc("2024-04-01"), None)
        ]
        data_dir = write_tables(tmp_path / "data", passage_messages=messages)
    file_per_batch_session = spark.newSession()
    file_per_batch_session.conf.set(MAX_BATCH_BYTES_SETTING, "1")
    passage_stream_landing(file_per_batch_session, data_dir, warehouse.folder.path)
    counts = [("accepted", "2"), ("rejected", "1")]
    assert rows_of(warehouse.log.read(), "step", "details") == [
        ("batch 0", counts),
        ("batch 1", counts),
    ]
    assert (
        warehouse.read(LANDED_PASSAGES).count(),
        warehouse.read(DEAD_LETTERS).count(),
    ) == (4, 2)


def test_stream_with_trigger_interval_ingests_files_added_while_running(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            passage_stream_landing,
            spark,
            data_dir,
            warehouse.folder.path,
            every="1 second",
        )
        try:
            for message_id in (1, 2):
                write_tables(
                    tmp_path / "data",
                    passage_messages=[(message_id, utc("2024-04-01"), payload())],
                )
                deadline = time.monotonic() + 120
                while warehouse.read(LANDED_PASSAGES).count() < message_id:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows_of(future.result(), "message_id") == [(1,), (2,)]


def test_deduplication_keeps_lowest_message_id_across_days(spark, tmp_path, warehouse):
    for message_id, day in ((5, "2024-04-03"), (3, "2024-04-01"), (4, "2024-04-02")):
        data_dir = write_tables(
            tmp_path / "data", passage_messages=[(message_id, utc(day), payload())]
        )
        landed_df = stream_deduplicated_landing(spark, data_dir, warehouse.folder.path)
    assert rows_of(landed_df, "id", "message_id") == [("a", 3)]


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        passage_stream_landing(spark, str(tmp_path))


def test_late_and_null_timestamp_passages_go_to_side_output_once(feed, warehouse):
    at_lateness_limit = make_passage(
        "just in time", "2024-03-01", published="2024-03-03"
    )
    too_late = make_passage(
        "too late", "2024-03-01", published="2024-03-03 00:00:00.000001"
    )
    null_timestamp = make_passage("untimed", None, published="2024-03-03")
    feed(stream_gate_throughput, at_lateness_limit, too_late)
    counts_df = feed(
        stream_gate_throughput,
        at_lateness_limit,
        too_late,
        null_timestamp,
        null_timestamp,
    )
    assert rows_of(counts_df, "passages") == [(1,)]
    assert rows_of(warehouse.read(side_output_layout(GATE_THROUGHPUT.name)), "id") == [
        ("too late",),
        ("untimed",),
    ]


def test_late_passage_merges_two_sessions(feed):
    initial_df = feed(
        stream_card_sessions,
        make_passage("a", "2024-03-01 12:00"),
        make_passage("c", "2024-03-02 08:00", gate=3),
    )
    assert initial_df.count() == 2
    merged_df = feed(
        stream_card_sessions,
        make_passage("b", "2024-03-01 22:00", status=3, published="2024-03-03 22:00"),
    )
    assert rows_of(merged_df) == [
        (1, utc("2024-03-01 12:00"), utc("2024-03-02 08:00"), 3, 1, 1, 3)
    ]


def test_late_successes_retract_alert_across_midnight(feed):
    denials = [
        make_passage(f"denied {n}", "2024-03-02 00:01", status=3) for n in range(3)
    ]
    assert feed(stream_denial_alerts, *denials).count() == 2
    alerts_df = feed(
        stream_denial_alerts,
        *(make_passage(f"granted {n}", "2024-03-01 23:59") for n in range(4)),
    )
    assert rows_of(alerts_df, "window_start", "passages") == [(utc("2024-03-02"), 3)]


def test_late_success_with_earlier_event_time_replaces_recovery(feed):
    recovery_by_passage = {
        make_passage("denied", "2024-03-01 23:59", status=3): (None, None),
        make_passage("slow", "2024-03-02 00:01"): ("slow", 120_000),
        make_passage("quick", "2024-03-02 00:00:00.0009"): ("quick", 60_000),
    }
    for passage, recovery in recovery_by_passage.items():
        assert rows_of(
            feed(stream_denial_recovery, passage), "recovery_id", "wait_ms"
        ) == [recovery]
