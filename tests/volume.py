"""Helpers for measuring a job's shuffle and output volume, using passages whose ids dominate the row size."""

import json
from collections import Counter
from collections.abc import Callable
from hashlib import shake_128
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sha2,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from gatehouse.jobs import Job
from tests.records import FEB, card, gate, monthly_landing_rows, person, make_swipe
from tests.support import write_tables

_PASSAGES, _ID_LENGTH, _CARDS = 10_000, 512, 50

SYNTHETIC_ID_LENGTH = 128


def assert_ids_not_shuffled(
    spark: SparkSession, work_dir: Path, job: Job, copies: int
) -> None:
    """Assert that the job does not shuffle or spill the ids, and writes them (compressed) at most `copies` times."""
    data_dir = _write_long_id_inputs(work_dir / "data")
    id_bytes = _PASSAGES * _ID_LENGTH
    metrics = _collect_task_metrics(
        spark, work_dir, lambda: job(spark, data_dir).toArrow()
    )
    assert 0 < metrics["shuffled"] + metrics["spilled"] < 0.5 * id_bytes
    assert 0 < metrics["written"] < 0.7 * copies * id_bytes


def measure_shuffle_and_spill_bytes(
    spark: SparkSession, log_dir: Path, action: Callable
) -> int:
    metrics = _collect_task_metrics(spark, log_dir, action)
    return metrics["shuffled"] + metrics["spilled"]


def shuffled_rows(spark: SparkSession, log_dir: Path, action: Callable) -> int:
    return _collect_task_metrics(spark, log_dir, action)["shuffled_rows"]


def write_uniform_traffic(
    spark: SparkSession, output_dir: Path, days: int, per_day: int, gates: int = 1
) -> str:
    """Write one file of evenly spaced synthetic passages from 1 February, with `SYNTHETIC_ID_LENGTH`-character ids."""
    data_dir = write_tables(
        output_dir,
        gate_landing=monthly_landing_rows([gate(key) for key in range(gates)]),
        passcard_landing=monthly_landing_rows([card(key) for key in range(_CARDS)]),
    )
    event_ts = timestamp_micros(
        unix_micros(lit(FEB)) + col("id") * (86_400_000_000 // per_day + 1)
    )
    spark.range(0, days * per_day, numPartitions=1).select(
        sha2(col("id").cast("string"), 4 * SYNTHETIC_ID_LENGTH).alias("id"),
        pmod(xxhash64("id"), lit(gates)).alias("dm_gate_key"),
        (col("id") % _CARDS).alias("dm_passcard_key"),
        lit(1).alias("dm_status_id"),
        lit(1).alias("dm_direction_id"),
        event_ts.alias("event_ts"),
        event_ts.alias("published_at"),
    ).write.parquet(f"{data_dir}/passages.parquet", mode="append")
    return data_dir


def _write_long_id_inputs(output_dir: Path) -> str:
    """Write synthetic inputs with long ids, a few duplicate passages and one cardholder who has left."""
    days = ("02-05", "03-05", "03-12", "03-20")
    card_keys = range(1, _CARDS + 1)
    passages = [
        make_swipe(
            shake_128(b"%d" % i).hexdigest(_ID_LENGTH // 2),
            days[i % 4],
            card=card_keys[i % _CARDS],
        )
        for i in range(_PASSAGES)
    ]
    return write_tables(
        output_dir,
        passages=passages + passages[::99],
        gate_landing=monthly_landing_rows([gate(1)]),
        passcard_landing=monthly_landing_rows(
            [card(key, f"p{key}") for key in card_keys]
        ),
        person_landing=monthly_landing_rows(
            [
                person(f"p{key}", end=FEB.date() if key == 1 else None)
                for key in card_keys
            ]
        ),
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable
) -> Counter:
    """Run an action with event logging temporarily enabled and sum its tasks' shuffle, spill and output metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    metrics = Counter()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.update(
                shuffled=task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                shuffled_rows=task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                spilled=task_metrics["Disk Bytes Spilled"],
                written=task_metrics["Output Metrics"]["Bytes Written"],
            )
    return metrics
