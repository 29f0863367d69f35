"""Streaming event-time window aggregations per gate: traffic counts and denial alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, window

from gatehouse.functions.codes import is_denied, is_entry, is_exit, is_granted
from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import MINUTE, time_bucket_start
from gatehouse.operators.lookups import lookup
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import temporary_table
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.passage_log import (
    PassageBatch,
    daily_table_layout,
    run_passage_stream,
)

COUNT_WINDOW = 5 * MINUTE
MIN_ALERT_DENIALS = 3

_WINDOW = {"dm_gate_key": "bigint", "window_start": "timestamp"}
_COUNTS = {
    "passages": "bigint",
    "entries": "bigint",
    "exits": "bigint",
    "denied": "bigint",
}

GATE_THROUGHPUT = daily_table_layout("gate_throughput", _WINDOW | _COUNTS)

DENIAL_ALERTS = daily_table_layout(
    "denial_alerts",
    _WINDOW
    | {
        "window_end": "timestamp",
        "passages": "bigint",
        "denied": "bigint",
        "denied_cards": "bigint",
    },
)


def count_gate_throughput(
    warehouse: Warehouse, passages: DataFrame, every: str | None = None
) -> DataFrame:
    """Count passages, entries, exits and denials per gate and five-minute window, and return the table.

    Each batch's counts are added to the stored totals, so earlier passages are not re-aggregated.
    """
    table = warehouse.keyed_table(GATE_THROUGHPUT, list(_WINDOW))

    def upsert_counts(batch: PassageBatch) -> int:
        deltas = batch.new.groupBy(
            "dm_gate_key",
            time_bucket_start("event_ts", COUNT_WINDOW).alias("window_start"),
        ).agg(
            count("*").alias("passages"),
            count_if(is_granted() & is_entry()).alias("entries"),
            count_if(is_granted() & is_exit()).alias("exits"),
            count_if(is_denied()).alias("denied"),
        )
        stored = table.read(batch.days, matching=deltas.select(*_WINDOW))
        totals = (
            deltas.unionByName(stored)
            .groupBy(*_WINDOW)
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        )
        return table.upsert(
            totals.withColumn("dm_date_id", utc_date_id("window_start")), batch.mark
        )

    required_columns = ["dm_gate_key", "dm_status_id", "dm_direction_id"]
    run_passage_stream(
        warehouse,
        GATE_THROUGHPUT.name,
        passages,
        required_columns,
        upsert_counts,
        every=every,
    )
    return table.read()


def raise_denial_alerts(
    warehouse: Warehouse, passages: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain alerts for ten-minute sliding windows in which a gate's denial rate is at least 50%.

    Denials are counted first, so totals are only computed for the few windows with enough denials. An
    alert is retracted if late granted passages bring the denial rate below 50%.
    """
    table = warehouse.keyed_table(DENIAL_ALERTS, list(_WINDOW))

    def upsert_alerts(batch: PassageBatch) -> int:
        windowed = (
            batch.nearby()
            .withColumn("window", window("event_ts", "10 minutes", "5 minutes"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        # Denial counts never decrease, so a window below the threshold has no earlier alert to retract.
        denial_counts = (
            windowed.where(is_denied())
            .groupBy(*_WINDOW)
            .agg(
                count("*").alias("denied"),
                count_distinct("dm_passcard_key").alias("denied_cards"),
            )
            .where(col("denied") >= MIN_ALERT_DENIALS)
        )
        with temporary_table(denial_counts, "suspect-windows") as candidate_windows:
            changes = (
                lookup(windowed, candidate_windows, list(_WINDOW), "inner")
                .groupBy(*candidate_windows.columns, "window_end")
                .agg(
                    count("*").alias("passages"), bool_or("is_new").alias("has_changed")
                )
                .where("has_changed")
                .withColumn("dm_date_id", utc_date_id("window_start"))
            )
            return table.upsert(
                changes, batch.mark, remove_if=2 * col("denied") < col("passages")
            )

    required_columns = ["dm_gate_key", "dm_passcard_key", "dm_status_id"]
    run_passage_stream(
        warehouse,
        DENIAL_ALERTS.name,
        passages,
        required_columns,
        upsert_alerts,
        10 * MINUTE,
        every,
    )
    return table.read()


def stream_gate_throughput(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the passages and return the five-minute counts per gate."""
    passages = InputTables(spark, data_dir).stream("passages")
    return count_gate_throughput(Warehouse.at(spark, warehouse_dir), passages, every)


def stream_denial_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the passages and return the alerts that indicate a faulty reader or an attack."""
    passages = InputTables(spark, data_dir).stream("passages")
    return raise_denial_alerts(Warehouse.at(spark, warehouse_dir), passages, every)
