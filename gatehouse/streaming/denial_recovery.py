"""Streaming match of denials to the next granted passage, to distinguish reader glitches from genuine denials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehouse.functions.codes import is_denied, is_granted
from gatehouse.functions.times import SECOND, floor_div, micros_between
from gatehouse.operators.sequences import with_next_match
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.passage_log import (
    PassageBatch,
    daily_table_layout,
    run_passage_stream,
)

MAX_RECOVERY_WAIT = 120 * SECOND

DENIAL_RECOVERIES = daily_table_layout(
    "denial_recoveries",
    {
        "id": "string",
        "dm_passcard_key": "bigint",
        "dm_gate_key": "bigint",
        "dm_status_id": "int",
        "event_ts": "timestamp",
        "recovery_id": "string",
        "wait_ms": "bigint",
    },
)

_CARD_GATE_KEYS = ["dm_passcard_key", "dm_gate_key"]


def match_denial_recoveries(
    warehouse: Warehouse, passages: DataFrame, every: str | None = None
) -> DataFrame:
    """Match each denial to the next granted passage for the same card and gate, and return the table.

    Denials are written immediately, even if unmatched, and updated when a matching passage arrives.
    """
    table = warehouse.keyed_table(DENIAL_RECOVERIES, ["id"])

    def upsert_matches(batch: PassageBatch) -> int:
        denials, grants = (
            batch.nearby().where(condition) for condition in (is_denied(), is_granted())
        )
        wait_ms = floor_div(micros_between("event_ts", "recovery.event_ts"), 1000)
        changes = (
            with_next_match(
                denials,
                grants,
                _CARD_GATE_KEYS,
                MAX_RECOVERY_WAIT,
                "recovery",
                ["id", "is_new"],
            )
            .where(col("is_new") | col("recovery.is_new"))
            .withColumns({"recovery_id": col("recovery.id"), "wait_ms": wait_ms})
        )
        return table.upsert(changes, batch.mark)

    required_columns = [*_CARD_GATE_KEYS, "dm_status_id"]
    run_passage_stream(
        warehouse,
        DENIAL_RECOVERIES.name,
        passages,
        required_columns,
        upsert_matches,
        MAX_RECOVERY_WAIT,
        every,
    )
    return table.read()


def stream_denial_recovery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the passages and return each denial with the granted passage that followed it, if any."""
    passages = InputTables(spark, data_dir).stream("passages")
    return match_denial_recoveries(Warehouse.at(spark, warehouse_dir), passages, every)
