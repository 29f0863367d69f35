"""Streaming sessionization per card. Sessions split on inactivity, not at midnight, to keep night shifts intact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when
from pyspark.sql.group import GroupedData

from gatehouse.functions.codes import is_denied
from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import HOUR, shift_timestamp, time_bucket_index
from gatehouse.operators.sessions import with_session_start
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.passage_log import (
    PassageBatch,
    daily_table_layout,
    run_passage_stream,
)

SESSION_GAP = 10 * HOUR

_BOUNDARY_EVENT_TYPE = "struct<event_ts: timestamp, id: string, dm_gate_key: bigint>"

CARD_SESSIONS = daily_table_layout(
    "card_sessions",
    {
        "dm_passcard_key": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "passages": "bigint",
        "denied": "bigint",
        "first": _BOUNDARY_EVENT_TYPE,
        "last": _BOUNDARY_EVENT_TYPE,
    },
)


def track_card_sessions(
    warehouse: Warehouse, passages: DataFrame, every: str | None = None
) -> DataFrame:
    """Incrementally update each card's sessions and return them.

    New passages are merged into each card's stored sessions without reprocessing earlier passages. A
    late passage may move a session's start or merge two sessions; the superseded rows are deleted.
    """
    table = warehouse.keyed_table(CARD_SESSIONS, ["dm_passcard_key", "started_at"])

    def upsert_sessions(batch: PassageBatch) -> int:
        stored_sessions = table.read(
            where=col("ended_at") >= shift_timestamp(batch.since, -SESSION_GAP),
            matching=batch.new.select("dm_passcard_key").distinct(),
        )
        partial_sessions = _build_partial_sessions(batch.new).withColumn(
            "is_stored", lit(False)
        )
        partial_sessions = partial_sessions.unionByName(
            stored_sessions.withColumn("is_stored", lit(True))
        )
        # A stored session whose start has moved contributes to the merged session and emits a tombstone for its old key.
        is_superseded = col("is_stored") & (col("started_at") != col("session_start"))
        start_key = when(col("removes"), col("started_at")).otherwise(
            col("session_start")
        )
        sessions = _merge_partial_sessions(
            with_session_start(partial_sessions, ["dm_passcard_key"], SESSION_GAP)
            .withColumn(
                "removes",
                explode(
                    when(is_superseded, lit([False, True])).otherwise(lit([False]))
                ),
            )
            .groupBy("dm_passcard_key", start_key, "removes")
        ).withColumn("dm_date_id", utc_date_id("started_at"))
        return table.upsert(sessions, batch.mark, remove_if=col("removes"))

    required_columns = ["dm_gate_key", "dm_passcard_key", "dm_status_id"]
    run_passage_stream(
        warehouse,
        CARD_SESSIONS.name,
        passages,
        required_columns,
        upsert_sessions,
        every=every,
    )
    gate_columns = {
        "first_gate_key": col("first.dm_gate_key"),
        "last_gate_key": col("last.dm_gate_key"),
    }
    return table.read().withColumns(gate_columns).drop("first", "last")


def stream_card_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the passages and return each card's sessions, including open ones."""
    passages = InputTables(spark, data_dir).stream("passages")
    return track_card_sessions(Warehouse.at(spark, warehouse_dir), passages, every)


def _build_partial_sessions(passages: DataFrame) -> DataFrame:
    """Pre-aggregate passages into one partial session per card and time bucket."""
    event = struct("event_ts", "id", "dm_gate_key")
    per_passage = passages.withColumns(
        {
            "passages": lit(1),
            "denied": when(is_denied(), 1).otherwise(0),
            "first": event,
            "last": event,
        }
    )
    per_bucket = per_passage.groupBy(
        "dm_passcard_key", time_bucket_index("event_ts", SESSION_GAP).alias("slice")
    )
    return _merge_partial_sessions(per_bucket).drop("slice")


def _merge_partial_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.sum("passages").alias("passages"),
        F.sum("denied").alias("denied"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ).withColumns(
        {"started_at": col("first.event_ts"), "ended_at": col("last.event_ts")}
    )
