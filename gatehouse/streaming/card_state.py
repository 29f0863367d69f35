"""Live tables with one row per card: its last known location and its latest landed record.

Both are streaming aggregations in update mode that keep one state row per card. The aggregates are
order-independent, so late rows are processed without overwriting newer values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct, when

from gatehouse.entities import PASSCARD
from gatehouse.functions.codes import IN, has_direction, is_granted, last_valid_day
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.tables import SourceOffset
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.runner import run_stream

CARD_PRESENCE = TableLayout(
    "live",
    "card_presence",
    {
        "dm_passcard_key": "bigint",
        "last_id": "string",
        "last_gate_key": "bigint",
        "last_seen_at": "timestamp",
        "direction": "string",
        "first_seen_at": "timestamp",
    },
)

CURRENT_PASSCARDS = TableLayout(
    "live",
    "current_passcards",
    PASSCARD.cells
    | {
        "updated_at": "timestamp",
        "first_loaded_at": "timestamp",
        "rows_seen": "bigint",
    },
)


def track_card_presence(
    warehouse: Warehouse, passages: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert each card's latest granted entry or exit and return the table."""
    presence = (
        passages.where(is_granted() & has_direction() & isnotnull("event_ts"))
        .groupBy("dm_passcard_key")
        .agg(
            F.max(struct("event_ts", "id", "dm_gate_key", "dm_direction_id")).alias(
                "last"
            ),
            F.min("event_ts").alias("first_seen_at"),
        )
        .withColumns(
            {
                "last_id": col("last.id"),
                "last_gate_key": col("last.dm_gate_key"),
                "last_seen_at": col("last.event_ts"),
                "direction": when(col("last.dm_direction_id") == IN, "in").otherwise(
                    "out"
                ),
            }
        )
    )
    return _upsert_changes(warehouse, CARD_PRESENCE, "dm_passcard_key", presence, every)


def track_current_passcards(
    warehouse: Warehouse, landed_cards: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert each card's latest landed record, taking all attributes from that row, and return the table."""
    latest_cards = (
        landed_cards.groupBy(PASSCARD.key)
        .agg(
            max_by(struct(*PASSCARD.attributes), struct("loaded_at", "row_id")).alias(
                "last"
            ),
            F.max("loaded_at").alias("updated_at"),
            F.min("loaded_at").alias("first_loaded_at"),
            count("*").alias("rows_seen"),
        )
        .select("*", "last.*")
        .withColumn("expires_at", last_valid_day())
    )
    return _upsert_changes(
        warehouse, CURRENT_PASSCARDS, PASSCARD.key, latest_cards, every
    )


def stream_card_presence(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the passages and return each card's last known gate and direction."""
    passages = InputTables(spark, data_dir).stream("passages")
    return track_card_presence(Warehouse.at(spark, warehouse_dir), passages, every)


def stream_passcard_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the landed card rows and return the current state of every card."""
    landed_cards = InputTables(spark, data_dir).stream(PASSCARD.input_table)
    return track_current_passcards(
        Warehouse.at(spark, warehouse_dir), landed_cards, every
    )


def _upsert_changes(
    warehouse: Warehouse,
    layout: TableLayout,
    key: str,
    aggregation: DataFrame,
    every: str | None,
) -> DataFrame:
    table = warehouse.keyed_table(layout, [key])

    def upsert_batch(batch: DataFrame, offset: SourceOffset) -> dict[str, int]:
        if table.has(offset):
            # The batch is already committed, but Spark only updates its state store if the batch is executed.
            batch.write.format("noop").mode("append").save()
        return {"changed": table.upsert(batch, offset)}

    run_stream(
        warehouse, layout.name, aggregation, upsert_batch, every, output_mode="update"
    )
    return table.read()
