"""Ingestion from the topic into the landing layer: validate door messages and dead-letter the invalid ones."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from gatehouse.functions.keys import utc_date_id
from gatehouse.operators.facts import keep_first_per_id
from gatehouse.operators.messages import accepted, parse_messages, rejected
from gatehouse.operators.skew import ensure_min_parallelism
from gatehouse.schemas import DEAD_LETTERS, LANDED_PASSAGES, PASSAGE, TableLayout
from gatehouse.session import cached
from gatehouse.sources.tables import InputTables
from gatehouse.store.tables import SourceOffset
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.runner import run_stream

_DEDUP_COLUMNS = {"id": "string", "message_id": "bigint", "publish_date_id": "int"}

UNIQUE_PASSAGES = TableLayout(
    "live",
    "unique_passages",
    _DEDUP_COLUMNS | LANDED_PASSAGES.columns,
    "publish_date_id",
)
UNIQUE_PASSAGES_DEAD_LETTERS = replace(
    DEAD_LETTERS, name="unique_passages_dead_letters"
)


def parse_message_batch(batch: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a batch for caching, retaining the raw payload only for rejected messages."""
    return parse_messages(batch, strict).withColumn(
        "payload", when(isnotnull("reason"), col("payload"))
    )


def land_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    strict: bool = False,
    job: str = "land_messages",
) -> None:
    """Append accepted messages to the landing table and rejected ones to the dead-letter table.

    With `strict`, a message is only accepted if it has all six declared fields. `job` names the
    checkpoint, so it must be unique per message source.
    """
    landing = warehouse.table(LANDED_PASSAGES)
    dead_letters = warehouse.table(DEAD_LETTERS)

    def land_batch(batch: DataFrame, offset: SourceOffset) -> dict[str, int]:
        with cached(
            parse_message_batch(ensure_min_parallelism(batch), strict)
        ) as parsed:
            return {
                "accepted": landing.append(accepted(parsed), offset),
                "rejected": dead_letters.append(rejected(parsed), offset),
            }

    run_stream(warehouse, job, messages, land_batch, every)


def land_unique_passages(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> DataFrame:
    """Deduplicate by passage id, keeping the row with the lowest message id, and return the table.

    Duplicates can arrive at any time, so no watermark could safely evict an id from Spark's state.
    Instead, each batch looks up its ids in an index of the stored ids. It writes only new ids and
    late rows with a lower message id, deleting the rows they supersede.
    """
    landing = warehouse.keyed_table(UNIQUE_PASSAGES, list(_DEDUP_COLUMNS))
    id_index = warehouse.index("unique_passage_ids", _DEDUP_COLUMNS, landing.changes)
    dead_letters = warehouse.table(UNIQUE_PASSAGES_DEAD_LETTERS)

    def land_batch(batch: DataFrame, offset: SourceOffset) -> dict[str, int]:
        with cached(parse_message_batch(ensure_min_parallelism(batch))) as parsed:
            dated_messages = accepted(parsed).withColumn(
                "publish_date_id", utc_date_id("published_at")
            )
            candidates = keep_first_per_id(
                dated_messages.select(*UNIQUE_PASSAGES.columns)
            )
            row_key = struct("message_id", "publish_date_id")
            stored_keys = (
                id_index.matching(candidates)
                .groupBy("id")
                .agg(F.min(row_key).alias("stored"))
            )
            upserts = candidates.join(stored_keys, "id", "left").where(
                isnull("stored") | (row_key < col("stored"))
            )
            # Emit the new row at position 0 and a tombstone for the row it supersedes, if any, at position 1.
            changes = (
                upserts.select(
                    "*",
                    posexplode(array_compact(array(row_key, "stored"))).alias(
                        "place", "claim"
                    ),
                )
                .drop("message_id", "publish_date_id")
                .select("*", "claim.*")
            )
            return {
                "landed": landing.upsert(changes, offset, remove_if=col("place") == 1),
                "rejected": dead_letters.append(rejected(parsed), offset),
            }

    run_stream(warehouse, "land_unique_passages", messages, land_batch, every)
    return landing.read()


def passage_stream_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land the topic's backlog and return the landing table, without deduplicating redeliveries."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    land_messages(
        warehouse,
        InputTables(spark, data_dir).stream("passage_messages"),
        every,
        strict,
    )
    return warehouse.read(LANDED_PASSAGES).select("message_id", *PASSAGE)


def stream_deduplicated_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land each door event in the backlog exactly once, deduplicating redeliveries."""
    messages = InputTables(spark, data_dir).stream("passage_messages")
    return land_unique_passages(Warehouse.at(spark, warehouse_dir), messages, every)
