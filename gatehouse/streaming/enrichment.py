"""Streaming enrichment of topic messages into fact and error tables, without waiting for the batch load."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from gatehouse.entities import GATE, PASSCARD, PERSON
from gatehouse.functions.keys import utc_date_id
from gatehouse.operators.facts import Dimensions, is_valid_fact, with_fact_keys
from gatehouse.operators.history import END
from gatehouse.operators.lookups import lookup
from gatehouse.operators.messages import accepted, rejected
from gatehouse.operators.skew import ensure_min_parallelism
from gatehouse.plans.dimensions import build_dimensions_from_landing, stored_dimensions
from gatehouse.schemas import DEAD_LETTERS, FACTS, TableLayout
from gatehouse.session import cached, run_concurrently
from gatehouse.sources.tables import InputTables
from gatehouse.store.tables import SourceOffset, distinct_days
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.landing import parse_message_batch
from gatehouse.streaming.runner import run_stream

_PUBLISH_DAY = {"publish_date_id": "int"}

_ENRICHED = FACTS.columns | {
    "message_id": "bigint",
    "gate_state": "string",
    "person_id": "string",
    "department_id": "string",
    "reasons": "string",
}

LIVE_FACTS = TableLayout(
    "live", "fk_passage", _ENRICHED | _PUBLISH_DAY, "publish_date_id"
)
LIVE_ERRORS = TableLayout(
    "live", "error_fk_passage", _ENRICHED | _PUBLISH_DAY, "publish_date_id"
)
LIVE_DEAD_LETTERS = TableLayout(
    "live", "dead_letters", DEAD_LETTERS.columns | _PUBLISH_DAY, "publish_date_id"
)


def enrich_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    dimensions: Dimensions | None = None,
) -> DataFrame:
    """Enrich each message once with dimension lookups and return all facts and errors written so far.

    By default the warehouse's dimensions are re-read for every batch, so dimension loads take effect
    without a restart. Messages already in any of the three output tables are skipped, which handles
    both redeliveries and batches replayed after a restart. Duplicates have the same publish time in
    either case, so only that day's partitions are scanned.
    """
    facts, errors, dead_letters = tables = [
        warehouse.table(t) for t in (LIVE_FACTS, LIVE_ERRORS, LIVE_DEAD_LETTERS)
    ]

    def enrich_batch(batch: DataFrame, _: SourceOffset) -> dict[str, int]:
        dated_messages = batch.withColumn(
            "publish_date_id", utc_date_id("published_at")
        )
        date_ids = distinct_days(dated_messages, "publish_date_id")
        stored_ids = reduce(
            DataFrame.union,
            (table.read(date_ids).select("message_id") for table in tables),
        )
        duplicate_ids = stored_ids.join(dated_messages, "message_id", "left_semi")
        parsed = parse_message_batch(
            ensure_min_parallelism(dated_messages)
        ).dropDuplicates(["message_id"])
        new_messages = parsed.join(duplicate_ids, "message_id", "left_anti")
        with cached(
            _enrich_passages(new_messages, dimensions or stored_dimensions(warehouse))
        ) as enriched:
            row_counts = run_concurrently(
                warehouse.spark,
                partial(facts.append, accepted(enriched).where(is_valid_fact())),
                partial(errors.append, accepted(enriched).where(~is_valid_fact())),
                partial(dead_letters.append, rejected(enriched)),
            )
        return dict(zip(("facts", "errors", "rejected"), row_counts, strict=True))

    run_stream(warehouse, "enrich_messages", messages, enrich_batch, every)
    return facts.read().union(errors.read())


def stream_fact_enrichment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich the backlog of door messages as a stream and return each row with its target table."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    dimensions = build_dimensions_from_landing(inputs, GATE, PASSCARD, PERSON)
    return enrich_messages(
        warehouse, inputs.stream("passage_messages"), dimensions=dimensions
    ).select(
        "message_id",
        "id",
        "dm_gate_key",
        "dm_passcard_key",
        "event_ts",
        "dm_date_id",
        "dm_time_id",
        "gate_state",
        "person_id",
        "department_id",
        when(is_valid_fact(), "fact").otherwise("error").alias("target"),
    )


def _enrich_passages(passages: DataFrame, dimensions: Dimensions) -> DataFrame:
    cardholders = (
        dimensions(PERSON)
        .where(isnull(END))
        .select(col(PERSON.key).alias("person_id"), "department_id")
    )
    resolved = with_fact_keys(
        passages, dimensions, "state", "person_id"
    ).withColumnRenamed("state", "gate_state")
    return lookup(resolved, cardholders, "person_id")
