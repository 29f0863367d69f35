"""Point-in-time assignment of card versions to facts, and restatement after late-arriving dimension data."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from gatehouse.entities import PASSCARD
from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import utc_date
from gatehouse.operators.facts import keep_first_per_id
from gatehouse.operators.history import END, START
from gatehouse.operators.lookups import lookup, lookup_as_of
from gatehouse.plans.dimensions import merge_landed_rows
from gatehouse.plans.facts import import_passages
from gatehouse.schemas import LANDED_PASSAGES, TableLayout, dimension_of, landing_of
from gatehouse.sources.imports import import_in_parts
from gatehouse.sources.tables import InputTables
from gatehouse.store.tables import SourceOffset, distinct_days
from gatehouse.store.warehouse import Warehouse

_PASSAGE = {
    "id": "string",
    "dm_passcard_key": "bigint",
    "event_ts": "timestamp",
    "dm_date_id": "int",
}
_CARD_VERSION = {
    "dm_passcard_id": "string",
    "passcard_since": "timestamp",
    "person_id": "string",
}

HOLDER_FACTS = TableLayout(
    "target", "fk_passage_holder", _PASSAGE | _CARD_VERSION, "dm_date_id"
)

RESTATEMENTS = TableLayout(
    "audit",
    "restatements",
    HOLDER_FACTS.columns | {"old_since": "timestamp", "old_person_id": "string"},
)


def load_holder_facts(warehouse: Warehouse) -> None:
    """Append newly landed passages with their card's version and holder as of event time.

    New facts use the same passcard dimension snapshot as existing facts, until a restatement advances it.
    """
    card_dim = warehouse.table(dimension_of(PASSCARD))
    facts = warehouse.table(HOLDER_FACTS)
    landing = warehouse.table(LANDED_PASSAGES)
    if not facts.version():
        facts.append(facts.read(), SourceOffset("passcards", card_dim.version()))
    if not facts.has(end_offset := landing.end()):
        landed = keep_first_per_id(
            landing.read_written(facts.mark(end_offset.source), end_offset.position)
        ).where(isnotnull("event_ts"))
        new_rows = warehouse.index("holder_fact_ids", {"id": "string"}, facts).unseen(
            landed
        )
        history = card_dim.read(version=facts.mark("passcards"))
        facts.append(
            _with_card_version(
                new_rows.withColumn("dm_date_id", utc_date_id("event_ts")), history
            ),
            end_offset,
        )


def restate_holder_facts(warehouse: Warehouse) -> None:
    """Re-key the facts whose card version has changed since they were keyed.

    Only cards with a changed history are checked, starting at their earliest change, and only date
    partitions containing a corrected fact are overwritten. Corrections are written to the audit table
    first, so that a restart replays the same ones.
    """
    card_dim = warehouse.table(dimension_of(PASSCARD))
    facts = warehouse.table(HOLDER_FACTS)
    restatements = warehouse.table(RESTATEMENTS)
    offset = SourceOffset("passcards", card_dim.version())
    if facts.has(offset):
        return
    with warehouse.log.new_run("restate_holder_facts").step("restate") as counts:
        old_history = card_dim.read(version=facts.mark("passcards"))
        new_history = card_dim.read(version=offset.position)
        changes = _earliest_history_changes(old_history, new_history)
        min_date_id = changes.agg(utc_date_id(F.min("differs_from"))).first()[0]
        candidates = (
            lookup(
                facts.read().where(col("dm_date_id") >= lit(min_date_id)),
                changes,
                "dm_passcard_key",
                "inner",
            )
            .where(col("event_ts") >= col("differs_from"))
            .withColumnsRenamed(
                {"passcard_since": "old_since", "person_id": "old_person_id"}
            )
            .drop("dm_passcard_id")
        )
        has_changed = struct("old_since", "old_person_id") != struct(
            "passcard_since", "person_id"
        )
        counts["facts"] = restatements.append(
            _with_card_version(candidates, new_history).where(has_changed), offset
        )

        corrected = restatements.read_marked(offset).select(*HOLDER_FACTS.columns)
        unchanged = facts.read(distinct_days(corrected)).join(
            corrected, "id", "left_anti"
        )
        facts.overwrite_partitions(unchanged.unionByName(corrected), offset)


def late_delivery_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    late_day: date = date(2024, 3, 1),
) -> DataFrame:
    """Load the passcard batch for `late_day` after all others, and return the restated facts.

    For an existing warehouse, the result includes every correction made so far. Passages that land
    after the late batch get the correct keys on load and need no restatement.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    run = warehouse.log.new_run("late_passcard_delivery")
    is_late = utc_date("loaded_at") == late_day
    import_passages(warehouse, inputs)
    batches = import_in_parts(
        warehouse,
        inputs,
        PASSCARD.input_table,
        landing_of(PASSCARD),
        [~is_late, is_late],
    )
    # The extra iteration completes an interrupted run even when there are no new batches.
    for _ in chain(batches, [0]):
        merge_landed_rows(warehouse, PASSCARD, run)
        load_holder_facts(warehouse)
        restate_holder_facts(warehouse)
    return warehouse.read(RESTATEMENTS).select(
        "id",
        "dm_passcard_key",
        "event_ts",
        "old_since",
        col("passcard_since").alias("new_since"),
        "old_person_id",
        col("person_id").alias("new_person_id"),
    )


def _with_card_version(passages: DataFrame, history: DataFrame) -> DataFrame:
    card_versions = history.select(
        col("passcard_key").alias("dm_passcard_key"),
        "dm_passcard_id",
        col(START).alias("passcard_since"),
        "person_id",
        START,
        END,
    )
    return lookup_as_of(passages, card_versions, "dm_passcard_key")


def _earliest_history_changes(
    old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return the start time of each card's earliest version that appears in only one of the two histories."""
    return (
        old_history.union(new_history)
        .groupBy("passcard_key", START, "hash_key")
        .count()
        .where(col("count") == 1)
        .groupBy(col("passcard_key").alias("dm_passcard_key"))
        .agg(F.min(START).alias("differs_from"))
    )
