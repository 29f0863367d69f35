"""Reports on movement between gates and on cards that move together."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
)

from gatehouse.functions.codes import has_direction, is_granted
from gatehouse.functions.times import HOUR, MINUTE, SECOND, micros, utc, utc_date
from gatehouse.operators.graphs import (
    symmetrize_edges,
    connected_components,
    earliest_arrivals,
    page_rank,
)
from gatehouse.operators.itemsets import find_frequent_itemsets
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import (
    granted_passages,
    granted_passages_with_duplicates,
    moves,
)
from gatehouse.operators.sequences import filter_consecutive_within
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize


def gate_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute move count, distinct cards, mean travel time and outbound share per gate-to-gate transition."""
    transitions = materialize(
        moves(InputTables(spark, data_dir).passages())
        .groupBy("from_gate", "to_gate")
        .agg(
            count("*").alias("moves"),
            count_distinct("dm_passcard_key").alias("cards"),
            (avg("micros") / micros(SECOND)).alias("mean_seconds"),
        )
    )
    outbound_totals = transitions.groupBy("from_gate").agg(
        F.sum("moves").alias("leaving")
    )
    return (
        lookup(transitions, outbound_totals, "from_gate")
        .withColumn("share", col("moves") / col("leaving"))
        .drop("leaving")
    )


def gate_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over gate transitions to identify the gates whose failure would have the most impact."""
    edges = materialize(
        moves(InputTables(spark, data_dir).passages())
        .groupBy(col("from_gate").alias("source"), col("to_gate").alias("target"))
        .agg(count("*").alias("weight"))
    )
    node, weight = col("node"), col("weight")
    return (
        edges.withColumn("node", explode(array("source", "target")))
        .groupBy("node")
        .agg(
            F.sum(when(node == col("target"), weight).otherwise(0)).alias("moves_in"),
            F.sum(when(node == col("source"), weight).otherwise(0)).alias("moves_out"),
        )
        .join(page_rank(edges), "node")
        .withColumnsRenamed({"node": "dm_gate_key", "rank": "flow_rank"})
    )


def frequent_gate_sets(
    spark: SparkSession, data_dir: str, min_cards: int = 10
) -> DataFrame:
    """Find gate pairs and triples shared by at least `min_cards` cards, as candidates for access roles."""
    basket_items = (
        InputTables(spark, data_dir)
        .passages()
        .where(is_granted())
        .select(
            col("dm_passcard_key").alias("basket"), col("dm_gate_key").alias("item")
        )
        .distinct()
    )
    return find_frequent_itemsets(basket_items, min_cards).select(
        *(
            get("items", index).alias(name)
            for index, name in enumerate(("gate_a", "gate_b", "gate_c"))
        ),
        col("support").alias("cards"),
        (col("support") / col("item_support")).alias("all_confidence"),
    )


def companion_groups(
    spark: SparkSession,
    data_dir: str,
    max_gap: timedelta = 10 * SECOND,
    min_days: int = 3,
) -> DataFrame:
    """Group cards that repeatedly pass gates together, such as car pools or one person carrying several cards.

    Groups are connected components. Two cards share an edge if one directly followed the other through
    a gate, in the same direction and within `max_gap`, on at least `min_days` days.
    """
    passages = granted_passages_with_duplicates(
        InputTables(spark, data_dir).passages()
    ).where(has_direction())
    edges = materialize(
        _consecutive_card_pairs(passages, ["dm_gate_key", "dm_direction_id"], max_gap)
        .groupBy("source", "target")
        .agg(count_distinct(utc_date("at")).alias("days"))
        .where(col("days") >= min_days)
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    degrees = (
        symmetrize_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(count("*").alias("links"))
    )
    return lookup(
        components.join(degrees, "node"), component_sizes, "component", "inner"
    ).select(
        col("node").alias("dm_passcard_key"),
        col("component").alias("group_key"),
        "group_size",
        "links",
    )


def contact_chain_tracing(
    spark: SparkSession,
    data_dir: str,
    incident_at: datetime = utc("2024-03-06 08:00"),
    duration: timedelta = HOUR,
    incident_gate: int | None = None,
    max_hops: int = 4,
) -> DataFrame:
    """Find the cards reachable from an incident through time-ordered chains of contacts.

    Source cards are those that passed `incident_gate` (by default, the busiest gate) during the incident.
    A contact is two cards passing the same gate consecutively within a minute.
    """
    raw_passages = InputTables(spark, data_dir).passages()
    if incident_gate is None:
        gate_counts = granted_passages(raw_passages).groupBy("dm_gate_key").count()
        busiest_gate = gate_counts.orderBy(desc("count"), "dm_gate_key").first()
        incident_gate = busiest_gate and busiest_gate.dm_gate_key
    sources = (
        raw_passages.where(is_granted() & (col("dm_gate_key") == lit(incident_gate)))
        .where(
            (col("event_ts") >= incident_at)
            & (col("event_ts") < incident_at + duration)
        )
        .groupBy(col("dm_passcard_key").alias("node"))
        .agg(F.min("event_ts").alias("reached_at"))
    )
    recent_passages = granted_passages_with_duplicates(raw_passages).where(
        col("event_ts") >= incident_at - MINUTE
    )
    contacts = symmetrize_edges(
        materialize(_consecutive_card_pairs(recent_passages, ["dm_gate_key"], MINUTE))
    )
    return earliest_arrivals(contacts, sources, max_hops).select(
        col("node").alias("dm_passcard_key"), "hops", "reached_at"
    )


def _consecutive_card_pairs(
    passages: DataFrame, partition_cols: list[str], max_gap: timedelta
) -> DataFrame:
    """Return pairs of different cards that pass consecutively in a partition, with the smaller key as `source`."""
    card_cols = ("previous.dm_passcard_key", "dm_passcard_key")
    return (
        filter_consecutive_within(
            passages, partition_cols, ["dm_passcard_key"], max_gap
        )
        .select(
            least(*card_cols).alias("source"),
            greatest(*card_cols).alias("target"),
            col("event_ts").alias("at"),
        )
        .where(col("source") != col("target"))
    )
