"""Incremental refresh of the throughput and gate analysis data marts.

Each mart stores an offset: the last fact table version it has processed. A refresh overwrites only the date
partitions that have received facts since then, however old they are, and commits them atomically with the new
offset, so a rerun or restart never double-counts a fact. Counts are stored by the gate's business key;
its surrogate key and rated throughput are joined at read time, so gate changes require no rewrite.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from gatehouse.entities import GATE
from gatehouse.functions.codes import (
    is_denied,
    is_entry,
    is_exit,
    is_granted,
    rated_throughput,
)
from gatehouse.functions.times import MINUTE, time_bucket_start, utc
from gatehouse.operators.history import END
from gatehouse.operators.lookups import lookup
from gatehouse.plans.facts import load_facts_incrementally
from gatehouse.schemas import (
    FACTS,
    GATE_ANALYSIS_MART,
    THROUGHPUT_MART,
    TableLayout,
    dimension_of,
)
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse

THROUGHPUT_REFRESHES = (utc("2024-03-06 10:30:30"), utc("2024-03-18"))
GATE_ANALYSIS_REFRESHES = (utc("2024-03-18 12:00"),)


class Refresh(NamedTuple):
    """The range of fact table versions that a refresh processes, and the date partitions it affects."""

    after: int
    through: int
    days: set[int]


def refresh_throughput_mart(warehouse: Warehouse) -> None:
    """Add new facts to the counts per gate and minute. Old facts are not read again."""

    def aggregate_by_minute(refresh: Refresh) -> DataFrame:
        new_facts = warehouse.table(FACTS).read_written(refresh.after, refresh.through)
        increments = new_facts.select(
            col("dm_gate_key").alias("gate_key"),
            "dm_date_id",
            time_bucket_start("event_ts", MINUTE).alias("minute_start"),
            lit(1).alias("throughput"),
        )
        # Groups are small, so pre-aggregation saves little. One shuffle serves both the aggregation and clustering by day.
        group_keys = ("dm_date_id", "gate_key", "minute_start")
        return (
            increments.unionByName(warehouse.table(THROUGHPUT_MART).read(refresh.days))
            .repartitionByRange(*group_keys)
            .groupBy(*group_keys)
            .agg(F.sum("throughput").alias("throughput"))
            .sortWithinPartitions(*group_keys)
        )

    _refresh_mart(warehouse, THROUGHPUT_MART, aggregate_by_minute, gathered=True)


def refresh_gate_analysis_mart(warehouse: Warehouse) -> None:
    """Recompute the date partitions that received new facts, since distinct card counts are not additive."""

    def aggregate_by_day(refresh: Refresh) -> DataFrame:
        facts = warehouse.table(FACTS).read(refresh.days, refresh.through)
        # Range partitioning co-locates the cards of each gate and day, so its partial counts come from one task, not all.
        return (
            facts.repartitionByRange("dm_date_id", "dm_gate_key", "dm_passcard_key")
            .groupBy(col("dm_gate_key").alias("gate_key"), "dm_date_id")
            .agg(
                count("*").alias("passages"),
                count_if(is_entry()).alias("entries"),
                count_if(is_exit()).alias("exits"),
                count_if(is_granted()).alias("granted"),
                count_if(is_denied()).alias("denied"),
                count_distinct("dm_passcard_key").alias("cards"),
            )
            .withColumn("denied_share", col("denied") / col("passages"))
        )

    _refresh_mart(warehouse, GATE_ANALYSIS_MART, aggregate_by_day)


def throughput_mart(warehouse: Warehouse) -> DataFrame:
    """Return the stored counts per gate and minute, with each gate's current surrogate key."""
    return _with_current_gate(warehouse, THROUGHPUT_MART).select(
        "dm_gate_id", *THROUGHPUT_MART.columns
    )


def gate_analysis_mart(warehouse: Warehouse) -> DataFrame:
    """Return the stored counts per gate and day, with each gate's current rated throughput."""
    df = _with_current_gate(warehouse, GATE_ANALYSIS_MART)
    return df.select(*GATE_ANALYSIS_MART.columns, "rated_throughput")


def throughput_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = THROUGHPUT_REFRESHES,
) -> DataFrame:
    """Refresh the mart at each `published_at` cutoff and at the end, then return passage counts per gate and minute."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_facts_incrementally(
        warehouse,
        InputTables(spark, data_dir),
        cutoffs,
        partial(refresh_throughput_mart, warehouse),
    )
    return throughput_mart(warehouse).drop("dm_date_id")


def gate_analysis_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = GATE_ANALYSIS_REFRESHES,
) -> DataFrame:
    """Refresh the mart at each `published_at` cutoff and at the end, then return daily traffic and denials per gate."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_facts_incrementally(
        warehouse,
        InputTables(spark, data_dir),
        cutoffs,
        partial(refresh_gate_analysis_mart, warehouse),
    )
    return gate_analysis_mart(warehouse)


def _refresh_mart(
    warehouse: Warehouse,
    layout: TableLayout,
    aggregate: Callable[[Refresh], DataFrame],
    gathered: bool = False,
) -> None:
    """Overwrite the date partitions that received new facts, without reading any other partitions."""
    mart = warehouse.table(layout)
    facts = warehouse.table(FACTS)
    with warehouse.log.new_run(f"refresh_{layout.name}").step("refresh") as metrics:
        end_offset = facts.end()
        last_version = mart.mark(end_offset.source)
        end_version = end_offset.position
        metrics.update(old_mark=last_version, new_mark=end_version)
        if end_version > last_version:
            aggregated = aggregate(
                Refresh(
                    last_version,
                    end_version,
                    facts.partitions_written(last_version, end_version),
                )
            )
            metrics["rows"] = mart.overwrite_partitions(
                aggregated, end_offset, gathered
            )


def _with_current_gate(warehouse: Warehouse, layout: TableLayout) -> DataFrame:
    gates = warehouse.read(dimension_of(GATE)).where(isnull(END))
    gate_attributes = gates.select(
        "gate_key", "dm_gate_id", rated_throughput().alias("rated_throughput")
    )
    return lookup(warehouse.read(layout), gate_attributes, "gate_key")
