"""Predict the length of stay after an entry through a gate.

The prediction is the median of the most specific group with enough historical stays: first by card,
gate and time of day, falling back to gate and time of day, then gate, then the global median.
Medians minimise absolute error and are robust to outliers from occasional missing exits.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from gatehouse.functions.times import floor_div, seconds_between, utc, utc_hour
from gatehouse.models.groupings import group_by_each, statistics_layout, with_statistics
from gatehouse.operators.passages import stays
from gatehouse.schemas import TableLayout
from gatehouse.session import run_concurrently
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize, materialize_and_measure
from gatehouse.store.warehouse import Warehouse

# In fallback order, from most to least specific.
GROUPINGS = {
    "by_card_gate_and_time": ["dm_passcard_key", "dm_gate_key", "part_of_day"],
    "by_gate_and_time": ["dm_gate_key", "part_of_day"],
    "by_gate": ["dm_gate_key"],
}

HOURS_PER_PART_OF_DAY = 2
MIN_STAYS = 4

# Stay lengths are quantized to this step to bound the aggregation state of the exact median.
STEP_SECONDS = 30

GROUP_LENGTHS = statistics_layout("stay_lengths", {"seconds": "double"})
OVERALL_LENGTH = TableLayout("models", "overall_stay_length", {"seconds": "double"})


def train_stay_model(warehouse: Warehouse, training_stays: DataFrame) -> None:
    """Store the median stay length of each group with at least `MIN_STAYS` stays, and the global median."""
    median = F.median(F.round(_stay_seconds() / STEP_SECONDS) * STEP_SECONDS).alias(
        "seconds"
    )
    group_stats = group_by_each(_with_part_of_day(training_stays), GROUPINGS).agg(
        median, count("*").alias("stays")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(GROUP_LENGTHS).overwrite(
            group_stats.where(col("stays") >= MIN_STAYS)
        ),
        lambda: warehouse.table(OVERALL_LENGTH).overwrite(
            training_stays.agg(median).fillna(0)
        ),
    )


def with_predicted_length(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Add `predicted_seconds` and `baseline_seconds` to rows with a card key, gate key and `entered_at`."""
    global_median = lit(warehouse.read(OVERALL_LENGTH).first().seconds)
    prediction = coalesce(*(f"{name}.seconds" for name in GROUPINGS), global_median)
    return with_statistics(
        _with_part_of_day(entries), warehouse.table(GROUP_LENGTHS), GROUPINGS
    ).select(
        *entries.columns,
        prediction.alias("predicted_seconds"),
        global_median.alias("baseline_seconds"),
    )


def stay_length_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = utc("2024-03-18"),
) -> DataFrame:
    """Train on stays ending before `cutoff`, predict those starting at or after it, and log the errors."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    all_stays = materialize(stays(InputTables(spark, data_dir).passages()))
    train_stay_model(warehouse, all_stays.where(col("left_at") < cutoff))
    predictions = with_predicted_length(
        warehouse, all_stays.where(col("entered_at") >= cutoff)
    )
    with warehouse.log.new_run("stay_length_model").step("evaluate") as metrics:
        scored, errors = materialize_and_measure(
            predictions,
            mean_error=avg(F.abs(col("predicted_seconds") - _stay_seconds())),
            mean_baseline_error=avg(F.abs(col("baseline_seconds") - _stay_seconds())),
        )
        metrics.update(errors)
    return scored.select(
        "id",
        "dm_gate_key",
        "dm_passcard_key",
        _stay_seconds().alias("stay_seconds"),
        "predicted_seconds",
    )


def _stay_seconds() -> Column:
    return seconds_between("entered_at", "left_at")


def _with_part_of_day(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "part_of_day", floor_div(utc_hour("entered_at"), HOURS_PER_PART_OF_DAY)
    )
