"""Forecast each gate's daily passages from its weekly seasonality.

The forecast is the gate's recency-weighted mean for each weekday. Estimates for low-traffic gates are
noisy, so they are blended with the global weekly pattern, scaled to the gate's volume. Days with
unusually low total traffic, such as holidays, are excluded.
"""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_diff, lit, posexplode, when

from gatehouse.functions.times import DAY, utc_midnight, utc_date
from gatehouse.operators.passages import unique_passages
from gatehouse.reports.period import FIRST_MONDAY
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize, materialize_and_measure
from gatehouse.store.warehouse import Warehouse

# A day with less than this share of its weekday's median traffic counts as a holiday.
HOLIDAY_SHARE = 0.5

# Passage count at which a gate's own pattern and the global pattern have equal weight.
PATTERN_PRIOR = 100

TRAFFIC_MODEL = TableLayout(
    "models",
    "gate_traffic",
    {"dm_gate_key": "bigint", "by_weekday": "array<double>", "baseline": "double"},
)


def count_daily_passages(
    raw_passages: DataFrame, start_date: date, num_days: int
) -> DataFrame:
    """Count deduplicated passages per gate and `day` for `num_days` days from `start_date`."""
    start = utc_midnight(lit(start_date))
    end = utc_midnight(lit(start_date + num_days * DAY))
    passages = unique_passages(
        raw_passages.where((col("event_ts") >= start) & (col("event_ts") < end))
    )
    return passages.groupBy("dm_gate_key", utc_date("event_ts").alias("day")).agg(
        F.count("*").alias("passages")
    )


def train_traffic_model(
    warehouse: Warehouse, daily_counts: DataFrame, first_monday: date, num_weeks: int
) -> None:
    """Train on `num_weeks` weeks of `count_daily_passages` output and store one row per gate."""
    offset = date_diff("day", lit(first_monday))
    training_df = daily_counts.withColumn("offset", offset).where(
        col("offset").between(0, 7 * num_weeks - 1)
    )
    # Only one row per training day is collected to the driver.
    totals = dict(training_df.groupBy("offset").sum("passages").collect())
    traffic = [totals.get(day, 0) for day in range(7 * num_weeks)]
    weights = [
        0 if count < HOLIDAY_SHARE * median(traffic[day % 7 :: 7]) else 1 + day // 7
        for day, count in enumerate(traffic)
    ]
    weighted_traffic = [
        weight * count for weight, count in zip(weights, traffic, strict=True)
    ]
    global_means = [
        sum(weighted_traffic[weekday::7]) / sum(weights[weekday::7])
        for weekday in range(7)
    ]

    weighted_passages = lit(weights)[col("offset")] * col("passages")
    gate_means = [
        F.sum(when(col("offset") % 7 == weekday, weighted_passages).otherwise(0))
        / sum(weights[weekday::7])
        for weekday in range(7)
    ]
    gate_weight = F.sum("passages") / (F.sum("passages") + PATTERN_PRIOR)
    blended_means = [
        gate_weight * gate_mean
        + (1 - gate_weight) * sum(gate_means) * (global_mean / (sum(global_means) or 1))
        for gate_mean, global_mean in zip(gate_means, global_means, strict=True)
    ]
    warehouse.table(TRAFFIC_MODEL).overwrite(
        training_df.groupBy("dm_gate_key").agg(
            array(*blended_means).alias("by_weekday"),
            (F.sum("passages") / (7 * num_weeks)).alias("baseline"),
        )
    )


def forecast_week(warehouse: Warehouse, monday: date) -> DataFrame:
    """Return the stored model's forecast per gate and day of a week, with the gate's unweighted mean as baseline."""
    by_day = warehouse.read(TRAFFIC_MODEL).select(
        "*", posexplode("by_weekday").alias("weekday", "forecast")
    )
    return by_day.select(
        "dm_gate_key",
        date_add(lit(monday), "weekday").alias("forecast_date"),
        "forecast",
        "baseline",
    )


def gate_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_monday: date = FIRST_MONDAY,
    training_weeks: int = 7,
) -> DataFrame:
    """Train on `training_weeks` weeks, forecast the next week, and log the forecast and baseline errors."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_passages = InputTables(spark, data_dir).passages()
    daily_counts = materialize(
        count_daily_passages(raw_passages, first_monday, 7 * (training_weeks + 1))
    )
    train_traffic_model(warehouse, daily_counts, first_monday, training_weeks)
    forecasts_with_actuals = (
        forecast_week(warehouse, first_monday + 7 * training_weeks * DAY)
        .join(
            daily_counts.toDF("dm_gate_key", "forecast_date", "actual"),
            ["dm_gate_key", "forecast_date"],
            "left",
        )
        .fillna({"actual": 0})
    )
    with warehouse.log.new_run("gate_traffic_forecast").step("evaluate") as metrics:
        forecasts, errors = materialize_and_measure(
            forecasts_with_actuals,
            forecast_error=F.sum(F.abs(col("forecast") - col("actual"))),
            baseline_error=F.sum(F.abs(col("baseline") - col("actual"))),
        )
        metrics.update(errors)
    return forecasts
