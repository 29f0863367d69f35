"""Gate usage and health reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from gatehouse.entities import GATE
from gatehouse.functions.codes import (
    is_entry,
    is_exit,
    is_granted,
    normalized_state,
    rated_throughput,
)
from gatehouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    micros,
    micros_between,
    seconds_between,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
    utc_date,
    utc_hour,
    week_day,
)
from gatehouse.operators.history import END, START, latest_rows, versions
from gatehouse.operators.lookups import lookup, lookup_as_of
from gatehouse.operators.passages import (
    granted_passages,
    passages_with_event_time,
    unique_passages,
)
from gatehouse.operators.quantiles import percentile_rank, values_at_ranks
from gatehouse.operators.sequences import rolling_counts
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize

HOURS_PER_WEEK = 7 * 24

# A delivery lag above this threshold indicates that the gate's clock was reset.
RESTARTED_CLOCK_LAG = 365 * DAY

# Minimum number of whole-second timestamps needed to infer that a clock lacks sub-second precision.
MIN_WHOLE_SECONDS = 3


def gate_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gate's operating state periods, with passage counts for each period."""
    inputs = InputTables(spark, data_dir)
    periods = _state_periods(inputs).withColumn("state_from", col(START))
    traffic = (
        lookup_as_of(
            passages_with_event_time(inputs.passages()),
            periods,
            "dm_gate_key",
            how="inner",
        )
        .groupBy("dm_gate_key", "state_from")
        .agg(count("*").alias("passages"), count_if(is_granted()).alias("granted"))
    )
    return periods.join(traffic, ["dm_gate_key", "state_from"], "left").select(
        col("dm_gate_key").alias("gate_key"),
        "state",
        "state_from",
        col(END).alias("state_to"),
        zeroifnull("passages").alias("passages"),
        zeroifnull("granted").alias("granted"),
    )


def gate_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag from event time to publish time per gate, with exact median and 99th percentile.

    Events more than a second early indicate a fast clock. Events more than ten minutes late indicate
    buffering in the controller.
    """
    lag = col("lag")
    passages = passages_with_event_time(InputTables(spark, data_dir).passages())
    lags = materialize(
        passages.select(
            "dm_gate_key", micros_between("event_ts", "published_at").alias("lag")
        )
    )
    ranks = {"median_lag_us": percentile_rank(50), "p99_lag_us": percentile_rank(99)}
    return (
        lags.groupBy("dm_gate_key")
        .agg(
            count("*").alias("passages"),
            count_if(lag < -micros(SECOND)).alias("early"),
            count_if(lag > micros(10 * MINUTE)).alias("late"),
            F.max(lag).alias("max_lag_us"),
        )
        .join(values_at_ranks(lags, ["dm_gate_key"], "lag", ranks), "dm_gate_key")
        .select("dm_gate_key", "passages", "early", "late", *ranks, "max_lag_us")
    )


def gate_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clock faults per gate and day: missing timestamps, fast clocks, resets and low precision.

    Rows are grouped by publish date, since the gate's own timestamps may be wrong. `seconds_ahead` is
    a lower bound on how far ahead a fast clock is running.
    """
    clock_skew_us = micros_between("published_at", "event_ts")
    is_ahead = clock_skew_us > micros(SECOND)
    is_whole_second = unix_micros("event_ts") % micros(SECOND) == 0
    return (
        unique_passages(InputTables(spark, data_dir).passages())
        .groupBy("dm_gate_key", utc_date("published_at").alias("publish_date"))
        .agg(
            count("*").alias("passages"),
            count_if(isnull("event_ts")).alias("untimed"),
            count_if(is_ahead).alias("ahead"),
            count_if(clock_skew_us < -micros(RESTARTED_CLOCK_LAG)).alias("restarted"),
            (
                (count("event_ts") >= MIN_WHOLE_SECONDS) & bool_and(is_whole_second)
            ).alias("whole_seconds_only"),
            floor_div(F.max(when(is_ahead, clock_skew_us)), micros(SECOND)).alias(
                "seconds_ahead"
            ),
        )
        .where(
            (col("untimed") + col("ahead") + col("restarted") > 0)
            | col("whole_seconds_only")
        )
    )


def gate_peak_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gate's daily peak load over a rolling 60-second window, as a share of its rated throughput."""
    inputs = InputTables(spark, data_dir)
    peak_sort_key = struct("load", -unix_micros("event_ts"))
    peaks = (
        rolling_counts(
            granted_passages(inputs.passages()),
            ["dm_gate_key"],
            MINUTE,
            "load",
            inputs.passages(),
        )
        .groupBy("dm_gate_key", utc_date("event_ts").alias("event_date"))
        .agg(
            F.max("load").alias("peak_load"),
            max_by("event_ts", peak_sort_key).alias("peak_at"),
        )
    )
    gate_capacities = latest_rows(inputs.landed(GATE), GATE, "throughput").select(
        col(GATE.key).alias("dm_gate_key"), rated_throughput().alias("rated_throughput")
    )
    return lookup(peaks, gate_capacities, "dm_gate_key").withColumn(
        "utilisation", try_divide("peak_load", "rated_throughput")
    )


def gate_hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gate's granted passages for all 168 hours of the week, zero-filling hours with no traffic."""
    hour_of_week = week_day(utc_date("event_ts")) * 24 + utc_hour("event_ts")
    counts = struct(
        count("*").alias("passages"),
        count_if(is_entry()).alias("entries"),
        count_if(is_exit()).alias("exits"),
    )
    weekly_profiles = (
        granted_passages(InputTables(spark, data_dir).passages())
        .groupBy("dm_gate_key", hour_of_week.alias("slot"))
        .agg(counts.alias("counts"))
        .groupBy("dm_gate_key")
        .agg(
            map_from_entries(collect_list(struct("slot", "counts"))).alias("week"),
            F.sum("counts.passages").alias("total"),
        )
    )
    return (
        weekly_profiles.withColumn(
            "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
        )
        .withColumn("counts", try_element_at("week", col("slot")))
        .select(
            "dm_gate_key",
            floor(col("slot") / 24).cast("int").alias("week_day"),
            (col("slot") % 24).alias("hours"),
            *(
                zeroifnull(f"counts.{name}").alias(name)
                for name in ("passages", "entries", "exits")
            ),
            (zeroifnull("counts.passages") / col("total")).alias("share"),
        )
    )


def gate_silence_gaps(
    spark: SparkSession, data_dir: str, max_gap: timedelta = 72 * HOUR
) -> DataFrame:
    """Find gaps longer than `max_gap` between a gate's events.

    A gap is flagged as explained if the gate was out of service when `max_gap` elapsed. No such gap
    fits inside a time bucket of width `max_gap`, so only each bucket's first and last events are compared.
    """
    inputs = InputTables(spark, data_dir)
    gaps = (
        inputs.passages()
        .where(isnotnull("event_ts"))
        .groupBy("dm_gate_key", time_bucket_index("event_ts", max_gap).alias("slice"))
        .agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last"))
        .withColumn(
            "gap_start",
            F.lag("last").over(Window.partitionBy("dm_gate_key").orderBy("slice")),
        )
        .withColumn("overdue_at", shift_timestamp("gap_start", max_gap))
        .where(col("gap_end") > col("overdue_at"))
    )
    return lookup_as_of(
        gaps, _state_periods(inputs), "dm_gate_key", at="overdue_at"
    ).select(
        "dm_gate_key",
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        "state",
        coalesce(col("state") != "working", lit(False)).alias("explained"),
    )


def gate_traffic_spikes(
    spark: SparkSession, data_dir: str, min_passages: int = 8, factor: int = 4
) -> DataFrame:
    """Find hours when a gate's traffic exceeds `factor` times its mean for that hour over the previous 7 days."""
    prior_week_window = (
        Window.partitionBy("dm_gate_key", utc_hour("hour_start"))
        .orderBy(time_bucket_index("hour_start", DAY))
        .rangeBetween(-7, -1)
    )
    projected_weekly_total = 7 * col("passages")
    return (
        passages_with_event_time(InputTables(spark, data_dir).passages())
        .groupBy("dm_gate_key", time_bucket_start("event_ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("passages"), F.min("event_ts").alias("first_event"))
        .withColumn(
            "first_event", F.min("first_event").over(Window.partitionBy("dm_gate_key"))
        )
        .withColumn(
            "has_full_week",
            col("hour_start") >= shift_timestamp("first_event", 7 * DAY),
        )
        .withColumn(
            "prior_total", coalesce(F.sum("passages").over(prior_week_window), lit(0))
        )
        .where("has_full_week")
        .where(
            (col("passages") >= min_passages)
            & (projected_weekly_total > factor * col("prior_total"))
        )
        .select(
            "dm_gate_key",
            "hour_start",
            "passages",
            "prior_total",
            try_divide(projected_weekly_total, "prior_total").alias("ratio"),
        )
    )


def _state_periods(inputs: InputTables) -> DataFrame:
    gates = inputs.landed(GATE).withColumn("state", normalized_state())
    return versions(gates, GATE, "state").withColumnRenamed(GATE.key, "dm_gate_key")
