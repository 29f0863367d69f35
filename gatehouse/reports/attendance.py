"""Attendance reports. Each passage is attributed to the cardholder at event time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from gatehouse.entities import PASSCARD, PERSON
from gatehouse.functions.codes import is_entry, is_exit, is_granted
from gatehouse.functions.times import (
    DAY,
    is_weekend,
    utc_midnight,
    month_start,
    seconds_between,
    utc_date,
    utc_hour,
    week_start,
)
from gatehouse.operators.passages import (
    granted_passages,
    with_card_as_of,
    deduplicate_hot_keys,
)
from gatehouse.operators.staff import weekly_staff_snapshots
from gatehouse.reports.period import FIRST_MONDAY, LAST_MONDAY
from gatehouse.sources.tables import InputTables

MIN_REGULAR_ATTENDANCE_DAYS = 3


def person_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's first entry and last exit per day, across all their cards."""
    inputs = InputTables(spark, data_dir)
    first_entry = F.min(when(is_entry(), col("event_ts")))
    last_exit = F.max(when(is_exit(), col("event_ts")))
    return (
        with_card_as_of(
            granted_passages(inputs.passages()), inputs.landed(PASSCARD), "person_id"
        )
        .groupBy("person_id", utc_date("event_ts").alias("event_date"))
        .agg(
            first_entry.alias("first_in"),
            last_exit.alias("last_out"),
            when(
                first_entry <= last_exit, seconds_between(first_entry, last_exit)
            ).alias("span_seconds"),
            count("*").alias("passages"),
            count_distinct("dm_gate_key").alias("gates"),
            count_distinct("dm_passcard_key").alias("cards"),
        )
    )


def department_weekly_attendance(
    spark: SparkSession,
    data_dir: str,
    first_monday: date = FIRST_MONDAY,
    last_monday: date = LAST_MONDAY,
) -> DataFrame:
    """Count attendees and days attended per department and week, based on each Monday's staff snapshot."""
    inputs = InputTables(spark, data_dir)
    start = utc_midnight(lit(first_monday))
    end = utc_midnight(lit(last_monday + 7 * DAY))
    # Only distinct days are counted, so full deduplication is unnecessary.
    passages = inputs.passages().where(
        is_granted() & (col("event_ts") >= start) & (col("event_ts") < end)
    )
    event_date = utc_date("event_ts")
    attendance = (
        with_card_as_of(
            deduplicate_hot_keys(passages), inputs.landed(PASSCARD), "person_id"
        )
        .groupBy(
            week_start(event_date).alias("week_start"),
            col("person_id").alias(PERSON.key),
        )
        .agg(count_distinct(event_date).alias("days"))
    )
    return (
        weekly_staff_snapshots(
            inputs.landed(PERSON), first_monday, last_monday, "department_id"
        )
        .withColumnRenamed("day", "week_start")
        .join(attendance, ["week_start", PERSON.key], "left")
        .groupBy("week_start", "department_id")
        .agg(
            count("*").alias("staff"),
            count("days").alias("attendees"),
            F.sum(zeroifnull("days")).alias("person_days"),
            count_if(col("days") >= MIN_REGULAR_ATTENDANCE_DAYS).alias("regulars"),
        )
        .withColumn("days_per_head", col("person_days") / col("staff"))
    )


def after_hours_access(
    spark: SparkSession, data_dir: str, opening_hour: int = 6, closing_hour: int = 20
) -> DataFrame:
    """Count weekend and weekday-night entries per person and month, omitting rows with neither."""
    inputs = InputTables(spark, data_dir)
    event_date = utc_date("event_ts")
    is_weeknight = ~is_weekend(event_date) & ~utc_hour("event_ts").between(
        opening_hour, closing_hour - 1
    )
    after_hours_entries = col("weekend_entries") + col("night_entries")
    return (
        with_card_as_of(
            granted_passages(inputs.passages().where(is_entry())),
            inputs.landed(PASSCARD),
            "person_id",
        )
        .groupBy("person_id", month_start(event_date).alias("month_start"))
        .agg(
            count("*").alias("entries"),
            count_if(is_weekend(event_date)).alias("weekend_entries"),
            count_if(is_weeknight).alias("night_entries"),
            count_distinct(
                when(is_weekend(event_date) | is_weeknight, event_date)
            ).alias("after_hours_days"),
        )
        .where(after_hours_entries > 0)
        .withColumn("after_hours_share", after_hours_entries / col("entries"))
    )
