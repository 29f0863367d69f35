"""Date and time dimensions and static lookup tables, which are generated rather than ingested."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_format,
    dayofmonth,
    inline,
    lit,
    month,
    quarter,
    struct,
    timestamp_seconds,
    when,
    year,
)

from gatehouse import schemas
from gatehouse.functions.keys import date_id, utc_time_id
from gatehouse.functions.times import floor_div, is_weekend, week_day

FIRST_CALENDAR_DAY = date(1899, 1, 1)
LAST_CALENDAR_DAY = date(2999, 1, 1)

# Statuses reported by a gate: (id, status code, description).
STATUS_ROWS = (
    (1, 200, "Granted"),
    (2, 203, "Granted though biometrics failed"),
    (3, 401, "Access denied"),
    (4, 402, "Card good but biometrics failed"),
    (5, 404, "Unknown error"),
)

# Directions of passage through a gate: (id, name).
DIRECTION_ROWS = ((1, "in"), (2, "out"))


def date_dimension(
    spark: SparkSession,
    start_date: date = FIRST_CALENDAR_DAY,
    end_date: date = LAST_CALENDAR_DAY,
) -> DataFrame:
    """Generate one row per day from `start_date` to `end_date` inclusive, keyed by yyyymmdd."""
    day = date_add(lit(start_date), col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1).select(
        date_id(day).alias("id"),
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        date_format(day, "MMMM").alias("month_name"),
        week_day(day).alias("week_day"),
        date_format(day, "EEEE").alias("day_name"),
        when(is_weekend(day), 0).otherwise(1).alias("day_is_weekday"),
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """Generate one row per second of the day, keyed by HHMMSS."""
    second_of_day = col("id")
    return spark.range(24 * 60 * 60).select(
        utc_time_id(timestamp_seconds(second_of_day)).alias("id"),
        floor_div(second_of_day, 3600).cast("int").alias("hours"),
        (floor_div(second_of_day, 60) % 60).cast("int").alias("minutes"),
        (second_of_day % 60).cast("int").alias("seconds"),
    )


def status_dimension(spark: SparkSession) -> DataFrame:
    return _create_inline_table(spark, STATUS_ROWS, schemas.STATUSES)


def direction_dimension(spark: SparkSession) -> DataFrame:
    return _create_inline_table(spark, DIRECTION_ROWS, schemas.DIRECTIONS)


def _create_inline_table(
    spark: SparkSession, rows: tuple[tuple, ...], layout: schemas.TableLayout
) -> DataFrame:
    structs = [
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(layout.columns, row, strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
