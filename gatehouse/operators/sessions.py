"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gatehouse.functions.times import micros, micros_between


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add `session_start` to each interval from `started_at` to `ended_at`.

    Intervals that overlap or are at most `max_gap` apart share a session. Events in a time slice no
    wider than `max_gap` always do, so callers pre-aggregate them to one interval per key and slice.
    This bounds the number of rows in the window, even for skewed keys.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(max_previous_end, "started_at") <= micros(max_gap)
    return intervals.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("started_at"))
    ).withColumn("session_start", F.max("session_start").over(window))
