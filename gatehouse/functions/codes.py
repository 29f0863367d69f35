"""Constants and expressions for interpreting codes and free-text values on passages, gates and cards."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, trim, when

# Values of dm_status_id.
GRANTED = 1
GRANTED_DESPITE_BIOMETRICS = 2
ACCESS_DENIED = 3
BIOMETRICS_FAILED = 4
UNKNOWN_ERROR = 5

# Values of dm_direction_id.
IN = 1
OUT = 2

# Default expiry date (yyyymmdd, inclusive) for cards that have none in the source data.
NO_EXPIRY = 21000101


def is_granted() -> Column:
    return col("dm_status_id").isin(GRANTED, GRANTED_DESPITE_BIOMETRICS)


def is_denied() -> Column:
    return col("dm_status_id").isin(ACCESS_DENIED, BIOMETRICS_FAILED, UNKNOWN_ERROR)


def is_entry() -> Column:
    return col("dm_direction_id") == IN


def is_exit() -> Column:
    return col("dm_direction_id") == OUT


def has_direction() -> Column:
    return col("dm_direction_id").isin(IN, OUT)


def is_complete() -> Column:
    """Check whether a passage has all the values required by the fact table."""
    return (
        isnotnull("dm_status_id") & isnotnull("dm_direction_id") & isnotnull("event_ts")
    )


def normalized_state() -> Column:
    """Trim and lowercase the gate state, since source files vary in case and padding."""
    return lower(trim("state"))


def rated_throughput() -> Column:
    """Return a gate's rated passages per minute, or null if the source value is not a plain integer."""
    throughput = col("throughput")
    return when(throughput.rlike(r"\A[0-9]{1,9}\z"), throughput.try_cast("int"))


def last_valid_day() -> Column:
    """Return a card's expiry date as yyyymmdd, defaulting to `NO_EXPIRY`."""
    return coalesce("expires_at", lit(NO_EXPIRY))


def is_valid_throughout(start_date: date, end_date: date) -> Column:
    """Check whether a card is valid on every day of an inclusive date range."""
    start_date_id, end_date_id = (
        int(day.strftime("%Y%m%d")) for day in (start_date, end_date)
    )
    return (col("start_date") <= start_date_id) & (last_valid_day() >= end_date_id)


def is_employed(day: Column) -> Column:
    """Check whether a person is employed on a date. A null start or end date is treated as unbounded."""
    return (coalesce("start_date", day) <= day) & (coalesce("end_date", day) >= day)
