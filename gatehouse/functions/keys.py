"""Star schema keys: row hashes, surrogate keys, and date and time keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    lit,
    lpad,
    month,
    octet_length,
    pmod,
    sha2,
    substring,
    unix_micros,
    year,
)

from gatehouse.functions.times import (
    MINUTE,
    SECOND,
    time_bucket_index,
    utc_date,
    utc_hour,
)


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 hash that matches between rows exactly when all the given columns match.

    Values are length-prefixed, so moving a null or a separator character between adjacent columns
    changes the hash.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    prefixed_cols = [
        coalesce(concat(octet_length(col).cast("string"), lit(":"), col), lit("-"))
        for col in string_cols
    ]
    return sha2(concat(*prefixed_cols), 256)


def surrogate_key(natural_key: Column, version_start: Column) -> Column:
    """Compute the 128-bit surrogate key of a dimension version.

    It depends only on the natural key and the version's start time, so task retries, reruns and full
    rebuilds all generate the same ids without coordination.
    """
    version_key = concat_ws("@", natural_key.cast("string"), unix_micros(version_start))
    return substring(sha2(version_key, 256), 1, 32)


def date_id(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def utc_date_id(timestamp: Column | str) -> Column:
    return date_id(utc_date(timestamp))


def utc_time_id(timestamp: Column | str) -> Column:
    """Format the UTC time of day as a six-digit HHMMSS string."""
    minute = pmod(time_bucket_index(timestamp, MINUTE), lit(60))
    second = pmod(time_bucket_index(timestamp, SECOND), lit(60))
    return lpad(
        (utc_hour(timestamp) * 10000 + minute * 100 + second).cast("string"), 6, "0"
    )
