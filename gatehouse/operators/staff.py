"""Point-in-time staff snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit

from gatehouse.entities import PERSON
from gatehouse.functions.codes import is_employed
from gatehouse.functions.times import DAY, utc_midnight
from gatehouse.operators.history import END, START, versions


def weekly_staff_snapshots(
    landed_persons: DataFrame, first_day: date, last_day: date, *columns: str
) -> DataFrame:
    """Return active employees every seven days from `first_day`, as known at the start of each `day` (UTC).

    Each version is exploded to the snapshot dates it covers, so all weeks need only one pass over the history.
    """
    snapshot_dates = [
        first_day + offset * DAY
        for offset in range(0, (last_day - first_day).days + 1, 7)
    ]
    snapshot_ts = utc_midnight("day")
    return (
        versions(landed_persons, PERSON, "start_date", "end_date", *columns)
        .withColumn("day", explode(lit(snapshot_dates)))
        .where((col(START) <= snapshot_ts) & (isnull(END) | (snapshot_ts < col(END))))
        .where(is_employed(col("day")))
        .select("day", PERSON.key, *columns)
    )
