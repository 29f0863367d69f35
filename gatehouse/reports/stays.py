"""Reports on stays (entry-to-exit intervals at a gate) and their overlaps.

Overlaps are computed with a sweep line over time-ordered entries and exits instead of a self-join,
so a location with a million stays needs only two million rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from gatehouse.entities import LOCATION
from gatehouse.functions.codes import is_entry, is_exit
from gatehouse.functions.times import (
    SECOND,
    floor_div,
    micros,
    micros_between,
    utc_midnight,
    seconds_between,
    utc_date,
)
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import get_gate_locations, stays, get_swipes
from gatehouse.operators.sequences import with_running_totals
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize

# Sort exits before entries with the same timestamp so that adjacent stays don't count as overlapping.
_EXITS_FIRST_ORDER = ["at", "change"]


def passage_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each entry with its exit, keeping unmatched entries and exits as separate rows."""
    is_stay = col("starts_stay")
    return (
        get_swipes(InputTables(spark, data_dir).passages())
        .where(~col("ends_stay"))
        .select(
            "id",
            when(is_stay, col("next.id")).alias("exit_id"),
            when(is_stay, "stay")
            .when(is_entry(), "no_exit")
            .otherwise("no_entry")
            .alias("kind"),
            "dm_passcard_key",
            "dm_gate_key",
            when(is_entry(), col("event_ts")).alias("entered_at"),
            when(is_stay, col("next.event_ts"))
            .when(is_exit(), col("event_ts"))
            .alias("left_at"),
        )
        .withColumn("stay_seconds", seconds_between("entered_at", "left_at"))
    )


def location_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay count, occupied time, person-time and peak occupancy per location and day."""
    inputs = InputTables(spark, data_dir)
    # A stay is shorter than a day, so it can only span its entry and exit dates.
    stay_dates = array_distinct(array(utc_date("entered_at"), utc_date("left_at")))
    daily_segments = (
        materialize(
            stays(inputs.passages()).select("dm_gate_key", "entered_at", "left_at")
        )
        .withColumn("use_date", explode(stay_dates))
        .withColumn("entered_at", greatest("entered_at", utc_midnight("use_date")))
        .withColumn("left_at", least("left_at", utc_midnight(date_add("use_date", 1))))
        .where(col("entered_at") < col("left_at"))
    )
    # Each location references one gate, so its metrics can be aggregated by gate.
    group_keys = ["dm_gate_key", "use_date"]
    occupancy = col("inside")
    delta = col("change")
    busy_boundary_sign = (occupancy - delta > 0).cast("int") - (occupancy > 0).cast(
        "int"
    )
    micros_since_midnight = micros_between(utc_midnight("use_date"), "at")
    utilisation = (
        with_running_totals(
            daily_segments.select(*group_keys, _occupancy_deltas()),
            group_keys,
            _EXITS_FIRST_ORDER,
            {"inside": delta},
        )
        .groupBy(*group_keys)
        .agg(
            count_if(delta > 0).alias("stays"),
            _whole_seconds(
                F.sum(_to_decimal_micros(busy_boundary_sign * micros_since_midnight))
            ).alias("busy_seconds"),
            _whole_seconds(
                F.sum(_to_decimal_micros(-delta * micros_since_midnight))
            ).alias("person_seconds"),
            F.max(occupancy).alias("peak_stays"),
        )
    )
    with_location = lookup(
        utilisation, get_gate_locations(inputs.landed(LOCATION)), "dm_gate_key", "inner"
    )
    return with_location.select(
        "location_key", *utilisation.drop("dm_gate_key").columns
    )


def stay_overlap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stay, compute the number of overlapping stays at the same gate and the total overlap time.

    The count is the number of other stays that started before it ended, minus those that had ended by its start.
    The overlap time is the increase in the gate's cumulative person-time during the stay, minus its own duration.
    """
    all_stays = materialize(stays(InputTables(spark, data_dir).passages()))
    event_micros = _to_decimal_micros(unix_micros("at"))
    is_start = col("change") > 0
    has_duration = (col("entered_at") < col("left_at")).cast("int")
    running_totals = with_running_totals(
        all_stays.select("*", _occupancy_deltas()),
        ["dm_gate_key"],
        _EXITS_FIRST_ORDER,
        {
            "begun": when(is_start, has_duration).otherwise(0),
            "ended": when(is_start, 0).otherwise(has_duration),
            "signed_times": _to_decimal_micros(
                has_duration * col("change") * unix_micros("at")
            ),
        },
    )
    cumulative_person_micros = (col("begun") - col("ended")) * event_micros - col(
        "signed_times"
    )
    overlap_count = F.sum(when(is_start, -col("ended")).otherwise(col("begun"))) - 1
    overlap_micros = F.sum(-col("change") * cumulative_person_micros) - micros_between(
        "entered_at", "left_at"
    )
    return running_totals.groupBy(*all_stays.columns).agg(
        (has_duration * overlap_count).alias("overlapping_stays"),
        (has_duration * _whole_seconds(overlap_micros)).alias("shared_seconds"),
    )


def _occupancy_deltas() -> Column:
    """Explode a stay into entry and exit rows with a timestamp (`at`) and an occupancy delta (`change`)."""
    endpoints = (("entered_at", 1), ("left_at", -1))
    return inline(
        array(
            *(
                struct(col(ts_col).alias("at"), lit(delta).alias("change"))
                for ts_col, delta in endpoints
            )
        )
    )


def _to_decimal_micros(microseconds: Column) -> Column:
    """Cast microseconds to decimal to avoid 64-bit overflow when summing."""
    return microseconds.cast("decimal(19,0)")


def _whole_seconds(total_micros: Column) -> Column:
    return floor_div(total_micros, micros(SECOND))
