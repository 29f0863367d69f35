"""Building traffic and occupancy reports. Passages are mapped to buildings by gate location."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from gatehouse.entities import LOCATION, PASSCARD, PERSON
from gatehouse.functions.codes import IN, has_direction, is_denied, is_granted
from gatehouse.functions.times import (
    MINUTE,
    floor_div,
    micros,
    utc,
    utc_date,
    week_start,
)
from gatehouse.operators.history import rows_as_of
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import (
    MAX_STAY_DURATION,
    get_gate_buildings,
    get_gate_locations,
    granted_passages,
    stays,
    unique_passages,
)
from gatehouse.sources.tables import InputTables

_TICKS_PER_BLOCK = 64


def top_gates_per_building(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` busiest gates per building and week, with their share of its granted passages."""
    inputs = InputTables(spark, data_dir)
    weekly_counts = (
        granted_passages(inputs.passages())
        .groupBy("dm_gate_key", week_start(utc_date("event_ts")).alias("week_start"))
        .agg(count("*").alias("passages"))
    )
    gate_counts = lookup(
        weekly_counts,
        get_gate_buildings(inputs.landed(LOCATION)),
        "dm_gate_key",
        "inner",
    )
    group_cols = ["building_id", "week_start"]
    # Computing totals outside the window lets Spark apply the top-N limit in each task before the shuffle.
    totals = gate_counts.groupBy(*group_cols).agg(F.sum("passages").alias("total"))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("passages"), "dm_gate_key"
    )
    return (
        gate_counts.withColumn("gate_rank", row_number().over(rank_window))
        .where(col("gate_rank") <= top_n)
        .join(totals, group_cols)
        .withColumn("share", col("passages") / col("total"))
        .select(*group_cols, "gate_rank", "dm_gate_key", "passages", "share")
    )


def building_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages, denials and distinct cards by country, city, building and floor, with subtotals.

    `depth` is the number of levels a row is grouped by. It distinguishes a subtotal's nulls from
    missing values.
    """
    inputs = InputTables(spark, data_dir)
    rollup_cols = ["country", "city", "building_id", "floor_number"]
    gate_locations = (
        get_gate_locations(inputs.landed(LOCATION), "building_id", "floor_number")
        .join(inputs.read("buildings"), "building_id", "left")
        .select("dm_gate_key", *rollup_cols)
    )
    # Pre-aggregate by gate and card, because the rollup expands each input row into five.
    gate_card_counts = (
        unique_passages(inputs.passages())
        .groupBy("dm_gate_key", "dm_passcard_key")
        .agg(count("*").alias("passages"), count_if(is_denied()).alias("denied"))
    )
    return (
        lookup(gate_card_counts, gate_locations, "dm_gate_key")
        .rollup(*map(col, rollup_cols))
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("passages").alias("passages"),
            F.sum("denied").alias("denied"),
            count_distinct("dm_passcard_key").alias("cards"),
        )
        .select("depth", *rollup_cols, "passages", "denied", "cards")
    )


def building_occupancy_timeline(
    spark: SparkSession, data_dir: str, step: timedelta = 15 * MINUTE
) -> DataFrame:
    """Count the cards inside each building at intervals of `step`, omitting samples with zero occupancy.

    The sample times (ticks) covered by a stay are encoded as 64-bit masks. A card's masks are combined
    with bitwise OR, so overlapping stays at different gates count once and only one or two rows per
    stay are shuffled.
    """
    inputs = InputTables(spark, data_dir)
    first_tick = col("first_tick")
    last_tick = col("last_tick")
    blocks = sequence(
        floor_div(first_tick, _TICKS_PER_BLOCK), floor_div(last_tick, _TICKS_PER_BLOCK)
    )
    block_start = col("block") * _TICKS_PER_BLOCK
    presence_masks = (
        lookup(
            stays(inputs.passages()),
            get_gate_buildings(inputs.landed(LOCATION)),
            "dm_gate_key",
            "inner",
        )
        .withColumns(
            {
                "first_tick": _next_tick("entered_at", step),
                "last_tick": _next_tick("left_at", step) - 1,
            }
        )
        .where(first_tick <= last_tick)
        .withColumn("block", explode(blocks))
        .groupBy("building_id", "dm_passcard_key", "block")
        .agg(
            bit_or(
                _range_bitmask(first_tick - block_start, last_tick - block_start)
            ).alias("ticks")
        )
    )
    return (
        presence_masks.withColumn(
            "bit", explode(sequence(lit(0), lit(_TICKS_PER_BLOCK - 1)))
        )
        .where(bit_get("ticks", "bit") == 1)
        .groupBy(
            "building_id",
            timestamp_micros((block_start + col("bit")) * micros(step)).alias(
                "sampled_at"
            ),
        )
        .agg(count("*").alias("occupancy"))
    )


def evacuation_roll_call(
    spark: SparkSession, data_dir: str, alarm_ts: datetime = utc("2024-03-06 10:30")
) -> DataFrame:
    """List the cardholders in each building with an entry but no later exit at that gate as of `alarm_ts`.

    Names and phone numbers are also looked up as of `alarm_ts`.
    """
    inputs = InputTables(spark, data_dir)
    open_entries = (
        inputs.passages()
        .where(
            is_granted()
            & has_direction()
            & col("event_ts").between(alarm_ts - MAX_STAY_DURATION, alarm_ts)
        )
        .groupBy("dm_passcard_key", "dm_gate_key")
        .agg(F.max(struct("event_ts", "id", "dm_direction_id")).alias("last"))
        .where(col("last.dm_direction_id") == IN)
    )
    cards_inside = (
        lookup(
            open_entries,
            get_gate_buildings(inputs.landed(LOCATION)),
            "dm_gate_key",
            "inner",
        )
        .groupBy("building_id", "dm_passcard_key")
        .agg(
            max_by("dm_gate_key", "last").alias("last_gate_key"),
            F.max("last.event_ts").alias("entered_at"),
        )
    )
    holders = rows_as_of(inputs.landed(PASSCARD), PASSCARD, alarm_ts, "person_id")
    persons = rows_as_of(
        inputs.landed(PERSON), PERSON, alarm_ts, "name", "surname", "phone"
    )
    occupants = lookup(
        cards_inside,
        holders.withColumnRenamed(PASSCARD.key, "dm_passcard_key"),
        "dm_passcard_key",
    )
    return lookup(
        occupants, persons.withColumnRenamed(PERSON.key, "person_id"), "person_id"
    ).select(*cards_inside.columns, "person_id", "name", "surname", "phone")


def _next_tick(timestamp_col: str, step: timedelta) -> Column:
    """Return the index of the first tick at or after the timestamp."""
    return floor_div(unix_micros(timestamp_col) + micros(step) - 1, micros(step))


def _range_bitmask(low: Column, high: Column) -> Column:
    """Return a 64-bit mask with bits `low` through `high` set, clipping the range to 0-63."""
    all_bits = lit(-1).cast("bigint")
    lower_bound_mask = call_function(
        "shiftleft", all_bits, greatest(low, lit(0)).cast("int")
    )
    upper_bound_mask = call_function(
        "shiftrightunsigned", all_bits, greatest(63 - high, lit(0)).cast("int")
    )
    return lower_bound_mask.bitwiseAND(upper_bound_mask)
