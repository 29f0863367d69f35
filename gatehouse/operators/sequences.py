"""Skew-aware window operations on ordered events.

These operators split a skewed key's events across partitions and return exactly the same result as a
single window over the whole key. `event_ts` must be non-null; where order matters, `id` breaks ties.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from gatehouse.functions.times import (
    MINUTE,
    micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
)
from gatehouse.operators.lookups import lookup
from gatehouse.operators.skew import apply_with_skew_handling, get_shuffle_partitions
from gatehouse.store.scratch import materialize


def with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by `id` and add `previous` and `next` structs for the adjacent events of the same key.

    The structs contain `event_ts` and `columns`. Non-skewed keys need one shuffle, because the window
    sort also makes duplicates adjacent. Skewed keys are split into equal-sized ranges, even if all
    timestamps are identical. Only the first and last event of a range can have a neighbour outside
    it, so only these boundary rows are brought together across ranges in the second window.

    If `events` is expensive to compute, pass its source table as `drawn_from` for skew detection.
    """
    neighbour = struct("event_ts", *columns)

    def build_window(*extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*keys, *extra_keys).orderBy("event_ts", "id")

    def build_neighbour_columns(*extra_keys: str) -> dict[str, Column]:
        return {
            "previous": lag(neighbour).over(build_window(*extra_keys)),
            "next": lead(neighbour).over(build_window(*extra_keys)),
        }

    def transform_non_skewed(df: DataFrame) -> DataFrame:
        is_first_occurrence = ~lag("id").over(build_window()).eqNullSafe(col("id"))
        return (
            df.withColumn("_counts", is_first_occurrence)
            .where("_counts")
            .withColumns(build_neighbour_columns())
            .drop("_counts")
        )

    def transform_skewed(df: DataFrame) -> DataFrame:
        # Including `columns` in the deduplication key lets Spark avoid a sort, even if some are strings.
        ranged_df = _with_range_id(
            df.dropDuplicates(["id", *columns]), *keys, "event_ts", "id"
        )
        interior_range_id = when(
            isnotnull("previous") & isnotnull("next"), col("_range")
        )
        paired_df = (
            _repartition_by_range_id(ranged_df, "_range")
            .withColumns(build_neighbour_columns("_range"))
            .withColumn("_inside", interior_range_id)
        )
        merged_neighbours = {
            name: coalesce(name, cross_range)
            for name, cross_range in build_neighbour_columns("_inside").items()
        }
        return (
            _repartition_by_range_id(paired_df, "_inside")
            .withColumns(merged_neighbours)
            .drop("_range", "_inside")
        )

    return apply_with_skew_handling(
        events, keys, transform_non_skewed, transform_skewed, drawn_from
    )


def filter_consecutive_within(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap: timedelta,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Return events at most `max_gap` after the preceding event, which is added as `previous`."""
    paired_df = with_neighbours(events, keys, columns, drawn_from).drop("next")
    return paired_df.where(
        micros_between("previous.event_ts", "event_ts") <= micros(max_gap)
    )


def with_next_match(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    output_column: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """As-of join each event to the first strictly later candidate with the same key, within `max_gap`.

    `output_column` is a struct of the match's `event_ts` and `columns` (which also break ties), or
    null if there is no match. Candidates may contain duplicates and are first filtered to the time
    slices that contain an event. The distinct timestamps of both sides are then sorted together and
    scanned once, which avoids a join explosion on dense data. `events` is read more than once.
    """
    group_keys = [*keys, "_slice"]
    sliced_events = events.select(
        *keys, "event_ts", _event_slice(max_gap).alias("_slice")
    )
    sliced_candidates = candidates.select(
        *keys,
        "event_ts",
        struct("event_ts", *columns).alias("_candidate"),
        explode(_overlapping_slices(-max_gap)).alias("_slice"),
    )

    def find_next_candidate(order_column: str, *extra_keys: str) -> Column:
        later_rows_window = (
            Window.partitionBy(*group_keys, *extra_keys)
            .orderBy(desc(order_column))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("_candidate", ignorenulls=True).over(later_rows_window)

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        has_event = bool_or(isnull("_candidate")).alias("_is_asked")
        return df.groupBy(*group_keys, "event_ts").agg(
            F.min("_candidate").alias("_candidate"), has_event
        )

    def transform_non_skewed(df: DataFrame) -> DataFrame:
        return aggregate_by_timestamp(df).withColumn(
            output_column, find_next_candidate("event_ts")
        )

    def transform_skewed(df: DataFrame) -> DataFrame:
        ranged_df = materialize(
            _with_range_id(aggregate_by_timestamp(df), *group_keys, "event_ts")
        )
        # Safe to broadcast: one row per range plus at most one per skewed slice, so three per shuffle partition.
        cross_range_candidates = (
            ranged_df.groupBy(*group_keys, "_range")
            .agg(F.min("_candidate").alias("_candidate"))
            .select(
                *group_keys, "_range", find_next_candidate("_range").alias("_beyond")
            )
        )
        joined_df = _repartition_by_range_id(ranged_df, "_range").join(
            broadcast(cross_range_candidates), [*group_keys, "_range"], "left"
        )
        next_match = coalesce(find_next_candidate("event_ts", "_range"), "_beyond")
        return joined_df.withColumn(output_column, next_match).drop("_range", "_beyond")

    filtered_candidates = lookup(
        sliced_candidates,
        sliced_events.select(*group_keys).distinct(),
        group_keys,
        "left_semi",
    )
    combined_df, unfiltered_df = (
        side.unionByName(sliced_events, allowMissingColumns=True)
        for side in (filtered_candidates, sliced_candidates)
    )
    matches = apply_with_skew_handling(
        combined_df, group_keys, transform_non_skewed, transform_skewed, unfiltered_df
    ).where(
        col("_is_asked")
        & (micros_between("event_ts", f"{output_column}.event_ts") <= micros(max_gap))
    )
    return lookup(
        events, matches.select(*keys, "event_ts", output_column), [*keys, "event_ts"]
    )


def rolling_counts(
    events: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    output_column: str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """For each key and distinct `event_ts`, count the events in the trailing window of length `duration`.

    Non-skewed keys use the difference of two cumulative sums, because Spark would recompute a sliding
    frame for every row. For skewed keys, each event contributes +1 at its timestamp and -1 after
    `duration`, giving a running total that can be partitioned however dense a burst is.
    """

    def transform_non_skewed(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("_micros")
        cumulative_count = F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_count = F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, -micros(duration))
        )
        counts_df = (
            df.groupBy(*keys, "event_ts")
            .count()
            .withColumn("_micros", unix_micros("event_ts"))
        )
        return counts_df.select(
            *keys,
            "event_ts",
            (cumulative_count - zeroifnull(expired_count)).alias(output_column),
        )

    def transform_skewed(df: DataFrame) -> DataFrame:
        deltas = (
            df.select(*keys, "event_ts", explode(lit([1, -1])).alias("_step"))
            .withColumn(
                "event_ts",
                when(col("_step") < 0, shift_timestamp("event_ts", duration)).otherwise(
                    col("event_ts")
                ),
            )
            .groupBy(*keys, "event_ts")
            .agg(
                F.sum("_step").alias("_change"),
                (F.max("_step") > 0).alias("_has_event"),
            )
        )
        totals = with_running_totals(
            materialize(deltas), keys, ["event_ts"], {output_column: col("_change")}
        )
        return totals.where("_has_event").select(*keys, "event_ts", output_column)

    return apply_with_skew_handling(
        events, keys, transform_non_skewed, transform_skewed, drawn_from
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    """Add per-key cumulative sums that include the current row; ties in `order_columns` break arbitrarily.

    Skewed keys are summed within equal-sized ranges, and each range is offset by the totals of the
    preceding ones. Keys and summed values must not be null, and `df` is read more than once.
    """

    def cumulative_sum(value: Column, *partition_keys: str) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order_columns)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window)

    def transform_non_skewed(non_skewed_df: DataFrame) -> DataFrame:
        return non_skewed_df.withColumns(
            {name: cumulative_sum(value, *keys) for name, value in totals.items()}
        )

    def transform_skewed(skewed_df: DataFrame) -> DataFrame:
        group_keys = [*keys, "_range"]
        # The input partition ID breaks ties. Materialize so that both uses below see the same ranges.
        ranged_df = materialize(
            _with_range_id(
                skewed_df.withColumn("_task", spark_partition_id()),
                *keys,
                *order_columns,
                "_task",
            )
        )
        range_window = Window.partitionBy(*keys).orderBy("_range")
        offset_columns = [
            (F.sum(name).over(range_window) - col(name)).alias(name) for name in totals
        ]
        offsets = (
            ranged_df.groupBy(*group_keys)
            .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
            .select(*group_keys, struct(*offset_columns).alias("_offset"))
        )
        sums = {
            name: col("_offset")[name] + cumulative_sum(value, *group_keys)
            for name, value in totals.items()
        }
        # Safe to broadcast: one offset per range plus at most one per skewed key, so three per shuffle partition.
        joined_df = _repartition_by_range_id(ranged_df, "_range").join(
            broadcast(offsets), group_keys
        )
        return joined_df.withColumns(sums).drop("_task", "_range", "_offset")

    return apply_with_skew_handling(df, keys, transform_non_skewed, transform_skewed)


def _with_range_id(df: DataFrame, *order_columns: str) -> DataFrame:
    """Range-partition by `order_columns` into roughly equal parts and add the partition ID as `_range`."""
    return df.repartitionByRange(*order_columns).withColumn(
        "_range", spark_partition_id()
    )


def _repartition_by_range_id(df: DataFrame, range_column: str) -> DataFrame:
    """Put each range in its own partition. A window's hash partitioning would cause collisions and idle tasks."""
    return df.repartitionById(get_shuffle_partitions(df), range_column)


def _slice_width(offset: timedelta) -> timedelta:
    """Return a slice width at which `offset` shifts about one event in eight across a slice boundary."""
    return max(8 * abs(offset), MINUTE)


def _event_slice(offset: timedelta) -> Column:
    return time_bucket_index("event_ts", _slice_width(offset))


def _overlapping_slices(offset: timedelta) -> Column:
    """Return the event's time slice and, if different, the slice containing `event_ts + offset`."""
    return sequence(
        _event_slice(offset),
        time_bucket_index(shift_timestamp("event_ts", offset), _slice_width(offset)),
    )
