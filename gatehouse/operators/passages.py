"""Transformations shared by reports: passages, gate locations, cardholders, stays and moves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct

from gatehouse.entities import LOCATION, PASSCARD
from gatehouse.functions.codes import (
    IN,
    OUT,
    has_direction,
    is_entry,
    is_exit,
    is_granted,
)
from gatehouse.functions.times import HOUR, micros, micros_between
from gatehouse.operators.history import latest_rows, versions
from gatehouse.operators.lookups import lookup_as_of
from gatehouse.operators.sequences import filter_consecutive_within, with_neighbours
from gatehouse.operators.skew import apply_with_skew_handling

MAX_STAY_DURATION = 16 * HOUR
MAX_MOVE_DURATION = 4 * HOUR


def unique_passages(landed: DataFrame) -> DataFrame:
    """Deduplicate passages by ID. Duplicates are exact copies, and most are dropped before the shuffle.

    Filter before calling this so that the predicate is pushed down to the scan.
    """
    return landed.dropDuplicates(["id"])


def deduplicate_hot_keys(landed: DataFrame) -> DataFrame:
    """Deduplicate only the passages that are repeated often enough to overload a task.

    Intended for jobs that save a shuffle by joining first and deduplicating last. Spark detects join
    skew by compressed size, so it misses duplicates, which compress to almost nothing.
    """
    return apply_with_skew_handling(
        landed, ["published_at"], lambda df: df, unique_passages
    )


def passages_with_event_time(landed: DataFrame) -> DataFrame:
    """Return deduplicated passages that have an event time."""
    return unique_passages(landed.where(isnotnull("event_ts")))


def granted_passages_with_duplicates(landed: DataFrame) -> DataFrame:
    """Return granted passages that have an event time, without deduplicating them."""
    return landed.where(is_granted() & isnotnull("event_ts"))


def granted_passages(landed: DataFrame) -> DataFrame:
    """Return deduplicated granted passages that have an event time."""
    return unique_passages(granted_passages_with_duplicates(landed))


def get_gate_locations(landed_locations: DataFrame, *columns: str) -> DataFrame:
    """Return the `location_key` and the given location columns for each `dm_gate_key`.

    If the latest rows of several locations reference the same gate, the smallest location key is used.
    """
    location = min_by(struct("location_key", *columns), "location_key").alias("place")
    return (
        latest_rows(landed_locations, LOCATION, "gate_id", *columns)
        .where(isnotnull("gate_id"))
        .groupBy(col("gate_id").alias("dm_gate_key"))
        .agg(location)
        .select("dm_gate_key", "place.*")
    )


def get_gate_buildings(landed_locations: DataFrame) -> DataFrame:
    """Return the `building_id` of each gate whose location has one."""
    locations = get_gate_locations(landed_locations, "building_id")
    return locations.where(isnotnull("building_id")).drop("location_key")


def with_card_as_of(
    passages: DataFrame, landed_cards: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given card columns to each passage as of its event time."""
    card_versions = versions(landed_cards, PASSCARD, *columns)
    card_versions = card_versions.withColumnRenamed(PASSCARD.key, "dm_passcard_key")
    return lookup_as_of(passages, card_versions, "dm_passcard_key", how=how)


def get_swipes(landed: DataFrame) -> DataFrame:
    """Return granted entries and exits, each with the previous and next swipe for the same card and gate.

    `starts_stay` marks an entry that is directly followed by an exit within `MAX_STAY_DURATION`, and
    `ends_stay` marks that exit.
    """
    swipes = granted_passages_with_duplicates(landed).where(has_direction())
    swipes_with_neighbours = with_neighbours(
        swipes, ["dm_passcard_key", "dm_gate_key"], ["id", "dm_direction_id"]
    )
    return swipes_with_neighbours.withColumns(
        {
            "starts_stay": is_entry() & _is_matching_swipe("next", OUT),
            "ends_stay": is_exit() & _is_matching_swipe("previous", IN),
        }
    )


def stays(landed: DataFrame) -> DataFrame:
    """Return one row per stay (a card's matched entry and exit at a gate), keyed by the entry's ID."""
    return (
        get_swipes(landed)
        .where("starts_stay")
        .select(
            "id",
            "dm_passcard_key",
            "dm_gate_key",
            col("event_ts").alias("entered_at"),
            col("next.event_ts").alias("left_at"),
        )
    )


def moves(landed: DataFrame) -> DataFrame:
    """Return each card's consecutive granted passages at different gates within `MAX_MOVE_DURATION`."""
    return (
        filter_consecutive_within(
            granted_passages_with_duplicates(landed),
            ["dm_passcard_key"],
            ["dm_gate_key"],
            MAX_MOVE_DURATION,
        )
        .where(col("previous.dm_gate_key") != col("dm_gate_key"))
        .select(
            "dm_passcard_key",
            col("previous.dm_gate_key").alias("from_gate"),
            col("dm_gate_key").alias("to_gate"),
            micros_between("previous.event_ts", "event_ts").alias("micros"),
        )
    )


def _is_matching_swipe(neighbour: str, direction: int) -> Column:
    gap_micros = F.abs(micros_between("event_ts", f"{neighbour}.event_ts"))
    return col(neighbour).dm_direction_id.eqNullSafe(direction) & (
        gap_micros <= micros(MAX_STAY_DURATION)
    )
