"""Build fact rows from passages: surrogate keys, date and time keys, and rejection reasons."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from gatehouse.entities import GATE, PASSCARD, Entity
from gatehouse.functions.keys import surrogate_key, utc_date_id, utc_time_id
from gatehouse.operators.history import END, START
from gatehouse.operators.lookups import lookup, split_by_hash_filter
from gatehouse.operators.passages import unique_passages

# Returns an entity's dimension versions with their attributes, effective dates and surrogate keys.
Dimensions = Callable[[Entity], DataFrame]

_MIN_MESSAGE_ID = -(2**63)


def keep_first_per_id(rows: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row with the lowest `message_id` (nulls first)."""
    if "message_id" not in rows.columns:
        return unique_passages(rows)
    order_key = coalesce("message_id", lit(_MIN_MESSAGE_ID))
    # Aggregating each column separately keeps values fixed-width, so Spark avoids a sort-based aggregation.
    first_values = (
        min_by(name, order_key).alias(name) for name in rows.columns if name != "id"
    )
    return rows.groupBy("id").agg(*first_values)


def id_hash() -> Column:
    """Hash the id to a compact 8-byte shuffle key. Hashes can collide, so a match does not imply equal ids."""
    return xxhash64("id")


def find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    """Return each `id_hash` that occurs in more than one row."""
    return (
        rows.groupBy(id_hash().alias("id_hash"))
        .count()
        .where(col("count") > 1)
        .select("id_hash")
    )


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Return the distinct ids, shuffling the full id only for possible duplicates."""
    possible_duplicates, unique_ids = split_by_hash_filter(
        rows.select("id"), id_hash(), find_duplicate_hashes(rows)
    )
    return unique_ids.union(possible_duplicates.distinct())


def derived_keys() -> dict[str, Column]:
    """Return the wide fact columns that can be derived from other columns and so need not be shuffled."""
    keys = {"dm_time_id": utc_time_id("event_ts")}
    for entity in (GATE, PASSCARD):
        natural_key = col(f"dm_{entity.key}")
        effective_from = col(entity.since)
        keys[entity.surrogate_key] = when(
            effective_from.isNotNull(), surrogate_key(natural_key, effective_from)
        )
    return keys


def with_fact_keys(
    passages: DataFrame, dimensions: Dimensions, *attributes: str
) -> DataFrame:
    """Join passages to the current gate and card dimension versions, adding fact keys and `reasons`.

    Any requested gate or card `attributes` are added as well.
    """
    for entity in (GATE, PASSCARD):
        current_versions = dimensions(entity).where(isnull(END))
        dimension_keys = current_versions.select(
            col(entity.key).alias(f"dm_{entity.key}"),
            col(START).alias(entity.since),
            *(name for name in attributes if name in entity.attributes),
        )
        passages = lookup(passages, dimension_keys, f"dm_{entity.key}")
    return passages.withColumns(
        {
            "dm_date_id": utc_date_id("event_ts"),
            **derived_keys(),
            "reasons": reasons(isnull(GATE.since), isnull(PASSCARD.since)),
        }
    )


def reasons(is_missing_gate: Column, is_missing_card: Column) -> Column:
    """Return a passage's comma-separated rejection reasons, or an empty string for a valid fact."""
    return concat_ws(
        ",",
        when(is_missing_gate, "gate"),
        when(is_missing_card, "passcard"),
        when(isnull("dm_status_id"), "status"),
        when(isnull("dm_direction_id"), "direction"),
        when(isnull("event_ts"), "timestamp"),
    )


def is_valid_fact() -> Column:
    return col("reasons") == ""
