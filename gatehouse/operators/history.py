"""Build slowly changing dimension (SCD) versions from repeated loads.

Rows are deduplicated to one per key and load before any window runs, using map-side aggregation.
A window therefore sees at most one row per load for each key, however often the key was delivered.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from gatehouse.entities import Entity
from gatehouse.functions.keys import row_hash, surrogate_key

START = "effective_start_date"
END = "effective_end_date"


def load_order() -> Column:
    """Return the load-order sort key for landed rows. On ties, imported rows sort before rows from files."""
    return struct("loaded_at", "arrived_at", "file_path", "row_id")


def latest_rows(landed: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the latest row per key, with the key and the given columns (all attributes by default)."""
    return _get_latest_per_group(landed, entity, [entity.key], columns)


def rows_as_of(
    landed: DataFrame, entity: Entity, as_of: datetime, *columns: str
) -> DataFrame:
    """Apply `latest_rows` to the rows loaded at or before `as_of`."""
    return latest_rows(landed.where(col("loaded_at") <= as_of), entity, *columns)


def deduplicate_per_load(landed: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Deduplicate by key and `loaded_at`, keeping the last row in load order."""
    return _get_latest_per_group(landed, entity, [entity.key, "loaded_at"], columns)


def versions(landed: DataFrame, entity: Entity, *tracked: str) -> DataFrame:
    """Return the effective periods during which the tracked attributes (all by default) were unchanged."""
    tracked = tracked or tuple(entity.attributes)
    deduplicated = deduplicate_per_load(landed, entity, *tracked)
    return to_versions(deduplicated, entity.key, tracked).select(
        entity.key, *tracked, START, END
    )


def to_versions(df: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 versions from deduplicated rows, keeping the first of each run of equal tracked values.

    Comparisons are null-safe, reverting to earlier values creates a new version, and absence from a
    load does not close a version. `loaded_at` is replaced by the effective dates, `version_no`,
    `current_flag` and `last_confirmed_at`. Rows that already have `last_confirmed_at` represent stored
    versions, which allows a load to be merged into an existing dimension.
    """
    if "last_confirmed_at" not in df.columns:
        df = df.withColumn("last_confirmed_at", col("loaded_at"))
    window = Window.partitionBy(key).orderBy("loaded_at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*tracked)
    version_starts = df.withColumns(
        {
            "_changed": ~tracked_values.eqNullSafe(lag(tracked_values).over(window)),
            "_confirmed_before": lag("last_confirmed_at").over(window),
            "_confirmed_last": F.max("last_confirmed_at").over(unbounded_window),
        }
    ).where("_changed")
    return (
        version_starts.withColumns(
            {
                END: lead("loaded_at").over(window),
                "version_no": row_number().over(window),
                "last_confirmed_at": coalesce(
                    lead("_confirmed_before").over(window), "_confirmed_last"
                ),
            }
        )
        .withColumn("current_flag", when(isnull(END), "Y").otherwise("N"))
        .withColumnRenamed("loaded_at", START)
        .drop("_changed", "_confirmed_before", "_confirmed_last")
    )


def with_hash(df: DataFrame, entity: Entity) -> DataFrame:
    """Add `hash_key`, a hash of all source attributes used for change detection."""
    return df.withColumn("hash_key", row_hash(entity.attributes))


def with_surrogate_key(history: DataFrame, entity: Entity) -> DataFrame:
    return history.withColumn(
        entity.surrogate_key, surrogate_key(col(entity.key), col(START))
    )


def merge_versions(existing: DataFrame, staged: DataFrame, entity: Entity) -> DataFrame:
    """Merge hashed, staged rows into existing SCD Type 2 versions.

    A new key opens a version, a changed key closes its current version and opens the next, an
    unchanged key updates `last_confirmed_at`, and an absent key stays open. `staged` may contain any
    number of loads, all of which must be later than those already in `existing`. The result is the
    same as merging them one at a time.
    """
    columns = [*entity.attributes, "hash_key", "run_id"]
    existing_rows = existing.select(
        entity.key, col(START).alias("loaded_at"), "last_confirmed_at", *columns
    )
    staged_rows = deduplicate_per_load(staged, entity, *columns).withColumn(
        "last_confirmed_at", col("loaded_at")
    )
    return with_surrogate_key(
        to_versions(existing_rows.unionByName(staged_rows), entity.key, ["hash_key"]),
        entity,
    )


def with_previous_values(
    history: DataFrame, key: str, tracked_column: str, column_mapping: dict[str, str]
) -> DataFrame:
    """Add to each version the values that selected columns had before `tracked_column` last changed.

    `column_mapping` maps source columns to output columns. The output columns are null until the first
    change and are forward-filled through versions that only change other attributes.
    """
    window = Window.partitionBy(key).orderBy(START)
    has_changed = ~col(tracked_column).eqNullSafe(lag(tracked_column).over(window))
    previous_values = when(has_changed, lag(struct(*column_mapping)).over(window))
    return (
        history.withColumn("_replaced", previous_values)
        .withColumn("_replaced", last("_replaced", ignorenulls=True).over(window))
        .withColumns(
            {
                target: col("_replaced")[source]
                for source, target in column_mapping.items()
            }
        )
        .drop("_replaced")
    )


def find_invalid_history_keys(history: DataFrame, key: str) -> DataFrame:
    """Return the keys whose versions overlap, have gaps or do not end in exactly one open version."""
    next_start = lead(START).over(Window.partitionBy(key).orderBy(START))
    is_valid = (
        col(END).eqNullSafe(next_start)
        & coalesce(col(START) < col(END), lit(True))
        & (isnull(END) == col("current_flag").eqNullSafe("Y"))
    )
    return (
        history.withColumn("_sound", is_valid)
        .where(~col("_sound"))
        .select(key)
        .distinct()
    )


def _get_latest_per_group(
    landed: DataFrame, entity: Entity, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    latest_row = max_by(struct(*(columns or entity.attributes)), load_order()).alias(
        "last"
    )
    return (
        landed.where(isnotnull(entity.key))
        .groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "last.*")
    )
