"""Data quality checks for loads: referential integrity, stale keys, data loss and row count reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from gatehouse.entities import DEPARTMENT, GATE, LOCATION, PASSCARD, PERSON, Entity
from gatehouse.functions.codes import is_complete
from gatehouse.functions.times import utc_date
from gatehouse.operators.history import latest_rows
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import unique_passages
from gatehouse.sources.tables import InputTables

# Foreign key columns of each entity.
_FOREIGN_KEYS: dict[Entity, tuple[str, ...]] = {
    PERSON: ("department_id", "position_id"),
    DEPARTMENT: ("building_id", "parent_id"),
    LOCATION: ("building_id", "security_id", "gate_id"),
    PASSCARD: ("person_id", "security_id"),
}

# The table and column that each foreign key references.
_FOREIGN_KEY_TARGETS = {
    "department_id": (DEPARTMENT.input_table, DEPARTMENT.key),
    "parent_id": (DEPARTMENT.input_table, DEPARTMENT.key),
    "gate_id": (GATE.input_table, GATE.key),
    "person_id": (PERSON.input_table, PERSON.key),
    "position_id": ("job_positions", "position_id"),
    "building_id": ("buildings", "building_id"),
    "security_id": ("security_levels", "security_id"),
}


def dimension_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the latest row for each dimension key. Null foreign keys are ignored."""
    inputs = InputTables(spark, data_dir)

    def unpivot_foreign_keys(entity: Entity, columns: tuple[str, ...]) -> DataFrame:
        latest = latest_rows(inputs.landed(entity), entity, *columns).select(
            lit(entity.folder).alias("entity"),
            col(entity.key).cast("string").alias("entity_key"),
            *(col(name).cast("string") for name in columns),
        )
        return latest.unpivot(
            ["entity", "entity_key"], list(columns), "column_name", "missing_value"
        )

    def read_target_keys(fk: str, table: str, key: str) -> DataFrame:
        return inputs.read(table).select(lit(fk), col(key).cast("string"))

    join_keys = ["column_name", "missing_value"]
    fk_values = reduce(
        DataFrame.union,
        (
            unpivot_foreign_keys(entity, columns)
            for entity, columns in _FOREIGN_KEYS.items()
        ),
    )
    target_keys = reduce(
        DataFrame.union,
        (read_target_keys(fk, *target) for fk, target in _FOREIGN_KEY_TARGETS.items()),
    )
    orphans = lookup(
        fk_values.where(isnotnull("missing_value")),
        target_keys.toDF(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    return orphans.select(*fk_values.columns)


def stale_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys absent from the latest full snapshots, with the number of consecutive snapshots missed.

    A missing key does not close its dimension version, so a decommissioned gate stays current until
    someone spots it in this report. Passcards are excluded because their loads are not full snapshots.
    Inbox files may also be partial: they mark their own keys as seen, but do not count as a missed
    load for other keys.
    """
    inputs = InputTables(spark, data_dir)

    def read_landed_keys(entity: Entity) -> DataFrame:
        landed = inputs.landed(entity).where(isnotnull(entity.key))
        return landed.select(
            lit(entity.folder),
            col(entity.key).cast("string"),
            "loaded_at",
            isnull("file_path"),
        )

    landed_keys = reduce(
        DataFrame.union, map(read_landed_keys, (PERSON, DEPARTMENT, GATE, LOCATION))
    )
    landed_keys = landed_keys.toDF("entity", "entity_key", "last_listed_at", "is_full")
    load_cols = ["entity", "last_listed_at"]
    later_loads_window = (
        Window.partitionBy("entity")
        .orderBy(desc("last_listed_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    loads = landed_keys.groupBy(*load_cols).agg(bool_or("is_full").alias("is_full"))
    loads = loads.withColumn(
        "missed_loads", count_if("is_full").over(later_loads_window)
    )
    last_seen = landed_keys.groupBy("entity", "entity_key").agg(
        F.max("last_listed_at").alias("last_listed_at")
    )
    return lookup(
        last_seen, loads.where(col("missed_loads") > 0), load_cols, "inner"
    ).select(*last_seen.columns, "missed_loads")


def fact_high_water_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passages that daily incremental loads would drop with an event-time high-water mark.

    This shows why the warehouse tracks offsets in arrival order, which never drops late-arriving rows.
    """
    passages = (
        InputTables(spark, data_dir)
        .passages()
        .where(isnotnull("event_ts"))
        .select("id", "event_ts", utc_date("published_at").alias("publish_date"))
    )
    # There is only one row per calendar day, so the unpartitioned window and the broadcast stay small.
    date_window = Window.orderBy("publish_date")
    high_water_marks = (
        passages.groupBy("publish_date")
        .agg(F.max("event_ts").alias("newest"))
        .select("publish_date", F.max("newest").over(date_window).alias("next_mark"))
        .withColumn("mark", lag("next_mark").over(date_window))
    )
    dropped_event_ts = when(col("event_ts") <= col("mark"), col("event_ts"))
    return (
        unique_passages(passages)
        .join(broadcast(high_water_marks), "publish_date")
        .groupBy("publish_date", "mark")
        .agg(
            count_if(isnull(dropped_event_ts)).alias("taken"),
            count(dropped_event_ts).alias("lost"),
            F.min(dropped_event_ts).alias("oldest_lost"),
            F.max("next_mark").alias("next_mark"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per publish date, classifying every landed row as a duplicate, an error or a fact."""
    inputs = InputTables(spark, data_dir)
    landed = inputs.passages()
    passages = landed.groupBy(*landed.columns).agg(count("*").alias("copies"))
    for entity in (GATE, PASSCARD):
        keys = inputs.landed(entity).select(entity.key).distinct()
        passages = lookup(
            passages,
            keys.withColumn(f"dm_{entity.key}", col(entity.key)),
            f"dm_{entity.key}",
        )
    category = (
        when(~is_complete(), "incomplete")
        .when(isnull(GATE.key), "unknown_gate")
        .when(isnull(PASSCARD.key), "unknown_passcard")
        .otherwise("facts")
    )
    categories = ("incomplete", "unknown_gate", "unknown_passcard", "facts")
    has_date_mismatch = utc_date("event_ts") != utc_date("published_at")
    return passages.groupBy(utc_date("published_at").alias("publish_date")).agg(
        F.sum("copies").alias("landed_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        F.max("copies").alias("most_copies"),
        *(count_if(category == name).alias(name) for name in categories),
        count_if((category == "facts") & has_date_mismatch).alias("facts_other_day"),
    )
