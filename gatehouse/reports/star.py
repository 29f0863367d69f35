"""Star schema reports that join passages to current and point-in-time dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
)

from gatehouse.entities import GATE, PASSCARD, PERSON, Entity
from gatehouse.functions.codes import is_complete, is_denied
from gatehouse.functions.keys import date_id, utc_date_id, utc_time_id
from gatehouse.functions.times import utc_date
from gatehouse.operators.history import END, START, latest_rows, versions
from gatehouse.operators.lookups import lookup, lookup_as_of
from gatehouse.operators.passages import passages_with_event_time, unique_passages
from gatehouse.sources import static
from gatehouse.sources.tables import InputTables


def fact_asof_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each passage with gate, card and holder attributes as of event time, or null where unmatched."""
    inputs = InputTables(spark, data_dir)

    def get_dimension_history(entity: Entity, *columns: str) -> DataFrame:
        key = col(entity.key).alias(f"dm_{entity.key}")
        version_start = col(START).alias(entity.since)
        return versions(inputs.landed(entity), entity).select(
            key, version_start, *columns, START, END
        )

    holders = versions(inputs.landed(PERSON), PERSON, "department_id", "position_id")
    passages = lookup_as_of(
        passages_with_event_time(inputs.passages()),
        get_dimension_history(GATE, "state"),
        "dm_gate_key",
    )
    passages = lookup_as_of(
        passages,
        get_dimension_history(PASSCARD, "security_id", "person_id"),
        "dm_passcard_key",
    )
    return lookup_as_of(
        passages, holders.withColumnRenamed(PERSON.key, "person_id"), "person_id"
    ).select(
        "id",
        "event_ts",
        "dm_gate_key",
        "gate_since",
        col("state").alias("gate_state"),
        "dm_passcard_key",
        "passcard_since",
        "security_id",
        "person_id",
        "department_id",
        "position_id",
    )


def passage_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages and distinct cards by month, weekday flag, hour, status, direction, gate state and security level."""
    inputs = InputTables(spark, data_dir)
    gates = latest_rows(inputs.landed(GATE), GATE, "state").toDF(
        "dm_gate_key", "gate_state"
    )
    cards = latest_rows(inputs.landed(PASSCARD), PASSCARD, "security_id").toDF(
        "dm_passcard_key", "security_id"
    )
    levels = inputs.read("security_levels").select(
        "security_id", col("name").alias("security_name")
    )
    facts = unique_passages(inputs.passages().where(is_complete()))
    facts = lookup(
        lookup(facts, gates, "dm_gate_key", "inner"), cards, "dm_passcard_key", "inner"
    )
    facts = lookup(facts, levels, "security_id")
    # The date, time and code dimensions are generated with a fixed size, so they are safe to broadcast.
    static_dimensions = (
        (utc_date_id("event_ts"), static.date_dimension(spark)),
        (utc_time_id("event_ts"), static.time_dimension(spark)),
        (col("dm_status_id"), static.status_dimension(spark)),
        (
            col("dm_direction_id"),
            static.direction_dimension(spark).withColumnRenamed("value", "direction"),
        ),
    )
    for join_key, dimension in static_dimensions:
        facts = facts.join(
            broadcast(dimension.withColumnRenamed("id", "key")), join_key == col("key")
        ).drop("key")
    return facts.groupBy(
        "year",
        "month",
        "day_is_weekday",
        "hours",
        "status_code",
        "direction",
        "gate_state",
        "security_name",
    ).agg(
        count("*").alias("passages"), count_distinct("dm_passcard_key").alias("cards")
    )


def calendar_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages, denials and distinct cards per day, joined to the date dimension.

    Missing days between the first and last publication dates are zero-filled so that outages are visible.
    """
    raw_passages = InputTables(spark, data_dir).passages()
    daily_traffic = (
        passages_with_event_time(raw_passages)
        .groupBy(utc_date("event_ts").alias("date"))
        .agg(
            count("*").alias("passages"),
            count_if(is_denied()).alias("denied"),
            count_distinct("dm_passcard_key").alias("cards"),
        )
    )
    date_range = sequence(
        utc_date(F.min("published_at")), utc_date(F.max("published_at"))
    )
    date_spine = raw_passages.agg(date_range.alias("dates")).select(
        explode("dates").alias("date")
    )
    filled_traffic = (
        date_spine.join(daily_traffic, "date", "full")
        .fillna(0)
        .withColumn("id", date_id("date"))
    )
    return (
        static.date_dimension(spark)
        .join(filled_traffic, "id")
        .drop("date")
        .withColumnRenamed("id", "dm_date_id")
    )
