"""Reports that flag passages for security review."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    isnotnull,
    isnull,
    when,
)

from gatehouse.entities import LOCATION, PASSCARD, PERSON
from gatehouse.functions.codes import has_direction, is_denied, is_entry, is_granted
from gatehouse.functions.times import (
    MINUTE,
    SECOND,
    micros,
    micros_between,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from gatehouse.operators.hierarchy import ancestors
from gatehouse.operators.history import latest_rows, versions
from gatehouse.operators.lookups import lookup, lookup_as_of
from gatehouse.operators.passages import (
    MAX_STAY_DURATION,
    get_gate_locations,
    granted_passages_with_duplicates,
    passages_with_event_time,
    unique_passages,
    with_card_as_of,
    deduplicate_hot_keys,
)
from gatehouse.operators.sequences import filter_consecutive_within, with_next_match
from gatehouse.operators.sessions import with_session_start
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize


def anti_passback_violations(
    spark: SparkSession, data_dir: str, debounce_window: timedelta = 10 * SECOND
) -> DataFrame:
    """Find cards that passed a gate twice in a row in the same direction, which suggests card sharing.

    A repeat within `debounce_window` is ignored as a double swipe by the same holder.
    """
    passages = granted_passages_with_duplicates(
        InputTables(spark, data_dir).passages()
    ).where(has_direction())
    return (
        filter_consecutive_within(
            passages,
            ["dm_passcard_key", "dm_gate_key"],
            ["id", "dm_direction_id"],
            MAX_STAY_DURATION,
        )
        .where(col("previous.dm_direction_id") == col("dm_direction_id"))
        .where(
            micros_between("previous.event_ts", "event_ts") > micros(debounce_window)
        )
        .select(
            "id",
            col("previous.id").alias("previous_id"),
            "dm_passcard_key",
            "dm_gate_key",
            "event_ts",
            when(is_entry(), "double_in").otherwise("double_out").alias("violation"),
            seconds_between("previous.event_ts", "event_ts").alias("gap_seconds"),
        )
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find cards used in two different cities within `max_gap`, which suggests a cloned card."""
    inputs = InputTables(spark, data_dir)
    # Materialize the lookup: Spark overestimates a join's output size and would otherwise shuffle all passages.
    gate_cities = materialize(
        get_gate_locations(inputs.landed(LOCATION), "building_id")
        .join(inputs.read("buildings").where(isnotnull("city")), "building_id")
        .select("dm_gate_key", "city")
    )
    passages = lookup(
        deduplicate_hot_keys(inputs.passages()).where(isnotnull("event_ts")),
        gate_cities,
        "dm_gate_key",
        "inner",
    )
    return (
        filter_consecutive_within(
            passages,
            ["dm_passcard_key"],
            ["id", "city"],
            max_gap,
            drawn_from=inputs.passages(),
        )
        .where(col("previous.city") != col("city"))
        .select(
            "id",
            col("previous.id").alias("previous_id"),
            "dm_passcard_key",
            "event_ts",
            col("previous.city").alias("from_city"),
            col("city").alias("to_city"),
            seconds_between("previous.event_ts", "event_ts").alias("gap_seconds"),
        )
    )


def denial_bursts(
    spark: SparkSession,
    data_dir: str,
    session_gap: timedelta = 120 * SECOND,
    min_attempts: int = 3,
) -> DataFrame:
    """Sessionize each card's denials into bursts, flagging those soon followed by a granted passage at any gate."""
    passages = InputTables(spark, data_dir).passages()
    bucket_keys = ["dm_passcard_key", "slice"]
    denials = passages_with_event_time(passages.where(is_denied())).withColumn(
        "slice", time_bucket_index("event_ts", session_gap)
    )
    bucket_spans = denials.groupBy(*bucket_keys).agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at")
    )
    sessions = with_session_start(
        bucket_spans, ["dm_passcard_key"], session_gap
    ).select(*bucket_keys, "session_start")
    bursts = materialize(
        lookup(denials, sessions, bucket_keys, "inner")
        .groupBy("dm_passcard_key", col("session_start").alias("started_at"))
        .agg(
            F.max("event_ts").alias("ended_at"),
            count("*").alias("attempts"),
            count_distinct("dm_gate_key").alias("gates"),
        )
        .where(col("attempts") >= min_attempts)
    )
    burst_ends = bursts.withColumn("event_ts", col("ended_at"))
    with_next_grant = with_next_match(
        burst_ends,
        granted_passages_with_duplicates(deduplicate_hot_keys(passages)),
        ["dm_passcard_key"],
        session_gap,
        "success",
    )
    return with_next_grant.select(
        *bursts.columns, isnotnull("success").alias("then_granted")
    )


def tailgating_suspects(
    spark: SparkSession,
    data_dir: str,
    tailgate_window: timedelta = 15 * SECOND,
    retry_window: timedelta = MINUTE,
) -> DataFrame:
    """Find denials with no successful retry where another card opened the gate within `tailgate_window`.

    The opener is the next granted passage at the same gate and in the same direction, regardless of card.
    If it belongs to the denied card, it counts as a successful retry and the denial is excluded anyway.
    """
    passages = InputTables(spark, data_dir).passages()
    granted = granted_passages_with_duplicates(deduplicate_hot_keys(passages))
    denied = materialize(
        passages_with_event_time(passages.where(is_denied() & has_direction()))
    )
    join_keys = ["dm_gate_key", "dm_direction_id"]
    with_opener = with_next_match(
        denied, granted, join_keys, tailgate_window, "opener", ["id", "dm_passcard_key"]
    )
    candidates = materialize(with_opener.where(isnotnull("opener")))
    return (
        with_next_match(
            candidates,
            granted,
            ["dm_gate_key", "dm_passcard_key"],
            max(retry_window, tailgate_window),
            "own",
        )
        .where(isnull("own"))
        .select(
            "id",
            "dm_gate_key",
            "dm_passcard_key",
            "event_ts",
            col("opener.id").alias("opener_id"),
            col("opener.dm_passcard_key").alias("opener_passcard_key"),
        )
    )


def clearance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries granted to a card whose security level was neither the location's level nor an ancestor of it."""
    inputs = InputTables(spark, data_dir)
    levels = (
        inputs.read("security_levels")
        .select("security_id", "parent_id")
        .toDF("node", "parent")
    )
    allowed_level_pairs = ancestors(levels).toDF("needed_level", "card_level")
    locations = (
        get_gate_locations(inputs.landed(LOCATION), "security_id")
        .withColumnRenamed("security_id", "needed_level")
        .join(allowed_level_pairs, "needed_level", "left_semi")
    )
    entries = deduplicate_hot_keys(inputs.passages()).where(is_granted() & is_entry())
    entries = with_card_as_of(
        entries, inputs.landed(PASSCARD), "person_id", "security_id"
    )
    # Deduplicate last so that only the few violations are shuffled.
    return (
        lookup(
            entries.withColumnRenamed("security_id", "card_level"),
            locations,
            "dm_gate_key",
            "inner",
        )
        .join(allowed_level_pairs, allowed_level_pairs.columns, "left_anti")
        .select(
            "id",
            "event_ts",
            "dm_passcard_key",
            "person_id",
            "dm_gate_key",
            "location_key",
            "card_level",
            "needed_level",
        )
        .distinct()
    )


def leaver_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose cards were granted access after their employment end date, even if it was loaded late."""
    inputs = InputTables(spark, data_dir)
    leavers = (
        latest_rows(inputs.landed(PERSON), PERSON, "department_id", "end_date")
        .where(isnotnull("end_date"))
        .withColumnRenamed(PERSON.key, "person_id")
    )
    leaver_cards = lookup(
        versions(inputs.landed(PASSCARD), PASSCARD, "person_id"),
        leavers,
        "person_id",
        "inner",
    )
    flagged_passages = lookup_as_of(
        granted_passages_with_duplicates(deduplicate_hot_keys(inputs.passages())),
        leaver_cards.withColumnRenamed(PASSCARD.key, "dm_passcard_key"),
        "dm_passcard_key",
        how="inner",
    ).where(utc_date("event_ts") > col("end_date"))
    return (
        unique_passages(flagged_passages)
        .groupBy(*leavers.columns)
        .agg(
            count("*").alias("passages"),
            count_distinct("dm_passcard_key").alias("cards"),
            count_distinct("dm_gate_key").alias("gates"),
            F.min("event_ts").alias("first_at"),
            F.max("event_ts").alias("last_at"),
        )
        .withColumn("days_after", date_diff(utc_date("last_at"), "end_date"))
    )
