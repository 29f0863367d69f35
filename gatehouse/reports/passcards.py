"""Passcard reports: invalid use, biometric failures, dormant cards, overlapping cards and holder history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from gatehouse.entities import DEPARTMENT, LOCATION, PASSCARD, PERSON
from gatehouse.functions.codes import (
    BIOMETRICS_FAILED,
    GRANTED,
    GRANTED_DESPITE_BIOMETRICS,
    is_granted,
    is_valid_throughout,
    last_valid_day,
)
from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import DAY, utc_midnight
from gatehouse.operators.history import END, START, latest_rows, to_versions, versions
from gatehouse.operators.intervals import find_overlapping_pairs
from gatehouse.operators.lookups import lookup, split_periods_by_version
from gatehouse.operators.passages import (
    get_gate_locations,
    granted_passages_with_duplicates,
    unique_passages,
    with_card_as_of,
    deduplicate_hot_keys,
)
from gatehouse.reports.period import REPORT_DAY
from gatehouse.sources.tables import InputTables


def passcard_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages granted to a card that was unknown, not yet valid or expired at event time.

    A renewal loaded after the passage does not apply retroactively.
    """
    inputs = InputTables(spark, data_dir)
    granted = granted_passages_with_duplicates(deduplicate_hot_keys(inputs.passages()))
    event_date_id = utc_date_id("event_ts")
    is_known = isnotnull("person_id")
    invalid_reason = (
        when(~is_known, "unknown_card")
        .when(event_date_id < col("start_date"), "not_yet_valid")
        .when(event_date_id > last_valid_day(), "expired")
    )
    # Deduplicate last so that only the few invalid passages are shuffled.
    return (
        with_card_as_of(
            granted,
            inputs.landed(PASSCARD),
            "person_id",
            "start_date",
            "expires_at",
            how="left",
        )
        .select(
            "id",
            "dm_passcard_key",
            "dm_gate_key",
            event_date_id.alias("dm_date_id"),
            invalid_reason.alias("verdict"),
            "person_id",
            "start_date",
            when(is_known, last_valid_day()).alias("expires_at"),
        )
        .where(isnotnull("verdict"))
        .distinct()
    )


def biometric_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's biometric failure rate at gates that require biometric verification."""
    inputs = InputTables(spark, data_dir)
    biometric_levels = inputs.read("security_levels").where(
        col("biometric_verification") == "TRUE"
    )
    biometric_gates = get_gate_locations(inputs.landed(LOCATION), "security_id").join(
        biometric_levels, "security_id", "left_semi"
    )
    status = col("dm_status_id")
    is_biometric_check = status.isin(
        GRANTED, GRANTED_DESPITE_BIOMETRICS, BIOMETRICS_FAILED
    )
    checked_passages = deduplicate_hot_keys(inputs.passages()).where(is_biometric_check)
    return (
        unique_passages(
            lookup(checked_passages, biometric_gates, "dm_gate_key", "left_semi")
        )
        .groupBy("dm_passcard_key")
        .agg(
            count("*").alias("checks"),
            count_if(status == GRANTED_DESPITE_BIOMETRICS).alias("let_through"),
            count_if(status == BIOMETRICS_FAILED).alias("refused"),
            (count_if(status != GRANTED) / count("*")).alias("failure_rate"),
            count_distinct(when(status != GRANTED, col("dm_gate_key"))).alias(
                "failed_gates"
            ),
        )
    )


def dormant_passcards(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DAY,
    idle_days: int = 30,
) -> DataFrame:
    """Find cards that were valid but had no granted passages for the last `idle_days`, with their holder's status."""
    inputs = InputTables(spark, data_dir)
    idle_since = report_date - idle_days * DAY
    last_uses = (
        inputs.passages()
        .where(is_granted() & (col("event_ts") < utc_midnight(lit(report_date))))
        .groupBy(col("dm_passcard_key").alias(PASSCARD.key))
        .agg(F.max("event_ts").alias("last_used_at"))
    )
    dormant_cards = (
        latest_rows(inputs.landed(PASSCARD), PASSCARD)
        .where(is_valid_throughout(idle_since, report_date))
        .join(last_uses, PASSCARD.key, "left")
        .where(
            isnull("last_used_at")
            | (col("last_used_at") < utc_midnight(lit(idle_since)))
        )
    )
    holders = latest_rows(inputs.landed(PERSON), PERSON, "end_date").select(
        col(PERSON.key).alias("person_id"),
        when(col("end_date") < report_date, "left")
        .otherwise("active")
        .alias("holder_status"),
    )
    return (
        lookup(dormant_cards, holders, "person_id")
        .select(
            PASSCARD.key, "person_id", "security_id", "last_used_at", "holder_status"
        )
        .fillna({"holder_status": "unknown"})
    )


def overlapping_passcards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cards that belong to the same person and have overlapping validity periods."""
    cards = latest_rows(InputTables(spark, data_dir).landed(PASSCARD), PASSCARD)
    cards = cards.withColumn("expires_at", last_valid_day())
    return find_overlapping_pairs(
        cards, "person_id", PASSCARD.key, "start_date", "expires_at"
    ).select(
        "person_id",
        least("earlier.passcard_key", "later.passcard_key").alias("first_passcard_key"),
        greatest("earlier.passcard_key", "later.passcard_key").alias(
            "second_passcard_key"
        ),
        col("later.start_date").alias("overlap_from"),
        least("earlier.expires_at", "later.expires_at").alias("overlap_to"),
        (col("earlier.security_id") == col("later.security_id")).alias("same_level"),
    )


def card_holder_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 timeline of each card's holder, security level, position and department.

    Card, person and department histories are joined on their validity periods. Joined attributes are
    null while a foreign key has no match. A card's periods are contiguous, and the last is open-ended.
    """
    inputs = InputTables(spark, data_dir)
    cards = versions(inputs.landed(PASSCARD), PASSCARD, "person_id", "security_id")
    persons = versions(inputs.landed(PERSON), PERSON, "department_id", "position_id")
    departments = versions(inputs.landed(DEPARTMENT), DEPARTMENT, "name", "building_id")
    departments = departments.withColumnsRenamed(
        {DEPARTMENT.key: "department_id", "name": "department_name"}
    )
    cards_with_holders = split_periods_by_version(
        cards, persons.withColumnRenamed(PERSON.key, "person_id"), "person_id"
    )
    segments = split_periods_by_version(
        cards_with_holders, departments, "department_id"
    ).withColumnRenamed(START, "loaded_at")
    tracked_cols = [
        "person_id",
        "security_id",
        "department_id",
        "position_id",
        "department_name",
        "building_id",
    ]
    periods = to_versions(segments, PASSCARD.key, tracked_cols)
    return periods.select(
        PASSCARD.key,
        col(START).alias("valid_from"),
        col(END).alias("valid_to"),
        *tracked_cols
    )
