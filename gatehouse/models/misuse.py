"""Compute daily anomaly scores for each card to flag possible misuse for review.

The behavioural features of a day are the doors used, their buildings and the time blocks. The
probability of a feature value is the share of the holder's other days on which it occurs. It is smoothed
towards the share among department peers, so a new holder with little history who behaves like the team
gets a low score. Surprisal is the negative log of that probability.

Two daily counts are compared across all cards instead: denials, which suggest someone probing doors,
and distinct buildings, which suggest a cloned card. These use the upper-tail probability P(X >= count).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    log,
    pmod,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from gatehouse.entities import LOCATION, PASSCARD, PERSON
from gatehouse.functions.codes import is_denied
from gatehouse.functions.times import floor_div, is_weekend, utc_date, utc_hour
from gatehouse.operators.history import latest_rows
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import (
    get_gate_buildings,
    passages_with_event_time,
    with_card_as_of,
)
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize

HOURS_PER_TIME_BLOCK = 3

# Weight of the peer prior, expressed as a number of the holder's own days.
PEER_PRIOR_DAYS = 5

# Smoothing for feature values unseen in the department: one pseudo-observation in this many days.
UNSEEN_PRIOR_DAYS = 50

# Days at or above this score are flagged. It corresponds to a joint probability of about 1 in 160,000.
ALARM_THRESHOLD = 12.0

# Maps each feature to its column. "presence" occurs on every active day, so it counts a holder's days.
_BEHAVIOUR_FEATURES = {
    "presence": "is_present",
    "door": "dm_gate_key",
    "building": "building_id",
    "time": "time_block",
}

_DAYS_PER_BITMAP = 64


def card_misuse_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Return one row per card, holder and day with the maximum door, building and time surprisal.

    `score` sums these and the surprisal of the denial and building counts. Passages of cards without
    a known holder have no baseline to compare against; `passcard_validity_check` reports those.
    """
    inputs = InputTables(spark, data_dir)
    passages = materialize(_build_passage_features(inputs))
    departments = latest_rows(
        inputs.landed(PERSON), PERSON, "department_id"
    ).withColumnRenamed(PERSON.key, "person_id")
    # Wrap the department in a struct to make the join key null-safe.
    feature_counts = lookup(
        _count_days_per_feature(passages), departments, "person_id"
    ).withColumn("team", struct("department_id"))
    surprisals = materialize(_compute_feature_surprisal(materialize(feature_counts)))

    features = ("door", "building", "time")
    for feature in features:
        feature_scores = surprisals.where(col("kind") == feature).select(
            "person_id", "habit", struct("surprise", "team")
        )
        passages = lookup(
            passages,
            feature_scores.toDF("person_id", _BEHAVIOUR_FEATURES[feature], feature),
            ["person_id", _BEHAVIOUR_FEATURES[feature]],
        )
    daily_stats = materialize(
        passages.groupBy(
            "dm_passcard_key", "event_date", "person_id", "door.team.department_id"
        ).agg(
            count("*").alias("passages"),
            count_if("denied").alias("denied"),
            count_distinct("building_id").alias("buildings"),
            *(
                zeroifnull(F.max(f"{feature}.surprise")).alias(f"{feature}_surprise")
                for feature in features
            ),
        )
    )
    count_columns = ("denied", "buildings")
    scored = reduce(
        lambda df, name: lookup(df, _compute_tail_surprisal(daily_stats, name), name),
        count_columns,
        daily_stats,
    )
    score = sum(col(f"{feature}_surprise") for feature in (*features, *count_columns))
    return scored.select(
        *daily_stats.columns, *(f"{name}_surprise" for name in count_columns)
    ).withColumns({"score": score, "needs_check": score >= threshold})


def _compute_tail_surprisal(daily_stats: DataFrame, count_column: str) -> DataFrame:
    """Compute the upper-tail surprisal, -log P(X >= value), for each value of `count_column`."""
    desc_window = Window.orderBy(desc(count_column))
    total_days = F.sum("count").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    surprisal = log(total_days / F.sum("count").over(desc_window))
    return (
        daily_stats.groupBy(count_column)
        .count()
        .select(count_column, surprisal.alias(f"{count_column}_surprise"))
    )


def _build_passage_features(inputs: InputTables) -> DataFrame:
    """Return one narrow row per passage with its holder, date and behavioural features."""
    passages = with_card_as_of(
        passages_with_event_time(inputs.passages()),
        inputs.landed(PASSCARD),
        "person_id",
    )
    event_date = utc_date("event_ts")
    hour_with_weekend_offset = utc_hour("event_ts") + when(
        is_weekend(event_date), 24
    ).otherwise(0)
    return lookup(
        passages, get_gate_buildings(inputs.landed(LOCATION)), "dm_gate_key"
    ).select(
        "dm_passcard_key",
        "person_id",
        event_date.alias("event_date"),
        "dm_gate_key",
        "building_id",
        floor_div(hour_with_weekend_offset, HOURS_PER_TIME_BLOCK).alias("time_block"),
        is_denied().alias("denied"),
    )


def _count_days_per_feature(passages: DataFrame) -> DataFrame:
    """Count distinct days per holder and feature value.

    Days are aggregated into 64-bit bitmaps, so the shuffle carries one row per bitmap instead of per day.
    """
    epoch_day = unix_date("event_date")
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, lit(_DAYS_PER_BITMAP))
    )
    feature_columns = [
        col(column).alias(feature) for feature, column in _BEHAVIOUR_FEATURES.items()
    ]
    return (
        passages.withColumn("is_present", lit(1))
        .unpivot(["person_id", "event_date"], feature_columns, "kind", "habit")
        .where(isnotnull("habit"))
        .groupBy("person_id", "kind", "habit", floor_div(epoch_day, _DAYS_PER_BITMAP))
        .agg(bit_count(bit_or(day_bit)).alias("days"))
        .groupBy("person_id", "kind", "habit")
        .agg(F.sum("days").alias("days"))
    )


def _compute_feature_surprisal(feature_counts: DataFrame) -> DataFrame:
    """Compute leave-one-out surprisal per holder and feature value, excluding the day being scored."""
    team_counts = feature_counts.groupBy("team", "kind", "habit").agg(
        F.sum("days").alias("team_days")
    )
    day_counts = lookup(
        feature_counts, team_counts, ["team", "kind", "habit"]
    ).withColumns(
        {"own": col("days") - 1, "colleagues": col("team_days") - col("days")}
    )
    is_presence = col("kind") == "presence"
    active_days = day_counts.where(is_presence).select(
        "person_id", struct("own", "colleagues").alias("present")
    )

    peer_prior = (col("colleagues") + 1) / (
        col("present.colleagues") + UNSEEN_PRIOR_DAYS
    )
    probability = (col("own") + PEER_PRIOR_DAYS * peer_prior) / (
        col("present.own") + PEER_PRIOR_DAYS
    )
    return lookup(day_counts.where(~is_presence), active_days, "person_id").select(
        "person_id", "team", "kind", "habit", (-log(probability)).alias("surprise")
    )
