"""Recommend a least-privilege security level for each card.

A holder requires a level if they have entered rooms at that level, or if enough of their peers have.
Peers share a department and position; for small teams, usage is smoothed towards the department's.
The recommendation is the level that grants the fewest levels while covering all required ones.
Access rights are never expanded.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gatehouse.entities import LOCATION, PASSCARD, PERSON
from gatehouse.functions.codes import is_entry, is_granted, is_valid_throughout
from gatehouse.functions.times import utc
from gatehouse.operators.hierarchy import ancestors
from gatehouse.operators.history import latest_rows
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import (
    get_gate_locations,
    with_card_as_of,
    deduplicate_hot_keys,
)
from gatehouse.reports.period import REPORT_DAY
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize
from gatehouse.store.warehouse import Warehouse

# Weight of the department's usage prior, expressed as a number of additional team members.
DEPARTMENT_WEIGHT = 3

# A level is considered required if at least this share of peers uses it.
MIN_PEER_SHARE = 0.3

PEER_USAGE = TableLayout(
    "models",
    "peer_level_use",
    {
        "team": "struct<department_id: string, position_id: bigint>",
        "peers": "bigint",
        "level": "bigint",
        "share": "double",
    },
)


def access_rights_recommendation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    min_peer_share: float = MIN_PEER_SHARE,
) -> DataFrame:
    """Recommend a security level for each card valid on `day`, based on entries before that day.

    `action` is 'reduce', 'keep', 'no_evidence' (neither the holder nor peers used any level the card
    grants) or 'unknown_level' (the card's level is not listed). Only 'reduce' changes the level.
    """
    inputs = InputTables(spark, data_dir)
    teams = latest_rows(
        inputs.landed(PERSON), PERSON, "department_id", "position_id"
    ).select(
        col(PERSON.key).alias("person_id"),
        struct("department_id", "position_id").alias("team"),
    )
    used_levels = materialize(_get_used_levels(inputs, utc(day.isoformat())))
    peer_usage_table = Warehouse.at(spark, warehouse_dir).table(PEER_USAGE)
    peer_usage_table.overwrite(
        _compute_peer_usage(teams.join(used_levels, "person_id", "left"))
    )

    # Array size is bounded by the small, fixed number of distinct security levels.
    peer_levels = array_sort(
        collect_set(when(col("share") >= min_peer_share, col("level")))
    )
    peers = (
        peer_usage_table.read()
        .groupBy("team", "peers")
        .agg(peer_levels.alias("peer_levels"))
    )
    cards = (
        latest_rows(inputs.landed(PASSCARD), PASSCARD)
        .where(is_valid_throughout(day, day))
        .select(PASSCARD.key, "person_id", col("security_id").alias("current_level"))
    )
    cards = lookup(
        lookup(cards, teams.join(used_levels, "person_id", "full"), "person_id"),
        peers,
        "team",
    )
    empty_levels = array().cast("array<bigint>")
    cards = cards.withColumns(
        {name: coalesce(name, empty_levels) for name in ("used_levels", "peer_levels")}
    )
    return _with_recommendation(cards, inputs.read("security_levels")).select(
        PASSCARD.key,
        "person_id",
        "team.*",
        zeroifnull("peers").alias("peers"),
        "used_levels",
        "peer_levels",
        "current_level",
        "recommended_level",
        "action",
    )


def _get_used_levels(inputs: InputTables, cutoff: datetime) -> DataFrame:
    """Return the known security levels of the rooms each holder entered before `cutoff`."""
    rooms = get_gate_locations(inputs.landed(LOCATION), "security_id")
    rooms = rooms.join(inputs.read("security_levels"), "security_id", "left_semi")
    entries = deduplicate_hot_keys(inputs.passages()).where(
        is_granted() & is_entry() & (col("event_ts") < cutoff)
    )
    return (
        lookup(
            with_card_as_of(entries, inputs.landed(PASSCARD), "person_id"),
            rooms,
            "dm_gate_key",
            "inner",
        )
        .groupBy("person_id")
        .agg(array_sort(collect_set("security_id")).alias("used_levels"))
    )


def _compute_peer_usage(staff: DataFrame) -> DataFrame:
    """Compute the share of active team members using each level, smoothed towards the department share."""
    staff = staff.withColumn("department", struct("team.department_id"))
    level_usage = staff.withColumn("level", explode("used_levels"))
    team_sizes = staff.groupBy("department", "team").agg(
        count("used_levels").alias("peers")
    )
    team_users = level_usage.groupBy("team", "level").agg(count("*").alias("users"))
    department_shares = (
        level_usage.groupBy("department", "level")
        .count()
        .join(
            team_sizes.groupBy("department").agg(F.sum("peers").alias("size")),
            "department",
        )
        .select("department", "level", (col("count") / col("size")).alias("prior"))
    )
    share = (zeroifnull("users") + DEPARTMENT_WEIGHT * col("prior")) / (
        col("peers") + DEPARTMENT_WEIGHT
    )
    return (
        team_sizes.join(department_shares, "department")
        .join(team_users, ["team", "level"], "left")
        .withColumn("share", share)
    )


def _with_recommendation(cards: DataFrame, security_levels: DataFrame) -> DataFrame:
    level_closure = ancestors(
        security_levels.select("security_id", "parent_id").toDF("node", "parent")
    )
    grants = level_closure.groupBy(col("ancestor").alias("level")).agg(
        collect_set("node").alias("opens")
    )
    option_struct = struct(size("opens").alias("width"), "level", "opens")
    # The options for a level are itself and its descendants, sorted from least to most privileged.
    options = (
        level_closure.toDF("level", "current_level")
        .join(grants, "level")
        .groupBy("current_level")
        .agg(array_sort(collect_list(option_struct)).alias("options"))
        .where(array_contains("options.level", col("current_level")))
    )
    required_levels = array_intersect(
        array_union("used_levels", "peer_levels"), flatten("options.opens")
    )
    covering_options = F.filter(
        "options", lambda option: size(array_except(required_levels, option.opens)) == 0
    )
    least_privileged = get(covering_options, 0)
    most_privileged = try_element_at("options", lit(-1))
    action = (
        when(isnull("options"), "unknown_level")
        .when(size(required_levels) == 0, "no_evidence")
        .when(least_privileged.width < most_privileged.width, "reduce")
        .otherwise("keep")
    )
    recommended_level = when(
        col("action") == "reduce", least_privileged.level
    ).otherwise(col("current_level"))
    cards_with_action = lookup(cards, options, "current_level").withColumn(
        "action", action
    )
    return cards_with_action.withColumn("recommended_level", recommended_level)
