"""Department hierarchy and space usage reports. The hierarchy is deep and contains cycles and missing parents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    get,
    lit,
    try_divide,
)

from gatehouse.entities import DEPARTMENT, LOCATION, PASSCARD, PERSON
from gatehouse.functions.codes import is_employed
from gatehouse.functions.times import seconds_between, utc_date, week_start
from gatehouse.operators.hierarchy import paths_to_root, subtree_totals
from gatehouse.operators.history import latest_rows, versions
from gatehouse.operators.lookups import lookup, lookup_as_of
from gatehouse.operators.passages import get_gate_buildings, stays, with_card_as_of
from gatehouse.reports.period import REPORT_DAY
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize


def department_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top-level ancestor, depth, path and status (rooted, orphaned or cyclic)."""
    return paths_to_root(_department_hierarchy(InputTables(spark, data_dir))).select(
        col("node").alias("department_key"),
        "status",
        get("path", 0).alias("top_key"),
        (array_size("path") - 1).alias("depth"),
        "path",
    )


def department_subtree_rollup(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DAY
) -> DataFrame:
    """Sum headcount and payroll over each department and all its descendants."""
    inputs = InputTables(spark, data_dir)
    staff_totals = (
        latest_rows(
            inputs.landed(PERSON),
            PERSON,
            "department_id",
            "salary",
            "start_date",
            "end_date",
        )
        .where(is_employed(lit(report_date)))
        .groupBy(col("department_id").alias("node"))
        .agg(count("*").alias("headcount"), F.sum("salary").alias("payroll"))
    )
    departments = (
        _department_hierarchy(inputs)
        .join(staff_totals, "node", "left")
        .fillna(0)
        .withColumn("departments", lit(1))
    )
    return subtree_totals(departments, ["departments", "headcount", "payroll"]).select(
        col("node").alias("department_key"),
        col("headcount").alias("own_headcount"),
        "subtree_departments",
        "subtree_headcount",
        "subtree_payroll",
    )


def department_space_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's weekly share of the time spent in a building's rooms, for cost allocation.

    A stay is attributed to the week and the cardholder's department at entry time. Unattributed time
    is reported under a null department, so a building's shares sum to 1.
    """
    inputs = InputTables(spark, data_dir)
    staff_history = versions(
        inputs.landed(PERSON), PERSON, "department_id"
    ).withColumnRenamed(PERSON.key, "person_id")
    visits = lookup(
        stays(inputs.passages()),
        get_gate_buildings(inputs.landed(LOCATION)),
        "dm_gate_key",
        "inner",
    )
    visits = visits.withColumn("event_ts", col("entered_at"))
    group_cols = ["week_start", "building_id"]
    usage = materialize(
        lookup_as_of(
            with_card_as_of(visits, inputs.landed(PASSCARD), "person_id", how="left"),
            staff_history,
            "person_id",
        )
        .withColumn("week_start", week_start(utc_date("entered_at")))
        .groupBy(*group_cols, "department_id")
        .agg(
            count("*").alias("stays"),
            count_distinct("dm_passcard_key").alias("cards"),
            F.sum(seconds_between("entered_at", "left_at")).alias("stay_seconds"),
        )
    )
    totals = usage.groupBy(*group_cols).agg(F.sum("stay_seconds").alias("total"))
    return (
        lookup(usage, totals, group_cols)
        .withColumn("share", try_divide("stay_seconds", "total"))
        .drop("total")
    )


def _department_hierarchy(inputs: InputTables) -> DataFrame:
    return latest_rows(inputs.landed(DEPARTMENT), DEPARTMENT, "parent_id").toDF(
        "node", "parent"
    )
