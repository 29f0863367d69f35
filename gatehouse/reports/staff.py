"""Reports on staff and staff changes, derived from the recurring person loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gatehouse.entities import DEPARTMENT, PASSCARD, PERSON
from gatehouse.functions.codes import is_employed, is_valid_throughout
from gatehouse.functions.times import month_start, utc, utc_date
from gatehouse.operators.history import deduplicate_per_load, latest_rows, load_order
from gatehouse.operators.lookups import lookup
from gatehouse.operators.quantiles import exact_medians
from gatehouse.operators.staff import weekly_staff_snapshots
from gatehouse.reports.period import FIRST_MONDAY, REPORT_DAY
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize


def person_change_classification(
    spark: SparkSession, data_dir: str, cutoff_ts: datetime = utc("2024-03-15")
) -> DataFrame:
    """Classify each person as new, changed, same or absent in the loads at or after `cutoff_ts`.

    The latest incoming row is compared with the latest row before the cutoff, so reverted changes are ignored.
    """
    is_incoming = col("loaded_at") >= cutoff_ts
    attributes = struct(*PERSON.attributes)
    stored = col("stored")
    incoming = col("incoming")
    change_type = (
        when(isnull(stored), "new")
        .when(isnull(incoming), "absent")
        .when(stored != incoming, "changed")
        .otherwise("same")
    )
    changed_cols = (
        when(~stored[name].eqNullSafe(incoming[name]), name)
        for name in PERSON.attributes
    )
    return (
        InputTables(spark, data_dir)
        .landed(PERSON)
        .groupBy(PERSON.key)
        .agg(
            max_by(attributes, when(~is_incoming, load_order())).alias("stored"),
            max_by(attributes, when(is_incoming, load_order())).alias("incoming"),
        )
        .select(
            PERSON.key,
            change_type.alias("change_type"),
            when(stored != incoming, concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


def person_attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed with one row per person, load and changed attribute, with old and new values as strings."""
    changes = [
        struct(
            lit(name).alias("attribute"),
            col("before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in PERSON.attributes
    ]
    return (
        _detect_changes(InputTables(spark, data_dir).landed(PERSON), *PERSON.attributes)
        .select(
            PERSON.key, col("loaded_at").alias("changed_at"), inline(array(*changes))
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def department_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers and net salary change by month, source department and destination department."""
    return (
        _detect_changes(
            InputTables(spark, data_dir).landed(PERSON), "department_id", "salary"
        )
        .where(col("before.department_id") != col("department_id"))
        .groupBy(
            month_start(utc_date("loaded_at")).alias("month_start"),
            col("before.department_id").alias("from_department"),
            col("department_id").alias("to_department"),
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct(PERSON.key).alias("persons"),
            F.sum(col("salary") - col("before.salary")).alias("salary_change"),
        )
    )


def person_directory(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DAY
) -> DataFrame:
    """List every known person with their department, building, position and number of valid cards."""
    inputs = InputTables(spark, data_dir)
    cities = inputs.read("buildings").select("building_id", "city")
    departments = (
        latest_rows(inputs.landed(DEPARTMENT), DEPARTMENT, "name", "building_id")
        .toDF("department_id", "department_name", "building_id")
        .join(cities, "building_id", "left")
    )
    positions = inputs.read("job_positions").withColumnRenamed("name", "position_name")
    valid_card_counts = (
        latest_rows(inputs.landed(PASSCARD), PASSCARD)
        .where(is_valid_throughout(report_date, report_date))
        .groupBy(col("person_id").alias(PERSON.key))
        .count()
    )
    persons = latest_rows(inputs.landed(PERSON), PERSON).join(
        valid_card_counts, PERSON.key, "left"
    )
    return (
        lookup(persons, departments, "department_id")
        .join(positions, "position_id", "left")
        .select(
            PERSON.key,
            "name",
            "surname",
            "department_id",
            "department_name",
            "building_id",
            "city",
            "position_name",
            is_employed(lit(report_date)).alias("employed"),
            zeroifnull("count").alias("valid_cards"),
        )
    )


def weekly_headcount_payroll(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_MONDAY,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Compute weekly point-in-time headcount, payroll and median salary per department.

    Later corrections never restate an earlier week. Staff with a null department form their own group.
    """
    raw_persons = InputTables(spark, data_dir).landed(PERSON)
    snapshots = materialize(
        weekly_staff_snapshots(
            raw_persons, first_day, last_day, "department_id", "salary"
        ).select(col("day").alias("report_date"), "department_id", "salary")
    )
    group_keys = ["report_date", "department_id"]
    totals = snapshots.groupBy(*group_keys).agg(
        count("*").alias("headcount"), F.sum("salary").alias("payroll")
    )
    # Wrap the join keys in a struct so that null departments match.
    medians = exact_medians(snapshots, group_keys, "salary", "median_salary").select(
        struct(*group_keys).alias("team"), "median_salary"
    )
    return totals.join(medians, struct(*group_keys) == col("team"), "left").drop("team")


def _detect_changes(raw_persons: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate per load and return rows whose `columns` differ from the person's previous values (`before`)."""
    current_values = struct(*columns)
    previous_values = lag(current_values).over(
        Window.partitionBy(PERSON.key).orderBy("loaded_at")
    )
    return (
        deduplicate_per_load(raw_persons, PERSON, *columns)
        .withColumn("before", previous_values)
        .where(col("before") != current_values)
    )
