"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of data volume."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from gatehouse.entities import LOCATION
from gatehouse.functions.times import seconds_between, utc_date
from gatehouse.operators.lookups import lookup
from gatehouse.operators.passages import get_gate_buildings, granted_passages, stays
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# The rank error is at most 0.1% of the number of values.
QUANTILE_ACCURACY = 1000

# A sketch tracking n keys has a count error below SKETCH_ERROR * total_rows / n. Spark allows up to a million keys.
SKETCH_ERROR = 3
MAX_TRACKED_KEYS = 1_000_000

# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 512

DAILY_CARD_SKETCHES = TableLayout(
    "summaries",
    "daily_cards",
    {
        "building_id": "bigint",
        "event_date": "date",
        "passages": "bigint",
        "cards": "binary",
    },
)


def approx_active_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cards per building over rolling 1-, 7- and 28-day windows.

    One HyperLogLog sketch is stored per building and day. Longer windows merge the stored sketches
    without rescanning the passages.
    """
    inputs = InputTables(spark, data_dir)
    sketches = Warehouse.at(spark, warehouse_dir).table(DAILY_CARD_SKETCHES)
    sketches.overwrite(
        lookup(
            granted_passages(inputs.passages()),
            get_gate_buildings(inputs.landed(LOCATION)),
            "dm_gate_key",
            "inner",
        )
        .groupBy("building_id", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("passages"),
            hll_sketch_agg("dm_passcard_key", HLL_PRECISION).alias("cards"),
        )
    )
    date_window = Window.partitionBy("building_id").orderBy("day_number")

    def estimate_distinct_cards(days: int) -> Column:
        merged_sketch = hll_union_agg("cards").over(
            date_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"cards_{days}d")

    return (
        sketches.read()
        .withColumn("day_number", unix_date("event_date"))
        .select(
            "building_id",
            "event_date",
            "passages",
            *map(estimate_distinct_cards, (1, 7, 28)),
        )
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 stay durations per gate. Count, minimum and maximum are exact."""
    duration = seconds_between("entered_at", "left_at")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        duration, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        stays(InputTables(spark, data_dir).passages())
        .groupBy("dm_gate_key")
        .agg(
            count("*").alias("stays"),
            F.min(duration).alias("min_seconds"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
            F.max(duration).alias("max_seconds"),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the gates and cards that account for at least `share` of the landed rows, including duplicates.

    Scans the data once and shuffles only frequent-item sketches. The threshold is 90% of `share`, and
    the sketch is sized to keep its error within that margin, so there are no false negatives. Raises
    ValueError if `share` is outside (0, 1] or too small for this guarantee.
    """
    if (
        not 0 < share <= 1
        or (min_capacity := ceil(10 * SKETCH_ERROR / share)) > MAX_TRACKED_KEYS
    ):
        raise ValueError(
            f"a sketch cannot serve a share of {share}; count the keys exactly instead"
        )
    keys = (
        InputTables(spark, data_dir)
        .passages()
        .select(col("dm_gate_key").alias("gate"), col("dm_passcard_key").alias("card"))
    )
    threshold = 0.9 * share
    capacity = lit(min(2 * min_capacity, MAX_TRACKED_KEYS))
    return (
        keys.unpivot([], keys.columns, "kind", "key")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("key"), capacity).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy("kind")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), capacity).alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "*", inline(call_function("approx_top_k_estimate", col("sketch"), capacity))
        )
        .where(col("count") >= threshold * col("total_rows"))
        .select(
            "kind",
            col("item").alias("key_value"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
