"""Exact order statistics per group, without sorting or buffering a skewed group in a single task."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

from gatehouse.functions.times import floor_div
from gatehouse.operators.lookups import lookup
from gatehouse.operators.skew import apply_with_skew_handling

Rank = Callable[[Column], Column]

# Histogram bins per natural-log unit. Coarse bins are about 3% wide; fine bins are 2**16 times narrower.
_COARSE_BINS = 32
_FINE_BINS = _COARSE_BINS * 2**16


def percentile_rank(percent: int) -> Rank:
    """Return a function that computes the nearest rank, ceil(percent * n / 100), for n values."""
    return lambda size: floor_div(size * percent + 99, 100)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str, ranks: dict[str, Rank]
) -> DataFrame:
    """Return each group's non-null values at the given 1-based ranks in ascending order.

    `ranks` maps each output column to a function from group size to rank. Null keys also form groups.
    Regular groups are sorted, while skewed groups use histogram-based selection.
    `df` is read more than once.
    """
    values = df.where(isnotnull(value_column)).select(
        *keys, col(value_column).alias("value")
    )
    return apply_with_skew_handling(
        values,
        keys,
        partial(_select_ranks_by_sort, keys, ranks),
        partial(_select_ranks_by_histogram, keys, ranks),
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of each group with non-null values, averaging the middle two for even counts."""
    middle_ranks = {
        "low": lambda size: floor_div(size + 1, 2),
        "high": lambda size: floor_div(size, 2) + 1,
    }
    median = (col("low").cast("double") + col("high")) / 2
    return values_at_ranks(df, keys, value_column, middle_ranks).select(
        *keys, median.alias(output_column)
    )


def _select_ranks_by_sort(
    keys: Sequence[str], ranks: dict[str, Rank], values: DataFrame
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("value")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = values.withColumns(
        {"place": row_number().over(window), "size": count("*").over(unbounded_window)}
    )
    aggregations = (
        F.max(when(col("place") == rank(col("size")), col("value"))).alias(name)
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys).agg(*aggregations)


def _select_ranks_by_histogram(
    keys: Sequence[str], ranks: dict[str, Rank], values: DataFrame
) -> DataFrame:
    """Select values by locating each rank's bin in a logarithmic histogram built with map-side aggregation.

    Only the values in that bin are fetched, and a finer histogram narrows them down before sorting.
    """
    values = values.select(
        struct(*keys).alias("group"),
        "value",
        _histogram_bin(_COARSE_BINS).alias("coarse"),
    )
    target_ranks = [
        struct(lit(name).alias("name"), rank(col("size")).cast("bigint").alias("rank"))
        for name, rank in ranks.items()
    ]
    coarse_histogram = (
        values.groupBy("group", "coarse")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy("group")))
        .select("group", "coarse", "count", inline(array(*target_ranks)))
    )
    candidates = (
        lookup(
            values,
            _find_rank_bins(coarse_histogram, "coarse"),
            ["group", "coarse"],
            "inner",
        )
        .groupBy("group", "name", "rank", "value")
        .count()
        .withColumn("fine", _histogram_bin(_FINE_BINS))
    )
    fine_histogram = candidates.groupBy("group", "name", "rank", "fine").agg(
        F.sum("count").alias("count")
    )
    fine_candidates = candidates.drop("rank").join(
        _find_rank_bins(fine_histogram, "fine"), ["group", "name", "fine"]
    )
    aggregations = [
        F.max(when(col("name") == name, col("value"))).alias(name) for name in ranks
    ]
    return (
        _find_rank_bins(fine_candidates, "value")
        .groupBy("group")
        .agg(*aggregations)
        .select("group.*", *ranks)
    )


def _histogram_bin(bins_per_log_unit: int) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in `value`."""
    value = col("value").cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * bins_per_log_unit)


def _find_rank_bins(histogram: DataFrame, bin_column: str) -> DataFrame:
    """Return the bin containing each target rank, along with the rank within that bin."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("group", "name").orderBy(bin_column)
    ) - col("count")
    return (
        histogram.withColumn("rank", col("rank") - preceding_count)
        .where(col("rank").between(1, col("count")))
        .select("group", "name", "rank", bin_column)
    )
