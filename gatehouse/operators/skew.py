"""Detect and handle skewed keys.

A plain window by gate or card is cheapest for most keys, but overloads a single task for a skewed key
such as the head office entrance or a shared visitor card. Operators therefore provide two exact
implementations, and one is chosen per key based on the data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

# Spark config key and default for the minimum row count at which a key can be considered skewed.
MIN_SKEWED_KEY_ROWS_SETTING = "spark.gatehouse.minCrowdedKeyRows"
DEFAULT_MIN_SKEWED_KEY_ROWS = 50_000

# Expected number of sampled rows for the smallest skewed key; determines the sampling fraction.
_SAMPLES_PER_SKEWED_KEY = 50

Transform = Callable[[DataFrame], DataFrame]


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform_non_skewed: Transform,
    transform_skewed: Transform,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Apply separate transforms to non-skewed and skewed keys and union the results.

    The transforms must be equivalent, so the choice only affects performance. Skewed keys are detected
    in an initial pass over `df`, or over its source table `drawn_from` if that is cheaper to read.
    """
    skewed_hashes = find_skewed_key_hashes(drawn_from or df, keys)
    if not skewed_hashes:
        return transform_non_skewed(df)
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    return transform_non_skewed(df.where(~is_skewed)).unionByName(
        transform_skewed(df.where(is_skewed))
    )


def find_skewed_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys estimated by sampling to fill at least half a shuffle partition each.

    There can be at most two such keys per partition, which bounds the rows collected to the driver.
    """
    min_rows = int(
        df.sparkSession.conf.get(
            MIN_SKEWED_KEY_ROWS_SETTING, str(DEFAULT_MIN_SKEWED_KEY_ROWS)
        )
    )
    max_skewed_keys = 2 * get_shuffle_partitions(df)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / min_rows)
    sample_metrics = Observation()
    top_key_counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=1)
        .observe(sample_metrics, F.count("*").alias("rows"))
        .groupBy("key")
        .count()
        .orderBy(desc("count"))
        .take(max_skewed_keys)
    )
    if not top_key_counts:
        return []
    threshold = max(min_rows * fraction, sample_metrics.get["rows"] / max_skewed_keys)
    return [key for key, count in top_key_counts if count >= threshold]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to parse if it has fewer partitions than the cluster has cores.

    This applies to small files and topics with few partitions. Large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
