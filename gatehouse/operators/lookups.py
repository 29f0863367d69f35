"""Joins from events to dimensions that grow with the data and may have hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
)

from gatehouse.functions.parsing import prevent_pushdown
from gatehouse.operators.history import END, START

# Maximum number of 64-bit words in the `split_by_hash_filter` bitmap, which bounds its broadcast size.
# A million hashes set 3% of the bits.
_SIEVE_WORDS = 2**19


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a dimension without forcing a join strategy.

    Spark broadcasts the dimension if its measured size is small enough, and otherwise splits skewed
    partitions.
    """
    return rows.join(
        prepare_for_skew_join(dimension, on if isinstance(on, str) else on[0]), on, how
    )


def prepare_for_skew_join(dimension: DataFrame, key: str) -> DataFrame:
    """Prepare the small side of a join so that Spark can split the other side's skewed partitions.

    Skew join optimization requires both sides to come directly from a shuffle, which is not the case
    for a dimension that was just grouped by the join key. Recomputing the key column forces another
    shuffle, and costs nothing if the dimension is broadcast.
    """
    return dimension.withColumn(key, prevent_pushdown(col(key)))


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    at: str = "event_ts",
    how: str = "left",
) -> DataFrame:
    """Join each row to the dimension version in effect at its timestamp (point-in-time join).

    `versions` must contain the join key `on` and the effective dates (start inclusive, end exclusive).
    This is an equi-join on the key, so each row is compared only with its own key's versions, of which
    there is at most one per load.
    """
    versions = versions.withColumnsRenamed({on: "_key", START: "_from", END: "_until"})
    join_condition = (
        (col(on) == col("_key"))
        & (col("_from") <= col(at))
        & (isnull("_until") | (col(at) < col("_until")))
    )
    return rows.join(prepare_for_skew_join(versions, "_key"), join_condition, how).drop(
        "_key", "_from", "_until"
    )


def split_periods_by_version(
    periods: DataFrame, versions: DataFrame, on: str
) -> DataFrame:
    """Split periods at the version boundaries of the referenced key, and add each version's columns.

    Both sides must contain the join key `on` and the effective dates. The added columns are null before
    a key's first version, and for null or unmatched keys.
    """
    before_first_version = versions.groupBy(on).agg(F.min(START).alias(END))
    versions = versions.unionByName(before_first_version, allowMissingColumns=True)
    versions = versions.withColumnsRenamed({on: "_key", START: "_from", END: "_until"})
    start = greatest(START, "_from")
    end = least(END, "_until")
    join_condition = (col(on) == col("_key")) & (isnull(end) | (start < end))
    joined = periods.join(
        prepare_for_skew_join(versions, "_key"), join_condition, "left"
    )
    return joined.withColumns({START: start, END: end}).drop("_key", "_from", "_until")


def filter_new_rows(rows: DataFrame, existing: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose key is not yet in the much larger `existing` table.

    A plain anti-join would always shuffle that table. Filtering it with a semi-join first lets Spark
    broadcast a small batch's keys to the scan instead.
    """
    matched_keys = existing.select(*on).join(rows.select(*on), on, "left_semi")
    return rows.join(matched_keys, on, "left_anti")


def split_by_hash_filter(
    rows: DataFrame, key_hash: Column, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for `target_hashes`, without shuffling them.

    `target_hashes` has a single column of 64-bit hashes, which are broadcast as a bitmap of bounded size. The
    false positive rate grows with the number of hashes, so the possible matches still need exact processing.
    """

    def word_index(value: Column) -> Column:
        return shiftright(value, 6).bitwiseAND(_SIEVE_WORDS - 1)

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )

    target_hash = col(target_hashes.columns[0])
    bitmap = broadcast(
        target_hashes.groupBy(word_index(target_hash).alias("_word")).agg(
            bit_or(bit_mask(target_hash)).alias("_bits")
        )
    )
    is_set = (word_index(key_hash) == col("_word")) & (
        bit_mask(key_hash).bitwiseAND(col("_bits")) != 0
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )
