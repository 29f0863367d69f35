"""An interval self-join whose cost scales with the number of overlaps rather than all pairs in a group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from gatehouse.operators.lookups import lookup

# Grid cells with more intervals than this are salted across multiple join keys.
CELL_SKEW_THRESHOLD = 500


def find_overlapping_pairs(
    intervals: DataFrame,
    key: str,
    id_column: str,
    start: str,
    end: str,
    skew_threshold: int = CELL_SKEW_THRESHOLD,
) -> DataFrame:
    """Return each pair of rows with the same `key` whose closed integer intervals overlap, exactly once.

    The rows are returned as structs `earlier` and `later`, ordered by `start` and then by the unique
    `id_column`. An interval that ends before it starts is treated as empty.

    Two intervals overlap if the later one starts inside the earlier one. Each interval is indexed by
    the few cells it covers on a grid whose cell size is close to the interval's length. Each start
    point then probes one cell in every grid used by its key.
    """
    half_length = shiftright(end, 1) - shiftright(start, 1)
    valid_intervals = intervals.where(col(start) <= col(end)).select(
        key,
        struct(*intervals.columns).alias("row"),
        length(F.bin(half_length)).alias("grid"),
    )
    cell_keys = [key, "grid", "cell"]
    indexed_intervals = valid_intervals.withColumn(
        "cell", explode(sequence(_grid_cell(start), _grid_cell(end)))
    )
    salt_counts = indexed_intervals.groupBy(*cell_keys).agg(
        ceil(count("*") / skew_threshold).alias("pieces")
    )
    earlier = lookup(indexed_intervals, salt_counts, cell_keys, "inner").select(
        *cell_keys,
        pmod(xxhash64(col("row")[id_column]), "pieces").alias("piece"),
        col("row").alias("earlier"),
    )
    probes = lookup(
        valid_intervals.drop("grid"),
        valid_intervals.select(key, "grid").distinct(),
        key,
        "inner",
    )
    later = lookup(
        probes.withColumn("cell", _grid_cell(start)), salt_counts, cell_keys, "inner"
    ).select(
        *cell_keys,
        explode(sequence(lit(0), col("pieces") - 1)).alias("piece"),
        col("row").alias("later"),
    )
    first, second = col("earlier"), col("later")
    is_after = (second[start] > first[start]) | (
        (second[start] == first[start]) & (second[id_column] > first[id_column])
    )
    return (
        earlier.join(later, [*cell_keys, "piece"])
        .where(is_after & (second[start] <= first[end]))
        .select(key, "earlier", "later")
    )


def _grid_cell(bound: str) -> Column:
    return call_function("shiftright", col("row")[bound], col("grid"))
