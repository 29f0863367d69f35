"""Uniform shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2003).

Matrix entry (i, j) is the number of rows that input chunk i sends to output cell j. The matrix is sampled from
the distribution induced by a uniform permutation of all rows. Each chunk permutes its rows and distributes them
according to its matrix row, and each cell permutes the rows it receives. A cell is a contiguous slot range within
one shard, so no task holds an entire shard.

There are roughly sqrt(n_rows) chunks and as many cells. The full matrix is never materialized: each task samples
only the matrix rows it needs.

Assignments must be deterministic across task retries, so chunks are independent of Spark partitions. Rows are
indexed within buckets (the `pile` column), and a chunk is a contiguous range of the concatenated buckets. For a
stored table, each file is already a bucket, so rows are shuffled only once. Computed DataFrames have no stable
row order and are hash-bucketed first.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

# A hash bucket is considered skewed if it exceeds this multiple of its expected row count.
_SKEW_THRESHOLD = 4


def shuffle_table_into_shards(
    spark: SparkSession, path: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Read a Parquet table and assign each row a zero-based `shard` and a `slot`, contiguous from 0 per shard.

    Existing columns with those names are replaced. Shard sizes differ by at most one, with larger shards first.
    Every row gets its own slot, including duplicates and rows with nulls; empty input gives empty output. The
    result is determined by the seed and the file and row order, regardless of input splits or row contents.
    """
    table = spark.read.parquet(path)
    metadata = table.metadataColumn("_metadata")
    bucket = xxhash64(metadata["file_path"])
    sizes = {
        key: size
        for _, key, size in sorted(
            table.groupBy(metadata["file_path"], bucket).count().collect()
        )
    }
    rows = table.drop("shard", "slot")
    bucketed = rows.select("*", bucket, metadata["row_index"]).toDF(
        *_column_aliases(rows), "pile", "index"
    )
    return _assign_shard_slots(bucketed, sizes, n_shards, seed).toDF(
        *rows.columns, "shard", "slot"
    )


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Shard any DataFrame like `shuffle_table_into_shards`, independently of its row order and partitioning.

    This costs one extra shuffle. Rows are bucketed by `key`, so computing bucket sizes reads only that column.
    Buckets skewed by hot or null keys are redistributed by hashing all columns, with duplicate rows salted in runs.
    """
    rows = rows.drop("shard", "slot")
    cols = _column_aliases(rows)
    n_buckets = isqrt(rows.count()) + 1
    # Hash all columns so that only indistinguishable rows tie in the sort order.
    row_hash = xxhash64(
        lit(seed), *(col(name).cast("string") for name in cols), *map(isnull, cols)
    )
    runs = rows.select("*", pmod(xxhash64(key, lit(seed)), n_buckets), lit(1)).toDF(
        *cols, "pile", "copies"
    )
    sizes = _pile_sizes(runs)
    if skewed_buckets := [
        bucket for bucket, size in sizes.items() if size > _SKEW_THRESHOLD * n_buckets
    ]:
        skewed = col("pile").isin(skewed_buckets)
        runs = runs.where(~skewed).union(
            _assign_salted_buckets(
                runs.where(skewed).select(*cols), row_hash, n_buckets
            )
        )
        sizes = _pile_sizes(runs)

    window = (
        Window.partitionBy("pile")
        .orderBy(row_hash)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    indices = explode(sequence(col("end") - col("copies"), col("end") - 1))
    bucketed = runs.withColumn("end", F.sum("copies").over(window)).select(
        *cols, "pile", indices.alias("index")
    )
    return _assign_shard_slots(bucketed, sizes, n_shards, seed).toDF(
        *rows.columns, "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled rows to a new Parquet table partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def cells(
    n_rows: int, n_shards: int, cells_per_shard: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard, starting slot and size of each cell."""
    sizes = np.stack(
        [_even_split(size, cells_per_shard) for size in _even_split(n_rows, n_shards)]
    )
    starts = sizes.cumsum(axis=1) - sizes
    return (
        np.repeat(np.arange(n_shards, dtype=np.int32), cells_per_shard),
        starts.ravel(),
        sizes.ravel(),
    )


def sample_allocation_row(
    chunk_sizes: np.ndarray, cell_sizes: np.ndarray, chunk: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one chunk sends to each cell.

    Repeatedly bisects the chunk range, splitting cell capacity between the halves, until only `chunk` remains.
    Each split is seeded by its range, so all tasks sample the same matrix.
    """
    start = 0
    end = len(chunk_sizes)
    capacity = cell_sizes
    while end - start > 1:
        mid = (start + end) // 2
        rng = np.random.default_rng([seed % 2**64, start, end])
        left_counts = sample_hypergeometric(rng, capacity, chunk_sizes[start:mid].sum())
        start, end, capacity = (
            (start, mid, left_counts)
            if chunk < mid
            else (mid, end, capacity - left_counts)
        )
    return capacity


def sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw `n_draws` items without replacement and return the count per category.

    NumPy's multivariate hypergeometric sampler is limited to a population of one billion. This one selects every
    item with equal probability, then corrects any surplus or shortfall the same way until the count is exact.
    Every step treats items symmetrically, so all subsets of that size are equally likely. Each iteration reduces
    the error to roughly its square root.
    """
    counts = np.zeros_like(category_sizes)
    while shortfall := n_draws - counts.sum():
        candidates = category_sizes - counts if shortfall > 0 else counts
        counts = counts + np.sign(shortfall) * rng.binomial(
            candidates, abs(shortfall) / candidates.sum()
        )
    return counts


def _assign_shard_slots(
    bucketed: DataFrame, bucket_sizes: dict[int, int], n_shards: int, seed: int
) -> DataFrame:
    """Replace the `pile` and `index` columns with `shard` and `slot`. `bucket_sizes` defines the bucket order."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    bucket_ids = np.fromiter(bucket_sizes, np.int64)
    sizes = np.fromiter(bucket_sizes.values(), np.int64)
    sort_order = np.argsort(bucket_ids)
    bucket_starts = sizes.cumsum() - sizes
    n_rows = int(sizes.sum())
    rows_per_chunk = isqrt(n_rows) + 1
    chunk_sizes = np.minimum(
        n_rows - np.arange(0, n_rows, rows_per_chunk), rows_per_chunk
    )
    cell_shards, cell_starts, cell_sizes = cells(
        n_rows, n_shards, -(-rows_per_chunk // n_shards)
    )

    def sample_destinations(chunk: int) -> np.ndarray:
        cell_ids = np.repeat(
            np.arange(len(cell_sizes)),
            sample_allocation_row(chunk_sizes, cell_sizes, chunk, seed),
        )
        return np.random.default_rng([seed % 2**64, chunk, chunk + 1]).permutation(
            cell_ids
        )

    @arrow_udf("position bigint, shard int, start bigint")
    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Cache only the latest chunk: its rows arrive consecutively but may span many batches.
        get_destinations = lru_cache(1)(sample_destinations)
        for buckets, indices in (map(np.asarray, batch) for batch in batches):
            positions = (
                bucket_starts[
                    sort_order[np.searchsorted(bucket_ids, buckets, sorter=sort_order)]
                ]
                + indices
            )
            chunks, offsets = np.divmod(positions, rows_per_chunk)
            cell_ids = np.zeros(len(chunks), np.int64)
            for chunk in np.unique(chunks).tolist():
                cell_ids[chunks == chunk] = get_destinations(chunk)[
                    offsets[chunks == chunk]
                ]
            arrays = [positions, cell_shards[cell_ids], cell_starts[cell_ids]]
            yield pa.StructArray.from_arrays(arrays, ["position", "shard", "start"])

    cell_window = Window.partitionBy("shard", "start").orderBy(
        xxhash64(lit(seed), "position"), "position"
    )
    return (
        bucketed.withColumn("dealt", assign_cells("pile", "index"))
        .select("*", "dealt.*")
        .withColumn("slot", col("start") + row_number().over(cell_window) - 1)
        .drop("pile", "index", "dealt", "position", "start")
    )


def _column_aliases(rows: DataFrame) -> list[str]:
    """Return temporary aliases for the input columns to avoid collisions with internal column names."""
    return [f"field{i}" for i in range(len(rows.columns))]


def _pile_sizes(runs: DataFrame) -> dict[int, int]:
    return dict(sorted(runs.groupBy("pile").agg(F.sum("copies")).collect()))


def _assign_salted_buckets(
    rows: DataFrame, row_hash: Column, n_buckets: int
) -> DataFrame:
    """Pre-aggregate duplicate rows before the shuffle, then assign a bucket to each run of up to `n_buckets` copies."""
    count, salt = col("count"), col("first")
    return (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), count - 1, lit(n_buckets))))
        .select(
            *rows.columns,
            pmod(xxhash64(row_hash, salt), n_buckets),
            least(count - salt, lit(n_buckets)),
        )
    )


def _even_split(total: int, n_splits: int) -> np.ndarray:
    return total // n_splits + (np.arange(n_splits) < total % n_splits)
