"""Tests that sharding gives exact shard sizes, shuffles uniformly and is independent of input partitioning."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from gatehouse.llm import sharding
from gatehouse.llm.sharding import (
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    shuffle_table_into_shards,
)
from tests.llm.support import with_clashing_columns
from tests.support import get_query_plan, rows_of


def test_allocation_matrix_matches_uniform_permutation_distribution():
    input_sizes = np.array([2, 0, 1, 3])
    output_sizes = np.array([3, 2, 1])
    n_trials = 3000
    matrices = np.array(
        [
            [
                sample_allocation_row(input_sizes, output_sizes, partition, seed)
                for partition in range(4)
            ]
            for seed in range(n_trials)
        ]
    )
    assert (matrices.sum(axis=1) == output_sizes).all() and (
        matrices.sum(axis=2) == input_sizes
    ).all()
    for partition, size in enumerate(input_sizes):
        for row, observed_count in Counter(map(tuple, matrices[:, partition])).items():
            expected_probability = np.prod(list(map(comb, output_sizes, row))) / comb(
                6, size
            )
            assert observed_count / n_trials == pytest.approx(
                expected_probability, abs=0.03
            )


def test_hypergeometric_samples_have_expected_mean_and_variance_for_large_population():
    random = np.random.default_rng(0)
    population = np.array([3 * 10**11, 7 * 10**11])
    n_draws = 5 * 10**11
    samples = np.array(
        [sample_hypergeometric(random, population, n_draws) for _ in range(2000)]
    )
    z_scores = (samples[:, 0] - 0.3 * n_draws) / np.sqrt(n_draws * 0.3 * 0.7 * 0.5)
    assert (samples.sum(axis=1) == n_draws).all()
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.07)


@pytest.mark.parametrize(("n_rows", "n_shards"), [(10_007, 24), (5, 24), (300, 1)])
def test_every_row_gets_one_slot_and_shard_sizes_differ_by_at_most_one(
    spark, n_rows, n_shards
):
    sharded = shuffle_into_shards(
        spark.range(n_rows).toDF("doc_id"), n_shards
    ).toArrow()
    assert rows_of(sharded, "doc_id") == [(doc_id,) for doc_id in range(n_rows)]
    assert rows_of(sharded, "slot", "shard") == [
        divmod(i, n_shards) for i in range(n_rows)
    ]


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(6000).select((col("id") / 3).cast("bigint").alias("doc_id"), "id")
    assignments = rows_of(shuffle_into_shards(df, 6), "id", "shard", "slot")
    assert assignments == rows_of(
        shuffle_into_shards(df.repartition(5), 6), "id", "shard", "slot"
    )
    assert assignments != rows_of(
        shuffle_into_shards(df, 6, seed=1), "id", "shard", "slot"
    )
    ids, shards, slots = np.array(assignments).T
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 6, abs=0.02)


def test_single_shard_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharded_df = shuffle_into_shards(session.range(40_000).toDF("doc_id"), 1)
    partition_sizes = Counter(
        rows_of(sharded_df.withColumn("task", spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) < 10_000


def test_preserves_edge_case_values_and_overwrites_conflicting_columns(
    odd_docs, no_docs
):
    sharded = shuffle_into_shards(odd_docs, 3).toArrow()
    assert sorted(sharded.column_names) == sorted(odd_docs.columns)
    assert rows_of(sharded, "doc_id", "text", "part", "a.b") == rows_of(
        odd_docs, "doc_id", "text", "part", "a.b"
    )
    assert rows_of(sharded, "slot", "shard") == [
        divmod(i, 3) for i in range(odd_docs.count())
    ]
    assert shuffle_into_shards(no_docs, 3).toArrow().num_rows == 0


@pytest.mark.parametrize("copies", [False, True], ids=["no id", "one row"])
def test_skewed_key_is_spread_across_buckets(spark, monkeypatch, copies):
    id_col = col("id")
    is_hot_key = col("id") % 3 == 0
    text_col = when(is_hot_key & lit(copies), "the same").otherwise(
        id_col.cast("string")
    )
    df = spark.range(9000).select(
        when(~is_hot_key, id_col).alias("doc_id"), text_col.alias("text")
    )
    df = df.withColumn("tags", create_map(lit("a"), lit(1)))
    get_bucket_sizes = sharding._pile_sizes
    recorded_sizes = []
    monkeypatch.setattr(
        sharding,
        "_pile_sizes",
        lambda runs: recorded_sizes.append(get_bucket_sizes(runs))
        or recorded_sizes[-1],
    )
    sharded = shuffle_into_shards(df, 4).toArrow()
    assert (
        max(recorded_sizes[0].values()) >= 3000
        and max(recorded_sizes[-1].values()) < 500
    )
    assert rows_of(sharded, *df.columns) == rows_of(df)
    assert rows_of(sharded, "slot", "shard") == [divmod(i, 4) for i in range(9000)]
    assert rows_of(sharded) == rows_of(shuffle_into_shards(df.repartition(3), 4))


def test_table_shuffle_uses_one_exchange_and_is_independent_of_file_splits(
    spark, tmp_path
):
    path = str(tmp_path / "the table")
    spark.range(6001, numPartitions=3).write.option("parquet.block.size", 2048).parquet(
        path
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    sharded_df = shuffle_table_into_shards(spark, path, 6)
    assert get_query_plan(sharded_df).split("\n\n")[0].count("Exchange") == 1
    assignments = rows_of(sharded_df)
    assert assignments == rows_of(
        shuffle_table_into_shards(small_split_session, path, 6)
    )
    assert assignments != rows_of(shuffle_table_into_shards(spark, path, 6, seed=1))
    ids, shards, slots = np.array(assignments).T
    assert ids.tolist() == sorted(6 * slots + shards) == list(range(6001))
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 6, abs=0.02)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_table_shuffle_handles_edge_case_and_empty_input(
    spark, tmp_path, request, table
):
    df = with_clashing_columns(
        request.getfixturevalue(table).select(
            "doc_id", "text", lit(7).alias("_metadata")
        )
    )
    df.write.parquet(path := str(tmp_path / "table"))
    sharded = shuffle_table_into_shards(spark, path, 3).toArrow()
    assert sorted(sharded.column_names) == sorted(df.columns)
    assert rows_of(sharded, "doc_id", "text", "_metadata") == rows_of(
        df, "doc_id", "text", "_metadata"
    )
    assert rows_of(sharded, "slot", "shard") == [
        divmod(i, 3) for i in range(df.count())
    ]
