"""Cluster cards by entry time to find working patterns such as office hours, night shifts or weekends."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
)

from gatehouse.functions.codes import is_entry
from gatehouse.functions.times import is_weekend, utc_date, utc_hour
from gatehouse.operators.passages import granted_passages
from gatehouse.schemas import TableLayout
from gatehouse.session import cached, run_concurrently
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize_and_measure
from gatehouse.store.warehouse import Warehouse

MIN_ENTRIES = 10
PROFILE_LENGTH = 7

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)

CLUSTER_CENTRES = TableLayout(
    "models",
    "card_clusters",
    {"cluster_no": "int", "cards": "bigint", "centre": "array<double>"},
)


def build_entry_profiles(raw_passages: DataFrame) -> DataFrame:
    """Compute the share of entries per four-hour bucket and on weekends for each card with enough entries."""
    hour = utc_hour("event_ts")
    conditions = [
        *(hour.between(start, start + 3) for start in range(0, 24, 4)),
        is_weekend(utc_date("event_ts")),
    ]
    shares = (count_if(condition) / count("*") for condition in conditions)
    return (
        granted_passages(raw_passages.where(is_entry()))
        .groupBy("dm_passcard_key")
        .agg(count("*").alias("entries"), array(*shares).alias("profile"))
        .where(col("entries") >= MIN_ENTRIES)
    )


def card_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_clusters: int = 5,
    partitions: int = 8,
) -> DataFrame:
    """Cluster cards by profile, store the centres, and return each card's distance to its cluster centre.

    The fit runs in `partitions` tasks. For a fixed value, results are reproducible on any Spark cluster.
    """
    profiles, metrics = materialize_and_measure(
        build_entry_profiles(InputTables(spark, data_dir).passages()), cards=count("*")
    )
    num_cards = metrics["cards"]
    centres = (
        _fit_k_means(profiles, num_cards, num_clusters, partitions)
        if num_cards
        else [[0.0] * PROFILE_LENGTH]
    )
    distances = array(*(_distance_to(lit(centre)) for centre in centres))
    clustered = profiles.withColumn(
        "cluster_no", (array_position(distances, array_min(distances)) - 1).cast("int")
    )

    centres_table = Warehouse.at(spark, warehouse_dir).table(CLUSTER_CENTRES)
    # Cast to decimal so the sum does not depend on row order.
    means = (
        avg(col("profile")[i].cast("decimal(16,15)")) for i in range(PROFILE_LENGTH)
    )
    centres_table.overwrite(
        clustered.groupBy("cluster_no").agg(
            count("*").alias("cards"), array(*means).alias("centre")
        )
    )
    return clustered.join(centres_table.read(), "cluster_no").select(
        *clustered.columns, _distance_to(col("centre")).alias("distance")
    )


def _fit_k_means(
    profiles: DataFrame, num_cards: int, num_clusters: int, partitions: int
) -> list[list[float]]:
    """Fit k-means once per seed and return the centres of the lowest-cost model.

    Initial centres are sampled per partition, so the cards are first repartitioned and sorted to make
    the result depend only on the data, not on the Spark cluster or the input file layout.
    """
    features = (
        profiles.repartition(partitions, "dm_passcard_key")
        .sortWithinPartitions("dm_passcard_key")
        .select(array_to_vector("profile").alias("features"))
    )
    with cached(features):
        fit_jobs = (
            partial(KMeans(k=num_clusters, seed=seed, tol=1e-3).fit, features)
            for seed in SEEDS
        )
        models = run_concurrently(profiles.sparkSession, *fit_jobs)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_cards, 9)
    )
    return sorted(
        [round(float(value), 9) for value in centre]
        for centre in best_model.clusterCenters()
    )


def _distance_to(centre: Column) -> Column:
    return sqrt(
        sum((col("profile")[i] - centre[i]) ** 2 for i in range(PROFILE_LENGTH))
    )
