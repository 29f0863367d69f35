"""Graph algorithms implemented as iterative joins and aggregations, without collecting adjacency lists."""

from math import inf, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from gatehouse.operators.lookups import lookup
from gatehouse.operators.skew import find_skewed_key_hashes
from gatehouse.store.scratch import IterationCheckpointer, materialize

# Number of PageRank iterations to run as one query before truncating lineage and checking convergence.
_ITERATIONS_PER_CHECK = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge from `source` to `target` along with its reverse."""
    both_directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(inline(both_directions), *other_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with the smallest node ID in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which flatten even a long chain in a logarithmic number of iterations.
    """
    star_edges = edges.select("source", "target")
    checkpointer = IterationCheckpointer()
    previous_metrics = None
    while True:
        star_edges, metrics = checkpointer.store(
            _small_star(_large_star(star_edges)),
            edges=count("*"),
            checksum=bit_xor(xxhash64("source", "target")),
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    members = explode(array("source", "target")).alias("node")
    return star_edges.select(members, col("target").alias("component")).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank of each `node` with a relative error of at most `tolerance`.

    Solves score = 1 + damping * inflow and normalizes the scores to sum to 1, which is equivalent to
    redistributing the rank of dangling nodes uniformly. If no residual exceeds e, every score has a
    relative error of at most e; normalization can double that.

    People mostly return the way they came, so the graph is nearly symmetric. On such a graph, momentum
    (the second-order method of Golub and Varga, 1961) converges about three times as fast as plain
    iteration. It is disabled as soon as convergence falls below the rate that plain iteration
    guarantees. `edges` is read several times, so it should be materialized.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    # A zero-weight self-loop keeps each node in the result and gives it access to its previous scores.
    links = materialize(
        lookup(edges, out_weights, "source", "inner")
        .select(
            "source",
            "target",
            (damping * col("weight") / col("outflow")).alias("share"),
        )
        .unionByName(nodes.withColumns({"target": col("source"), "share": lit(0.0)}))
    )
    scores = nodes.withColumns(
        dict.fromkeys(["score", "last_score"], lit(1 / (1 - damping)))
    )
    has_skew = bool(find_skewed_key_hashes(links, ["source"]))
    momentum = 2 / (1 + sqrt(1 - damping**2)) - 1
    previous_residual = inf
    checkpointer = IterationCheckpointer()
    while True:
        scores, metrics = checkpointer.store(
            _iterate_page_rank(links, scores, momentum, has_skew),
            worst_miss=F.max("miss"),
            total_miss=F.sum("miss"),
            total=F.sum("last_score"),
        )
        if (metrics["worst_miss"] or 0) <= tolerance / (2 + tolerance):
            rank = col("last_score") / lit(metrics["total"])
            return scores.select(col("source").alias("node"), rank.alias("rank"))
        if metrics["total_miss"] > previous_residual * damping**_ITERATIONS_PER_CHECK:
            momentum = 0.0
        previous_residual = metrics["total_miss"]


def earliest_arrivals(
    contacts: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Traverse `contacts` (`source`, `target`, `at`) in time order from `sources` (`node`, `reached_at`).

    Contact times must strictly increase along a path. Returns each node reachable within `max_hops`
    contacts, with the minimum `hops` and the earliest `reached_at`. Only nodes whose arrival time
    improved in the previous iteration are expanded.
    """
    checkpointer = IterationCheckpointer()
    reached, _ = checkpointer.store(
        sources.withColumns({"hops": lit(0), "improved_by": lit(0)})
    )
    for hop in range(1, max_hops + 1):
        frontier = reached.where(col("improved_by") == hop - 1)
        frontier = frontier.select(col("node").alias("source"), "reached_at")
        arrivals = (
            contacts.join(frontier, "source")
            .where(col("at") > col("reached_at"))
            .select(col("target").alias("node"), col("at").alias("reached_at"))
            .withColumns({"hops": lit(hop), "improved_by": lit(hop)})
        )
        reached, _ = checkpointer.store(
            reached.unionByName(arrivals)
            .groupBy("node")
            .agg(
                F.min("hops").alias("hops"),
                F.min(struct("reached_at", "improved_by")).alias("best"),
            )
            .select("node", "hops", "best.*")
        )
    return reached.drop("improved_by")


def _iterate_page_rank(
    links: DataFrame, scores: DataFrame, momentum: float, has_skew: bool
) -> DataFrame:
    """Run one batch of PageRank iterations. `miss` is the absolute residual of `last_score`."""
    is_self_loop = col("source") == col("target")
    new_score = 1 + F.sum(col("share") * col("score"))
    current_score, previous_score = (
        F.max(when(is_self_loop, col(name))) for name in ("score", "last_score")
    )
    aggregations = [
        (new_score + momentum * (new_score - previous_score)).alias("score"),
        current_score.alias("last_score"),
        F.abs(new_score - current_score).alias("miss"),
    ]
    for _ in range(_ITERATIONS_PER_CHECK):
        # Unless skewed keys must be split, the scores keep their partitioning and an iteration is one shuffle.
        scores = scores.hint("shuffle_hash")
        contributions = (
            lookup(links, scores, "source", "inner")
            if has_skew
            else links.join(scores, "source")
        )
        scores = (
            contributions.groupBy("target")
            .agg(*aggregations)
            .withColumnRenamed("target", "source")
        )
    return scores


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        least(F.min("target"), "source").alias("least")
    )
    return lookup(edges, min_neighbours, "source", "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(symmetrize_edges(edges))
        .where(col("target") > col("source"))
        .select(col("target").alias("source"), col("least").alias("target"))
        .distinct()
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(descending_edges)
        .select(explode(array("source", "target")).alias("node"), "least")
        .where(col("node") != col("least"))
        .toDF("source", "target")
        .distinct()
    )
