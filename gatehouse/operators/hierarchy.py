"""Operators for `node`/`parent` hierarchies, which may be deep or contain orphans and cycles.

All three traversals use pointer doubling, so a depth of d takes about log2(d) joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from gatehouse.operators.lookups import lookup
from gatehouse.store.scratch import IterationCheckpointer


def paths_to_root(nodes: DataFrame) -> DataFrame:
    """Return each node's `status` and the `path` from its topmost ancestor down to the node.

    The status is 'rooted' if the parent chain ends at a null parent, 'orphaned' if it ends at an
    unknown parent, and 'looped' if it enters a cycle. The path is null for 'looped' nodes.
    """
    checkpointer = IterationCheckpointer()
    state, _ = checkpointer.store(
        nodes.select(
            "node",
            col("parent").alias("ahead"),
            array("node").alias("path"),
            when(isnull("parent"), "rooted").alias("status"),
        )
    )
    has_ancestor = isnotnull("above")
    status = when(has_ancestor, col("above.status")).otherwise(
        coalesce("status", lit("orphaned"))
    )
    path = when(has_ancestor, concat("above.path", "path")).otherwise(col("path"))
    unresolved_count = None
    while unresolved_count != 0:
        next_state = _join_current_ancestor(state).select(
            "node", "above.ahead", path.alias("path"), status.alias("status")
        )
        state, metrics = checkpointer.store(next_state, walking=count("ahead"))
        # Depths are contiguous, so if an iteration resolves no paths, all remaining ones lead into cycles.
        if metrics["walking"] == unresolved_count:
            break
        unresolved_count = metrics["walking"]
    return state.select(
        "node",
        coalesce("status", lit("looped")).alias("status"),
        when(isnotnull("status"), col("path")).alias("path"),
    )


def subtree_totals(nodes: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Add `subtree_<amount>`, the sum of a non-null integer column over each node and its descendants.

    At stride s, each node holds the totals of all nodes fewer than s levels below it and propagates
    them to its ancestor s levels up. No ancestor list is built, so space does not grow with depth.
    The subtree of a node on a cycle includes the entire cycle and all of its descendants.
    """
    own_amounts = struct(
        *(col(name).cast("decimal(38,0)").alias(name) for name in amount_columns)
    )
    checkpointer = IterationCheckpointer()
    state, _ = checkpointer.store(
        nodes.select(
            "node",
            col("parent").alias("ahead"),
            col("node").alias("least"),
            own_amounts.alias("own"),
        ).withColumn("total", col("own"))
    )
    previous_reached_count = None
    while True:
        state, metrics = checkpointer.store(
            _propagate_totals(state, amount_columns),
            reached=count_if("reached"),
            lowered=count_if("lowered"),
        )
        # Once doubling the stride no longer shrinks the set of reached nodes, those nodes are on cycles.
        if (
            metrics["reached"] in (0, previous_reached_count)
            and metrics["lowered"] == 0
        ):
            break
        previous_reached_count = metrics["reached"]
    cycle_totals = state.groupBy("loop").agg(
        _sums("own", amount_columns).alias("loop_total")
    )
    total = when(col("reached"), col("loop_total")).otherwise(col("total"))
    return lookup(state, cycle_totals, "loop").select(
        "node",
        *(col("own")[name].cast("bigint").alias(name) for name in amount_columns),
        *(
            total[name].cast("bigint").alias(f"subtree_{name}")
            for name in amount_columns
        ),
    )


def ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure as (`node`, `ancestor`) pairs, including each node paired with itself."""
    pairs = nodes.select(
        "node", explode(array_compact(array("node", "parent"))).alias("ancestor")
    )
    checkpointer = IterationCheckpointer()
    previous_size = None
    while True:
        next_hops = pairs.toDF("via", "ancestor")
        extended_pairs = (
            lookup(pairs.toDF("node", "via"), next_hops, "via", "inner")
            .drop("via")
            .distinct()
        )
        pairs, metrics = checkpointer.store(extended_pairs, size=count("*"))
        if metrics["size"] == previous_size:
            return pairs
        previous_size = metrics["size"]


def _join_current_ancestor(state: DataFrame) -> DataFrame:
    """Add `above`, a struct holding the row of the ancestor that each node currently points to."""
    ancestor_rows = state.select(
        col("node").alias("ahead"), struct(*state.columns).alias("above")
    )
    return lookup(state, ancestor_rows, "ahead")


def _propagate_totals(state: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Propagate totals to the current ancestors and double the stride.

    `least` tracks the smallest node visited so far, which eventually becomes the cycle ID.
    """
    incoming_totals = state.groupBy(col("ahead").alias("node")).agg(
        _sums("total", amount_columns).alias("handed")
    )
    total = struct(
        *(
            (col("total")[name] + zeroifnull(col("handed")[name])).alias(name)
            for name in amount_columns
        )
    )
    return (
        _join_current_ancestor(state.select("node", "ahead", "least", "own", "total"))
        .join(incoming_totals, "node", "left")
        .select(
            "node",
            "above.ahead",
            least("least", "above.least").alias("least"),
            "own",
            total.alias("total"),
            col("above.least").alias("loop"),
            isnotnull("handed").alias("reached"),
            (col("above.least") < col("least")).alias("lowered"),
        )
    )


def _sums(struct_column: str, amount_columns: Sequence[str]) -> Column:
    return struct(
        *(F.sum(col(struct_column)[name]).alias(name) for name in amount_columns)
    )
