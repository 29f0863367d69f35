"""Exact frequent itemset mining for pairs and triples, robust to baskets that contain nearly every item.

Itemsets are counted level by level, as in Apriori: pairs from frequent items, triples from frequent
pairs. Even so, one very wide basket, such as a guard's card, could generate a cubic number of
candidates. For each item, the `min_support - 1` widest of the wide baskets are therefore deferred,
meaning excluded from candidate generation. They are too few to make an itemset frequent, so every
frequent itemset is still generated by another basket. Their support is added to the candidates
afterwards, so all counts are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from gatehouse.operators.lookups import lookup
from gatehouse.store.scratch import materialize, materialize_and_measure

WIDE_BASKET_THRESHOLD = 64


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, wide_basket: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the sorted `items` of every pair and triple that appears in at least `min_support` baskets.

    `baskets` must contain distinct (`basket`, `item`) rows. `support` is the number of baskets
    containing the whole itemset, and `item_support` is the support of its most frequent item.
    `wide_basket` only affects performance.
    """
    baskets = materialize(baskets)
    item_counts = baskets.groupBy("item").agg(count("*").alias("item_support"))
    item_counts = item_counts.where(col("item_support") >= min_support)
    baskets, metrics = materialize_and_measure(
        _mark_deferred(
            lookup(baskets, item_counts, "item", "inner"), min_support, wide_basket
        ),
        deferred=count_if("deferred"),
    )

    def select_frequent(occurrences: DataFrame, *item_columns: str) -> DataFrame:
        candidates = occurrences.groupBy(*item_columns).agg(
            count("*").alias("support"), F.max("item_support").alias("item_support")
        )
        candidates = candidates.select(
            array(*item_columns).alias("items"), "support", "item_support"
        )
        if metrics["deferred"]:
            candidates = _add_deferred_support(materialize(candidates), baskets)
        return candidates.where(col("support") >= min_support)

    pair_occurrences = _pair_occurrences(baskets.where(~col("deferred")))
    pairs = materialize(select_frequent(pair_occurrences, "a", "b"))
    pair_items = pairs.select(col("items")[0].alias("a"), col("items")[1].alias("b"))
    frequent_occurrences = materialize(
        pair_occurrences.join(pair_items, ["a", "b"], "left_semi")
    )
    # This join multiplies rows, so force a shuffle for parallelism even when its input is small.
    third_items = frequent_occurrences.select(
        "basket",
        "a",
        _explode_salts(),
        col("b").alias("c"),
        col("item_support").alias("other"),
    )
    triple_occurrences = (
        frequent_occurrences.select("*", _item_salt("b"))
        .join(third_items.hint("merge"), ["basket", "a", "piece"])
        .join(pair_items.toDF("b", "c"), ["b", "c"], "left_semi")
        .withColumn("item_support", greatest("item_support", "other"))
    )
    return pairs.unionByName(
        select_frequent(triple_occurrences.where(col("b") < col("c")), "a", "b", "c")
    )


def _mark_deferred(baskets: DataFrame, min_support: int, wide_basket: int) -> DataFrame:
    """Add the `deferred` flag and `pieces`, the number of salt buckets for each basket."""
    salt_counts = baskets.groupBy("basket").agg(
        ceil(count("*") / wide_basket).alias("pieces")
    )
    with_salt_counts = lookup(baskets, salt_counts, "basket", "inner")
    width_window = Window.partitionBy("item").orderBy(desc("pieces"), "basket")
    deferred = (
        with_salt_counts.where(col("pieces") > 1)
        .withColumn("place", row_number().over(width_window))
        .where(col("place") < min_support)
        .select("basket", "item", lit(True).alias("deferred"))
    )
    return with_salt_counts.join(deferred, ["basket", "item"], "left").fillna(
        {"deferred": False}
    )


def _item_salt(item_column: str) -> Column:
    return pmod(xxhash64(item_column), "pieces").alias("piece")


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("pieces") - 1)).alias("piece")


def _pair_occurrences(baskets: DataFrame) -> DataFrame:
    left = baskets.select(
        "basket", "pieces", _item_salt("item"), col("item").alias("a"), "item_support"
    )
    right = baskets.select(
        "basket",
        _explode_salts(),
        col("item").alias("b"),
        col("item_support").alias("other"),
    )
    return (
        left.join(right, ["basket", "piece"])
        .where(col("a") < col("b"))
        .select(
            "basket",
            "pieces",
            "a",
            "b",
            greatest("item_support", "other").alias("item_support"),
        )
    )


def _add_deferred_support(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add support from baskets that contain a candidate itemset but were deferred for one of its items."""
    exploded_item = explode("items").alias("item")
    deferred_baskets = (
        candidates.select("items", exploded_item)
        .join(baskets.where("deferred").select("item", "basket"), "item")
        .select("items", "basket")
        .distinct()
    )
    supporting_baskets = (
        deferred_baskets.select("items", "basket", exploded_item)
        .join(baskets.where(col("pieces") > 1), ["basket", "item"], "left_semi")
        .groupBy("items", "basket")
        .count()
        .where(col("count") == size("items"))
    )
    deferred_support = supporting_baskets.groupBy("items").agg(
        count("*").alias("extra")
    )
    return (
        candidates.join(deferred_support, "items", "left")
        .withColumn("support", col("support") + zeroifnull("extra"))
        .drop("extra")
    )
