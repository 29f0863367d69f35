"""Exact Jaccard similarity self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical shingle sets and prune sets that provably have no match.
2. Partition similar sets into groups of bounded size and store each group's token union.
3. Generate candidate group pairs from the matrix columns of the rarest tokens.
4. Use each query's overlap with a candidate group's union as an upper bound on its similarity to any member.
   Only groups that pass this filter are unpacked and verified exactly.

A token is the 64-bit hash of a shingle. Candidates are never sampled or capped. A large cluster of near-duplicates
(a `family`) is split across many groups, whose pairs are processed by separate tasks. Counting its links is still
quadratic in its size, although individual links are not materialized as rows. When only components are needed, the
cluster is first connected using a few comparisons per group, and then compared only with sets outside it.
"""

from contextlib import ExitStack
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gatehouse.functions.parsing import prevent_pushdown
from gatehouse.llm.ragged import Ragged, ngram_hashes
from gatehouse.llm.texts import WHITE_SPACE, Words, map_texts
from gatehouse.llm.token_groups import LINKS_SCHEMA, PACKED_SCHEMA, pack, search
from gatehouse.operators.graphs import connected_components
from gatehouse.operators.lookups import lookup
from gatehouse.session import configure_session, with_settings
from gatehouse.store.scratch import materialize, temporary_table
from gatehouse.store.tables import empty_dataframe

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target maximums for the sets and tokens in a group. Groups of large sets reach the token limit first.
SETS_PER_GROUP = 256
_TOKENS_PER_GROUP = 1 << 18

# Anchors spanning more than this many groups are treated as skewed and checked for large clusters.
_SKEW_THRESHOLD_GROUPS = 4

# Tokens below this value (a third of the hash space) are counted across the corpus to prune sets with no match.
_PREFILTER_HASH_CUTOFF = -(2**63) // 3

_SPARK_CONF = {
    # Each step is materialized to a table, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because several copies of each batch of texts or sets are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = SETS_PER_GROUP,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set contains its distinct shingles of
    `shingle_words` words; a shorter document forms a single shingle. Two documents are linked when their Jaccard
    similarity is at least `threshold`, compared using integer arithmetic. A component's id is its minimum `doc_id`.

    Null or blank text has no shingles and forms its own component. Rows with a null id have no links and no
    component. Repeated rows count as ordinary duplicates, and two texts with the same minimum id belong to the
    same component. Input columns other than `doc_id` and `text` are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    share = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")

    with with_settings(
        configure_session(docs.sparkSession), _SPARK_CONF
    ), ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(rows, "jaccard"))

        # Add a surrogate key because `doc_id` may be null or duplicated. Materializing it keeps the values stable.
        keyed_sets = _with_shingle_sets(docs, shingle_words, screened=True).withColumn(
            "row_id", monotonically_increasing_id()
        )
        with temporary_table(keyed_sets, "screen") as prefilter_sets:
            set_metadata = checkpoint(prefilter_sets.drop("tokens"))
            candidates = checkpoint(
                _find_candidate_sets(_filter_searchable(prefilter_sets), share)
            )
        sets = checkpoint(_build_full_sets(docs, candidates, shingle_words))
        ranked_sets = checkpoint(_rank_set_tokens(sets, share))
        large_components = empty_dataframe(
            docs.sparkSession, {"node": "bigint", "family": "bigint"}
        )
        if (
            not count_links
            and not (
                skewed_anchors := _find_skewed_anchors(ranked_sets, group_sets)
            ).isEmpty()
        ):
            skewed_groups = checkpoint(
                _build_groups(
                    lookup(ranked_sets, skewed_anchors, "anchor", "left_semi"),
                    large_components,
                    group_sets,
                )
            )
            large_components = checkpoint(
                _find_large_components(
                    checkpoint(
                        _links(skewed_groups, _find_hub_pairs(skewed_groups), share)
                    ),
                    group_sets,
                )
            )
        groups = checkpoint(_build_groups(ranked_sets, large_components, group_sets))
        links = checkpoint(_links(groups, _find_candidate_pairs(groups, share), share))
        results = _build_document_results(set_metadata, sets, links, large_components)
        return materialize(results if count_links else results.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows that share an id are deduplicated using a hash of the text as the tiebreaker. All null-id rows are kept.
    """
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    docs_with_id = docs.where(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    unique_docs = docs_with_id.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return (
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.where(isnull("doc_id")))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts), WHITE_SPACE)
    shingles = ngram_hashes(words.each(words.vocabulary_hashes()), shingle_words)
    distinct_tokens, _ = shingles.holding(shingles.values.view(np.int64)).counted()
    return distinct_tokens


def _build_set_structs(texts: pa.Array, shingle_words: int, screened: bool) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(sets.values[start:end])
        for start, end in pairwise(sets.offsets)
    ]
    tokens = sets.where(sets.values < _PREFILTER_HASH_CUTOFF) if screened else sets
    fields = [pa.array(digests, pa.binary()), sets.lengths, tokens.to_arrow()]
    return pa.StructArray.from_arrays(fields, ["digest", "size", "tokens"])


def _with_shingle_sets(
    rows: DataFrame, shingle_words: int, screened: bool
) -> DataFrame:
    """Replace `text` with its set's `digest`, `size` and `tokens` (only the prefilter tokens if `screened`)."""
    build_structs = partial(
        _build_set_structs, shingle_words=shingle_words, screened=screened
    )
    set_col = map_texts(
        "text", build_structs, "digest binary, size bigint, tokens array<bigint>"
    )
    return (
        rows.withColumn("set", prevent_pushdown(set_col))
        .select("*", "set.*")
        .drop("text", "set")
    )


def _filter_searchable(sets: DataFrame) -> DataFrame:
    return sets.where(isnotnull("doc_id") & (col("size") > 0))


def _min_overlap(size: str, share: Fraction) -> Column:
    """Return the minimum token overlap a set of this size needs to reach the Jaccard threshold `share`."""
    return expr(
        f"({size} * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def _find_candidate_sets(prefilter_sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the minimum `doc_id` and the number of `copies` for each distinct set that may have a match.

    A token unique to one document cannot be in any intersection, so a set is pruned if excluding its unique
    prefilter tokens leaves fewer than the minimum overlap. All other sets proceed to the full search.
    """
    unique_token_counts = (
        prefilter_sets.select("row_id", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("row_id").alias("row_id"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("row_id")
        .agg(count("*").alias("own"))
    )
    return (
        prefilter_sets.groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("row_id").alias("row_id"),
            count("*").alias("copies"),
        )
        .join(unique_token_counts, "row_id", "left")
        .where(col("size") - zeroifnull("own") >= _min_overlap("size", share))
        .select(
            "doc_id",
            col("row_id").alias("set_id"),
            col("digest").alias("wanted"),
            "copies",
        )
    )


def _build_full_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full token set for each candidate. A set's `node` is its minimum `doc_id`."""
    return (
        _with_shingle_sets(
            lookup(docs, candidates.hint("shuffle_hash"), "doc_id", "inner"),
            shingle_words,
            screened=False,
        )
        .where(col("digest") == col("wanted"))
        .dropDuplicates(["digest"])
        .withColumnRenamed("doc_id", "node")
        .drop("wanted")
    )


def _rank_set_tokens(sets: DataFrame, share: Fraction) -> DataFrame:
    """Sort each set's shared tokens from rare to common, and derive its `prefix` and its grouping key, `anchor`.

    Matching sets always share a prefix token. The anchor is the smallest token in the set's median frequency
    bucket, so near-duplicates tend to get the same anchor despite added text or common boilerplate.
    """
    set_tokens = sets.select("set_id", explode("tokens").alias("token"))
    frequency_levels = (
        set_tokens.groupBy("token")
        .agg(floor(log2(count("*"))).alias("level"))
        .where(col("level") > 0)
    )
    level = col("ranked.level")
    token = col("ranked.token")
    overlap_slack = (F.size("ranked") - _min_overlap("size", share)).cast("int")
    median_level = get(level, (F.size("ranked") / 2).cast("int"))
    return (
        lookup(set_tokens, frequency_levels, "token", "inner")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("level", "token"))).alias("ranked"))
        .join(sets.select("set_id", "node", "size", "copies"), "set_id")
        .where(overlap_slack >= 0)
        .select(
            struct("set_id", "node", "size", "copies").alias("member"),
            token.alias("tokens"),
            F.slice(token, 1, overlap_slack + 1).alias("prefix"),
            element_at(token, array_position(level, median_level).cast("int")).alias(
                "anchor"
            ),
        )
    )


def _count_groups_per_anchor(ranked_sets: DataFrame, group_sets: int) -> DataFrame:
    """Return the number of groups needed for each anchor's sets."""
    set_weight = greatest(F.size("tokens"), lit(_TOKENS_PER_GROUP // group_sets))
    return ranked_sets.groupBy("anchor").agg(
        ceil(F.sum(set_weight) / _TOKENS_PER_GROUP).alias("pieces")
    )


def _find_skewed_anchors(ranked_sets: DataFrame, group_sets: int) -> DataFrame:
    return _count_groups_per_anchor(ranked_sets, group_sets).where(
        col("pieces") > _SKEW_THRESHOLD_GROUPS
    )


def _build_groups(
    ranked_sets: DataFrame, large_components: DataFrame, group_sets: int
) -> DataFrame:
    """Build the token-group matrix with one row per group, salting oversized anchors across several groups.

    Sets in a known large component use its id (`family`) as their anchor, so they are grouped separately.
    """
    ranked_sets = lookup(
        ranked_sets.withColumn("node", col("member.node")), large_components, "node"
    )
    ranked_sets = ranked_sets.withColumn("anchor", coalesce("family", "anchor"))
    return (
        lookup(
            ranked_sets,
            _count_groups_per_anchor(ranked_sets, group_sets),
            "anchor",
            "inner",
        )
        .withColumn("piece", pmod(xxhash64("member.set_id"), "pieces"))
        .repartition("anchor", "piece")
        .groupBy("anchor", "piece", "family")
        .agg(collect_list(struct("member", "tokens", "prefix")).alias("sets"))
        .withColumn("packed", arrow_udf(pack, PACKED_SCHEMA)("sets.tokens"))
        .select(
            "anchor",
            "family",
            array_min("sets.member.set_id").alias("group_id"),
            array_min("sets.member.size").alias("least"),
            array_max("sets.member.size").alias("most"),
            array_distinct(flatten("sets.prefix")).alias("prefix"),
            struct(
                col("sets.member").alias("members"), "packed.tokens", "packed.bits"
            ).alias("group"),
        )
    )


def _find_hub_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with up to two likely matches: the lowest-id groups sharing its anchor or a prefix token."""

    def pair_with_hub(key: Column) -> DataFrame:
        group_keys = groups.select(
            key.alias("key"), col("group_id").alias("queries_id")
        )
        hubs = group_keys.groupBy("key").agg(F.min("queries_id").alias("hub"))
        return (
            lookup(group_keys, hubs, "key", "inner")
            .groupBy("queries_id")
            .agg(F.min("hub").alias("group_id"))
        )

    pairs = pair_with_hub(col("anchor")).union(pair_with_hub(explode("prefix")))
    return pairs.where(col("queries_id") != col("group_id")).distinct()


def _find_candidate_pairs(groups: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct group pairs that pass the prefix and size filters and are not in the same `family`.

    For each token, groups in the most frequent family are excluded from the query side of the self-join, so pairs
    within that family are never generated.
    """
    postings = groups.select(
        explode("prefix").alias("token"), "group_id", "family", "least", "most"
    )
    dominant_families = (
        postings.where(isnotnull("family"))
        .groupBy("token")
        .agg(mode("family", True).alias("commonest"))
    )
    is_query = isnull("family") | (col("family") != col("commonest"))
    postings = lookup(postings, dominant_families, "token").withColumn("asks", is_query)
    group_ids = col("asking.group_id"), col("group_id")
    return (
        postings.where("asks")
        .select("token", struct("group_id", "family", "least", "most").alias("asking"))
        .join(postings, "token")
        .where((col("asking.group_id") < col("group_id")) | ~col("asks"))
        .where(isnull("family") | ~col("family").eqNullSafe(col("asking.family")))
        .where(col("most") >= _min_overlap("asking.least", share))
        .where(col("asking.most") >= _min_overlap("least", share))
        .select(
            least(*group_ids).alias("queries_id"),
            greatest(*group_ids).alias("group_id"),
        )
        .distinct()
    )


def _links(groups: DataFrame, pairs: DataFrame, share: Fraction) -> DataFrame:
    """Find links between the given group pairs, and within each group that has no known `family`."""
    packed_groups = groups.select("group_id", "group")
    cross_pairs = pairs.join(
        packed_groups.toDF("queries_id", "queries"), "queries_id"
    ).join(packed_groups, "group_id")
    self_pairs = groups.where(
        isnull("family") & (F.size("group.members") > 1)
    ).withColumn("queries", col("group"))
    search_pairs = cross_pairs.select("queries", "group").union(
        self_pairs.select("queries", "group")
    )
    return search_pairs.mapInArrow(partial(search, threshold=share), LINKS_SCHEMA)


def _find_large_components(links: DataFrame, group_sets: int) -> DataFrame:
    """Return each node and its component id (`family`) for components with more than `group_sets` sets."""
    components = connected_components(
        links.select("node", "root").toDF("source", "target")
    )
    large_components = (
        components.groupBy("component").count().where(col("count") > group_sets)
    )
    return lookup(components, large_components, "component", "left_semi").select(
        "node", col("component").alias("family")
    )


def _build_document_results(
    set_metadata: DataFrame,
    sets: DataFrame,
    links: DataFrame,
    large_components: DataFrame,
) -> DataFrame:
    components = connected_components(
        links.select("node", "root").union(large_components).toDF("source", "target")
    )
    degrees = (
        links.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(sets.select("set_id", "digest"), "set_id")
    )
    set_results = (
        _filter_searchable(set_metadata)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .join(degrees, "digest", "left")
        .join(components, "node", "left")
    )
    doc_digests = set_metadata.withColumn(
        "digest", when(isnotnull("doc_id"), col("digest"))
    )
    return lookup(doc_digests, set_results, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "node", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )
