"""Mix sources to target weights using Sainte-Laguë apportionment, with built-in DataFrame functions only.

Each source's documents are concatenated in a seeded order and split into blocks with equal word counts.
Blocks are apportioned as seats: a source's k-th block has the quotient votes / (2k - 1), and blocks are assigned
to shards in descending quotient order. This gives every source an integer block quota in every shard. A seeded
ranking of each source's blocks then selects the blocks that fill those quotas, wrapping around when a source is
upsampled.

Only word counts are shuffled, and no task holds an entire source. Tables with one row per source, or per source
and shard, are ranked in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gatehouse.operators.lookups import lookup
from gatehouse.session import configure_session
from gatehouse.store.scratch import materialize, materialize_and_measure

BLOCK_WORDS = 128
MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    n_shards: int = 1,
    block_words: int = BLOCK_WORDS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan which words to sample from each document for a mix of the same size as the corpus.

    `weights` has columns `source` and `weight`. Null is treated as a regular source, and sources without a
    positive weight are excluded from the mix. Each target is capped at `max_epochs` times the source size, with
    the excess redistributed to the other sources. A source deviates from its target by at most a few blocks.
    Ties between quotients are broken by source sort order.

    Returns one row per document with `doc_id`, `source`, `text_hash`, `size` (word count), the source's
    `source_size` and `target`, `taken` (sampled words, including repeats) and `pieces`. Each piece is the word
    range [`start`, `end`) assigned to a `shard` in an `epoch`. Null text has zero words. Documents are
    deduplicated on id, source and text, with nulls comparing equal. Other columns are ignored.
    """
    if min(n_shards, block_words, max_epochs) < 1:
        raise ValueError("shards, block size and epochs must be at least 1")
    configure_session(docs.sparkSession)
    size = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
    sizes, corpus_stats = materialize_and_measure(
        docs.select(
            _document_key().alias("doc"), "source", size.alias("size")
        ).distinct(),
        documents=count("*"),
    )
    # Wrap the join key in a struct, which is never null, to make joins on source null-safe.
    sizes = sizes.withColumn("source", struct("source"))
    sources = materialize(
        _with_target_blocks(
            _compute_source_targets(sizes, weights, max_epochs), block_words
        )
    )
    quotas = allocate_shard_quotas(sources.where(col("votes") > 0), n_shards)
    plans = (
        quotas.groupBy("source")
        .agg(sort_array(collect_list("seats")).alias("seats"))
        .join(sources, "source")
    )

    bucket_bits = max(corpus_stats["documents"].bit_length() // 2, 1)
    spans = lookup(
        _split_into_ranked_blocks(sizes, block_words, bucket_bits, seed),
        plans,
        "source",
        "inner",
    )
    sampled = (
        _assign_blocks_to_shards(spans, max_epochs)
        .groupBy("doc")
        .agg(
            F.sum(col("end") - col("start")).alias("taken"),
            sort_array(collect_list(struct("epoch", "start", "end", "shard"))).alias(
                "pieces"
            ),
        )
    )
    return lookup(sizes.join(sampled, "doc", "left"), sources, "source").select(
        "doc.*",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        coalesce("pieces", array()).alias("pieces"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a mix plan, returning one row per epoch and contiguous sampled passage, with the columns of `docs`.

    Fully sampled documents are unchanged; otherwise `text` is replaced by the passage. Ids may therefore repeat.
    Documents with no sampled words, including empty ones, are dropped.
    """

    def merge_adjacent_spans(epoch: Column) -> Column:
        spans = F.filter("pieces", lambda span: span["epoch"] == epoch)
        starts, ends = spans["start"], spans["end"]
        return arrays_zip(array_except(starts, ends), array_except(ends, starts))

    passages = flatten(transform(array_distinct("pieces.epoch"), merge_adjacent_spans))
    sampled = plan.where(col("taken") > 0).select(
        struct("doc_id", "source", "text_hash").alias("doc"),
        "size",
        passages.alias("passages"),
    )
    start = col("start").cast("int")
    length = (col("end") - col("start")).cast("int")
    words_with_whitespace = regexp_extract_all(
        "row.text", lit(rf"{_WORD_PATTERN}\s*"), 0
    )
    passage = btrim(
        array_join(F.slice(words_with_whitespace, start + 1, length), ""),
        lit(" \t\n\v\f\r"),
    )
    text = when(length == col("size"), col("row.text")).otherwise(passage)
    # Match the plan's key type exactly, including nullability, so the join reuses the preceding shuffle.
    join_key = _document_key().cast(sampled.schema["doc"].dataType)
    return (
        docs.select(join_key.alias("doc"), struct("*").alias("row"))
        .dropDuplicates(["doc"])
        .join(sampled, "doc")
        .select("row", "size", inline("passages").alias("start", "end"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def allocate_shard_quotas(sources: DataFrame, n_shards: int) -> DataFrame:
    """Return the block `quota` per `source` and `shard`, with its running total across shards as `seats`.

    The total seat count is the rounded sum of `votes`. The method is house-monotone (no source loses a seat when
    the total grows), so a shard's quotas are the difference between two cumulative apportionments. Rounding n
    shares gives a total error of at most n / 2 seats. Seats allocated at a total that much smaller are therefore
    guaranteed, and only the next few quotients need to be ranked.
    """
    global_window = Window.partitionBy()
    totals = sources.select(
        "source",
        "votes",
        F.sum("votes")
        .over(global_window.orderBy("source").rowsBetween(*_UNBOUNDED_FRAME))
        .alias("all_votes"),
        (count("*").over(global_window) / 2 + 1).alias("slack"),
    ).withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    totals = totals.withColumn(
        "house",
        F.round(col("all_votes") * (col("shard") + 1) / n_shards).cast("bigint"),
    )

    def rounded_share(total_seats: Column) -> Column:
        return F.round(
            greatest(total_seats, lit(0)) * col("votes") / col("all_votes")
        ).cast("bigint")

    shard_window = Window.partitionBy("shard")
    max_candidate_seat = rounded_share(col("house") + col("slack")) + 1
    quotient = col("votes") / (2 * col("seat") - 1)
    previous_seats = lag("seats", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        totals.withColumn("sure", rounded_share(col("house") - col("slack")))
        .withColumn("vacant", col("house") - F.sum("sure").over(shard_window))
        .withColumn("seat", explode(sequence(col("sure") + 1, max_candidate_seat)))
        .withColumn(
            "wins",
            row_number().over(shard_window.orderBy(quotient.desc(), "source"))
            <= col("vacant"),
        )
        .groupBy("source", "shard")
        .agg((F.max("sure") + count_if("wins")).alias("seats"))
        .withColumn("quota", col("seats") - previous_seats)
    )


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Allocate the total word count across sources by weight, subject to each source's cap.

    Sources reach their caps in order of cap / weight. For each prefix of that order, assume its sources are capped
    and split the remaining words among the rest. The actual words per unit weight is the maximum over all prefixes.
    """
    deduped = weights.groupBy(struct("source").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    cap = col("source_size") * max_epochs
    window = Window.orderBy(cap / weight, "source")
    total_words = F.sum("source_size").over(window.rowsBetween(*_UNBOUNDED_FRAME))
    prefix = window.rowsBetween(Window.unboundedPreceding, -1)
    capped_words = F.sum(when(weight > 0, cap)).over(prefix)
    suffix_weight = F.sum(weight).over(
        window.rowsBetween(*_UNBOUNDED_FRAME)
    ) - zeroifnull(F.sum(weight).over(prefix))
    target = least(
        cap, zeroifnull(weight * F.max("per_weight").over(Window.partitionBy()))
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(deduped.where(weight > 0), "source", "left")
        .withColumn(
            "per_weight",
            try_divide(total_words - zeroifnull(capped_words), suffix_weight),
        )
        .select("source", "source_size", target.alias("target"))
    )


def _with_target_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add `n_blocks` and `votes`, the source's target measured in its own blocks. The last block may be partial."""
    n_blocks = expr(f"(source_size + {block_words - 1}) div {block_words}")
    return targets.withColumns(
        {"n_blocks": n_blocks, "votes": try_divide("target", "source_size") * n_blocks}
    )


def _split_into_ranked_blocks(
    sizes: DataFrame, block_words: int, bucket_bits: int, seed: int
) -> DataFrame:
    """Return one word span per document and block, with the block's seeded, zero-based `rank` in its source."""
    non_empty = sizes.where(col("size") > 0).withColumn(
        "lot", xxhash64(lit(seed), "doc")
    )
    with_totals = materialize(
        _with_running_total(non_empty, col("size"), "doc", bucket_bits)
    )
    first_block, last_block = (
        expr(f"({offset}) div {block_words}")
        for offset in ("total - size", "total - 1")
    )
    block_start = col("block") * block_words - (col("total") - col("size"))
    spans = with_totals.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).select(
        "doc",
        "source",
        "block",
        xxhash64(lit(seed), "source", "block").alias("lot"),
        greatest(block_start, lit(0)).alias("start"),
        least(block_start + block_words, "size").alias("end"),
        (block_start >= 0).cast("int").alias("opens_block"),
    )
    ranked = _with_running_total(spans, col("opens_block"), "block", bucket_bits)
    return ranked.select(
        "doc", "source", "start", "end", (col("total") - 1).alias("rank")
    )


def _with_running_total(
    df: DataFrame, amount: Column, tie_breaker: str, bucket_bits: int
) -> DataFrame:
    """Add `total`, the running sum of `amount` per source, ordered by the hash column `lot` and including ties.

    Rows are bucketed by the hash's leading bits and summed within each bucket, then offset by the total of the
    preceding buckets. The result is independent of the number of buckets.
    """
    df = df.withColumn("bucket", shiftright("lot", 64 - bucket_bits))
    bucket_totals = df.groupBy("bucket", "source").agg(F.sum(amount).alias("amount"))
    bucket_offset = F.sum("amount").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("amount")
    bucket_running_total = F.sum(amount).over(
        Window.partitionBy("bucket", "source").orderBy("lot", tie_breaker)
    )
    return (
        df.join(
            bucket_totals.select("bucket", "source", bucket_offset.alias("before")),
            ["bucket", "source"],
        )
        .withColumn("total", col("before") + bucket_running_total)
        .drop("bucket", "before", "lot")
    )


def _assign_blocks_to_shards(spans: DataFrame, max_epochs: int) -> DataFrame:
    """Emit each span once per epoch in which its block is selected, and add the assigned `shard`."""
    seat_index = col("epoch") * col("n_blocks") + col("rank")
    return (
        spans.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .where(seat_index < element_at("seats", -1))
        .withColumn(
            "shard",
            F.size(
                F.filter(
                    "seats", lambda cumulative_seats: cumulative_seats <= seat_index
                )
            ),
        )
    )
