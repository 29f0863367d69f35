"""Tests for source mixing against sequential Sainte-Lague apportionment and hand-computed targets."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from gatehouse.llm.mixing import apply_mix, allocate_shard_quotas, plan_mix
from gatehouse.llm.queries import cyclic_weights
from tests.llm.support import collect_by_id, documents
from tests.support import make_dataframe, get_query_plan, rows_of

SOURCE_SIZES = {"hot": 7000, "mid": 1800, "tiny": 200, None: 900, "unwanted": 100}
WEIGHTS = [
    ("hot", 1),
    ("mid", 2),
    ("tiny", 5),
    (None, 2),
    ("unwanted", 0),
    ("absent", 9),
]

# "tiny" is capped at 600. The null source would then get 3760 but is capped at 2700. "hot" and "mid" share 6700.
TARGETS = {"hot": 6700 / 3, "mid": 13400 / 3, "tiny": 600, None: 2700, "unwanted": 0}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents in which every word is unique across the corpus."""
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 50)
    ]
    texts = [
        " ".join(f"{doc_id}.{position}" for position in range((13, 87)[doc_id % 2]))
        for doc_id in range(len(sources))
    ]
    return documents(spark, texts, source=sources)


@pytest.fixture(scope="module")
def weights(spark):
    return make_dataframe(spark, WEIGHTS, source="string", weight="int")


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights, n_shards=5, block_words=20)


@pytest.mark.parametrize(
    "votes",
    [
        [53, 24, 23],
        [3, 3, 3, 1, 1, 1],
        [Random(1).uniform(0, 1), *range(1, 90, 7), 900],
    ],
)
def test_shard_quotas_match_sequential_apportionment(spark, votes):
    sources_df = spark.createDataFrame(
        [(source, float(weight)) for source, weight in enumerate(votes)],
        "source int, votes double",
    )
    allocated_blocks = Counter()
    expected_quotas = Counter()
    for shard in range(7):
        while allocated_blocks.total() < int(sum(votes) * (shard + 1) / 7 + 0.5):
            next_source = max(
                range(len(votes)),
                key=lambda source: Fraction(votes[source])
                / (2 * allocated_blocks[source] + 1),
            )
            allocated_blocks[next_source] += 1
            expected_quotas[next_source, shard] += 1
    actual = rows_of(allocate_shard_quotas(sources_df, 7), "source", "shard", "quota")
    assert actual == [
        (source, shard, expected_quotas[source, shard])
        for source in range(len(votes))
        for shard in range(7)
    ]


def test_targets_are_capped_at_three_epochs_and_met_within_one_block(plan):
    totals_df = plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    for source, size, target, n_sampled in rows_of(totals_df):
        assert (size, target) == (SOURCE_SIZES[source], pytest.approx(TARGETS[source]))
        assert abs(n_sampled - target) <= 20
    assert all(
        n_sampled <= 3 * size for size, n_sampled in rows_of(plan, "size", "taken")
    )


def test_shards_have_equal_word_counts_and_source_proportions(plan):
    segments_df = plan.select("source", inline("pieces")).withColumn(
        "words", col("end") - col("start")
    )
    word_counts = rows_of(segments_df.groupBy("shard", "source").sum("words"))
    assert [
        sum(n_words for row_shard, _, n_words in word_counts if row_shard == shard)
        for shard in range(5)
    ] == [2000] * 5
    assert all(
        n_words % 20 == 0 and abs(n_words - TARGETS[source] / 5) < 40
        for _, source, n_words in word_counts
    )


def test_mix_matches_plan_and_exhausts_each_source_before_repeating(docs, plan):
    word_counts = Counter(
        word
        for (text,) in rows_of(apply_mix(docs, plan), "text")
        for word in text.split()
    )
    for doc_id, row in collect_by_id(plan).items():
        counts = [
            word_counts[f"{doc_id}.{position}"] for position in range(row["size"])
        ]
        assert sum(counts) == row["taken"]
        assert all(
            abs(count - row["target"] / row["source_size"]) < 1 for count in counts
        )


def test_plan_depends_on_seed_but_not_partitioning(docs, weights, plan):
    assert collect_by_id(
        plan_mix(docs.repartition(3), weights, 5, 20)
    ) == collect_by_id(plan)
    assert collect_by_id(plan_mix(docs, weights, 5, 20, seed=1)) != collect_by_id(plan)


def test_query_plan_has_no_python_udfs_or_cartesian_products(docs, plan):
    assert not any(
        operator in get_query_plan(apply_mix(docs, plan))
        for operator in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_handles_edge_case_and_empty_input(odd_docs, no_docs):
    assert rows_of(cyclic_weights(odd_docs)) == [
        (None, 2),
        ("", 5),
        ("a", 2),
        ("b", 1),
        ("c", 5),
    ]
    plan = plan_mix(odd_docs, cyclic_weights(odd_docs))
    assert plan.count() == odd_docs.count() - 1
    mixed_df = apply_mix(odd_docs, plan)
    assert mixed_df.dtypes == odd_docs.dtypes
    full_doc_counts = Counter(
        rows_of(mixed_df.where("NOT source <=> 'b'"), "doc_id", "text")
    )
    assert (
        full_doc_counts.keys() < set(rows_of(odd_docs, "doc_id", "text"))
        and list(full_doc_counts.values()) == [3] * 5
    )
    assert apply_mix(no_docs, plan_mix(no_docs, cyclic_weights(no_docs))).count() == 0


def test_text_is_shuffled_once_even_without_broadcast_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, ["one two", "three"], source=["a", "b"])
    plan_nodes = get_query_plan(
        apply_mix(docs, plan_mix(docs, cyclic_weights(docs)))
    ).split("\n\n")[1:]
    # Between partial and final aggregation, the `row` column is named after its aggregate function (`first`).
    assert (
        sum(
            ") Exchange" in node and ("row#" in node or "first#" in node)
            for node in plan_nodes
        )
        == 1
    )
