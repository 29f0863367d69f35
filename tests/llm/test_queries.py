"""Integration tests for the corpus queries and pipeline on sample tables."""

import re
import shutil
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatehouse.llm import queries
from gatehouse.llm.__main__ import main
from tests.llm.support import collect_by_id, documents, random_prose
from tests.support import rows_of


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "archived_pages", "benchmark_contamination"]
)
def test_result_matches_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(queries.statement(name)))
    actual = getattr(queries, name)(spark, medium_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.parametrize(
    ("query", "label", "rare", "folds", "fold", "bar"),
    [
        (queries.quality_scores, "quality", 0, 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 1, 4, 2, 0.93),
    ],
)
def test_held_out_f1_score_meets_threshold(
    spark, medium_dir, query, label, rare, folds, fold, bar
):
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    scores = collect_by_id(query(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in scores.items()
    )
    labelled_scores = [
        (row[label], scores[row["doc_id"]]) for row in table(data_dir, "labels")
    ]
    outcomes = [
        (true_label == rare, row["predicted"] == rare)
        for true_label, row in labelled_scores
        if row["held_out"]
    ]
    assert 2 * sum(map(all, outcomes)) / sum(map(sum, outcomes)) >= bar


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, label
):
    scores = collect_by_id(query(spark, small_dir))
    flipped_labels = [
        row | {label: row[label] ^ scores[row["doc_id"]]["held_out"]}
        for row in table(small_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    assert collect_by_id(query(spark, str(tmp_path))) == scores


def test_manifest_records_size_and_checksum_of_every_document(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(small_dir, "documents")
    }
    actual = rows_of(
        queries.shard_manifest(spark, small_dir),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert actual == sorted(
        (doc_id, len(text) + 8, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )


def test_source_mix_totals_are_within_tolerance_of_targets(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    totals = rows_of(
        mix_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert sum(target for _, _, target, _ in totals) == pytest.approx(
        sum(size for _, size, _, _ in totals)
    )
    assert all(
        n_sampled == pytest.approx(target, rel=0.03)
        for _, _, target, n_sampled in totals
    )


def test_detects_all_sample_licences_without_false_positives(spark, medium_dir):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }
    rows_by_id = collect_by_id(queries.document_licences(spark, medium_dir))
    for row in table(medium_dir, "documents"):
        assert rows_by_id[row["doc_id"]]["families"] == [
            family for family, marker in markers.items() if marker in row["text"]
        ]


def test_token_count_is_at_least_pre_token_count(spark, small_dir):
    rows_by_id = collect_by_id(queries.document_token_counts(spark, small_dir))
    for row in table(small_dir, "documents"):
        counts = rows_by_id[row["doc_id"]]
        assert (
            counts["n_tokens"]
            >= counts["n_pre_tokens"]
            == len(re.findall(" +", " " + row["text"]))
        )


def test_cli_writes_complete_query_result(spark, small_dir, tmp_path):
    main(["document_fingerprints", small_dir, str(tmp_path / "out")])
    rows_by_id = collect_by_id(spark.read.parquet(str(tmp_path / "out")))
    assert rows_by_id.keys() == {row["doc_id"] for row in table(small_dir, "documents")}
    assert all(
        len(row["hashes"]) == len(row["positions"]) > 0 for row in rows_by_id.values()
    )


def test_each_filter_stage_drops_only_its_target_document(spark, medium_dir):
    random = Random(1)
    clean_texts = [random_prose(random, 40) for _ in range(20)]
    # One bad document per filter stage: low-quality text, a near-duplicate and a leaked benchmark item.
    benchmark_text = table(medium_dir, "benchmark")[0]["text"]
    bad_texts = [
        "BUY!! NOW!! " * 200,
        clean_texts[0] + " Thanks.",
        random_prose(random, 9) + benchmark_text,
    ]
    docs = documents(spark, clean_texts + bad_texts)
    for dropped_id, (_, stage) in enumerate(corpus_pipeline.STAGES[:3], start=20):
        assert sorted(collect_by_id(stage(spark, docs, medium_dir))) == [
            doc_id for doc_id in range(23) if doc_id != dropped_id
        ]


def test_pipeline_writes_balanced_shards_of_clean_passages(spark, medium_dir, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in table(medium_dir, "documents")}
    corpus_pipeline.main([medium_dir, str(tmp_path / "shards")])
    shards = spark.read.parquet(str(tmp_path / "shards")).toArrow()
    assert shards.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "slot",
        "shard",
    ]
    assert rows_of(shards, "slot", "shard") == [
        divmod(i, 24) for i in range(shards.num_rows)
    ]
    assert all(
        row["text"] in texts[row["doc_id"]] and len(row["text"]) == row["n_chars"]
        for row in shards.to_pylist()
    )
    retained_ids = set(shards["doc_id"].to_pylist())
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 2
    )
    assert not retained_ids & {
        row["doc_id"] for row in table(medium_dir, "labels") if not row["quality"]
    }
    assert (
        not retained_ids
        & collect_by_id(
            queries.benchmark_contamination(spark, medium_dir).where("contaminated")
        ).keys()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_edge_case_and_empty_input(
    spark, small_dir, odd_docs, no_docs, stage
):
    result = stage(spark, odd_docs, small_dir).toArrow()
    assert result.num_rows > 0 and sorted(result.column_names) == sorted(
        odd_docs.columns
    )
    assert stage(spark, no_docs, small_dir).toArrow().num_rows == 0
