"""Queries that run each operator over the full tables in a data directory.

The directory contains Parquet tables named `<table>.parquet`: `documents` (doc_id, text, source), `labels`
(doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html). For queries with an exact
expected result, `sql/<query>.sql` provides the DuckDB reference SQL.
"""

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    row_number,
    sha2,
    size,
)

from gatehouse.llm.decontamination import find_contamination
from gatehouse.llm.fingerprints import fingerprint_documents
from gatehouse.llm.jaccard_join import jaccard_components
from gatehouse.llm.licences import fit_licence_model, scan_licences
from gatehouse.llm.mixing import plan_mix
from gatehouse.llm.quality import fit_quality, score_quality
from gatehouse.llm.sharding import shuffle_table_into_shards
from gatehouse.llm.token_counts import UnigramModel, count_tokens, read_pieces
from gatehouse.llm.toxicity import fit_toxicity, score_toxicity
from gatehouse.llm.warc import build_page_index, read_warc, write_warc
from gatehouse.store.files import TemporaryFolder
from gatehouse.store.scratch import get_scratch_root

N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)

# Maps each label to (number of folds, fold held out from training).
_HOLDOUT_FOLDS = {"quality": (3, 1), "toxic": (4, 2)}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of them from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, training_labels(spark, data_dir, "quality"))
    )
    return scored.select(
        "doc_id", _is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id", _is_held_out("toxic").alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, using 4-word shingles and a 0.85 Jaccard threshold."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum after the shuffle.

    `size` is the text's byte length (0 for null) plus 8 bytes for the id. Shards are balanced by row count, so
    adding a shard would reassign all rows and `grown_shard` is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_table_into_shards(
        spark, table_path(data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, segment_bytes: int = 8192
) -> DataFrame:
    """Round-trip all pages through WARC files in the scratch directory and return the resulting page index."""
    with TemporaryFolder(get_scratch_root(spark), "warc") as temp_dir:
        write_warc(
            read_table(spark, data_dir, "pages"),
            temp_dir.path,
            segment_bytes=segment_bytes,
        )
        return build_page_index(read_warc(spark, temp_dir.path))


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count tokens per document using a SentencePiece vocabulary, by default the one in TOKENIZER_DIR."""
    pieces = read_pieces(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, UnigramModel.of_pieces(pieces)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint hashes and their positions."""
    return fingerprint_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint.*"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mix weighted by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs), N_SHARDS).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return `doc_id` and `label` for the training split, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, sorted ascending with nulls last."""
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(weights))[weight_index])
    )


def statement(query: str) -> str:
    """Load the reference SQL for a query."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def _is_held_out(label: str) -> Column:
    n_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == holdout_fold
