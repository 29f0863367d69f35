"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes the previous stage's output and the data directory containing any other tables it needs. All but
the last preserve the input columns. `run` checkpoints each stage's output, so losing an executor only requires
recomputing the current stage. `run_with_checkpoints` gives the same guarantee if the whole job is killed.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, length, xxhash64

from gatehouse.llm.decontamination import drop_contaminated
from gatehouse.llm.jaccard_join import drop_near_duplicates
from gatehouse.llm.mixing import apply_mix, plan_mix
from gatehouse.llm.quality import drop_low_quality_documents, fit_quality
from gatehouse.llm.queries import (
    N_SHARDS,
    cyclic_weights,
    read_table,
    table_path,
    training_labels,
)
from gatehouse.llm.sharding import shuffle_into_shards, write_shards
from gatehouse.session import build_session
from gatehouse.store.files import Folder
from gatehouse.store.scratch import IterationCheckpointer, scratch_space
from gatehouse.store.tables import SUCCESS_FILE_SETTING

# Documents are only split at block boundaries, so a block is roughly the length of a training sequence.
MIX_BLOCK_SIZE_WORDS = 1024


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`.

    Rows are scored independently, and null text is treated as empty. If there are no labels, all rows are kept.
    """
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return drop_low_quality_documents(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles).

    Duplicate ids are kept once. Documents with no words or a null id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark matches. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    A document may be repeated or split into passages; each output row keeps the id and gets its own `n_chars`.
    Null is treated as a separate source, duplicate rows count once, and documents with no words are dropped.
    """
    mixed_df = apply_mix(
        docs, plan_mix(docs, cyclic_weights(docs), N_SHARDS, MIX_BLOCK_SIZE_WORDS)
    )
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates, into equal-sized shards, adding or replacing `shard` and `slot`."""
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs, _ = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but keep each stage's output in `work_dir` so a rerun resumes after the last completed stage.

    Checkpoints are keyed by a fingerprint of the input files, so changing the inputs reruns every stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = Folder(spark, work_dir) / _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        if success_markers := checkpoint_dir.glob(f"{name}-*/_SUCCESS"):
            stage_dir = checkpoint_dir / success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_dir = checkpoint_dir / f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.option(SUCCESS_FILE_SETTING, True).parquet(
                stage_dir.path
            )
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of all input files without reading their contents."""
    table_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's table, to restart from",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    data_dir = options.data_dir
    work_dir = options.work_dir
    with scratch_space(spark):
        write_shards(
            (
                run_with_checkpoints(spark, data_dir, work_dir)
                if work_dir
                else run(spark, data_dir)
            ),
            options.output_dir,
        )


if __name__ == "__main__":
    main()
