"""Tests for pipeline recovery when rows are recomputed in a different order or the whole job is killed."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, udf

import corpus_pipeline
from gatehouse.llm.queries import read_table
from tests.support import rows_of


@pytest.mark.parametrize("name", ["near_duplicates", "mixing", "sharding"])
def test_stage_output_is_stable_under_nondeterministic_partitioning(
    spark, small_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, small_dir, "documents")
    random_key_udf = udf(lambda: os.urandom(8), "binary").asNondeterministic()
    shuffled_df = (
        docs.withColumn("chance", random_key_udf())
        .repartition(3, "chance")
        .sortWithinPartitions("chance")
    )
    assert rows_of(stage(spark, shuffled_df.drop("chance"), small_dir)) == rows_of(
        stage(spark, docs, small_dir)
    )


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, small_dir, tmp_path, monkeypatch
):
    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    documents = pq.read_table(tmp_path / "documents.parquet")
    started_stages = []

    def first_stage(spark, docs, sf_dir):
        started_stages.append("first")
        return docs

    def second_stage(spark, docs, sf_dir):
        started_stages.append("second")
        return (
            docs.withColumn("text", raise_error("stopped on purpose").cast("string"))
            if len(started_stages) == 2
            else docs
        )

    def run_and_count_rows() -> int:
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "work")
        ).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(PySparkException, match="stopped on purpose"):
        run_and_count_rows()
    assert run_and_count_rows() == run_and_count_rows() == documents.num_rows
    assert started_stages == ["first", "second", "second"]

    pq.write_table(documents.slice(0, 5), tmp_path / "documents.parquet")
    assert run_and_count_rows() == 5
