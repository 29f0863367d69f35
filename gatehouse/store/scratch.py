"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gatehouse.store.files import Folder, TemporaryFolder

_SCRATCH_SETTING = "spark.gatehouse.scratchFolder"


def get_scratch_root(spark: SparkSession) -> Folder:
    """This application's part of `spark.checkpoint.dir`. Only a local session may do without one."""
    if path := spark.conf.get(_SCRATCH_SETTING, None):
        return Folder(spark, path)
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatehouse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / f"gatehouse-{sc.applicationId}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder for the jobs in a `with` block and delete it on exit.

    Results may depend on files in this folder, so they must be written or collected inside the block.
    """
    previous_root = get_scratch_root(spark)
    with TemporaryFolder(previous_root, "run") as folder:
        spark.conf.set(_SCRATCH_SETTING, folder.path)
        try:
            yield
        finally:
            spark.conf.set(_SCRATCH_SETTING, previous_root.path)


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    return get_scratch_root(spark) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so joins in an
    iterative job are not planned from estimates that compound with every iteration.
    """
    return _write_and_read_back(rows, new_scratch_folder(rows.sparkSession, "rows"))


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute the given aggregate metrics in the same pass."""
    return _write_with_metrics(
        rows, new_scratch_folder(rows.sparkSession, "rows"), metrics
    )


class IterationCheckpointer:
    """Materializes each iteration's result, then deletes the previous one.

    An iteration must not depend on any checkpoint older than the previous one.
    """

    def __init__(self) -> None:
        self._last: TemporaryFolder | None = None

    def store(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_and_measure`, but also delete the previous checkpoint after writing."""
        folder = TemporaryFolder(get_scratch_root(rows.sparkSession), "pass")
        result = _write_with_metrics(rows, folder, metrics)
        if self._last:
            self._last.remove()
        self._last = folder
        return result


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary Parquet table that is deleted when the `with` block exits."""
    with TemporaryFolder(get_scratch_root(rows.sparkSession), purpose) as folder:
        yield _write_and_read_back(rows, folder)


def _write_with_metrics(
    rows: DataFrame, folder: Folder, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    if not metrics:
        return _write_and_read_back(rows, folder), {}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return _write_and_read_back(observed_df, folder), observation.get


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
