"""Shared classifier training utilities: bounded sampling, sparse matrix multiplication and an optimiser."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from gatehouse.llm.ragged import Ragged

MAX_TRAINING_ROWS = 20_000


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows with the lowest 64-bit `hash_col` values.

    Rows well above the expected cutoff are filtered out first. Otherwise, every task would send its own top
    `max_rows` rows to a single partition.
    """
    fraction = min((1.1 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.where(hash_col <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the `text` and `label` of at most `max_rows` documents, sampled by a hash of `doc_id`.

    `labels` has the columns `doc_id` and `label`. Labels other than 0 and 1, and labels with no matching document,
    are ignored. Rows are deduplicated by id, keeping the maximum label and minimum text. Only the sampled ids
    are broadcast, and only their texts are shuffled.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast(sample_by_hash(valid_labels, xxhash64("doc_id"), max_rows)),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


class SparseRows:
    """A sparse matrix with `width` columns, built from each row's column indices and values."""

    def __init__(self, columns: Ragged, values: np.ndarray | float, width: int):
        self.rows = columns.rows
        self.columns = columns.values.astype(np.intp)
        self.values = values
        self.height, self.width = len(columns), width

    def times(self, dense: np.ndarray) -> np.ndarray:
        return self._product(dense, self.columns, self.rows, self.height)

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        return self._product(dense, self.rows, self.columns, self.width)

    def _product(
        self, dense: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
    ) -> np.ndarray:
        sums = [
            np.bincount(targets, column[sources] * self.values, size)
            for column in np.ascontiguousarray(dense.T)
        ]
        return np.column_stack(sums)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter array in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: np.ndarray | float):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        denominator = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-12
        self.parameters -= self.rate * self.mean / (1 - 0.9**self.steps) / denominator


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
