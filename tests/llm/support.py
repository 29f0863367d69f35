"""Synthetic documents for the corpus operator tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_SYLLABLES = "an be ché do el fa gü ha in ko lu me ño or pa ri su te".split()

# Intermediate and output column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = """
    row found score predicted label size tokens digest node component_id shard slot part place cell spans items
    n_words n_hit contaminated n_pre_tokens log_probability
    n_tokens counts fingerprint position paragraph family doc start end pieces payload original fields 0 a.b c`d
""".split()


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 3)))
        for _ in range(count)
    ]


def random_prose(random: Random, n_sentences: int) -> str:
    sentences = (
        " ".join(words(random, random.randint(4, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + random.choice("    \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Build a DataFrame from texts and any extra columns. `doc_id` defaults to sequential IDs starting at 0."""
    doc_ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns})
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, duplicates, non-Latin scripts and megabyte-sized text."""
    random = Random(9)
    normal_text = random_prose(random, 20)
    return [
        (1, normal_text, "a"),
        (1, normal_text, "a"),
        (2, normal_text, None),
        (None, normal_text, "a"),
        (None, None, None),
        (3, None, "b"),
        (4, "", "b"),
        (5, " \t\r\n ", ""),
        (6, "\x00漢字 😀 İß", "a"),
        (-(2**63), random_prose(random, 20_000), "b"),
        (2**63 - 1, "ab" * 100_000, "c"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CLASHING_NAMES`, using a map type that Spark can neither sort nor hash."""
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in CLASHING_NAMES)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}
