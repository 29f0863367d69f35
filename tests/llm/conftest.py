import pytest
from pyspark.sql import DataFrame

from tests.llm.support import edge_case_rows, with_clashing_columns
from tests.support import make_dataframe


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_clashing_columns(
        make_dataframe(
            spark, edge_case_rows(), doc_id="bigint", text="string", source="string"
        )
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)
