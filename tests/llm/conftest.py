import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, column name collisions."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
