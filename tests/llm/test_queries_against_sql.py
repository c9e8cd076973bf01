import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterdock.llm import queries
from rosterdock.sources.datasets import get_table_path
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS

EDGE_CASE_URLS = [
    None,
    "",
    "org/",
    "A://B.ORG",
    "a://x.Example.org/en/12#/",
    "a://com/de/?b://org/",
    "a://İ.com/fr/\n",
]


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [row[1] for row in EDGE_CASE_ROWS]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        get_table_path(corpus_dir, "documents"),
    )
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        get_table_path(corpus_dir, "pages"),
    )
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["exact_copies", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, request, tables, query, statement):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{get_table_path(corpus_dir, table_name)}'"
            )
        expected = conn.sql(statement)
        result_df = query(spark, corpus_dir)
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())
