from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from rosterdock.llm.queries import load_default_vocabulary
from rosterdock.sources.datasets import get_table_path
from tests.helpers import to_multiset
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_prose,
    split_words,
)
from tests.llm.test_quality import generate_corrupted_text


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_prose(doc_id) for doc_id in range(90)}
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in clean_texts.items()]
    rows += [(100 + i, generate_corrupted_text(i), "a") for i in range(20)]
    rows += [(200 + i, clean_texts[i].replace(" ", "\n"), "b") for i in range(10)]
    rows += [
        (300 + i, replace_random_words(clean_texts[i], i, 1), "c") for i in range(10)
    ]
    documents(spark, [*rows, (400, None, None)]).write.parquet(
        get_table_path(tmp_path, "documents")
    )

    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = (
        load_default_vocabulary()
        .decode(pa.array([row.token_ids for row in tokenized_rows]))
        .to_pylist()
    )
    assert [text.decode() for text in texts] == [
        clean_texts[row.doc_id] for row in tokenized_rows
    ]
    assert Counter(row.source for row in tokenized_rows) == {"a": 15, "b": 30, "c": 45}


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows(spark, odd_documents, name, stage):
    result_df = stage(spark, odd_documents, "")
    if name == "encode":
        assert to_multiset(result_df.select("doc_id")) == to_multiset(
            odd_documents.select("doc_id")
        )
    else:
        rows = to_multiset(result_df)
        assert (
            result_df.dtypes == odd_documents.dtypes
            and rows.keys() <= to_multiset(odd_documents).keys()
        )
        assert any(split_words(row[1]) for row in rows)


def test_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(get_table_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
