import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterdock.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from rosterdock.operators import groups
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("counters", [1, 6, 4096])
def test_frequent_and_rare_digests_match_brute_force(spark, counters):
    separators = [" ", "  ", "\t", " \n", "\r ", "\u00a0"]
    rows = [
        (
            i,
            f"text{separators[i % 6]}{0 if i % 5 < 2 else i % 97}"
            + " " * (i % 11 == 0),
        )
        for i in range(900)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(5), counters=counters
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows))


def test_heavy_hitter_summary_is_bounded_and_contains_all_frequent_digests(spark):
    value = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") > 52_000, 1)
        .otherwise(F.col("id"))
    )
    df = spark.range(60_000, numPartitions=4).select(
        value.cast("string").cast("binary").alias("digest")
    )
    frequent_digests = {
        bytes(digest) for (digest,) in find_frequent_digests(df, counters=12).collect()
    }
    assert {b"0", b"1"} <= frequent_digests and len(frequent_digests) <= 12


def test_edge_case_rows(odd_documents):
    assert to_multiset(find_exact_duplicates(odd_documents)) == to_multiset(
        brute_force_dedup(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, groups.BROADCAST_BYTES])
def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(
    odd_documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", broadcast_bytes)
    deduplicated_df = drop_exact_duplicates(odd_documents)
    rows = to_multiset(deduplicated_df)
    assert deduplicated_df.columns == odd_documents.columns and rows <= to_multiset(
        odd_documents
    )
    assert Counter(row[0] for row in rows.elements()) == Counter(
        row[0] for row in brute_force_dedup(EDGE_CASE_ROWS) if row[3]
    )


def test_empty_input(no_documents):
    assert (
        find_exact_duplicates(no_documents).collect()
        == drop_exact_duplicates(no_documents).collect()
        == []
    )
