import base64
import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterdock.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from rosterdock.llm.queries import RANK_FILE, load_default_vocabulary, token_digests
from tests.helpers import to_multiset, create_df, records


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_token_digests_match_tiktoken(spark, data_dir, expected_ids):
    def compute_digests(row):
        ids = expected_ids(row["text"] or "")
        hash_inputs = (" ".join(map(str, ids)), row["text"] or "")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    assert to_multiset(token_digests(spark, data_dir)) == to_multiset(
        map(compute_digests, records(data_dir, "documents"))
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("a b'sl\n\t1é.\x1c\u00a0", max_size=200),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode(vocabulary, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[start : start + 16])
        for start in range(0, len(code_points), 16)
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        f"{ord(text[0]):x}"
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


def test_rank_ties_merge_leftmost_first_for_any_piece_length():
    rng = random.Random(0)
    merged_tokens = list(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))): None for _ in range(90)}
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
        )
    }
    texts = [
        text
        for size in range(1, 140)
        for text in ("a" * size, "".join(rng.choices("ab", k=size)))
    ]
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_very_long_piece_matches_tiktoken(vocabulary, expected_ids):
    text = "".join(random.Random(0).choices("etaoinshr", k=60_000))
    assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_rows(odd_documents, vocabulary, expected_ids):
    rows = decode_ids(encode_texts(odd_documents, vocabulary), vocabulary).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text or ""),
            (row.text or "").encode(),
        )


def test_special_tokens_encode_as_text_and_invalid_utf8_is_replaced(
    spark, vocabulary, expected_ids
):
    # The invalid UTF-8 byte is synthetic test data.
    df = spark.sql("SELECT concat('<|endoftext|>', CAST(X'FF' AS STRING)) AS text")
    assert encode_texts(df, vocabulary).select("token_ids").first()[0] == expected_ids(
        "<|endoftext|>\ufffd"
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    df = create_df(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([50_256],), ([64],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        b"",
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_empty_input(no_documents, vocabulary):
    assert (
        decode_ids(encode_texts(no_documents, vocabulary), vocabulary).collect() == []
    )
