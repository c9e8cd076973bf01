import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from rosterdock.llm.language_model import LanguageModel
from rosterdock.llm.log_bilinear import END, LogBilinear
from rosterdock.llm.queries import language_model_scores
from tests.helpers import records
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words


def tokens_of(text):
    return [*split_words(text), None]


def compute_reference_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), base_score


def counted(rows):
    return np.array(sorted((row.n_tokens, row.n_known, row.base_score) for row in rows))


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = {row["doc_id"]: row["text"] for row in records(data_dir, "documents")}
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    rows = language_model_scores(spark, data_dir).collect()
    assert counted(rows) == pytest.approx(
        np.array(
            sorted(compute_reference_scores(training_texts.values(), texts.values()))
        ),
        rel=1e-10,
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in training_texts.values())
    }
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == texts.keys() - training_texts.keys()
    assert sum(row.score for row in held_out) > 0.99 * sum(
        row.base_score for row in held_out
    )


def test_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    network = LogBilinear(1 / np.arange(1, 3001), dimensions=8, context_words=2, seed=0)
    network.weights[:] = rng.normal(size=network.weights.shape)
    for context in rng.integers(3000, size=(5, 2)):
        examples = np.vstack(
            [np.arange(3000), np.repeat(context[:, None], 3000, axis=1)]
        )
        assert np.exp(network.log_probabilities(examples)).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_context_does_not_cross_document_boundaries():
    network = LogBilinear(np.ones(9), dimensions=4, context_words=2, seed=0)
    examples = network.examples(np.array([5, 6, 7]), np.array([2, 0, 1])).T.tolist()
    assert examples == [
        [5, END, END],
        [6, 5, END],
        [END, 6, 5],
        [END, END, END],
        [7, END, END],
        [END, 7, END],
    ]


def test_model_learns_word_order(spark):
    def make_word_sequence(start):
        return [f"n{(start + step) % 50}" for step in range(60)]

    model = LanguageModel(
        documents(
            spark, [(i, f"{' '.join(make_word_sequence(i))} {i}") for i in range(4000)]
        ).coalesce(2)
    )
    shuffled = random.Random(0).sample(make_word_sequence(7), 60)
    eval_df = documents(
        spark, [(1, " ".join(make_word_sequence(7))), (2, " ".join(shuffled))]
    )
    in_order, out_of_order = model.score(eval_df).orderBy("doc_id").collect()
    assert in_order.base_score == pytest.approx(out_of_order.base_score)
    assert (
        in_order.score > in_order.base_score / 3
        and out_of_order.score < out_of_order.base_score
    )


def test_joined_and_in_memory_counts_give_same_scores(spark):
    df = documents(spark, [(i, generate_prose(i)) for i in range(200)]).coalesce(1)
    models = (
        LanguageModel(df.limit(150), vector_words=10, listed_words=max_words)
        for max_words in (40, 1_000_000)
    )
    joined_scores, in_memory_scores = (
        np.array(model.score(df).sort("doc_id").collect()) for model in models
    )
    assert joined_scores == pytest.approx(in_memory_scores, rel=1e-9)


def test_edge_case_rows(odd_documents):
    rows = LanguageModel(odd_documents, listed_words=100).score(odd_documents).collect()
    texts = [row[1] for row in EDGE_CASE_ROWS]
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert counted(rows) == pytest.approx(
        np.array(sorted(compute_reference_scores(texts, texts))), rel=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_input(spark, no_documents):
    model = LanguageModel(no_documents)
    assert model.train_tokens == 0 and model.score(no_documents).collect() == []
    [row] = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
