import numpy as np
import pyarrow as pa
import pytest

from rosterdock.llm.heuristics import TEXT_METRICS, TextProfile
from rosterdock.llm.quality import LabelModel, QualityClassifier
from rosterdock.llm.queries import quality_scores
from tests.helpers import to_multiset, records
from tests.llm.corpora import documents, generate_prose, split_words


def generate_corrupted_text(seed):
    """Generate synthetic low-quality text by deliberately corrupting prose."""
    words = generate_prose(seed).split()
    return [
        " ".join(f"{word}~^~" for word in words),
        " ".join([f"{word.upper()}?!" for word in words[:20]] * 6),
        " > ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def test_expectation_maximization_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    accuracy = np.array([[0.9, 0.7, 0.5, 0.8, 0.6], [0.95, 0.85, 0.99, 0.7, 0.9]])
    is_good = rng.random(100_000) < 0.7
    is_correct = rng.random((100_000, 5)) < accuracy[is_good.astype(int)]
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random((100_000, 5)) < 0.8
    )
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_computes_metrics_for_short_text():
    metrics = dict(
        zip(
            TEXT_METRICS,
            TextProfile(pa.array(["", "Go go go | éé. 12", "go"])).measures[1],
        )
    )
    word_metric_counts = {
        "plain_words": 4,
        "short_words": 3,
        "letterless_words": 2,
        "sentence_ends": 1,
        "top_word": 3,
    }
    word_metric_counts |= {"stutter": 2, "repeated_pairs": 1, "repeated_phrases": 0}
    expected = {"words": 6, "letters": 8 / 12, "symbols": 1 / 12, "capitals": 1 / 8}
    assert metrics == pytest.approx(
        expected | {name: count / 6 for name, count in word_metric_counts.items()}
    )


def test_predictions_agree_with_unseen_ground_truth_labels(spark, data_dir):
    predictions = {
        row.doc_id: row.kept for row in quality_scores(spark, data_dir).collect()
    }
    labels = records(data_dir, "labels")
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.1
    )


def test_small_training_sample_generalizes_regardless_of_partitioning(spark):
    train_df = documents(
        spark,
        [
            (i, generate_prose(i, 5 + i % 200) if i % 5 else generate_corrupted_text(i))
            for i in range(1200)
        ],
    )
    eval_df = documents(
        spark,
        [
            (i, generate_prose(i, 3 + i % 90) if i % 3 else generate_corrupted_text(i))
            for i in range(2000, 2200)
        ],
    )
    classifiers = (
        QualityClassifier(df, sample_texts=300)
        for df in (train_df, train_df.repartition(5))
    )
    scores, repartitioned_scores = (
        classifier.score(eval_df).collect() for classifier in classifiers
    )
    assert all(row.kept == bool(row.doc_id % 3) for row in scores)
    assert to_multiset(scores) == to_multiset(repartitioned_scores)


def test_keeps_all_rows_of_clean_corpus(spark):
    clean_df = documents(spark, [(i, generate_prose(i, 1 + i)) for i in range(400)])
    assert QualityClassifier(clean_df).drop_junk(clean_df).count() == 400


def test_edge_case_rows(odd_documents):
    classifier = QualityClassifier(odd_documents)
    for row in classifier.score(odd_documents).collect():
        assert (
            row.kept
            if split_words(row.text)
            else (row.quality_score, row.kept) == (0, False)
        )
    assert to_multiset(classifier.drop_junk(odd_documents)) == to_multiset(
        row for row in odd_documents.collect() if split_words(row.text)
    )
    assert (
        classifier.drop_junk(odd_documents, threshold=0).count()
        == odd_documents.count()
    )


def test_empty_input(spark, no_documents):
    classifier = QualityClassifier(no_documents)
    assert classifier.score(no_documents).collect() == []
    assert classifier.score(documents(spark, [(1, "anything")])).first().kept
