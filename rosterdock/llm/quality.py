"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristic labeling functions vote on every text, and Spark counts each vote pattern. From their
agreement, expectation-maximization estimates each function's accuracy on good and junk texts (Dawid and Skene,
1979). The resulting soft labels train a logistic regression on hashed features, which uses finer-grained signals
than the votes and also scores texts on which most labeling functions abstain.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.arrays import (
    to_list_array,
    to_struct_array,
    get_lengths,
    lengths_to_offsets,
)
from rosterdock.llm.frames import make_chunked_udf, text_or_empty
from rosterdock.llm.heuristics import (
    PROSE_LABELING_FUNCTIONS,
    LabelingFunction,
    TextProfile,
)

# Vote patterns are collected to the driver, and n labeling functions can produce up to 3 ** n of them.
MAX_LABELING_FUNCTIONS = 12

_FEATURE_BITS = 18
_SAMPLING_RANGE = 1 << 48
_EM_STEPS = 100
_TRAINING_STEPS = 300
_TEXTS_PER_STEP = 512
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5

# Prior pseudocounts of correct and incorrect votes on junk (row 0) and good texts (row 1).
# Heuristics often miss junk but rarely flag good prose.
_PRIOR_RIGHT = np.array([[2.0], [99.0]])
_PRIOR_WRONG = np.array([[4.0], [1.0]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _compute_votes(
    labellers: Sequence[LabelingFunction], profile: TextProfile
) -> np.ndarray:
    return np.column_stack([labeller.vote(profile.measures) for labeller in labellers])


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeling function's ``accuracy`` when it does not abstain.

    Row 0 of ``accuracy`` applies to junk and row 1 to good texts.
    """

    good_share: float
    accuracy: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes (1 = good, -1 = junk, 0 = abstain)."""
        junk_accuracy, good_accuracy = self.accuracy
        log_likelihood_ratio = (votes > 0) @ np.log(
            good_accuracy / (1 - junk_accuracy)
        ) + (votes < 0) @ np.log((1 - good_accuracy) / junk_accuracy)
        return _sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + log_likelihood_ratio
        )

    @classmethod
    def estimate(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximization to distinct rows of ``votes``, weighted by ``counts``."""
        p_good = 0.5 ** (votes < 0).sum(axis=1) ** 2
        for _ in range(_EM_STEPS):
            expected_counts = np.stack([1 - p_good, p_good]) * counts
            correct_counts = np.stack(
                [expected_counts[0] @ (votes < 0), expected_counts[1] @ (votes > 0)]
            )
            accuracy = (correct_counts + _PRIOR_RIGHT) / (
                expected_counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
            )
            model = cls((expected_counts[1].sum() + 2) / (counts.sum() + 3), accuracy)
            p_good = model.posterior(votes)
        return model


def _compute_vote_patterns(
    labellers: Sequence[LabelingFunction], texts: pa.Array
) -> pa.StructArray:
    profile = TextProfile(texts)
    pattern = (_compute_votes(labellers, profile) + 1) @ 3 ** np.arange(len(labellers))
    return to_struct_array(
        pattern=pattern, words=profile.measures[:, 0].astype(np.int64)
    )


def _build_training_examples(
    labellers: Sequence[LabelingFunction], model: LabelModel, texts: pa.Array
) -> pa.StructArray:
    profile = TextProfile(texts)
    row_indices, indices, values = profile.features(_FEATURE_BITS)
    feature_counts = np.bincount(row_indices, minlength=len(texts))
    label = model.posterior(_compute_votes(labellers, profile))
    return to_struct_array(
        label=label,
        indices=to_list_array(indices, feature_counts),
        values=to_list_array(values, feature_counts),
    )


def _fit_scorer(
    bias: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit logistic regression to pre-shuffled soft labels by minibatch SGD with momentum. Yield the feature weights."""
    sample = list(filter(len, batches))
    weights, velocity = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    if sample:
        sample = pa.concat_batches(sample)
        boundaries = np.linspace(
            0, len(sample), len(sample) // _TEXTS_PER_STEP + 2
        ).astype(int)
        for start, end in islice(cycle(pairwise(boundaries)), _TRAINING_STEPS):
            minibatch = sample[start:end]
            feature_counts = get_lengths(minibatch["indices"])
            values = minibatch["values"].flatten().to_numpy()
            indices = minibatch["indices"].flatten().to_numpy().astype(np.intp)
            scores = np.add.reduceat(
                weights[indices] * values, lengths_to_offsets(feature_counts)[:-1]
            )
            errors = (minibatch["label"].to_numpy() - _sigmoid(bias + scores)) * (
                _LEARNING_RATE / len(minibatch)
            )
            velocity = _MOMENTUM * velocity - _LEARNING_RATE * _WEIGHT_DECAY * weights
            np.add.at(
                velocity,
                indices,
                errors.astype(np.float32).repeat(feature_counts) * values,
            )
            weights += velocity
    yield pa.record_batch({"weight": weights})


def _score_texts(weights: np.ndarray, bias: float, texts: pa.Array) -> pa.Array:
    profile = TextProfile(texts)
    row_indices, indices, values = profile.features(_FEATURE_BITS)
    scores = _sigmoid(
        bias + np.bincount(row_indices, weights[indices] * values, len(texts))
    )
    return pa.array(scores * (profile.measures[:, 0] > 0))


class QualityClassifier:
    """A text quality classifier fitted to ``documents``.

    The ``label_model`` is estimated from the votes on all non-blank texts. The scorer is trained in a single task
    on a deterministic random sample, limited to ``sample_texts`` texts and roughly ``sample_words`` words. With no
    training data, every non-blank text is classified as good.
    """

    def __init__(
        self,
        documents: DataFrame,
        labellers: Sequence[LabelingFunction] = PROSE_LABELING_FUNCTIONS,
        *,
        text_column: str = "text",
        sample_texts: int = 10_000,
        sample_words: int = 3_000_000,
        seed: int = 0,
    ) -> None:
        if not 1 <= len(labellers) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(f"give 1 to {MAX_LABELING_FUNCTIONS} labellers")
        texts = documents.select(text_or_empty(text_column).alias("text")).filter(
            F.col("text").rlike(r"[^\x20\x09-\x0D]")
        )
        texts = texts.withColumn(
            "draw", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_SAMPLING_RANGE))
        )
        vote_pattern = make_chunked_udf(
            partial(_compute_vote_patterns, labellers), "pattern long, words long"
        )(F.col("text"))
        votes = texts.select(vote_pattern.alias("ballot"), "draw").select(
            "ballot.*", "draw"
        )
        pattern_stats = votes.groupBy("pattern").agg(
            F.count("*"), F.approx_count_distinct("draw"), F.avg("words")
        )
        patterns, counts, distinct_counts, avg_words = (
            column.to_numpy()
            for column in pattern_stats.toArrow().sort_by("pattern").columns
        )
        self.label_model = LabelModel.estimate(
            patterns[:, None] // 3 ** np.arange(len(labellers)) % 3 - 1, counts
        )
        self._bias = float(
            np.log(self.label_model.good_share / (1 - self.label_model.good_share))
        )

        # Duplicate texts have the same hash, and only one copy is sampled.
        sample_fraction = min(
            1,
            sample_texts / max(distinct_counts.sum(), 1),
            sample_words / max(distinct_counts @ avg_words, 1),
        )
        sample = texts.filter(
            F.col("draw") < int(sample_fraction * _SAMPLING_RANGE)
        ).distinct()
        example_udf = make_chunked_udf(
            partial(_build_training_examples, labellers, self.label_model),
            "label double, indices array<int>, values array<float>",
        )
        examples = (
            sample.select("draw", example_udf(F.col("text")).alias("example"))
            .orderBy("draw")
            .limit(sample_texts)
        )
        fitted = (
            examples.select("example.*")
            .mapInArrow(partial(_fit_scorer, self._bias), "weight float")
            .toArrow()
        )
        self._weights = (
            fitted["weight"].to_numpy()
            if len(fitted)
            else np.zeros(1 << _FEATURE_BITS, np.float32)
        )

    def score(
        self, documents: DataFrame, *, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``quality_score`` (the probability that the text is good) and a ``kept`` flag to each row.

        The threshold is inclusive. Null or blank texts score 0, and long texts are never truncated. Rows are scored
        independently, including duplicates, and empty input gives an empty result. Existing columns with either
        name are overwritten. No shuffle is required.
        """
        scored = documents.withColumn("quality_score", self._chance(text_column))
        return scored.withColumn("kept", F.col("quality_score") >= threshold)

    def drop_junk(
        self, documents: DataFrame, *, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``score`` marks as kept, with all columns unchanged."""
        return documents.filter(self._chance(text_column) >= threshold)

    def _chance(self, text_column: str) -> Column:
        return make_chunked_udf(
            partial(_score_texts, self._weights, self._bias), "double"
        )(text_or_empty(text_column))
