"""Text scoring with a log-bilinear language model trained on a full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased, and each gets one end-of-text token. Every training token
is counted in a table that stays distributed. The most frequent words have their own embeddings; all others map to a
single rare-word token, whose probability is divided among them by their add-one smoothed counts. Unseen words count
as one out-of-vocabulary outcome, so the model is normalized over the training vocabulary plus that outcome.

Training runs for one epoch. Each task runs noise-contrastive estimation on its partition, starting from the current
weights, and the results are averaged in a shuffle. A small warm-up sample is trained first so that the tasks share
an aligned embedding space before training on the rest. Tasks receive only the weights and a bounded vocabulary of
frequent words; the counts of other words are looked up with a join.
"""

import copy
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.arrays import (
    LARGE_CHUNK_SIZE,
    to_list_array,
    to_struct_array,
    chunks,
    lengths_to_offsets,
    split_words,
)
from rosterdock.llm.frames import (
    make_chunked_udf,
    literal_name_col,
    materialize_with_row_no,
    configure_arrow_batch_size,
    text_or_empty,
)
from rosterdock.llm.log_bilinear import END, LogBilinear
from rosterdock.operators.groups import join_lookup
from rosterdock.session import materialize

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
# Training round boundaries, in 64ths of the corpus. Weights are averaged after each round.
_AVERAGING_POINTS = (0, 8, 64)
_WEIGHTS_PER_ROW = 4096
_MAX_BUFFERED_WORDS = 500_000


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated in a buffer of bounded size."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table(
            {"word": totals["word"], "count": totals["count_sum"]}
        ).to_batches(1 << 16)

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in chunks(batch["text"], LARGE_CHUNK_SIZE):
            words, word_counts = split_words(batch["text"][chunk])
            buffer.append(
                pa.record_batch(words.value_counts().flatten(), ["word", "count"])
            )
            buffer.append(
                pa.record_batch(
                    [[_END_TOKEN], [len(word_counts)]], schema=buffer[-1].schema
                )
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _average_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the tasks' ``values`` for each weight shard (``part``), weighted by the ``tokens`` each trained on."""
    weighted_sums = defaultdict(float)
    token_totals = defaultdict(int)
    for batch in batches:
        for shard, num_tokens, values in zip(
            batch["part"].to_pylist(), batch["tokens"].to_pylist(), batch["values"]
        ):
            weighted_sums[shard] += num_tokens * values.values.to_numpy().astype(
                np.float64
            )
            token_totals[shard] += num_tokens
    for shard, num_tokens in token_totals.items():
        yield pa.record_batch(
            {
                "part": [shard],
                "tokens": [num_tokens],
                "values": [np.float32(weighted_sums[shard] / num_tokens)],
            }
        )


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    ).astype(np.float64)


@dataclass
class _Scorer:
    """State sent to tasks: the vocabulary (end token, then words by descending count) and the top words' network."""

    words: pa.Array
    counts: np.ndarray
    rare_word: int
    network: LogBilinear

    def _look_up(self, words: pa.Array, vocab_size: int) -> np.ndarray:
        """Return each word's index in the first ``vocab_size`` vocabulary entries, or ``vocab_size`` if absent."""
        return (
            pc.index_in(words, self.words[:vocab_size].cast(words.type))
            .fill_null(vocab_size)
            .to_numpy()
        )

    def train(
        self, seed: tuple[int, int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        network = copy.deepcopy(self.network)
        num_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        squared_grad_sums = np.ones(len(network.weights), np.float32)
        for batch in batches:
            for chunk in chunks(batch["text"], LARGE_CHUNK_SIZE):
                words, word_counts = split_words(batch["text"][chunk])
                examples = network.examples(
                    self._look_up(words, self.rare_word), word_counts
                )
                network.train(examples, squared_grad_sums, rng)
                num_tokens += examples.shape[1]
        if num_tokens:
            flat_weights = network.weights.ravel()
            shard_sizes = np.bincount(np.arange(len(flat_weights)) // _WEIGHTS_PER_ROW)
            shard_metadata = {
                "part": np.arange(len(shard_sizes)),
                "tokens": np.full(len(shard_sizes), num_tokens),
            }
            yield pa.record_batch(
                {**shard_metadata, "values": to_list_array(flat_weights, shard_sizes)}
            )

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's network score, the sums over its in-vocabulary tokens, and its ``unlisted`` words."""
        words, word_counts = split_words(texts)
        word_ids = self._look_up(words, len(self.words))
        is_unlisted = word_ids == len(self.words)
        unlisted_counts = np.diff(
            lengths_to_offsets(is_unlisted)[lengths_to_offsets(word_counts)]
        )
        log_counts = np.append(np.log10(self.counts + 1), 0)[word_ids]
        examples = self.network.examples(
            np.minimum(word_ids, self.rare_word), word_counts
        )
        return to_struct_array(
            n_tokens=word_counts + 1,
            n_listed=word_counts - unlisted_counts + int(self.counts[END] > 0),
            log_counts=_sum_per_text(log_counts, word_counts)
            + math.log10(self.counts[END] + 1),
            n_rare=_sum_per_text(word_ids >= self.rare_word, word_counts),
            rare_log_counts=_sum_per_text(
                log_counts * (word_ids >= self.rare_word), word_counts
            ),
            network=_sum_per_text(
                self.network.log_probabilities(examples), word_counts + 1
            )
            / math.log(10),
            unlisted=to_list_array(words.filter(is_unlisted), unlisted_counts),
        )


_SCORE_SUMS_SCHEMA = (
    "n_tokens long, n_listed long, log_counts double, n_rare double, rare_log_counts double, network double,"
    " unlisted array<string>"
)


def _frequency_bucket() -> Column:
    return F.floor(F.log2("count") * 16)


class LanguageModel:
    """A language model trained on every token of ``documents``. Null text is treated as empty.

    The top ``vector_words`` words get embeddings of size ``dimensions``, and each token is predicted from the previous
    ``context_words`` words. At most ``listed_words`` counts are sent to the tasks; this limit does not affect results
    as long as it covers the words with embeddings. Frequency ties are broken by code point order. Counts are exact,
    but the weights vary slightly with the partitioning. With no documents, every token is unknown.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        text_column: str = "text",
        vector_words: int = 1 << 14,
        listed_words: int = 1 << 18,
        dimensions: int = 16,
        context_words: int = 3,
        seed: int = 0,
    ) -> None:
        if (
            min(vector_words, listed_words, dimensions, context_words) < 1
            or dimensions % 2
        ):
            raise ValueError(
                "the model's sizes must be positive, and its dimensions even"
            )
        configure_arrow_batch_size(documents.sparkSession)
        texts = documents.select(text_or_empty(text_column).alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        token_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )

        # Safe to collect: there are at most 16 buckets for each of a count's 63 bits.
        buckets = (
            token_counts.groupBy(_frequency_bucket())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        buckets.sort(reverse=True)
        self.distinct_tokens, self.train_tokens = (
            sum(bucket[field] for bucket in buckets) for field in (1, 2)
        )
        cumulative_sizes = accumulate(size for _, size, _ in buckets)
        cutoff_bucket = max(
            (
                bucket[0]
                for bucket, size in zip(buckets, cumulative_sizes)
                if size > listed_words
            ),
            default=-1,
        )
        is_listed = (_frequency_bucket() > cutoff_bucket) | (
            F.col("word") == _END_TOKEN
        )
        self._unlisted = token_counts.filter(~is_listed)

        vocab = (
            token_counts.filter(is_listed)
            .withColumn("is_word", F.col("word") != _END_TOKEN)
            .toArrow()
        )
        vocab = vocab.sort_by(
            [("is_word", "ascending"), ("count", "descending"), ("word", "ascending")]
        )
        vocab = vocab if len(vocab) else pa.table({"word": [_END_TOKEN], "count": [0]})
        smoothed_counts = vocab["count"].to_numpy()[:vector_words] + 1
        self._total = self.train_tokens + self.distinct_tokens + 1
        self._rare_total = max(1, self._total - int(smoothed_counts.sum()))
        network = LogBilinear(
            np.append(smoothed_counts, self._rare_total),
            dimensions,
            context_words,
            seed,
        )
        self._scorer = _Scorer(
            vocab["word"].combine_chunks(),
            vocab["count"].to_numpy(),
            len(smoothed_counts),
            network,
        )

        hash_bucket = F.pmod(
            F.xxhash64(F.lit(seed), "text"), F.lit(_AVERAGING_POINTS[-1])
        )
        for start, end in pairwise(_AVERAGING_POINTS):
            self._train(
                texts.filter(hash_bucket.between(start, end - 1)), (seed, start)
            )

    def _train(self, texts: DataFrame, seed: tuple[int, int]) -> None:
        schema = "part long, tokens long, values array<float>"
        task_weights = texts.mapInArrow(partial(self._scorer.train, seed), schema)
        averaged = (
            task_weights.repartition("part")
            .mapInArrow(_average_weights, schema)
            .toArrow()
            .sort_by("part")
        )
        if len(averaged):
            weights = self._scorer.network.weights
            weights[:] = (
                pc.list_flatten(averaged["values"]).to_numpy().reshape(weights.shape)
            )

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

        Both scores are log10 probabilities of the full text, regardless of length: ``base_score`` uses add-one
        smoothed unigram counts, and ``score`` uses the model. Null or empty text is scored as just the end token.
        Every row is scored independently, including duplicate rows and rows with null ids. Other columns are
        ignored, and empty input produces an empty result.
        """
        score_sums = make_chunked_udf(
            self._scorer.score, _SCORE_SUMS_SCHEMA, LARGE_CHUNK_SIZE
        )(text_or_empty(text_column))
        scored_df = materialize_with_row_no(
            documents.select(
                literal_name_col(id_column).alias("id"), score_sums.alias("sums")
            ).select("id", "sums.*")
        )
        unlisted_stats = (
            join_lookup(
                scored_df.select("row_no", F.explode("unlisted").alias("word")),
                self._unlisted,
                ["word"],
            )
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") + 1)).alias("found"),
            )
        )
        unlisted_log_counts = F.coalesce("found", F.lit(0.0))
        rare_log_prob = (
            F.col("rare_log_counts")
            + unlisted_log_counts
            - F.col("n_rare") * math.log10(self._rare_total)
        )
        return scored_df.join(unlisted_stats, "row_no", "left").select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_listed") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
            (
                F.col("log_counts")
                + unlisted_log_counts
                - F.col("n_tokens") * math.log10(self._total)
            ).alias("base_score"),
            (F.col("network") + rare_log_prob).alias("score"),
        )
