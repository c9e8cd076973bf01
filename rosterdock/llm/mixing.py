"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents in pseudorandom order, repeated up to ``max_epochs`` times. An entry's
virtual finish time is its source's cumulative word count up to and including that entry, divided by the source's
weight. All entries are range-partitioned and sorted by finish time, then truncated at the budget. Every prefix of
the mix is therefore proportional, and an exhausted source's shortfall is redistributed to the others by weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.frames import (
    hash_range_bucket,
    filter_kept_rows,
    literal_name_col,
    materialize_with_row_no,
    row_key,
    temp_column_name,
    text_or_empty,
    with_cumulative_offset,
)
from rosterdock.operators.groups import join_lookup, broadcast_if_small
from rosterdock.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORDS_PER_TASK = 1 << 23


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's ``source_size`` and ``weight``. Missing weights default to 0."""
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    invalid_weight_error = F.raise_error(
        "source weights must be finite and not negative"
    )
    validated_weight = F.when((weight >= 0) & (weight < math.inf), weight).otherwise(
        invalid_weight_error
    )
    weights = weights.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(validated_weight).alias("weight")
    )
    sources = join_lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    return sources.withColumn("weight", weight)


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count: its weight times a common level, capped at the source's capacity.

    The level is found by water-filling: the budget left by exhausted sources is divided among the rest, until no
    further source is exhausted. Each iteration is a single aggregation, so there can be as many sources as documents.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    level, next_exhaustion_level = 0.0, -math.inf
    while level > next_exhaustion_level:
        has_capacity = capacity / weight > level
        aggregates = (
            F.sum(F.when(~has_capacity, capacity)),
            F.sum(F.when(has_capacity, weight)),
            F.min(F.when(has_capacity, capacity / weight)),
        )
        exhausted_words, remaining_weight, next_exhaustion_level = (
            sources.filter(weight > 0).agg(*aggregates).first()
        )
        level, next_exhaustion_level = (
            (
                (budget - (exhausted_words or 0)) / remaining_weight,
                next_exhaustion_level,
            )
            if remaining_weight
            else (math.inf, math.inf)
        )
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(capacity, weight * level)).otherwise(0.0)
    )


def _build_sampling_schedule(
    sizes: DataFrame, sources: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the queue entries that fit the budget: ``row_no``, ``key``, ``epoch`` and ``word_offset`` in the mix."""
    size = F.col("size")
    key_hash = F.xxhash64(F.lit(seed), "key")
    tiebreakers = [F.col("key"), F.col("row_no")]
    queued = with_cumulative_offset(
        sizes.filter(size > 0),
        "served",
        size,
        ["source"],
        hash_range_bucket(sizes, key_hash),
        [key_hash, *tiebreakers],
    )
    entries = (
        join_lookup(materialize(queued), sources, ["source"], "left")
        .filter("target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "finish",
            (F.col("epoch") * F.col("source_size") + F.col("served") + size)
            / F.col("weight"),
        )
    )
    # Spark samples the entries to choose range boundaries, so partitions stay balanced even with skewed weights.
    sort_keys = [F.col("finish"), *tiebreakers, F.col("epoch")]
    partitioned = (
        entries.select(*sort_keys, size)
        .repartitionByRange(*sort_keys)
        .withColumn("range_no", F.spark_partition_id())
    )
    ordered = with_cumulative_offset(
        materialize(partitioned), "word_offset", size, [], F.col("range_no"), sort_keys
    )
    return ordered.filter(F.col("word_offset") + size <= budget).select(
        "row_no", "key", "epoch", "word_offset"
    )


def _sort_by_offset(df: DataFrame, offset: Column, max_offset: int) -> DataFrame:
    """Sort rows by word ``offset`` into partitions that cover equal word ranges.

    Partition boundaries are derived from the offsets, whereas ``orderBy`` would rescan all texts to sample them.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        max_offset // _WORDS_PER_TASK + 1,
    )
    partition_id = F.floor(offset / (max_offset // num_partitions + 1)).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(offset)


class CorpusMix:
    """A weighted mix of whole documents, limited to ``budget`` words (by default, the input's total word count).

    ``weights`` maps each source to its weight, or is a DataFrame with ``source`` and ``weight`` columns. Null is a
    valid source. Sources without a weight and null or blank texts are excluded. Duplicate rows and rows with a null
    id count as separate documents. Ties in finish time are broken by the smaller id, so the mix is deterministic
    for a given seed regardless of partitioning. Texts are never truncated: the mix ends before the first text that
    would exceed the budget. Empty input gives an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        *,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> None:
        if max_epochs < 1 or (budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and the budget must not be negative"
            )
        if isinstance(weights, Mapping):
            weight_rows = [
                (source, float(weight)) for source, weight in weights.items()
            ]
            weights = documents.sparkSession.createDataFrame(
                weight_rows, "source string, weight double"
            )
        self._documents = documents
        self._id_column = id_column
        self._key = row_key(id_column, text_column, source_column)
        self._sizes = materialize_with_row_no(
            documents.select(
                self._key.alias("key"),
                literal_name_col(source_column).cast("string").alias("source"),
                F.regexp_count(text_or_empty(text_column), F.lit(_WORD_PATTERN))
                .cast("long")
                .alias("size"),
            )
        )
        sources = materialize(_join_source_weights(self._sizes, weights))
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        self._sources = broadcast_if_small(_with_targets(sources, budget, max_epochs))
        self._entries = materialize(
            _build_sampling_schedule(
                self._sizes, self._sources, budget, max_epochs, seed
            )
        )

    def report(self) -> DataFrame:
        """Return each input row's id and ``size``, its source's ``source_size`` and ``target``, the number of words
        sampled from it (``taken``) and the number of times it was sampled (``copies``). Other columns are ignored.
        """
        copies = F.coalesce("count", F.lit(0))
        with_counts = self._sizes.join(
            self._entries.groupBy("row_no").count(), "row_no", "left"
        )
        return join_lookup(with_counts, self._sources, ["source"], "left").select(
            F.col("key.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
        )

    def documents(self, *, with_places: bool = False) -> DataFrame:
        """Return the sampled rows in mix order, once for each time they were sampled, with all columns unchanged.

        ``with_places`` adds ``epoch`` and ``word_offset`` columns, overwriting any existing columns with those names.
        """
        entry_column = temp_column_name()
        entries = broadcast_if_small(
            self._entries.select(
                F.struct("key", "epoch", "word_offset").alias(entry_column)
            )
        )
        deduplicated = filter_kept_rows(
            self._documents, self._key, self._sizes.withColumn("kept", F.lit(True))
        )
        sampled = deduplicated.join(entries, self._key == F.col(entry_column)["key"])
        mixed = _sort_by_offset(
            sampled,
            F.col(entry_column)["word_offset"],
            self._entries.agg(F.max("word_offset")).first()[0] or 0,
        )
        position_columns = {
            name: F.col(entry_column)[name] for name in ("epoch", "word_offset")
        }
        return (mixed.withColumns(position_columns) if with_places else mixed).drop(
            entry_column
        )
