"""Exact deduplication that handles heavy hitters separately to avoid skew.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; they are
compared by SHA-256. Misra-Gries summaries find candidate hot digests. An exact count verifies them and selects the
row to keep for each, and that result is broadcast, so their duplicates are marked without a shuffle. Only the other
digests are shuffled, and none of them covers more than 1 / (``counters`` + 1) of all rows. Texts are hashed once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.llm.frames import (
    filter_kept_rows,
    materialize_with_row_no,
    row_key,
    dedup_priority,
    text_or_empty,
)
from rosterdock.session import materialize, get_shuffle_partitions

DEFAULT_NUM_COUNTERS = 4096

# Matches every whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_SUMMARY_SCHEMA = "digest binary, weight long"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of a text after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


def _summarize_misra_gries(
    counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the Misra-Gries summary of weighted digests. Apply it again to merge partial summaries."""
    summary: list[pa.RecordBatch] = []
    for batch in batches:
        totals = pa.Table.from_batches([*summary, batch]).group_by(
            "digest", use_threads=False
        )
        totals = totals.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = (
            pa.table([totals["digest"], weights], schema=batch.schema)
            .filter(weights > 0)
            .to_batches()
        )
    yield from summary


def find_frequent_digests(
    df: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return at most ``counters`` digests, including all that occur in more than 1 / (``counters`` + 1) of the rows."""
    summarize = partial(_summarize_misra_gries, counters)
    summaries = df.select("digest", F.lit(1).cast("long").alias("weight")).mapInArrow(
        summarize, _SUMMARY_SCHEMA
    )
    for num_partitions in (math.isqrt(get_shuffle_partitions(df.sparkSession)), 1):
        summaries = summaries.repartition(num_partitions).mapInArrow(
            summarize, _SUMMARY_SCHEMA
        )
    return summaries.select("digest")


def _mark_duplicates(
    documents: DataFrame, id_column: str, text_column: str, counters: int
) -> DataFrame:
    if counters < 1:
        raise ValueError("counters must be positive")
    digest = text_digest(text_or_empty(text_column))
    hashed_df = materialize_with_row_no(
        documents.select(
            row_key(id_column, text_column).alias("key"), digest.alias("digest")
        )
    )
    hashed_df = hashed_df.withColumn("id", F.col("key.id"))

    # Both broadcast tables have at most ``counters`` rows.
    heavy_hitters = materialize(
        hashed_df.join(
            F.broadcast(find_frequent_digests(hashed_df, counters)),
            "digest",
            "left_semi",
        )
        .groupBy("digest")
        .agg(F.min(dedup_priority()).alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, hashed_df.count() // (counters + 1)))
    )
    digest_window = Window.partitionBy("digest")
    non_skewed_df = hashed_df.join(
        F.broadcast(heavy_hitters), "digest", "left_anti"
    ).withColumns(
        {
            "winner": F.min(dedup_priority()).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    combined_df = hashed_df.join(F.broadcast(heavy_hitters), "digest").unionByName(
        non_skewed_df
    )
    return combined_df.withColumn("kept", F.col("row_no") == F.col("winner.row_no"))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return each row's id, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is kept: the one with the smallest id, with null ids last and ties broken arbitrarily.
    Null text is treated as empty, and texts are hashed in full regardless of length. Other columns are ignored, and
    empty input produces an empty result.
    """
    return _mark_duplicates(documents, id_column, text_column, counters).select(
        F.col("id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    decisions = _mark_duplicates(documents, id_column, text_column, counters)
    return filter_kept_rows(
        documents, row_key(id_column, text_column), decisions.filter("group_size > 1")
    )
