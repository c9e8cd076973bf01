"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's weight, and the
key is assigned to the shard with the lowest score. Shards therefore receive keys in proportion to their weights.
Adding a shard or raising its weight only moves rows into that shard, and retiring one only moves its own rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import collection_literal, evaluate_once
from rosterdock.llm.frames import (
    hash_range_bucket,
    literal_name_col,
    temp_column_name,
    with_cumulative_offset,
)
from rosterdock.operators.groups import transform_with_skew_split
from rosterdock.session import materialize

_FRACTION_BITS = 52


def _hash_key(key: Column, seed: int) -> Column:
    """Hash the key as a string, so that widening an ID column's type does not change shard assignments."""
    return F.xxhash64(F.lit(seed), key.cast("string"))


def shard_for_key(key: Column, shards: int | Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard index for a key.

    ``shards`` is either a count of equally weighted shards or a sequence of weights. A weight of 0 retires a shard.
    """
    weights = [1.0] * shards if isinstance(shards, int) else list(shards)
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    rates = collection_literal([float(weight) for weight in weights], "array<double>")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(rate: Column, shard: Column) -> Column:
            hash_bits = F.shiftrightunsigned(
                F.xxhash64(key_hash, shard), 64 - _FRACTION_BITS
            )
            return F.try_divide(-F.log((hash_bits + 0.5) / 2.0**_FRACTION_BITS), rate)

        return evaluate_once(
            F.transform(rates, score_shard),
            lambda scores: F.array_position(scores, F.array_min(scores)) - 1,
        )

    return evaluate_once(_hash_key(key, seed), select_shard).cast("int")


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[float],
    *,
    key_column: str = "doc_id",
    seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its gapless zero-based position in a deterministic shuffle of the shard.

    Assignment depends only on the key. Rows with equal keys, including null keys, share a shard and get adjacent
    slots in unspecified order; rows of a hot key too large for one task are spread across its shard instead. To
    co-locate identical texts, use their digest as the key. Other columns pass through unchanged, except that
    existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
    """
    tmp_key_col = temp_column_name()
    tmp_hash_col = temp_column_name()

    def salt_hot_keys(hot_df: DataFrame) -> DataFrame:
        return materialize(
            hot_df.withColumn(tmp_hash_col, F.xxhash64(F.monotonically_increasing_id()))
        )

    hashed_df = df.withColumn(tmp_key_col, literal_name_col(key_column)).withColumn(
        tmp_hash_col, _hash_key(F.col(tmp_key_col), seed)
    )
    sharded_df = transform_with_skew_split(
        hashed_df, [tmp_hash_col], lambda rows: rows, salt_hot_keys
    )
    sharded_df = sharded_df.withColumn(
        "shard", shard_for_key(F.col(tmp_key_col), shards, seed)
    )
    order = [F.col(tmp_hash_col), F.col(tmp_key_col)]
    return with_cumulative_offset(
        sharded_df,
        "slot",
        F.lit(1),
        ["shard"],
        hash_range_bucket(sharded_df, order[0]),
        order,
    ).drop(tmp_key_col, tmp_hash_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, with consecutive slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")
