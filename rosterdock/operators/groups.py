"""Skew-aware helpers for joining per-key aggregates and lookups onto rows.

A window partitioned by the key would send all rows of a hot key to one task. These helpers aggregate first,
which benefits from map-side partial aggregation, and join the result back so that a hot key spans many tasks.
Where that costs much more than the window, ``transform_with_skew_split`` applies it to the hot keys only.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import all_not_null, quote_identifier
from rosterdock.session import materialize, get_shuffle_partitions

DataFrameTransform = Callable[[DataFrame], DataFrame]

SLICES = 64
_NEIGHBOUR_BITS = 10

# A key is hot if it has more rows than this and would fill over a quarter of an average shuffle partition.
HOT_ROWS = 4096

BROADCAST_BYTES = 48 << 20
_ROW_OVERHEAD = 64


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Measure ``lookup_df`` and add a broadcast hint if it fits in ``BROADCAST_BYTES``; otherwise leave it to shuffle."""
    size_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD)
        ).first()[0]
        or 0
    )
    return F.broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df


def shuffle_hash_if_large(lookup_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if Spark estimates that ``lookup_df`` is too large to broadcast.

    This avoids sorting either side, but each task holds its partition of the lookup in memory, so the lookup
    should have far fewer rows than the other side of the join.
    """
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        lookup_df
        if estimated_bytes <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
        else lookup_df.hint("shuffle_hash")
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, onto ``rows`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of a join come directly from
    a shuffle, and an aggregate that is already partitioned by the key does not. Null-safe join keys force a
    shuffle on both sides, so skew join optimization applies.

    Spark may broadcast ``lookup_df`` if it is small, but never ``rows``. Spark estimates an aggregate to be as
    large as its input and would often broadcast the wrong side, so an inner join runs as a filtered left join.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
            for key, alias in key_aliases.items()
        )
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if how != "inner":
        return rows.join(lookup_df, join_condition, how).drop(*key_aliases.values())
    joined_df = rows.join(
        lookup_df.withColumn("_found", F.lit(True)), join_condition, "left"
    )
    # Filter on both sides: the optimizer would turn a filter on the lookup side alone back into an inner join.
    return joined_df.filter(
        F.coalesce(F.col("_found") & join_condition, F.lit(False))
    ).drop("_found", *key_aliases.values())


def join_lookup_skip_nulls(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left ``join_lookup`` where rows with a null last key match nothing and are salted by ``salt_columns``."""
    non_null_salt = F.when(all_not_null(keys[-1]), F.lit(0).cast("long"))
    salted_df = rows.withColumn(
        "_spread", non_null_salt.otherwise(F.xxhash64(*salt_columns))
    )
    return join_lookup(
        salted_df,
        lookup_df.withColumn("_spread", non_null_salt),
        [*keys, "_spread"],
        "left",
    ).drop("_spread")


def _salt_for_position(position: Column | str) -> Column:
    return F.pmod(F.shiftright(position, _NEIGHBOUR_BITS), F.lit(SLICES)).cast("int")


def with_salted_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[Column],
    *,
    position: Column | str = "row_no",
    having: Column | None = None,
    how: str = "left",
    among: DataFrame | None = None,
    few: bool = False,
) -> DataFrame:
    """Add each group's aggregates (``values``) to its rows, salting large groups by ``position``.

    Blocks of 1,024 consecutive positions are assigned round-robin to ``SLICES`` salts. A group's aggregates are
    replicated only for the salts it uses, so a small group costs one row and a hot group is joined by up to
    64 tasks, each of which AQE can split further (see ``join_lookup``). If rows have no position, pass a hash.

    Groups that fail ``having`` get nulls, or are dropped if ``how`` is ``inner``. ``among`` is a cheaper
    DataFrame with the same rows to aggregate, for when ``rows`` already includes other joins. Set ``few`` when few
    groups should get aggregates: they are materialized first and, if small enough, broadcast to avoid shuffling ``rows``.
    """
    salt = _salt_for_position(position)
    salt_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt))
    aggregates_df = (
        (rows if among is None else among)
        .groupBy(*keys)
        .agg(*values, salt_bitmask.alias("_occupied"))
    )
    if having is not None:
        aggregates_df = aggregates_df.filter(having)
    replicated_df = (
        aggregates_df.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
        )
        .filter(F.getbit("_occupied", F.col("_slice")) == 1)
        .drop("_occupied")
    )
    if few:
        replicated_df = broadcast_if_small(materialize(replicated_df))
    return join_lookup(
        rows.withColumn("_slice", salt), replicated_df, [*keys, "_slice"], how
    ).drop("_slice")


def hot_keys_from_counts(counts_df: DataFrame, total_rows: int | None = None) -> list:
    """Return the keys with too many rows for one task, given a DataFrame of (key, row count) pairs.

    By definition there are fewer than four hot keys per shuffle partition, so collecting that many misses none.
    Pass ``total_rows``, if known, to skip summing the counts.
    """
    counts_df, max_hot_keys = counts_df.toDF(
        "group", "size"
    ), 4 * get_shuffle_partitions(counts_df.sparkSession)
    top_counts = (
        counts_df.filter(F.col("size") > HOT_ROWS)
        .orderBy(F.desc("size"))
        .take(max_hot_keys)
    )
    if top_counts and total_rows is None:
        total_rows = counts_df.agg(F.sum("size")).first()[0]
    return [
        key for key, row_count in top_counts if row_count * max_hot_keys > total_rows
    ]


def find_hot_keys(rows: DataFrame, group_key: Column | str) -> list:
    """Return the values of ``group_key`` with too many rows for one task. Triggers a Spark job to count them."""
    return hot_keys_from_counts(rows.groupBy(group_key).count())


def _hot_key_condition(
    rows: DataFrame, keys: Sequence[str], known_hot: list | None
) -> Column | None:
    """Build a predicate on ``keys`` that matches the hot keys of ``rows``, or return ``None`` if there are none."""
    # Compare a single key without hashing it, to allow predicate pushdown.
    group_key = F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)
    hot_keys = find_hot_keys(rows, group_key) if known_hot is None else known_hot
    return (
        group_key.isin(hot_keys) | (group_key.isNull() & F.lit(None in hot_keys))
        if hot_keys
        else None
    )


def transform_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    default_transform: DataFrameTransform,
    hot_transform: DataFrameTransform,
    known_hot: list | None = None,
) -> DataFrame:
    """Apply ``hot_transform`` to rows with hot keys and the equivalent ``default_transform`` to the rest.

    ``default_transform`` may use a window over ``keys``, which needs fewer shuffles than splitting a group.
    For a single key column, pass its hot values as ``known_hot`` to skip counting.
    """
    is_hot = _hot_key_condition(rows, keys, known_hot)
    if is_hot is None:
        return default_transform(rows)
    return default_transform(rows.filter(~is_hot.eqNullSafe(True))).unionByName(
        hot_transform(rows.filter(is_hot))
    )


def join_lookup_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    known_hot: list | None = None,
) -> DataFrame:
    """Run ``join_lookup`` on rows keyed by file, sheet or upload, salting hot keys by ``row_no``.

    Counting rows for such keys is cheap, and only the lookup rows of hot keys are replicated for every salt.
    """
    is_hot = _hot_key_condition(rows, keys, known_hot)
    if is_hot is None:
        return join_lookup(rows, lookup_df, keys, how)
    salted_df = rows.withColumn(
        "_slice",
        F.when(is_hot & all_not_null("row_no"), _salt_for_position("row_no")).otherwise(
            0
        ),
    )
    replicated_df = lookup_df.withColumn(
        "_slice",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, SLICES - 1).otherwise(0))),
    )
    return join_lookup(salted_df, replicated_df, [*keys, "_slice"], how).drop("_slice")


def compute_fingerprints(rows: DataFrame, key: str, content: Column) -> DataFrame:
    """Compute an order-independent ``fingerprint`` of ``content`` and the row count (``size``) per ``key``.

    The fingerprint sums six independent 24-bit hashes of each row, so it uses partial aggregation and never
    collects or sorts a group. Duplicate rows contribute once per occurrence.
    """
    hash_sums_sql = ", ".join(
        f"sum(shiftright(xxhash64({seed}, content), 40))" for seed in range(6)
    )
    return (
        rows.select(key, content.alias("content"))
        .groupBy(key)
        .agg(
            F.count("*").alias("size"),
            F.expr(f"concat_ws(':', count(*), {hash_sums_sql})").alias("fingerprint"),
        )
    )
