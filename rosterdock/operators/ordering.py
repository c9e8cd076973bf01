"""Row numbering, lag/lead and top-N selection without sorting a whole table or a hot key in one task.

The grouped helpers take a ``bucket``: a coarse, monotonically non-decreasing function of the sort order. Rows
are sorted only within a bucket, and a one-row-per-bucket summary supplies boundary values and offsets.
Without a bucket they use plain windows; ``apply_with_hot_key_bucketing`` picks the right strategy for each key.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.functions.text import collection_literal
from rosterdock.operators.groups import join_lookup, transform_with_skew_split
from rosterdock.session import materialize

# monotonically_increasing_id() stores the position within a partition in this many low bits, and the partition id above.
_POSITION_BITS = 33


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, sorted by ``order``, which must not have ties.

    The rows are range-partitioned and checkpointed, so only one count per partition is collected, and the
    numbers stay the same when an executor is lost.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    position = F.col(output_column).bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(
        output_column,
        F.get(collection_literal(list(offsets), "array<bigint>"), partition_id)
        + position,
    )


def apply_with_hot_key_bucketing(
    transform: Callable[..., DataFrame],
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    **kwargs
) -> DataFrame:
    """Apply ``transform(rows, keys, bucket, **kwargs)`` to hot keys, and the same without a bucket to the rest."""
    return transform_with_skew_split(
        rows,
        keys,
        lambda df: transform(df, keys, None, **kwargs),
        lambda df: transform(df, keys, bucket, **kwargs),
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column | None,
    entry: Column,
    counted: Column | None = None,
) -> DataFrame:
    """Add lag, lead and a running count per group, ordered by ``entry``, which must be unique within the group.

    ``previous`` and ``following`` are the lag and lead of ``entry``. ``position`` is the number of rows matching
    ``counted`` (by default all) up to and including the current row. To read more fields from adjacent rows,
    make ``entry`` a struct whose first field is the sort key.
    """
    increment = F.lit(1) if counted is None else counted.cast("int")
    if bucket is None:
        row_window = Window.partitionBy(*keys).orderBy("_entry")
        return rows.withColumn("_entry", entry).select(
            *rows.columns,
            F.lag("_entry").over(row_window).alias("previous"),
            F.lead("_entry").over(row_window).alias("following"),
            F.sum(increment)
            .over(row_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("position"),
        )

    bucketed_df = rows.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_summary_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
            F.sum(increment).alias("weight"),
        )
        .select(
            *bucket_keys,
            F.lag("last").over(bucket_window).alias("_before"),
            F.lead("first").over(bucket_window).alias("_after"),
            (F.sum("weight").over(bucket_window) - F.col("weight")).alias("_offset"),
        )
    )
    return join_lookup(
        with_neighbours(bucketed_df, bucket_keys, None, entry, counted),
        bucket_summary_df,
        bucket_keys,
        "left",
    ).select(
        *rows.columns,
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("following", "_after").alias("following"),
        (F.col("position") + F.col("_offset")).alias("position"),
    )


def lowest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column | None,
    order: Sequence[Column | str],
    quota: Callable[[Column], Column],
) -> DataFrame:
    """Return the first ``quota(group size)`` rows of each group, with ``group_rows`` and ``position`` columns.

    Buckets that start beyond the quota are pruned using only their row counts, so a bucketed group sorts
    little more than the rows it returns.
    """
    group_window = Window.partitionBy(*keys)
    row_limit = quota(F.col("group_rows"))
    if bucket is None:
        ranked_df = rows.withColumn(
            "position", F.row_number().over(group_window.orderBy(*order)).cast("long")
        )
        ranked_df = ranked_df.withColumn("group_rows", F.count("*").over(group_window))
    else:
        bucketed_df = rows.withColumn("_bucket", bucket)
        bucket_keys = [*keys, "_bucket"]
        offset = F.sum("count").over(group_window.orderBy("_bucket")) - F.col("count")
        selected_buckets_df = (
            bucketed_df.groupBy(*bucket_keys)
            .count()
            .select(
                *bucket_keys,
                offset.alias("_offset"),
                F.sum("count").over(group_window).alias("group_rows"),
            )
            .filter(F.col("_offset") < row_limit)
        )
        position_in_bucket = F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(*order)
        )
        ranked_df = join_lookup(
            bucketed_df, selected_buckets_df, bucket_keys
        ).withColumn("position", F.col("_offset") + position_in_bucket)
    return ranked_df.filter(F.col("position") <= row_limit).select(
        *rows.columns, "group_rows", "position"
    )
