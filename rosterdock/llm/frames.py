"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterdock.functions.text import quote_identifier
from rosterdock.llm.arrays import CHUNK_SIZE, chunks
from rosterdock.operators.groups import (
    join_lookup,
    broadcast_if_small,
    with_salted_aggregates,
)
from rosterdock.session import materialize, get_shuffle_partitions

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def literal_name_col(name: str) -> Column:
    """Return the column with exactly this name, without parsing dots as nested field access."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(literal_name_col(name).cast("string"), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    By default a batch of texts is tens of MB, and every task holds several copies of it outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of bounded size. Other columns stay in the JVM."""
    configure_arrow_batch_size(SparkSession.active())

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (func(values[chunk]) for chunk in chunks(values, chunk_size))

    # Marked nondeterministic so the optimizer does not re-evaluate it for every filter and field that uses the result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def materialize_with_row_no(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage with a unique ``row_no`` that distinguishes even duplicate rows."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()))


def dedup_priority() -> Column:
    """Return the dedup sort key for ``materialize_with_row_no`` output: ``id`` with nulls last, then ``row_no``."""
    return F.struct(F.isnull("id").alias("unnamed"), "id", "row_no")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_column: str,
    **options,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, salting the join with a hash of ``salt_column``."""
    salted_df = df.withColumn("_salt", F.xxhash64(salt_column))
    return with_salted_aggregates(
        salted_df, keys, aggregates, position="_salt", **options
    ).drop("_salt")


def num_range_buckets(df: DataFrame) -> int:
    """Return the number of range buckets for a sort key: a power of two, and at least four per shuffle partition."""
    return 4 << (get_shuffle_partitions(df.sparkSession) - 1).bit_length()


def hash_range_bucket(df: DataFrame, hash_value: Column) -> Column:
    """Assign a 64-bit hash to one of ``num_range_buckets`` equal-width ranges."""
    return F.shiftright(hash_value, 65 - num_range_buckets(df).bit_length())


def with_cumulative_offset(
    df: DataFrame,
    output_column: str,
    amount: Column,
    group_keys: Sequence[str],
    range_bucket: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add ``output_column``, the sum of ``amount`` over the preceding rows of the same group, sorted by ``order_by``.

    This is a range-partitioned sort. ``range_bucket`` must be non-decreasing in ``order_by``; each bucket is sorted
    independently and offset by the totals of the earlier buckets, so no task has to process a whole group.
    """
    bucket_col = temp_column_name()
    total_col = temp_column_name()
    start_col = temp_column_name()
    df = df.withColumn(bucket_col, range_bucket)
    cumulative_total = F.sum(total_col).over(
        Window.partitionBy(*group_keys).orderBy(bucket_col)
    )
    bucket_offsets = (
        df.groupBy(*group_keys, bucket_col)
        .agg(F.sum(amount).alias(total_col))
        .select(
            *group_keys,
            bucket_col,
            (cumulative_total - F.col(total_col)).alias(start_col),
        )
    )
    running_window = (
        Window.partitionBy(*group_keys, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col(start_col) + F.sum(amount).over(running_window) - amount
    return (
        join_lookup(df, bucket_offsets, [*group_keys, bucket_col], "left")
        .withColumn(output_column, offset)
        .drop(bucket_col, start_col)
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact join key that identifies a row even if its id is null or shared by rows with other content."""
    hashes = (
        F.xxhash64(literal_name_col(name).cast("string")).alias(f"hash_{i}")
        for i, name in enumerate(content_columns)
    )
    return F.struct(literal_name_col(id_column).alias("id"), *hashes)


def filter_kept_rows(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row of ``documents`` for each ``key`` that any row of ``decisions`` marks as ``kept``.

    Only keys with rows to drop are joined, so the texts are not shuffled as long as those keys can be broadcast.
    """
    key_col = temp_column_name()
    any_kept_col = temp_column_name()
    keys_with_drops = materialize(
        decisions.groupBy(F.col("key").alias(key_col))
        .agg(F.bool_or("kept").alias(any_kept_col), F.count("*").alias("rows"))
        .filter(~F.col(any_kept_col) | (F.col("rows") > 1))
        .drop("rows")
    )
    keyed_df = documents.withColumn(key_col, key)
    result_df = keyed_df.join(broadcast_if_small(keys_with_drops), key_col, "left_anti")
    duplicate_keys = keys_with_drops.filter(any_kept_col)
    if not duplicate_keys.isEmpty():
        result_df = result_df.union(
            keyed_df.join(
                broadcast_if_small(duplicate_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return result_df.drop(key_col)
