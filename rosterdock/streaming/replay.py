"""Replay a stored table through a streaming job in several batches, for backfills or restart testing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.session import (
    SHUFFLE_PARTITIONS_KEY,
    Result,
    new_scratch_path,
    get_shuffle_partitions,
)
from rosterdock.sources.workbooks import save_workbooks
from rosterdock.streaming.base import read_stream

DEFAULT_DELIVERIES = 3


@contextmanager
def _state_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the number of shuffle partitions at the default parallelism.

    A streaming query commits one state store per shuffle partition in every micro-batch and never coalesces them.
    """
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        min(original_partitions, spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def replay_rows(
    df: DataFrame,
    bucket_key: Column,
    job: Callable[..., Result],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> Result:
    """Write ``df`` to a landing folder one hash bucket at a time, running ``job(stream, checkpoint)`` after each.

    Rows with the same ``bucket_key`` arrive together, and arrival order is otherwise arbitrary.
    Returns the result of the last run.
    """
    spark = df.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint = new_scratch_path(spark, "stream")
    bucket_col = F.width_bucket(
        F.hash(bucket_key), F.lit(-(2**31)), F.lit(2**31), num_deliveries
    )
    for bucket_id in range(1, num_deliveries + 1):
        df.filter(bucket_col == bucket_id).write.parquet(
            f"{landing_dir}/delivery-{bucket_id}"
        )
        with _state_store_per_core(spark):
            result = job(
                read_stream(spark, landing_dir, df.schema), checkpoint=checkpoint
            )
    return result


def replay_workbooks(
    workbooks_df: DataFrame,
    job: Callable[..., object],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Write workbooks to a landing folder in ascending ID ranges, running a ``streaming.workbooks`` job after each."""
    spark = workbooks_df.sparkSession
    file_id = F.col("file_id")
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint = new_scratch_path(spark, "stream")
    min_id, max_id = (
        bound or 0 for bound in workbooks_df.agg(F.min(file_id), F.max(file_id)).first()
    )
    boundaries = [
        min_id + (max_id - min_id + 1) * index // num_deliveries
        for index in range(num_deliveries + 1)
    ]
    named_df = workbooks_df.withColumn("file_name", F.concat(file_id, F.lit(".xlsx")))
    for start, end in pairwise(boundaries):
        save_workbooks(named_df.filter(file_id.between(start, end - 1)), landing_dir)
        job(folder=landing_dir, checkpoint=checkpoint, id_pattern=r"(-?\d+)\.xlsx")
