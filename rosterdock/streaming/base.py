"""Helpers for reading a folder as a stream and running queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream with the given schema.

    Files beyond ``files_per_batch`` are deferred to the next micro-batch of the same run.
    """
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return spark.readStream.load(
        folder, "parquet", schema, recursiveFileLookup=True, **rate_limit_options
    )


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries, unless the session already configures a provider."""
    for key, value in _ROCKSDB_STATE_STORE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each micro-batch of data that is new since ``checkpoint``, then stop.

    ``batch_handler`` also receives a batch name. A failed batch is retried under the same name,
    so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df,
            f"{batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}/{batch_id}",
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(
        outputMode=output_mode, checkpointLocation=str(checkpoint)
    ).awaitTermination()
