"""Streaming monitors that incrementally maintain result tables.

Duplicates and late rows are handled correctly however late they arrive, so there is no watermark. State grows
with the number of distinct keys and is therefore stored in RocksDB. Each micro-batch writes only the keys it
changes, overwriting their rows with totals rather than incrementing them, so replaying a batch is idempotent.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import all_not_null
from rosterdock.model import DATE, EMPLOYEE_KEY, LONG, TEXT, TIME, make_schema
from rosterdock.operators.logs import STARTED, audit_events, unanswered_starts
from rosterdock.operators.staging import nullify_blanks
from rosterdock.session import materialize, run_concurrently
from rosterdock.sources.folders import FolderWarehouse
from rosterdock.sources.tables import Table, Warehouse
from rosterdock.sources.upserts import (
    UpsertTable,
    lookup_by_keys,
    upsert,
    get_upsert_table,
)
from rosterdock.streaming.base import process_available_batches, use_rocksdb_state_store

SHARED_IDS_SCHEMA = make_schema(
    cnic=TEXT, employees=LONG, seen_rows=LONG, first_file_id=LONG, last_file_id=LONG
)
DAILY_ERRORS_SCHEMA = make_schema(
    log_date=DATE,
    error_code=TEXT,
    errors=LONG,
    file_errors=LONG,
    first_at=TIME,
    last_at=TIME,
)
EVENTS_SCHEMA = make_schema(upload_id=LONG, status=TEXT, logged_at=TIME)
STARTS_SCHEMA = make_schema(
    upload_id=LONG, started_at=TIME, deadline=TIME, ended_at=TIME
)
_START_KEY = ["upload_id", "started_at"]


def _upsert_stream_updates(
    updates: DataFrame, table: UpsertTable | Table, checkpoint: str
) -> None:
    """Upsert the aggregates updated by each micro-batch into ``table``."""
    use_rocksdb_state_store(updates.sparkSession)
    process_available_batches(
        updates,
        checkpoint,
        lambda batch_df, _: upsert(table, materialize(batch_df)),
        output_mode="update",
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled to one task.
    To limit this skew, each task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


def watch_duplicate_cnics(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str
) -> UpsertTable | Table:
    """Maintain the ``duplicate_cnics`` table of CNICs (personal IDs) used by multiple employees across all files.

    Employees are counted from deduplicated (CNIC, employee) pairs, so the aggregation state is four numbers
    per CNIC even if millions of employees share it.
    """
    dedup_columns = ["cnic", *EMPLOYEE_KEY]
    valid_df = nullify_blanks(raw, dedup_columns).filter(all_not_null(*dedup_columns))
    distinct_employees_df = _deduplicate_stream(valid_df.select(*dedup_columns)).select(
        "cnic", F.lit(1).alias("employee")
    )
    totals_df = (
        distinct_employees_df.unionByName(
            valid_df.select("cnic", "file_id"), allowMissingColumns=True
        )
        .groupBy("cnic")
        .agg(
            F.count("employee").alias("employees"),
            F.count_if(F.col("employee").isNull()).alias("seen_rows"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
    )
    table = get_upsert_table(warehouse, "duplicate_cnics", SHARED_IDS_SCHEMA, ["cnic"])
    _upsert_stream_updates(totals_df.filter("employees > 1"), table, checkpoint)
    return table


def watch_error_counts(
    errors: DataFrame, warehouse: Warehouse, checkpoint: str, quarantine: str
) -> UpsertTable | Table:
    """Maintain the ``daily_errors`` table of deduplicated error counts per day and error code.

    Rows without a timestamp cannot be assigned to a day and are written to the Parquet folder ``quarantine``.
    The deduplication state stores a hash of each row instead of its message.
    """
    has_timestamp = F.col("logged_at").isNotNull()
    row_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in errors.columns))
    )
    digest = F.unhex(F.sha2(row_json, 256)).alias("digest")
    totals_df = (
        _deduplicate_stream(
            errors.filter(has_timestamp).select(
                "logged_at", "error_code", "row_no", digest
            )
        )
        .groupBy(F.to_date("logged_at").alias("log_date"), "error_code")
        .agg(
            F.count("*").alias("errors"),
            F.count_if(F.col("row_no").isNull()).alias("file_errors"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )

    def write_quarantine() -> None:
        writer = errors.filter(~has_timestamp).writeStream.trigger(availableNow=True)
        writer.start(
            str(quarantine), "parquet", checkpointLocation=f"{checkpoint}/untimed"
        ).awaitTermination()

    table = get_upsert_table(
        warehouse, "daily_errors", DAILY_ERRORS_SCHEMA, ["log_date", "error_code"]
    )
    upsert_counts = partial(
        _upsert_stream_updates, totals_df, table, f"{checkpoint}/counts"
    )
    run_concurrently(warehouse.spark, [upsert_counts, write_quarantine])
    return table


def watch_stalled_uploads(
    audit: DataFrame,
    warehouse: FolderWarehouse,
    checkpoint: str,
    patience: timedelta = timedelta(hours=1),
) -> UpsertTable:
    """Maintain the ``stalled_uploads`` table of start events with no end event within the ``patience`` timeout.

    Deadlines are compared with the maximum event time seen so far. A late-arriving end event can retract an alert,
    and a late-arriving start may match any earlier end event, so events are persisted in a table. Each micro-batch
    looks up only its own uploads' events, and writes alerts only for those uploads and for newly overdue starts.
    """
    events_table = get_upsert_table(
        warehouse, "audit_events", EVENTS_SCHEMA, EVENTS_SCHEMA.names
    )
    event_time_table = warehouse.table("audit_clock", make_schema(logged_at=TIME))
    open_starts_table = get_upsert_table(
        warehouse, "open_starts", STARTS_SCHEMA, _START_KEY
    )
    alerts_table = get_upsert_table(
        warehouse, "stalled_uploads", STARTS_SCHEMA, _START_KEY
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        new_events_df = materialize(audit_events(batch_df).distinct())
        upload_events_df = materialize(
            lookup_by_keys(events_table, new_events_df.select("upload_id"))
            .union(new_events_df)
            .distinct()
        )
        starts_df = upload_events_df.filter(F.col("status") == STARTED).select(
            "upload_id", F.col("logged_at").alias("started_at")
        )
        unmatched_starts_df = materialize(unanswered_starts(upload_events_df, patience))
        write_tasks = [
            partial(events_table.append, new_events_df),
            partial(open_starts_table.replace, starts_df, unmatched_starts_df),
        ]
        run_concurrently(warehouse.spark, write_tasks)

        previous_time_df = event_time_table.read()
        current_time_df = materialize(
            previous_time_df.union(batch_df.select("logged_at")).agg(
                F.max("logged_at").alias("logged_at")
            )
        )
        pending_df = open_starts_table.read().filter(
            F.col("deadline") >= previous_time_df.scalar()
        )
        overdue_df = (
            pending_df.union(unmatched_starts_df)
            .filter(F.col("deadline") < current_time_df.scalar())
            .distinct()
        )
        alerts_table.replace(starts_df, materialize(overdue_df))
        # Advance the stored event time last, so that a retried batch sees the same pending starts.
        event_time_table.overwrite(current_time_df)

    process_available_batches(audit, checkpoint, process_batch)
    return alerts_table
