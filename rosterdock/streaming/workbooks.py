"""Incremental ingestion of workbooks from a landing folder, exactly once across failures and restarts.

Executors list the folder, and new paths are appended to an arrivals table next to the checkpoint. A stream over
that table loads the files. Each micro-batch is a named run, so a retried batch reuses its IDs and replaces its
own rows. Files must be moved into the folder atomically; a file overwritten at the same path is not reloaded.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterdock.model import EMPLOYEE_SHEET, LONG, TEXT, make_schema
from rosterdock.operators.routing import BASE_TABLE
from rosterdock.plans.importer import import_ledger, import_workbooks
from rosterdock.plans.runs import Run
from rosterdock.plans.upload import STANDARD, Conventions, upload_workbooks
from rosterdock.session import materialize
from rosterdock.sources.files import make_folder
from rosterdock.sources.store import UploadStore
from rosterdock.sources.tables import Table, Warehouse
from rosterdock.sources.workbooks import list_files
from rosterdock.streaming.base import process_available_batches, read_stream

_ARRIVALS_SCHEMA = make_schema(path=TEXT, length=LONG)


def _record_new_files(
    spark: SparkSession, folder: str, arrivals_path: str, files_per_batch: int | None
) -> None:
    """Append unseen files in ``folder`` to the arrivals table, at most ``files_per_batch`` per Parquet file."""
    seen_files_df = spark.read.schema(_ARRIVALS_SCHEMA).parquet(arrivals_path)
    new_files_df = materialize(
        list_files(spark, folder)
        .join(seen_files_df, "path", "left_anti")
        .hint("rebalance")
    )
    if not new_files_df.isEmpty():
        writer = new_files_df.sortWithinPartitions("path").write.option(
            "maxRecordsPerFile", files_per_batch or 0
        )
        writer.parquet(arrivals_path, mode="append")


def _load_new_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    ledger_table: Table,
    load_batch: Callable[[DataFrame, Run], object],
    id_pattern: str | None,
    files_per_batch: int | None,
) -> None:
    def process_batch(files_df: DataFrame, batch_name: str) -> None:
        run = Run.start(ledger_table, batch_name)
        load_batch(run.workbooks(files_df, id_pattern), run)

    arrivals_path = make_folder(spark, f"{checkpoint}/arrivals")
    _record_new_files(spark, folder, arrivals_path, files_per_batch)
    process_available_batches(
        read_stream(
            spark, arrivals_path, _ARRIVALS_SCHEMA, 1 if files_per_batch else None
        ),
        f"{checkpoint}/stream",
        process_batch,
    )


def ingest_new_files(
    folder: str,
    store: UploadStore,
    checkpoint: str,
    sheet: str = EMPLOYEE_SHEET,
    conventions: Conventions = STANDARD,
    id_pattern: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Upload the new workbooks in ``folder``, then stop. Each file's outcome is recorded in ``store.intake``."""

    def load_batch(workbooks_df: DataFrame, run: Run) -> None:
        upload_workbooks(workbooks_df, store, sheet, conventions, run)

    _load_new_files(
        store.spark,
        folder,
        checkpoint,
        store.intake,
        load_batch,
        id_pattern,
        files_per_batch,
    )


def import_new_files(
    folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    base: str = BASE_TABLE,
    id_pattern: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Import the new workbooks in ``folder``, then stop. Use ``all_imports`` to get each file's outcome."""

    def load_batch(workbooks_df: DataFrame, run: Run) -> None:
        import_workbooks(workbooks_df, warehouse, base, run)

    ledger_table = import_ledger(warehouse, base)
    _load_new_files(
        warehouse.spark,
        folder,
        checkpoint,
        ledger_table,
        load_batch,
        id_pattern,
        files_per_batch,
    )
