"""Queries that replay a full table through a streaming job, restarting the job after each input batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.plans.importer import all_imports
from rosterdock.plans.upload import file_report
from rosterdock.queries.members import MERGE_MEMBERS_SQL
from rosterdock.queries.sql_terms import filled
from rosterdock.queries.workspace import (
    create_member_tables,
    create_store,
    create_warehouse,
)
from rosterdock.session import new_scratch_path
from rosterdock.sources.datasets import load
from rosterdock.streaming import monitors, workbooks
from rosterdock.streaming.members import merge_new_uploads
from rosterdock.streaming.replay import replay_rows, replay_workbooks


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded workbooks as they land in a folder and return one status row per file."""
    store = create_store(spark, data_dir)
    replay_workbooks(
        load(spark, data_dir, "upload_files"),
        partial(workbooks.ingest_new_files, store=store),
    )
    return file_report(
        store.intake.read(), store.audit.read(), store.duplicates.read()
    ).select(
        "file_id",
        "status",
        "upload_id",
        "client_code",
        "total_rows",
        "accepted_rows",
        "rejected_rows",
    )


def stream_import_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import workbooks as they land in a folder and return one summary row per table and file."""
    warehouse = create_warehouse(spark)
    replay_workbooks(
        load(spark, data_dir, "import_files"),
        partial(workbooks.import_new_files, warehouse=warehouse),
    )
    return all_imports(warehouse).rows_per_file()


def stream_merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of out-of-order uploads into the insured members table and return its final state."""
    tables = create_member_tables(spark, data_dir)
    replay_rows(
        load(spark, data_dir, "staging_rows"),
        F.col("upload_id"),
        partial(merge_new_uploads, tables=tables),
    )
    return tables.members.read()


STREAM_MERGE_MEMBERS_SQL = f"SELECT * EXCLUDE (merge_action) FROM ({MERGE_MEMBERS_SQL})"


def stream_duplicate_cnics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows and return the CNICs (personal IDs) shared by more than one employee."""
    monitor = partial(monitors.watch_duplicate_cnics, warehouse=create_warehouse(spark))
    return replay_rows(
        load(spark, data_dir, "employee_rows"), F.struct("file_id", "row_no"), monitor
    ).read()


STREAM_DUPLICATE_CNICS_SQL = f"""
SELECT cnic, count(DISTINCT row(client_code, emp_code)) AS employees, count(*) AS seen_rows,
    min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM employee_rows WHERE {filled("cnic")} || {filled("client_code")} || {filled("emp_code")} IS NOT NULL
GROUP BY cnic HAVING employees > 1"""


def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the error log and return the final counts per day and error code."""
    quarantine_path = new_scratch_path(spark, "untimed-errors")
    monitor = partial(
        monitors.watch_error_counts,
        warehouse=create_warehouse(spark),
        quarantine=quarantine_path,
    )
    return replay_rows(
        load(spark, data_dir, "error_history"), F.struct("upload_id", "row_no"), monitor
    ).read()


STREAM_ERROR_COUNTS_SQL = """
SELECT logged_at::DATE AS log_date, error_code, count(*) AS errors, count(*) - count(row_no) AS file_errors,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT DISTINCT * FROM error_history WHERE logged_at IS NOT NULL) GROUP BY ALL"""


def stream_stalled_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return alerts for uploads that did not finish or fail within an hour of starting."""
    monitor = partial(monitors.watch_stalled_uploads, warehouse=create_warehouse(spark))
    return replay_rows(
        load(spark, data_dir, "audit_history"), F.col("logged_at"), monitor
    ).read()


STREAM_STALLED_UPLOADS_SQL = """
SELECT * FROM (
    SELECT DISTINCT upload_id, logged_at AS started_at, logged_at + INTERVAL 1 HOUR AS deadline,
        (SELECT min(logged_at) FROM audit_history e
            WHERE e.upload_id = s.upload_id AND e.status IN ('DONE', 'FAILED') AND e.logged_at >= s.logged_at
        ) AS ended_at
    FROM audit_history s WHERE status = 'STARTED')
WHERE deadline < (SELECT max(logged_at) FROM audit_history) AND (ended_at IS NULL OR ended_at > deadline)"""
