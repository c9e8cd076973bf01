"""Queries that stage, process, look up and clean up the uploads in a store."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock import model
from rosterdock.operators import staging
from rosterdock.plans import erasure, housekeeping, processing, upload
from rosterdock.plans.members import MemberTables
from rosterdock.queries.sql_terms import (
    FIELDS,
    VALIDATED_CTE,
    PERSON_ID_EXPR,
    TYPED_CTE,
)
from rosterdock.queries.workspace import create_store, load_raw_rows
from rosterdock.sources.datasets import load, get_table_path

ERASURE_CUTOFF = date(2024, 1, 1)


def next_upload_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID that would be assigned to the next upload."""
    return staging.next_upload_id(load(spark, data_dir, "staging_rows"))


NEXT_UPLOAD_ID_SQL = (
    "SELECT coalesce(max(upload_id), 0) + 1 AS next_upload_id FROM staging_rows"
)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows per upload."""
    return staging.load_counts(load(spark, data_dir, "staging_rows"), "upload_id")


LOAD_COUNTS_SQL = (
    "SELECT upload_id, count(*) AS rows_loaded FROM staging_rows GROUP BY ALL"
)


def stamp_upload_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next sequential upload IDs to all listed files and attach each file's ID to its rows."""
    files_df = load(spark, data_dir, "employee_files").select("file_id", "file_name")
    uploads_df = staging.assign_upload_ids(
        files_df, next_upload_id(spark, data_dir).first()[0]
    )
    upload_rows_df = staging.attach_upload_id(
        load(spark, data_dir, "employee_rows"), uploads_df
    )
    return upload_rows_df.select(
        "upload_id", "file_id", "file_name", "row_no", "emp_code"
    )


STAMP_UPLOAD_ID_SQL = f"""
SELECT upload_id, file_id, file_name, row_no, emp_code FROM employee_rows JOIN (
    SELECT *, ({NEXT_UPLOAD_ID_SQL}) - 1 + row_number() OVER (ORDER BY file_id) AS upload_id FROM employee_files
) USING (file_id)"""


def stage_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the parsed files to staging as new uploads and read their rows back."""
    store = create_store(spark, data_dir, staging="staging_rows")
    uploads = upload.stage_upload(
        load(spark, data_dir, "employee_files"), load_raw_rows(spark, data_dir), store
    )
    return uploads.read(store.staging).select(
        "upload_id", "file_name", "row_no", *model.FIELDS
    )


STAGE_UPLOAD_SQL = f"""
WITH {TYPED_CTE}
SELECT ({NEXT_UPLOAD_ID_SQL}) - 1 + dense_rank() OVER (ORDER BY file_id) AS upload_id, file_name, row_no, {FIELDS}
FROM typed JOIN employee_files USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM typed WHERE junk_fields <> '')"""


def process_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every staged upload and read the accepted rows back."""
    store = create_store(spark, data_dir, staging="staging_rows")
    processing.process_uploads(store)
    return store.accepted.read().select(
        "upload_id", "row_no", "file_name", *model.FIELDS
    )


PROCESS_UPLOAD_SQL = f"WITH {VALIDATED_CTE} SELECT upload_id, row_no, file_name, {FIELDS} FROM judged WHERE NOT rejected"


def resume_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the uploads not marked as done in the audit log and return one row per resumed upload."""
    return processing.resume_uploads(
        create_store(spark, data_dir, staging="staging_rows", audit="audit_history")
    )


RESUME_UPLOADS_SQL = f"""
WITH {VALIDATED_CTE}, starts AS (SELECT DISTINCT * FROM audit_history WHERE status = 'STARTED')
SELECT upload_id, sender AS client_code, first_file AS file_name,
    (SELECT count(*) FROM starts WHERE starts.upload_id = judged.upload_id) AS earlier_attempts,
    count(*) AS total_rows, count(*) FILTER (NOT rejected) AS accepted_rows, count(*) FILTER (rejected) AS rejected_rows
FROM judged WHERE upload_id NOT IN (SELECT upload_id FROM audit_history WHERE status = 'DONE')
GROUP BY upload_id, sender, first_file"""


def audit_for_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit events for the latest upload in the audit log."""
    store = create_store(spark, data_dir, audit="audit_history")
    latest_upload_id = store.audit.read().agg(F.max("upload_id")).first()[0]
    return store.audit_for_upload(latest_upload_id).select(
        *model.AUDIT_EVENTS_SCHEMA.names
    )


AUDIT_FOR_UPLOAD_SQL = "SELECT * FROM audit_history WHERE upload_id = (SELECT max(upload_id) FROM audit_history)"


def errors_for_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged errors of the upload with the most errors, left-joined to their staged rows."""
    store = create_store(
        spark, data_dir, staging="staging_rows", errors="error_history"
    )
    counts_df = store.errors.read().groupBy("upload_id").count()
    return store.errors_for_upload(
        counts_df.agg(F.max_by("upload_id", F.struct("count", "upload_id"))).first()[0]
    )


ERRORS_FOR_UPLOAD_SQL = """
SELECT e.*, s.row_no IS NOT NULL AS staged, s.emp_name, s.cnic
FROM error_history e LEFT JOIN staging_rows s ON s.upload_id = e.upload_id AND s.row_no = e.row_no
WHERE e.upload_id = (
    SELECT upload_id FROM error_history GROUP BY upload_id ORDER BY count(*) DESC, upload_id DESC LIMIT 1)"""


def withdraw_reloaded_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete uploads superseded by an identical reload and return deleted and remaining row counts per upload."""
    store = create_store(
        spark, data_dir, staging="staging_rows", errors="error_history"
    )
    housekeeping.withdraw_reloaded_uploads(store)
    deleted_df = store.withdrawals.read().toDF(
        "upload_id", "kept_upload_id", "staged_rows_deleted", "error_rows_deleted"
    )
    staged_counts_df = (
        store.staging.read()
        .groupBy("upload_id")
        .agg(F.count("*").alias("staged_rows_left"))
    )
    error_counts_df = (
        store.errors.read()
        .groupBy("upload_id")
        .agg(F.count("*").alias("error_rows_left"))
    )
    return (
        deleted_df.join(staged_counts_df, "upload_id", "full")
        .join(error_counts_df, "upload_id", "left")
        .withColumn("kept_upload_id", F.coalesce("kept_upload_id", "upload_id"))
        .fillna(0)
    )


WITHDRAW_RELOADED_UPLOADS_SQL = f"""
WITH uploads AS (
    SELECT upload_id, list_sort(list(row({FIELDS}))) AS contents, count(*) AS staged,
        (SELECT count(*) FROM error_history e WHERE e.upload_id = s.upload_id) AS errors
    FROM staging_rows s GROUP BY upload_id),
decided AS (SELECT *, max(upload_id) OVER (PARTITION BY contents) AS kept_upload_id FROM uploads)
SELECT upload_id, kept_upload_id,
    if(upload_id = kept_upload_id, 0, staged) AS staged_rows_deleted,
    if(upload_id = kept_upload_id, 0, errors) AS error_rows_deleted,
    if(upload_id = kept_upload_id, staged, 0) AS staged_rows_left,
    if(upload_id = kept_upload_id, errors, 0) AS error_rows_left
FROM decided"""


def archive_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive uploads completed over a year ago and return the storage location of every upload."""
    store = create_store(spark, data_dir, staging="staging_rows", audit="audit_history")
    housekeeping.archive_staging(store)
    return housekeeping.get_upload_locations(store)


ARCHIVE_STAGING_SQL = """
WITH uploads AS (
    SELECT upload_id, count(*) AS stored_rows,
        (SELECT max(logged_at)::DATE FROM audit_history a WHERE a.upload_id = s.upload_id AND status = 'DONE')
            AS done_date
    FROM staging_rows s GROUP BY upload_id),
decided AS (
    SELECT *, done_date < (SELECT max(logged_at)::DATE - 365 FROM audit_history)
        AND upload_id < (SELECT max(upload_id) FROM uploads) AS moved
    FROM uploads)
SELECT upload_id, if(moved, 'ARCHIVE', 'STAGING') AS stored_in, done_date,
    if(moved, year(done_date), NULL)::INT AS archive_year, stored_rows
FROM decided"""


def erase_lapsed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase people whose coverage ended before 2024; return deleted and remaining row counts per table and upload."""
    store = create_store(
        spark, data_dir, staging="staging_rows", errors="error_history"
    )
    members_table = MemberTables(store.warehouse).members.adopt(
        get_table_path(data_dir, "insured_members")
    )
    erasure.erase_lapsed_people(store, ERASURE_CUTOFF)
    tables = {
        "staging_rows": store.staging,
        "insured_members": members_table,
        "error_history": store.errors,
    }
    signed_dfs = [
        df.select(
            F.lit(table_name).alias("table_name"),
            "upload_id",
            F.lit(sign).alias("sign"),
        )
        for table_name, table in tables.items()
        for df, sign in ((load(spark, data_dir, table_name), 1), (table.read(), -1))
    ]
    return (
        reduce(DataFrame.union, signed_dfs)
        .groupBy("table_name", "upload_id")
        .agg(
            F.sum("sign").alias("rows_deleted"),
            F.count_if(F.col("sign") < 0).alias("rows_left"),
        )
    )


ERASE_LAPSED_PEOPLE_SQL = f"""
WITH covers AS (
    SELECT *, {PERSON_ID_EXPR} AS person FROM (
        SELECT 'staging_rows' AS table_name, upload_id, row_no, cnic, ins_end_date FROM staging_rows
        UNION ALL SELECT 'insured_members', upload_id, NULL, cnic, ins_end_date FROM insured_members)),
decided AS (
    SELECT table_name, upload_id, row_no, person IS NOT NULL
        AND bool_and(coalesce(ins_end_date < DATE '{ERASURE_CUTOFF}', false)) OVER (PARTITION BY person) AS erased
    FROM covers)
SELECT table_name, upload_id, count(*) FILTER (erased) AS rows_deleted, count(*) FILTER (NOT erased) AS rows_left
FROM (
    FROM decided UNION ALL SELECT 'error_history', upload_id, row_no, coalesce(erased, false)
    FROM error_history LEFT JOIN decided USING (upload_id, row_no))
GROUP BY ALL"""
