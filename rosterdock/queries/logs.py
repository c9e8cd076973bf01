"""Queries on the audit log and the error log."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.operators import logs
from rosterdock.sources.datasets import load


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each upload across staging, the audit log and the error log."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("staging_rows", "audit_history", "error_history")
    )
    return logs.reconcile_uploads(*input_dfs)


RECONCILE_UPLOADS_SQL = """
WITH audit AS (SELECT DISTINCT * FROM audit_history), errors AS (SELECT DISTINCT * FROM error_history),
orphans AS (SELECT * FROM errors ANTI JOIN staging_rows USING (upload_id, row_no) WHERE row_no IS NOT NULL),
counted AS (
    SELECT upload_id,
        (SELECT count(*) FROM staging_rows t WHERE t.upload_id = u.upload_id) AS staged_rows,
        (SELECT count(*) FROM audit t WHERE t.upload_id = u.upload_id) AS audit_rows,
        (SELECT count(*) FROM errors t WHERE t.upload_id = u.upload_id) AS error_rows,
        (SELECT count(*) FROM orphans t WHERE t.upload_id = u.upload_id) AS orphan_errors,
        (SELECT first(status ORDER BY logged_at DESC NULLS LAST, status) FROM audit t
            WHERE t.upload_id = u.upload_id AND status IS NOT NULL) AS last_status
    FROM (SELECT upload_id FROM staging_rows UNION SELECT upload_id FROM audit UNION SELECT upload_id FROM errors) u)
SELECT *, CASE WHEN staged_rows = 0 THEN 'NOT_STAGED' WHEN audit_rows = 0 THEN 'NOT_AUDITED'
    WHEN upload_id NOT IN (SELECT upload_id FROM audit WHERE status = 'DONE') THEN 'UNFINISHED'
    WHEN orphan_errors > 0 THEN 'ORPHAN_ERRORS' ELSE 'OK' END AS finding
FROM counted"""


def error_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the error log by month and error code, with subtotals."""
    return logs.error_trends(load(spark, data_dir, "error_history"))


ERROR_TRENDS_SQL = """
SELECT ['MONTH_CODE', 'MONTH', 'CODE', 'TOTAL'][grouping(log_month, error_code) + 1] AS grain, log_month, error_code,
    count(*) AS errors, count(DISTINCT upload_id) AS uploads,
    count(DISTINCT row(upload_id, row_no)) FILTER (row_no IS NOT NULL) AS affected_rows
FROM (SELECT DISTINCT *, date_trunc('month', logged_at)::DATE AS log_month FROM error_history)
GROUP BY CUBE (log_month, error_code) HAVING errors > 0"""


def processing_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's processing attempts, with their outcome and duration."""
    return logs.processing_attempts(load(spark, data_dir, "audit_history"))


PROCESSING_ATTEMPTS_SQL = """
WITH steps AS (
    SELECT *, lead(status) OVER in_order AS next_status, lead(logged_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT upload_id, status, logged_at FROM audit_history
        WHERE status IN ('STARTED', 'FAILED', 'DONE') AND logged_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY upload_id ORDER BY logged_at, status DESC))
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY logged_at))::INT AS attempt_no,
    logged_at AS started_at, CASE WHEN next_status <> 'STARTED' THEN next_at END AS ended_at,
    CASE next_status WHEN 'STARTED' THEN 'ABANDONED' ELSE coalesce(next_status, 'OPEN') END AS outcome,
    (epoch_us(ended_at) - epoch_us(logged_at)) // 1000000 AS duration_seconds
FROM steps WHERE status = 'STARTED'"""
