"""Queries that report validation failures in staged rows and sample rows for manual review."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.operators import quality, sampling, validation
from rosterdock.plans import export
from rosterdock.queries.sql_terms import FIELDS, VALIDATED_CTE
from rosterdock.queries.workspace import SEED
from rosterdock.session import new_scratch_path
from rosterdock.sources.datasets import load


def _load_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.judge(load(spark, data_dir, "staging_rows"))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each validation rule that a staged row fails."""
    return validation.error_log(_load_validated_rows(spark, data_dir))


ERROR_LOG_SQL = f"WITH {VALIDATED_CTE} SELECT upload_id, row_no, emp_code, unnest(faults) AS error_code FROM judged"


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected rows in each staged upload."""
    return validation.upload_audit(_load_validated_rows(spark, data_dir))


UPLOAD_AUDIT_SQL = f"""
WITH {VALIDATED_CTE}
SELECT upload_id, sender AS client_code, first_file AS file_name, count(*) AS total_rows,
    count(*) FILTER (NOT rejected) AS accepted_rows, count(*) FILTER (rejected) AS rejected_rows
FROM judged GROUP BY ALL"""


def export_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sender's rejected rows as CSV files, and read them back."""
    output_dir = new_scratch_path(spark, "rejected-rows")
    export.export_rejected_rows(load(spark, data_dir, "staging_rows"), output_dir)
    return export.read_rejected_rows(spark, output_dir)


EXPORT_REJECTED_ROWS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT sender, upload_id, row_no, {FIELDS}, array_to_string(faults, ',') AS error_codes FROM judged WHERE rejected"""


def open_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected employee and whether a later upload resolved the rejection."""
    return quality.get_rejection_statuses(_load_validated_rows(spark, data_dir))


OPEN_REJECTIONS_SQL = f"""
WITH {VALIDATED_CTE},
marked AS (
    SELECT *, max(upload_id) FILTER (rejected) OVER (PARTITION BY client_code, emp_code) AS last_rejected_upload_id
    FROM judged WHERE client_code IS NOT NULL AND emp_code IS NOT NULL)
SELECT client_code, emp_code, count(DISTINCT upload_id) FILTER (rejected) AS rejected_uploads, last_rejected_upload_id,
    min(upload_id) FILTER (NOT rejected AND upload_id > last_rejected_upload_id) AS fixed_upload_id,
    CASE WHEN fixed_upload_id IS NOT NULL THEN 'FIXED' WHEN bool_and(rejected) THEN 'NEVER_ACCEPTED' ELSE 'OPEN' END
        AS outcome
FROM marked WHERE last_rejected_upload_id IS NOT NULL GROUP BY client_code, emp_code, last_rejected_upload_id"""


def client_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by the rejection rate of their uploaded rows."""
    return quality.rank_clients_by_rejection_rate(upload_audit(spark, data_dir))


CLIENT_QUALITY_RANKING_SQL = f"""
WITH clients AS (
    SELECT client_code, count(*) AS uploads, sum(total_rows)::BIGINT AS total_rows,
        sum(rejected_rows)::BIGINT AS rejected_rows, sum(rejected_rows) / sum(total_rows) AS reject_rate,
        arg_max(rejected_rows / total_rows, upload_id) AS latest_reject_rate
    FROM ({UPLOAD_AUDIT_SQL}) WHERE client_code IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY reject_rate DESC) AS worst_rank FROM clients"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of each upload for manual review."""
    staged_df = load(spark, data_dir, "staging_rows").select(
        "upload_id", "row_no", "emp_code", "emp_name", "cnic"
    )
    return sampling.sample_for_review(staged_df, SEED)
