"""Queries on the raw string rows of parsed employee files, before staging."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions import dates
from rosterdock.model import REQUIRED_FIELDS
from rosterdock.operators import rules, staging, validation
from rosterdock.queries.sql_terms import TYPED_CTE, as_date, filled
from rosterdock.queries.workspace import load_raw_rows
from rosterdock.sources.datasets import load

_DATE_CELLS_CTE = """
date_cells AS (
    SELECT file_id, row_no, column_name, cell_text FROM employee_rows
    UNPIVOT (cell_text FOR column_name IN (date_of_birth, join_date, insurance_start_date, insurance_end_date)))"""


def project_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw rows to the staging schema and list each row's unparseable date fields."""
    return staging.project_staging(load_raw_rows(spark, data_dir))


PROJECT_STAGING_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank date cell with its parsed date, which is null if parsing fails."""
    return staging.date_cells(load_raw_rows(spark, data_dir)).withColumn(
        "parsed_date", dates.parse_date("cell_text")
    )


PARSE_DATE_SQL = f"""
WITH {_DATE_CELLS_CTE}
SELECT *, {as_date("cell_text")} AS parsed_date FROM date_cells WHERE {filled("cell_text")} IS NOT NULL"""


def repair_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates misparsed as month-first in day-first files, with their corrected values."""
    return staging.repair_day_first_dates(load_raw_rows(spark, data_dir))


REPAIR_DAY_FIRST_DATES_SQL = rf"""
WITH {_DATE_CELLS_CTE},
readings AS (
    SELECT *, try_strptime(replace(trim(cell_text), '-', '/'), '%m/%d/%Y')::DATE AS loaded_date,
        try_strptime(replace(trim(cell_text), '-', '/'), '%d/%m/%Y')::DATE AS repaired_date
    FROM date_cells
    WHERE regexp_full_match(cell_text, ' *(\d\d?/\d\d?/|\d\d?-\d\d?-)\d{{4}} *') AND cell_text NOT LIKE '%0000%')
SELECT * FROM readings WHERE loaded_date <> repaired_date AND file_id IN (
    SELECT file_id FROM readings WHERE loaded_date IS NULL AND repaired_date IS NOT NULL
    EXCEPT SELECT file_id FROM readings WHERE loaded_date IS NOT NULL AND repaired_date IS NULL)"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows whose personal ID is duplicated within their file. Blank IDs are treated as equal."""
    raw_df = load(spark, data_dir, "employee_rows").select(
        "file_id", "row_no", *REQUIRED_FIELDS
    )
    return validation.duplicate_rows(staging.nullify_blanks(raw_df, REQUIRED_FIELDS))


DUPLICATE_ROWS_SQL = f"""
WITH {TYPED_CTE}
SELECT file_id, row_no, client_code, emp_code, emp_name, cnic, count(*) OVER same_id AS occurrences,
    min(row_no) OVER same_id AS first_row_no
FROM typed WINDOW same_id AS (PARTITION BY file_id, cnic) QUALIFY occurrences > 1"""


def first_row_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client code in each file's first row, which identifies the file's sender."""
    return staging.get_first_row_value(
        staging.nullify_blanks(load(spark, data_dir, "employee_rows"), ["client_code"])
    )


FIRST_ROW_VALUE_SQL = f"""
SELECT file_id, {filled("client_code")} AS client_code FROM employee_rows
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_no) = 1"""


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files that have no data rows and must therefore be rejected on load."""
    files_df = load(spark, data_dir, "employee_files").select("file_id", "file_name")
    return staging.find_empty_files(files_df, load(spark, data_dir, "employee_rows"))


REQUIRE_NON_EMPTY_SQL = "SELECT file_id, file_name FROM employee_files ANTI JOIN employee_rows USING (file_id)"


def upload_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run staging and report each file's client, row counts and whether it would load."""
    return staging.precheck_uploads(
        load(spark, data_dir, "employee_files"), project_staging(spark, data_dir)
    )


UPLOAD_PRECHECK_SQL = f"""
WITH {TYPED_CTE},
sent AS (SELECT *, first_value(client_code) OVER (PARTITION BY file_id ORDER BY row_no) AS sender FROM typed)
SELECT file_id, file_name,
    CASE WHEN file_name IS NULL THEN 'UNLISTED' WHEN count(row_no) = 0 THEN 'EMPTY'
        WHEN bool_or(junk_fields <> '') THEN 'BAD_DATE' ELSE 'READY' END AS status,
    sender AS client_code, count(row_no) AS total_rows,
    count(*) FILTER (sent.client_code <> sender) AS other_client_rows,
    count(*) FILTER (junk_fields <> '') AS junk_date_rows, min(row_no) FILTER (junk_fields <> '') AS first_junk_row_no
FROM employee_files FULL JOIN sent USING (file_id) GROUP BY file_id, file_name, sender"""


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the standard format, allowed-value, length and uniqueness rules."""
    return rules.validate(
        load(spark, data_dir, "employee_rows"), rules.STAFF_LIST_RULES
    )


VALIDATE_CUSTOM_RULES_SQL = rf"""
WITH {TYPED_CTE}
SELECT file_id, row_no, 'CNIC_FORMAT' AS error_code, cnic AS bad_value FROM typed
    WHERE NOT regexp_full_match(cnic, '\d{{13}}|\d{{5}}-\d{{7}}-\d')
UNION ALL SELECT file_id, row_no, 'MOBILE_FORMAT', mobile_no FROM typed
    WHERE NOT regexp_full_match(mobile_no, '0\d{{10}}')
UNION ALL SELECT file_id, row_no, 'EMAIL_FORMAT', email FROM typed
    WHERE regexp_matches(email, '[\t-\r ]') OR email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%'
UNION ALL SELECT file_id, row_no, 'GENDER_VALUE', gender FROM typed
    WHERE gender NOT IN ('M', 'F', 'X', 'Male', 'Female')
UNION ALL SELECT file_id, row_no, 'NAME_LENGTH', emp_name FROM typed WHERE length(emp_name) > 100
UNION ALL SELECT file_id, row_no, 'DUPLICATE_EMP_CODE', emp_code FROM typed
    QUALIFY count(emp_code) OVER (PARTITION BY file_id, emp_code) > 1"""
