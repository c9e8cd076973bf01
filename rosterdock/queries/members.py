"""Queries on employees across uploads: the members table, history, changes and coverage."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.model import DATE_FIELDS, EMPLOYEE_KEY, FIELD_TYPES
from rosterdock.operators import cover, members
from rosterdock.operators.groups import join_lookup
from rosterdock.plans import export
from rosterdock.plans import members as member_jobs
from rosterdock.queries.sql_terms import FIELDS, VALIDATED_CTE, PERSON_ID_EXPR, filled
from rosterdock.queries.workspace import create_member_tables, create_warehouse
from rosterdock.session import new_scratch_path
from rosterdock.sources.datasets import load

_COVERS_CTE = """
covers AS (
    SELECT DISTINCT client_code, emp_code, ins_start_date, ins_end_date FROM staging_rows
    WHERE client_code IS NOT NULL AND emp_code IS NOT NULL AND ins_start_date < ins_end_date)"""


def merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged uploads into the insured members table and return it with each row's merge action."""
    tables = create_member_tables(spark, data_dir)
    changes_df = member_jobs.merge_members(
        load(spark, data_dir, "staging_rows"), tables
    )
    actions_df = changes_df.select(*EMPLOYEE_KEY, "merge_action")
    return join_lookup(tables.members.read(), actions_df, EMPLOYEE_KEY, "left").fillna(
        "KEPT", "merge_action"
    )


MERGE_MEMBERS_SQL = f"""
WITH {VALIDATED_CTE},
offered AS (
    SELECT {FIELDS}, upload_id, row_no, false AS is_member FROM judged WHERE NOT rejected
    UNION ALL SELECT {FIELDS}, upload_id, NULL, true FROM insured_members)
SELECT {FIELDS}, upload_id,
    CASE WHEN is_member THEN 'KEPT' WHEN bool_or(is_member) OVER (PARTITION BY client_code, emp_code) THEN 'UPDATED'
        ELSE 'INSERTED' END AS merge_action
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY client_code, emp_code ORDER BY upload_id DESC NULLS LAST, is_member DESC, row_no DESC) = 1"""


def export_member_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each client's insured members to workbooks in the upload layout and read them back."""
    output_dir = new_scratch_path(spark, "member-workbooks")
    export.export_member_workbooks(load(spark, data_dir, "insured_members"), output_dir)
    return export.read_member_workbooks(spark, output_dir)


EXPORT_MEMBER_WORKBOOKS_SQL = f"""
SELECT client_code AS recipient, (place // {export.ROWS_PER_WORKBOOK} + 1)::INT AS workbook_no,
    place % {export.ROWS_PER_WORKBOOK} + 2 AS row_no,
    {", ".join(field if field in DATE_FIELDS else f"{filled(field)} AS {field}" for field in FIELD_TYPES)}
FROM (SELECT *, row_number() OVER (PARTITION BY client_code ORDER BY emp_code) - 1 AS place FROM insured_members)"""


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each employee's name, personal ID and coverage dates, and read it back."""
    return member_jobs.write_member_history(
        load(spark, data_dir, "staging_rows"), create_warehouse(spark)
    )


MEMBER_HISTORY_SQL = f"""
WITH {VALIDATED_CTE},
sightings AS (
    SELECT *, row(emp_name, cnic, ins_start_date, ins_end_date) AS tracked FROM judged WHERE NOT rejected
    QUALIFY row_number() OVER (PARTITION BY client_code, emp_code, upload_id ORDER BY row_no DESC) = 1),
openings AS (
    SELECT * FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY client_code, emp_code ORDER BY upload_id))
SELECT client_code, emp_code, (row_number() OVER in_order)::INT AS version_no, upload_id AS from_upload_id,
    lead(upload_id) OVER in_order AS to_upload_id, emp_name, cnic, ins_start_date, ins_end_date
FROM openings WINDOW in_order AS (PARTITION BY client_code, emp_code ORDER BY upload_id)"""


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees added, removed or changed in each upload since the same client's previous upload."""
    return members.compute_upload_changes(load(spark, data_dir, "staging_rows"))


_CHANGED_FIELDS_EXPR = ", ".join(
    f"CASE WHEN new.{field} IS DISTINCT FROM old.{field} THEN '{field}' END"
    for field in map(str.strip, FIELDS.split(","))
)
UPLOAD_CHANGES_SQL = f"""
WITH {VALIDATED_CTE},
pairs AS (
    SELECT upload_id, lag(upload_id) OVER (PARTITION BY sender ORDER BY upload_id) AS previous_upload_id
    FROM (SELECT DISTINCT upload_id, sender FROM judged WHERE sender IS NOT NULL)
    QUALIFY previous_upload_id IS NOT NULL),
listed AS (
    SELECT * FROM staging_rows WHERE emp_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id, emp_code ORDER BY row_no DESC) = 1),
new AS (SELECT pairs.*, {FIELDS} FROM pairs JOIN listed ON listed.upload_id = pairs.upload_id),
old AS (SELECT pairs.*, {FIELDS} FROM pairs JOIN listed ON listed.upload_id = previous_upload_id)
SELECT upload_id, previous_upload_id, emp_code,
    CASE WHEN old.emp_code IS NULL THEN 'ADDED' WHEN new.emp_code IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
        AS change_type,
    CASE WHEN change_type = 'CHANGED' THEN concat_ws(',', {_CHANGED_FIELDS_EXPR}) END AS changed_fields
FROM new FULL JOIN old USING (upload_id, previous_upload_id, emp_code) WHERE changed_fields IS DISTINCT FROM ''"""


def add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest allowed join date and the standard coverage end date for each staged row."""
    staging_df = load(spark, data_dir, "staging_rows").select(
        "upload_id", "row_no", "dob", "ins_start_date"
    )
    return cover.with_standard_dates(staging_df)


ADD_DAYS_SQL = """
SELECT upload_id, row_no, dob, ins_start_date, dob + 8000 AS earliest_join_date,
    ins_start_date + 365 AS standard_end_date
FROM staging_rows"""


def cover_term_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a non-standard coverage term or an employee who joined below the minimum age."""
    return cover.check_coverage_terms(load(spark, data_dir, "staging_rows"))


COVER_TERM_CHECK_SQL = """
SELECT *, (actual_date - expected_date)::INT AS days_off FROM (
    SELECT upload_id, row_no, emp_code, 'ODD_TERM' AS finding, ins_start_date + 365 AS expected_date,
        ins_end_date AS actual_date
    FROM staging_rows WHERE ins_end_date <> ins_start_date + 365
    UNION ALL SELECT upload_id, row_no, emp_code, 'EARLY_JOIN', dob + 8000, join_date
    FROM staging_rows WHERE join_date < dob + 8000)"""


def cover_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's continuous coverage periods and the gaps between them."""
    return cover.merge_coverage_periods(load(spark, data_dir, "staging_rows"))


COVER_PERIODS_SQL = f"""
WITH {_COVERS_CTE},
starts AS (
    SELECT DISTINCT client_code, emp_code, ins_start_date AS period_start FROM covers c WHERE NOT EXISTS (
        SELECT 1 FROM covers o WHERE o.client_code = c.client_code AND o.emp_code = c.emp_code
            AND o.ins_start_date < c.ins_start_date AND c.ins_start_date <= o.ins_end_date)),
ends AS (
    SELECT client_code, emp_code, ins_end_date FROM covers c WHERE NOT EXISTS (
        SELECT 1 FROM covers o WHERE o.client_code = c.client_code AND o.emp_code = c.emp_code
            AND o.ins_start_date <= c.ins_end_date AND c.ins_end_date < o.ins_end_date)),
periods AS (
    SELECT client_code, emp_code, period_start, min(ins_end_date) AS period_end
    FROM starts JOIN ends USING (client_code, emp_code) WHERE period_start < ins_end_date GROUP BY ALL)
SELECT client_code, emp_code, (row_number() OVER in_order)::INT AS period_no, period_start, period_end,
    (period_start - lag(period_end) OVER in_order)::INT AS gap_days
FROM periods WINDOW in_order AS (PARTITION BY client_code, emp_code ORDER BY period_start)"""


def monthly_covered_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's covered employees on the first day of every month."""
    return cover.monthly_covered_headcount(load(spark, data_dir, "staging_rows"))


MONTHLY_COVERED_HEADCOUNT_SQL = f"""
WITH {_COVERS_CTE},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(ins_start_date)), max(ins_start_date)::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM covers),
counted AS (
    SELECT client_code, month_start, count(DISTINCT emp_code) AS headcount
    FROM covers JOIN months ON ins_start_date <= month_start AND month_start < ins_end_date GROUP BY ALL)
SELECT this.*, this.headcount - coalesce(earlier.headcount, 0) AS net_change
FROM counted this LEFT JOIN counted earlier
    ON earlier.client_code = this.client_code AND earlier.month_start + INTERVAL 1 MONTH = this.month_start"""


def double_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with overlapping coverage from two or more clients."""
    return cover.find_overlapping_coverage(load(spark, data_dir, "staging_rows"))


DOUBLE_COVER_SQL = f"""
WITH {VALIDATED_CTE},
held AS (
    SELECT DISTINCT {PERSON_ID_EXPR} AS person_id, client_code, ins_start_date, ins_end_date FROM judged
    WHERE client_code = sender AND ins_start_date < ins_end_date AND person_id IS NOT NULL),
days AS (
    SELECT person_id, client_code, unnest(range(ins_start_date, ins_end_date, INTERVAL 1 DAY))::DATE AS day FROM held
    WHERE person_id IN (SELECT person_id FROM held GROUP BY ALL HAVING count(DISTINCT client_code) > 1))
SELECT person_id, count(*) AS doubled_days, min(day) AS first_day, max(day) AS last_day, max(clients) AS most_clients
FROM (SELECT person_id, day, count(DISTINCT client_code) AS clients FROM days GROUP BY ALL HAVING clients > 1)
GROUP BY ALL"""
