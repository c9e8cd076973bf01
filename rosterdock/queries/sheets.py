"""Queries on parsed sheets: headers, layout, type inference and target tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.functions.cells import (
    DECIMAL_TYPE,
    BIG_INTEGER_TYPE,
    TIMESTAMP_TYPE,
    STRING_TYPE,
    INTEGER_TYPE,
)
from rosterdock.model import make_schema
from rosterdock.operators import headers, inference, layout, reconciliation, routing
from rosterdock.plans import combine, importer
from rosterdock.queries.sql_terms import (
    IS_CASTABLE_EXPR,
    SHEETS_CTE,
    STORAGE_TYPE_EXPR,
    upper,
)
from rosterdock.queries.workspace import create_warehouse
from rosterdock.session import new_scratch_path
from rosterdock.sources.catalog import CatalogWarehouse
from rosterdock.sources.datasets import load, load_sheets

PREMIUM_SHEET_INDEX = 2
PREMIUM_COLUMNS = {
    "EMP_CODE": STRING_TYPE,
    "POLICY_NO": INTEGER_TYPE,
    "PAID_AT": TIMESTAMP_TYPE,
    "AMOUNT": DECIMAL_TYPE,
    "RATE (%)": DECIMAL_TYPE,
    "REF. NO": BIG_INTEGER_TYPE,
}

_SHEET_GROUP_EXPR = upper("trim(sheet_name, ' ')")
_INFERRED_TYPES_CTE = f"""
inferred AS (
    SELECT sheet_id, column_index, column_name, {STORAGE_TYPE_EXPR} AS storage_type, count(text) AS filled_cells,
        max(length(text))::INT AS max_length
    FROM sheet_columns LEFT JOIN sheet_cells USING (sheet_id, column_index, column_name) GROUP BY ALL)"""
_FIELD_NAMES_CTE = """
field_names(place, field, long_name) AS (VALUES
    (1, 'client_code', NULL), (2, 'emp_code', NULL), (3, 'emp_name', NULL), (4, 'cnic', NULL),
    (5, 'passport_no', NULL), (6, 'dob', 'DATE_OF_BIRTH'), (7, 'gender', NULL), (8, 'mobile_no', NULL),
    (9, 'email', NULL), (10, 'join_date', NULL), (11, 'ins_start_date', 'INSURANCE_START_DATE'),
    (12, 'ins_end_date', 'INSURANCE_END_DATE'))"""


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header with its normalized column name and whether that name is duplicated in the sheet."""
    return headers.normalize_headers(load(spark, data_dir, "sheet_heads"))


NORMALIZE_HEADERS_SQL = f"""
WITH {SHEETS_CTE} SELECT sheet_id, column_index, raw_header, column_name, clashes FROM sheet_columns"""


def check_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook has an employee sheet with data rows and the expected columns."""
    return layout.check_sheet_layout(load_sheets(spark, data_dir))


CHECK_SHEET_LAYOUT_SQL = f"""
WITH {SHEETS_CTE}, {_FIELD_NAMES_CTE},
chosen AS (
    SELECT file_id, sheet_id FROM sheet_heads WHERE sheet_name = 'EMPLOYEES'
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY sheet_index, sheet_id) = 1),
absent AS (
    SELECT sheet_id, place, field FROM chosen s, field_names WHERE NOT EXISTS (
        SELECT 1 FROM sheet_columns c WHERE c.sheet_id = s.sheet_id AND column_name IN (upper(field), long_name))),
checked AS (
    SELECT file_id,
        (SELECT bool_or(clashes) FROM sheet_columns c WHERE c.sheet_id = s.sheet_id) AS clashes,
        (SELECT count(*) FROM sheet_rows r WHERE r.sheet_id = s.sheet_id) AS data_rows,
        coalesce((SELECT string_agg(field, ',' ORDER BY place) FROM absent a
            WHERE a.sheet_id = s.sheet_id AND place <= 4), '') AS missing_required,
        coalesce((SELECT string_agg(field, ',' ORDER BY place) FROM absent a
            WHERE a.sheet_id = s.sheet_id AND place > 4), '') AS missing_optional,
        (SELECT count(*) FROM sheet_columns c WHERE c.sheet_id = s.sheet_id AND NOT EXISTS (
            SELECT 1 FROM field_names WHERE column_name IN (upper(field), long_name))) AS extra_columns
    FROM chosen s)
SELECT file_id,
    CASE WHEN data_rows IS NULL THEN 'NO_SHEET' WHEN clashes THEN 'HEADER_CLASH' WHEN data_rows = 0 THEN 'EMPTY'
        WHEN missing_required <> '' THEN 'MISSING_COLUMN' ELSE 'OK' END AS status,
    data_rows, missing_required, missing_optional, extra_columns
FROM (SELECT DISTINCT file_id FROM sheet_heads) LEFT JOIN checked USING (file_id)"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rows of all valid employee sheets to a fixed schema of twelve string fields."""
    conformed_df, _ = layout.conform_columns(load_sheets(spark, data_dir))
    return conformed_df


CONFORM_COLUMNS_SQL = f"""
WITH {SHEETS_CTE}, {_FIELD_NAMES_CTE},
supplied AS (
    SELECT sheet_id, place, field, column_name
    FROM usable_columns JOIN field_names ON column_name IN (upper(field), long_name) WHERE sheet_name = 'EMPLOYEES'
    QUALIFY row_number() OVER (PARTITION BY sheet_id, field ORDER BY length(column_name) DESC) = 1)
SELECT sheet_id, row_no,
    {", ".join(f"max(text) FILTER (field = '{field}') AS {field}" for field in layout.EMPLOYEE_LAYOUT.fields)}
FROM sheet_rows LEFT JOIN (SELECT * FROM sheet_cells JOIN supplied USING (sheet_id, column_name))
    USING (sheet_id, row_no)
WHERE sheet_id IN (SELECT sheet_id FROM supplied WHERE place <= 4 GROUP BY ALL HAVING count(*) = 4)
GROUP BY ALL"""


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the storage type of each sheet column from all of its values."""
    return inference.infer_schema(load_sheets(spark, data_dir))


INFER_SCHEMA_SQL = f"WITH {SHEETS_CTE}, {_INFERRED_TYPES_CTE} SELECT * FROM inferred"


def cast_to_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each non-blank cell to its column's storage type, flagging cells that cannot be cast."""
    return inference.cast_to_storage(load_sheets(spark, data_dir))


CAST_TO_STORAGE_SQL = f"""
WITH {SHEETS_CTE}, {_INFERRED_TYPES_CTE}
SELECT sheet_id, row_no, column_index, storage_type, {IS_CASTABLE_EXPR} AS fits,
    CASE WHEN storage_type IN ('bigint', 'decimal(38,0)') THEN as_huge END AS whole_value,
    CASE WHEN storage_type = 'decimal(18,4)' THEN as_fraction END AS decimal_value,
    CASE WHEN storage_type = 'timestamp_ntz' THEN as_time END AS time_value,
    CASE WHEN storage_type = 'string' THEN as_text END AS text_value
FROM sheet_cells JOIN inferred USING (sheet_id, column_index)"""


def route_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import plan: each sheet's target table, row count and whether its name is unusual for its position."""
    return routing.route_sheets(load_sheets(spark, data_dir))


_TABLE_NAME_EXPR = "'ETL_IMPORT_FILE_DATA' || CASE WHEN sheet_index = 0 THEN '' ELSE '_' || sheet_index END"
ROUTE_SHEETS_SQL = f"""
WITH routed AS (
    SELECT sheet_id, file_id, {_SHEET_GROUP_EXPR} AS name, CASE WHEN len(headers) > 0 THEN {_TABLE_NAME_EXPR} END AS table_name
    FROM sheet_heads),
usual AS (
    SELECT table_name, name AS usual_name FROM routed GROUP BY table_name, name
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, name) = 1)
SELECT sheet_id, file_id, table_name,
    (SELECT count(*) FROM sheet_rows r WHERE r.sheet_id = routed.sheet_id AND table_name IS NOT NULL) AS data_rows,
    usual_name, name <> usual_name AS unusual
FROM routed LEFT JOIN usual USING (table_name)"""


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table per sheet position from the inferred schemas and return one row per created column.

    The ``sheets`` output column counts the valid sheets at that position that contain the column.
    """
    sheets = load_sheets(spark, data_dir)
    warehouse = CatalogWarehouse(
        spark, f"sheets_{uuid.uuid4().hex}", new_scratch_path(spark, "namespace")
    )
    tables = importer.create_tables(sheets, warehouse)
    sheet_counts_df = (
        headers.filter_valid_sheets(sheets.heads)
        .select(
            routing.table_name().alias("table_name"),
            F.explode("names").alias("column_name"),
        )
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("sheets"))
    )
    return importer.declared_columns(spark, tables).join(
        sheet_counts_df, ["table_name", "column_name"]
    )


CREATE_TABLE_SQL = f"""
WITH {SHEETS_CTE}, {_INFERRED_TYPES_CTE}
SELECT {_TABLE_NAME_EXPR} AS table_name, column_name, column_index, storage_type,
    count(*) OVER (PARTITION BY sheet_index, column_name) AS sheets
FROM usable_columns JOIN inferred USING (sheet_id, column_index, column_name)
QUALIFY rank() OVER (PARTITION BY sheet_index ORDER BY file_id, sheet_id) = 1"""


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sheets at ``PREMIUM_SHEET_INDEX`` to a table with an explicit schema and read it back."""
    schema = routing.with_lineage(
        make_schema(**PREMIUM_COLUMNS), sheet_id=INTEGER_TYPE, row_no=INTEGER_TYPE
    )
    table = create_warehouse(spark).table("premiums", schema)
    sheets = load_sheets(spark, data_dir)
    importer.append_sheets(
        sheets.per_sheet(
            lambda df: df.filter(F.col("sheet_index") == PREMIUM_SHEET_INDEX)
        ),
        table,
    )
    output_columns = [
        "emp_code",
        "policy_no",
        "paid_at",
        "amount",
        "rate_pct",
        "ref_no",
    ]
    return (
        table.read()
        .toDF(*output_columns, "sheet_id", "row_no")
        .select("sheet_id", "row_no", *output_columns)
    )


APPEND_BY_NAME_SQL = f"""
WITH {SHEETS_CTE},
declared(column_name, storage_type) AS (VALUES
    ('EMP_CODE', 'string'), ('POLICY_NO', 'bigint'), ('PAID_AT', 'timestamp_ntz'), ('AMOUNT', 'decimal(18,4)'),
    ('RATE (%)', 'decimal(18,4)'), ('REF. NO', 'decimal(38,0)')),
fitting AS (
    SELECT sheet_id FROM usable_columns WHERE sheet_index = 2
    EXCEPT SELECT sheet_id FROM sheet_columns ANTI JOIN declared USING (column_name)
    EXCEPT SELECT sheet_id FROM sheet_cells JOIN declared USING (column_name) WHERE NOT ({IS_CASTABLE_EXPR}))
SELECT sheet_id, row_no,
    max(as_text) FILTER (column_name = 'EMP_CODE') AS emp_code,
    max(as_bigint) FILTER (column_name = 'POLICY_NO') AS policy_no,
    max(as_time) FILTER (column_name = 'PAID_AT') AS paid_at,
    max(as_fraction) FILTER (column_name = 'AMOUNT') AS amount,
    max(as_fraction) FILTER (column_name = 'RATE (%)') AS rate_pct,
    max(as_huge) FILTER (column_name = 'REF. NO') AS ref_no
FROM sheet_rows JOIN fitting USING (sheet_id) LEFT JOIN sheet_cells USING (sheet_id, row_no) GROUP BY ALL"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns where each sheet differs from the baseline sheet that defines its table's schema."""
    return inference.schema_drift(load_sheets(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH {SHEETS_CTE}, {_INFERRED_TYPES_CTE},
paired AS (
    SELECT DISTINCT sheet_id,
        first_value(sheet_id) OVER (PARTITION BY sheet_index ORDER BY file_id, sheet_id) AS baseline_sheet_id
    FROM usable_columns),
own AS (SELECT * FROM paired JOIN inferred USING (sheet_id)),
base AS (SELECT paired.*, b.* EXCLUDE (sheet_id) FROM paired JOIN inferred b ON b.sheet_id = baseline_sheet_id)
SELECT sheet_id, column_name, baseline_sheet_id,
    CASE WHEN base.column_index IS NULL THEN 'ADDED' WHEN own.column_index IS NULL THEN 'MISSING'
        WHEN own.storage_type <> base.storage_type AND own.filled_cells > 0 THEN 'RETYPED'
        WHEN own.column_index <> base.column_index THEN 'MOVED' END AS drift,
    own.storage_type AS sheet_type, base.storage_type AS baseline_type, own.column_index,
    base.column_index AS baseline_index
FROM own FULL JOIN base USING (sheet_id, baseline_sheet_id, column_name) WHERE drift IS NOT NULL"""


def combine_sheets_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sheets into one table per sheet name and return the type and counts of each table column."""
    return combine.combine_sheets_by_name(
        load_sheets(spark, data_dir), create_warehouse(spark)
    ).report()


COMBINE_SHEETS_BY_NAME_SQL = f"""
WITH {SHEETS_CTE},
grouped AS (SELECT {_SHEET_GROUP_EXPR} AS sheet_group, sheet_id, column_name FROM usable_columns),
pooled AS (SELECT * FROM grouped LEFT JOIN sheet_cells USING (sheet_id, column_name)),
united AS (SELECT sheet_group, column_name, {STORAGE_TYPE_EXPR} AS storage_type FROM pooled GROUP BY ALL),
sizes AS (
    SELECT sheet_group, count(row_no) AS table_rows
    FROM (SELECT DISTINCT sheet_group, sheet_id FROM grouped) LEFT JOIN sheet_rows USING (sheet_id) GROUP BY ALL)
SELECT sheet_group, column_name, storage_type, count(DISTINCT sheet_id) AS sheets, table_rows,
    count(text) FILTER ({IS_CASTABLE_EXPR}) AS filled_rows, count(text) FILTER (NOT ({IS_CASTABLE_EXPR})) AS unfit_cells
FROM pooled JOIN united USING (sheet_group, column_name) JOIN sizes USING (sheet_group) GROUP BY ALL"""


def reconcile_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each workbook's employees with their dependants and premiums, flagging rows that match no employee."""
    return reconciliation.reconcile_workbook_sheets(load_sheets(spark, data_dir))


RECONCILE_WORKBOOK_SHEETS_SQL = f"""
WITH {SHEETS_CTE},
used AS (
    SELECT sheet_id, file_id, CASE WHEN bool_or(column_name = 'DEP_NAME') THEN 'dependants'
        WHEN bool_or(column_name = 'AMOUNT') THEN 'premiums'
        WHEN bool_or(column_name = 'EMP_NAME') THEN 'staff' END AS kind
    FROM usable_columns GROUP BY sheet_id, file_id HAVING bool_or(column_name = 'EMP_CODE') AND kind IS NOT NULL),
counted AS (
    SELECT file_id, code.text AS emp_code, count(*) FILTER (kind = 'staff') AS staff_rows,
        count(*) FILTER (kind = 'dependants') AS dependant_rows, count(*) FILTER (kind = 'premiums') AS premium_rows,
        sum(amount.as_fraction) FILTER (kind = 'premiums') AS premium_total,
        count(amount.text) FILTER (kind = 'premiums' AND amount.as_fraction IS NULL) AS bad_amounts
    FROM used JOIN sheet_rows USING (sheet_id)
    LEFT JOIN (FROM sheet_cells WHERE column_name = 'EMP_CODE') code USING (sheet_id, row_no)
    LEFT JOIN (FROM sheet_cells WHERE column_name = 'AMOUNT') amount USING (sheet_id, row_no)
    GROUP BY ALL)
SELECT *, CASE WHEN emp_code IS NULL THEN 'NO_CODE'
    WHEN file_id NOT IN (SELECT file_id FROM used WHERE kind = 'staff') THEN 'NO_STAFF_SHEET'
    WHEN staff_rows = 0 THEN 'NOT_ON_STAFF' WHEN staff_rows > 1 THEN 'REPEATED_STAFF' ELSE 'OK' END AS finding
FROM counted"""
