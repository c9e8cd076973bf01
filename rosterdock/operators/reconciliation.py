"""Reconcile a workbook's staff, dependant and premium sheets by employee."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.cells import DECIMAL_TYPE, cell_text, cast_cell
from rosterdock.operators.groups import join_lookup
from rosterdock.operators.headers import filter_valid_sheets
from rosterdock.operators.routing import with_positions
from rosterdock.sources.sheets import Sheets

# The first of these columns present in a sheet determines its role.
ROLE_COLUMNS = {"dependant": "DEP_NAME", "premium": "AMOUNT", "staff": "EMP_NAME"}


def _with_sheet_roles(heads: DataFrame) -> DataFrame:
    role = F.coalesce(
        *(
            F.when(F.array_contains("names", column), role)
            for role, column in ROLE_COLUMNS.items()
        )
    )
    eligible_sheets_df = filter_valid_sheets(heads).filter(
        F.array_contains("names", "EMP_CODE") & role.isNotNull()
    )
    return with_positions(
        eligible_sheets_df.withColumn("role", role), F.lit(["EMP_CODE", "AMOUNT"])
    )


def _cell(index: int) -> Column:
    return F.get("cells", F.col("positions")[index])


def reconcile_workbook_sheets(sheets: Sheets) -> DataFrame:
    """Return row counts by sheet role, total premiums and the first applicable ``finding`` per file and employee code.

    Sheets are classified by their columns, regardless of name or position. ``premium_total`` sums the amounts that
    fit four decimal places, and ``bad_amounts`` counts the rest. A file's blank employee codes form one group.
    """
    classified_sheets = sheets.per_sheet(_with_sheet_roles)
    raw_amount = F.when(F.col("role") == "premium", cell_text(_cell(1), sheets.blanks))
    parsed_amount = cast_cell(_cell(1)["kind"], raw_amount, DECIMAL_TYPE)
    employees_df = classified_sheets.headed_rows.groupBy(
        "file_id", cell_text(_cell(0), sheets.blanks).alias("emp_code")
    ).agg(
        *(
            F.count_if(F.col("role") == role).alias(f"{role}_rows")
            for role in ("staff", "dependant", "premium")
        ),
        F.sum(parsed_amount.cast("decimal(38,4)")).alias("premium_total"),
        (F.count(raw_amount) - F.count(parsed_amount)).alias("bad_amounts"),
    )
    files_with_staff_df = (
        classified_sheets.heads.filter("role = 'staff'")
        .select("file_id", F.lit(True).alias("staffed"))
        .distinct()
    )
    finding = (
        F.when(F.col("emp_code").isNull(), "NO_CODE")
        .when(F.col("staffed").isNull(), "NO_STAFF_SHEET")
        .when(F.col("staff_rows") == 0, "NOT_ON_STAFF")
        .when(F.col("staff_rows") > 1, "REPEATED_STAFF")
        .otherwise("OK")
    )
    return (
        join_lookup(employees_df, files_with_staff_df, ["file_id"], "left")
        .withColumn("finding", finding)
        .drop("staffed")
    )
