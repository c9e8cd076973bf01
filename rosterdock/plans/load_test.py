"""End-to-end load test of the upload job, using real workbooks of synthetic employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.model import DATE_FIELDS
from rosterdock.operators.synthetic import (
    DEFAULT_CLIENT,
    DEFAULT_EMPLOYEE_COUNT,
    DEFAULT_SEED,
    with_generated_employees,
)
from rosterdock.plans.upload import upload_folder
from rosterdock.sources.store import UploadStore
from rosterdock.sources.workbooks import build_workbooks, save_workbooks


def write_generated_workbooks(
    spark: SparkSession,
    folder: str,
    count: int = DEFAULT_EMPLOYEE_COUNT,
    seed: int = DEFAULT_SEED,
    client: str = DEFAULT_CLIENT,
    rows_per_workbook: int = DEFAULT_EMPLOYEE_COUNT,
) -> int:
    """Write employees 1 to ``count`` to workbooks whose names sort in employee order; return the workbook count."""
    workbook_no = F.call_function("div", F.col("id") - 1, F.lit(rows_per_workbook)) + 1
    employees_df = (
        with_generated_employees(spark.range(1, count + 1), seed, client)
        .withColumn("file_name", F.format_string("employees_%010d.xlsx", workbook_no))
        .withColumnRenamed("id", "row_no")
    )
    renamed_df = employees_df.withColumnsRenamed(
        {
            name: name.upper()
            for name in employees_df.columns
            if name not in ("file_name", "row_no")
        }
    )
    return save_workbooks(build_workbooks(renamed_df), folder)


def load_generated_employees(
    folder: str,
    store: UploadStore,
    count: int = DEFAULT_EMPLOYEE_COUNT,
    seed: int = DEFAULT_SEED,
    rows_per_workbook: int = DEFAULT_EMPLOYEE_COUNT,
) -> DataFrame:
    """Generate workbooks in ``folder``, which must be unused, upload them, and return load statistics per upload.

    ``dated_rows`` counts the staged rows with all four dates, which confirms that the short headers were recognised.
    """
    write_generated_workbooks(
        store.spark, folder, count, seed, rows_per_workbook=rows_per_workbook
    )
    uploads = upload_folder(folder, store)
    has_all_dates = F.expr(
        " AND ".join(f"{field} IS NOT NULL" for field in DATE_FIELDS)
    )
    staged_stats_df = (
        uploads.read(store.staging)
        .groupBy("upload_id")
        .agg(
            F.min_by("emp_code", "row_no").alias("first_emp_code"),
            F.count_if(has_all_dates).alias("dated_rows"),
        )
    )
    return (
        uploads.report()
        .join(staged_stats_df, "upload_id")
        .select(
            "upload_id",
            "client_code",
            "first_emp_code",
            "total_rows",
            "dated_rows",
            "duplicate_rows",
            "accepted_rows",
            "rejected_rows",
        )
    )
