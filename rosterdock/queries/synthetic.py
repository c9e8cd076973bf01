"""Queries that produce test data: synthetic employees, a load test, and masked values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.functions import draws
from rosterdock.model import ROW_KEY
from rosterdock.operators import synthetic
from rosterdock.plans import load_test
from rosterdock.plans.export import write_masked_copy
from rosterdock.queries.workspace import SEED, create_store
from rosterdock.session import new_scratch_path
from rosterdock.sources.datasets import load


def generate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic employees as there are raw employee rows."""
    return synthetic.generate_employees(
        spark, load(spark, data_dir, "employee_rows").count(), SEED
    )


def load_generated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload one synthetic employee per staged row, in full-size workbooks, and return one row per upload."""
    row_count = load(spark, data_dir, "staging_rows").count()
    output_dir = new_scratch_path(spark, "generated-workbooks")
    return load_test.load_generated_employees(
        output_dir, create_store(spark, data_dir), row_count, SEED
    )


def masked_test_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of staging with masked codes, names, IDs and birth dates, and read it back."""
    return write_masked_copy(
        load(spark, data_dir, "staging_rows"),
        new_scratch_path(spark, "masked-copy"),
        SEED,
    )


def random_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded random date within each staged row's coverage period, e.g. for a test claim."""
    date_col = draws.random_date(
        F.col("ins_start_date"),
        F.col("ins_end_date"),
        draws.draw(SEED, "day", *ROW_KEY),
    )
    return load(spark, data_dir, "staging_rows").select(
        *ROW_KEY, "ins_start_date", "ins_end_date", date_col.alias("drawn_date")
    )


def random_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded random CNIC and passport number for each staged row."""
    specs = {
        "cnic": synthetic.CNIC_CODE_SPEC,
        "passport_no": synthetic.PASSPORT_CODE_SPEC,
    }
    codes = (
        draws.random_code(*spec, draws.draw(SEED, name, *ROW_KEY)).alias(name)
        for name, spec in specs.items()
    )
    return load(spark, data_dir, "staging_rows").select(*ROW_KEY, *codes)


def sequence_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an employee code and name for each staged row from its offset below the header row."""
    offset = F.col("row_no") - 1
    return load(spark, data_dir, "staging_rows").select(
        *ROW_KEY,
        synthetic.employee_code(offset).alias("emp_code"),
        synthetic.employee_name(offset).alias("emp_name")
    )


SEQUENCE_CODE_SQL = """
SELECT upload_id, row_no, printf('EMP%05d', row_no - 1) AS emp_code, 'Employee_' || (row_no - 1) AS emp_name
FROM staging_rows"""
