"""Generate safe test data: synthetic employees and masked copies of real uploads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.functions.dates import add_days
from rosterdock.functions.draws import (
    draw,
    random_code,
    random_date,
    sequence_code,
    permute_digits,
)
from rosterdock.functions.text import all_not_null
from rosterdock.model import (
    STANDARD_COVERAGE_DAYS,
    EMPLOYEE_KEY,
    MIN_JOINING_AGE_DAYS,
    ROW_KEY,
)
from rosterdock.operators.groups import join_lookup_skip_nulls
from rosterdock.operators.ordering import with_row_numbers

DEFAULT_SEED = 42

# Synthetic employee settings: row count, client, ID prefixes and ranges, and date bounds.
# All bounds are inclusive.
DEFAULT_EMPLOYEE_COUNT = 20_000
DEFAULT_CLIENT = "CLNT001"
CNIC_CODE_SPEC = ("35202", 1_000_000, 9_999_999)
PASSPORT_CODE_SPEC = ("P", 10_000_000, 99_999_999)
FIRST_BIRTH = date(1966, 1, 1)
LAST_BIRTH = date(2002, 1, 1)
MAX_JOIN_DATE = date(2024, 1, 1)
MAX_COVER_START_DATE = date(2024, 6, 1)


def employee_code(number: Column) -> Column:
    """Build a synthetic employee code, such as ``EMP00007``."""
    return sequence_code(number, "EMP", width=5)


def employee_name(number: Column) -> Column:
    """Build a synthetic employee name, such as ``Employee_7``."""
    return sequence_code(number, "Employee_")


def with_generated_employees(
    ids_df: DataFrame, seed: int = DEFAULT_SEED, client: str = DEFAULT_CLIENT
) -> DataFrame:
    """Add synthetic employee columns, derived deterministically from the seed and each row's ``id``."""
    row_id = F.col("id")

    def random_bits(field: str) -> Column:
        return draw(seed, field, row_id)

    return (
        ids_df.withColumns(
            {
                "client_code": F.lit(client),
                "emp_code": employee_code(row_id),
                "emp_name": employee_name(row_id),
                "cnic": random_code(*CNIC_CODE_SPEC, random_bits("cnic")),
                "passport_no": random_code(
                    *PASSPORT_CODE_SPEC, random_bits("passport_no")
                ),
                "dob": random_date(
                    F.lit(FIRST_BIRTH), F.lit(LAST_BIRTH), random_bits("dob")
                ),
            }
        )
        .withColumn(
            "join_date",
            random_date(
                add_days("dob", MIN_JOINING_AGE_DAYS),
                F.lit(MAX_JOIN_DATE),
                random_bits("join"),
            ),
        )
        .withColumn(
            "ins_start_date",
            random_date(
                F.col("join_date"), F.lit(MAX_COVER_START_DATE), random_bits("cover")
            ),
        )
        .withColumn("ins_end_date", add_days("ins_start_date", STANDARD_COVERAGE_DAYS))
    )


def generate_employees(
    spark: SparkSession,
    count: int = DEFAULT_EMPLOYEE_COUNT,
    seed: int = DEFAULT_SEED,
    client: str = DEFAULT_CLIENT,
) -> DataFrame:
    """Generate employees 1 to ``count`` with dates in valid order, without a shuffle. A few CNICs may collide."""
    return with_generated_employees(spark.range(1, count + 1), seed, client).drop("id")


def mask_staging(staged_df: DataFrame, seed: int) -> DataFrame:
    """Mask employee codes, names, CNICs and birth dates in staged rows, and drop passport and contact columns.

    Identifiers are mapped one-to-one, so duplicates behave as in the real data. CNICs are numbered in random order
    and that number is then permuted, so a masked value reveals nothing about the original.
    """
    employees_df = with_row_numbers(
        staged_df.filter(all_not_null("emp_code")).select(*EMPLOYEE_KEY).distinct(),
        EMPLOYEE_KEY,
        "number",
    )
    cnics_df = with_row_numbers(
        staged_df.select("cnic").dropna().distinct(),
        [draw(seed, "order", "cnic"), "cnic"],
        "number",
    )
    cnic_mapping_df = cnics_df.select(
        "cnic", permute_digits(F.col("number"), 13, seed).alias("stand_in")
    )

    birth_year_start = F.trunc("dob", "year")
    masked_dob = random_date(
        birth_year_start,
        F.last_day(F.add_months(birth_year_start, 11)),
        draw(seed, "dob", "cnic", "dob"),
    )
    numbered_df = join_lookup_skip_nulls(staged_df, employees_df, EMPLOYEE_KEY, ROW_KEY)
    return join_lookup_skip_nulls(
        numbered_df, cnic_mapping_df, ["cnic"], ROW_KEY
    ).select(
        "upload_id",
        "row_no",
        "client_code",
        employee_code(F.col("number")).alias("emp_code"),
        F.when(F.col("emp_name").isNotNull(), employee_name(F.col("number"))).alias(
            "emp_name"
        ),
        F.col("stand_in").alias("cnic"),
        masked_dob.alias("dob"),
        "ins_start_date",
        "ins_end_date",
    )
