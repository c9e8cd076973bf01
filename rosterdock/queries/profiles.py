"""Data profiling queries over whole tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.model import RAW_COLUMNS
from rosterdock.operators import profiles
from rosterdock.plans.people import update_people_sketches, count_people
from rosterdock.queries.sql_terms import WHITESPACE_PATTERN, filled
from rosterdock.queries.workspace import create_warehouse, load_raw_rows
from rosterdock.sources.datasets import load


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw employee column: blank count, distinct count, lengths and most frequent value."""
    return profiles.profile_columns(load_raw_rows(spark, data_dir), RAW_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count(value) AS blank_rows,
    count(DISTINCT value) AS distinct_values,
    count(*) FILTER (regexp_matches(value, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$')) AS padded_rows,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    first(value ORDER BY occurrences DESC, value) AS top_value, coalesce(max(occurrences), 0) AS top_rows
FROM (SELECT {filled(column)} AS value, count(value) OVER (PARTITION BY value) AS occurrences FROM employee_rows)"""
    for column in RAW_COLUMNS
)


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and contact details that occur too frequently to belong to a single person."""
    return profiles.find_frequent_identifiers(load(spark, data_dir, "employee_rows"))


FREQUENT_IDENTIFIERS_SQL = f"""
SELECT column_name, id_value, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS filled_rows,
    count(*) AS est_rows
FROM employee_rows UNPIVOT (id_value FOR column_name IN (cnic, passport_no, mobile_no, email))
WHERE {filled("id_value")} IS NOT NULL GROUP BY column_name, id_value QUALIFY est_rows * 500 >= filled_rows"""


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cardinality sketch of each client's personal IDs and use the sketches to estimate distinct people."""
    warehouse = create_warehouse(spark)
    update_people_sketches(load(spark, data_dir, "employee_rows"), warehouse)
    return count_people(warehouse)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of member age at coverage start, per client and overall."""
    return profiles.compute_age_quantiles(load(spark, data_dir, "insured_members"))
