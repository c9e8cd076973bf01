"""Insurance coverage over time. Each row covers the half-open date interval [start, end).

Intervals are never exploded into days or self-joined. Rows are first aggregated to one per key and calendar day,
so a window partition never has more rows than there are days, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.functions.dates import add_days, month_index, month_start
from rosterdock.functions.text import all_not_null, person_id
from rosterdock.model import STANDARD_COVERAGE_DAYS, EMPLOYEE_KEY, MIN_JOINING_AGE_DAYS
from rosterdock.operators.validation import with_sender


def with_standard_dates(staged_df: DataFrame) -> DataFrame:
    """Add ``earliest_join_date``, based on the birth date, and ``standard_end_date``, based on the coverage start."""
    return staged_df.withColumns(
        {
            "earliest_join_date": add_days("dob", MIN_JOINING_AGE_DAYS),
            "standard_end_date": add_days("ins_start_date", STANDARD_COVERAGE_DAYS),
        }
    )


def check_coverage_terms(staged_df: DataFrame) -> DataFrame:
    """Return one row per non-standard coverage length (``ODD_TERM``) and per underage join date (``EARLY_JOIN``)."""

    def build_check(finding: str, expected_col: str, actual_col: str) -> Column:
        return F.struct(
            F.lit(finding).alias("finding"),
            F.col(expected_col).alias("expected_date"),
            F.col(actual_col).alias("actual_date"),
            F.datediff(actual_col, expected_col).alias("days_off"),
        )

    checks = F.array(
        build_check("ODD_TERM", "standard_end_date", "ins_end_date"),
        build_check("EARLY_JOIN", "earliest_join_date", "join_date"),
    )
    return (
        with_standard_dates(staged_df)
        .select("upload_id", "row_no", "emp_code", F.inline(checks))
        .filter("days_off < 0 OR (days_off > 0 AND finding = 'ODD_TERM')")
    )


def _filter_valid_coverage(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(all_not_null(*keys)).filter(
        F.col("ins_start_date") < F.col("ins_end_date")
    )


def merge_coverage_periods(
    df: DataFrame, keys: Sequence[str] = tuple(EMPLOYEE_KEY)
) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent intervals into continuous periods, with the gap before each."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_period = F.col("gap").isNull() | (F.col("gap") > 0)
    return (
        _filter_valid_coverage(df, keys)
        .groupBy(*keys, F.col("ins_start_date").alias("start"))
        .agg(F.max("ins_end_date").alias("end"))
        .withColumn("gap", F.datediff("start", prev_max_end))
        .withColumn(
            "period_no", F.sum(is_new_period.cast("int")).over(window).cast("int")
        )
        .groupBy(*keys, "period_no")
        .agg(
            F.min("start").alias("period_start"),
            F.max("end").alias("period_end"),
            F.min_by("gap", "start").alias("gap_days"),
        )
    )


def _count_active_periods(
    periods: DataFrame, key: str, start: Column, end: Column
) -> DataFrame:
    """Count active periods (``level``) per key, from each period boundary (``at``) to the next (``until``)."""
    events = F.array(
        *(
            F.struct(boundary.alias("at"), F.lit(delta).alias("step"))
            for boundary, delta in ((start, 1), (end, -1))
        )
    )
    window = Window.partitionBy(key).orderBy("at")
    return (
        periods.select(key, F.inline(events))
        .groupBy(key, "at")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"level": F.sum("step").over(window), "until": F.lead("at").over(window)}
        )
    )


def monthly_covered_headcount(staged_df: DataFrame) -> DataFrame:
    """Count each client's covered employees on the first of every month, up to the latest coverage start overall."""

    def ceil_month_index(date_col: str) -> Column:
        return month_index(date_col) + (F.dayofmonth(date_col) > 1).cast("int")

    last_month = (
        _filter_valid_coverage(staged_df, EMPLOYEE_KEY)
        .agg(month_index(F.max("ins_start_date")))
        .scalar()
    )
    month = F.col("month")
    return (
        _count_active_periods(
            merge_coverage_periods(staged_df),
            "client_code",
            ceil_month_index("period_start"),
            ceil_month_index("period_end"),
        )
        .withColumn("last", F.least(F.col("until") - 1, last_month))
        .filter((F.col("level") > 0) & (F.col("at") <= F.col("last")))
        .withColumn("month", F.explode(F.sequence("at", "last")))
        .select(
            "client_code",
            month_start(month).alias("month_start"),
            F.col("level").alias("headcount"),
            F.when(month == F.col("at"), F.col("step"))
            .otherwise(0)
            .alias("net_change"),
        )
    )


def find_overlapping_coverage(staged_df: DataFrame) -> DataFrame:
    """Find people insured by two or more clients on the same days, ignoring rows whose client is not the sender."""
    sender_rows = with_sender(staged_df).filter(F.col("client_code") == F.col("sender"))
    periods = merge_coverage_periods(
        sender_rows.withColumn("person_id", person_id("cnic")),
        ["person_id", "client_code"],
    )
    return (
        _count_active_periods(
            periods, "person_id", F.col("period_start"), F.col("period_end")
        )
        .filter(F.col("level") > 1)
        .groupBy("person_id")
        .agg(
            F.sum(F.datediff("until", "at")).alias("doubled_days"),
            F.min("at").alias("first_day"),
            F.date_sub(F.max("until"), 1).alias("last_day"),
            F.max("level").alias("most_clients"),
        )
    )
