"""Tests for loading sheets into typed tables: the import job, declared tables, fixed layouts and combined sheets."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterdock.model import SHEET_HEADERS_SCHEMA, SHEET_ROWS_SCHEMA
from rosterdock.plans.combine import combine_sheets_by_name
from rosterdock.sources.sheets import OpenedSheets
from tests.helpers import create_df, count_spark_jobs, values


def build_opened_sheets(spark, *sheets):
    """Build sheets named EMPLOYEES, each from a header row followed by data rows. Numbers become number cells."""

    def to_cell(value):
        return (
            None
            if value is None
            else ("text" if isinstance(value, str) else "number", str(value))
        )

    sheet_headers = [
        (sheet_id, sheet_id, 0, "EMPLOYEES", sheet[0])
        for sheet_id, sheet in enumerate(sheets)
    ]
    rows = [
        (sheet_id, row_no, [*map(to_cell, row)])
        for sheet_id, sheet in enumerate(sheets)
        for row_no, row in enumerate(sheet[1:], 2)
    ]
    return OpenedSheets(
        create_df(spark, sheet_headers, SHEET_HEADERS_SCHEMA),
        create_df(spark, rows, SHEET_ROWS_SCHEMA),
    )


def test_job_count_does_not_grow_with_sheet_names_sharing_a_schema(spark, warehouse):
    sheets = build_opened_sheets(
        spark, *([["n", "text"], [number, "x"], [None, "y"]] for number in range(120))
    )

    def combine_and_check(num_names):
        renamed_sheets = sheets.per_sheet(
            lambda df: df.withColumn("sheet_name", F.hex(F.col("sheet_id") % num_names))
        )
        actual = values(
            combine_sheets_by_name(renamed_sheets, warehouse).report(),
            "column_name",
            "table_rows",
            "filled_rows",
        )
        assert (
            actual
            == [("N", 240 // num_names, 120 // num_names)] * num_names
            + [("TEXT", 240 // num_names, 240 // num_names)] * num_names
        )

    assert (
        count_spark_jobs(spark, lambda: combine_and_check(120))
        <= count_spark_jobs(spark, lambda: combine_and_check(4)) + 3
    )


def test_names_that_collide_only_in_spark_get_separate_columns(spark, warehouse):
    ohm = "\N{OHM SIGN}"
    omega = "\N{GREEK CAPITAL LETTER OMEGA}"
    report = combine_sheets_by_name(
        build_opened_sheets(spark, [[ohm, "row_no"], [1, 2]], [[omega], ["x"]]),
        warehouse,
    ).report()
    actual = values(report, "column_name", "storage_type", "filled_rows")
    assert actual == [("ROW_NO", "bigint", 1), (omega, "string", 1), (ohm, "bigint", 1)]
