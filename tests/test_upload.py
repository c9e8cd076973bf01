"""Tests for the upload job: staging, processing, resuming and upload lookups."""

import re
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from rosterdock.model import (
    AUDIT_EVENTS_SCHEMA,
    FIELDS,
    RAW_FILES_SCHEMA,
    RAW_ROWS_SCHEMA,
)
from rosterdock.operators import groups, staging
from tests.helpers import create_df, settings, values

SAMPLE_ROW = ["A", "E1", "Name", "1"]


def build_files_and_rows(spark, rows_by_file):
    files_df = create_df(
        spark,
        [(file_id, f"{file_id}.xlsx") for file_id in rows_by_file],
        RAW_FILES_SCHEMA,
    )
    rows = [
        {"file_id": file_id, "row_no": row_no, **row}
        for file_id, file_rows in rows_by_file.items()
        for row_no, row in enumerate(file_rows, 2)
    ]
    return files_df, create_df(spark, rows, RAW_ROWS_SCHEMA)


def test_unwritten_tables_read_as_empty(store):
    assert store.audit_for_upload(1).isEmpty() and store.errors_for_upload(1).isEmpty()
    assert staging.next_upload_id(store.staging.read()).first()[0] == 1


def test_strict_projection_error_reports_file_row_and_field(spark):
    _, raw_df = build_files_and_rows(
        spark, {9: [{"join_date": "N/A"}, {"join_date": "2023-02-30"}]}
    )
    with pytest.raises(
        SparkRuntimeException, match="file 9, row 3: join_date is not a date"
    ):
        staging.project_staging(raw_df, strict=True).collect()


def test_projection_accepts_custom_column_mapping_and_date_formats(spark):
    _, raw_df = build_files_and_rows(spark, {1: [{"remarks": "03/04/2020"}]})
    typed_df = staging.project_staging(
        raw_df, {"dob": "remarks"}, spellings=["d/M/yyyy"]
    )
    assert [tuple(row) for row in typed_df.collect()] == [(1, 2, date(2020, 4, 3), "")]


def test_require_non_empty_rejects_empty_files(spark):
    assert (
        staging.require_non_empty(*build_files_and_rows(spark, {1: [{}]})).count() == 1
    )
    with pytest.raises(ValueError, match="2 file.*2.xlsx"):
        staging.require_non_empty(*build_files_and_rows(spark, {1: [{}], 2: [], 3: []}))
