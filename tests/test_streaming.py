"""Tests for streaming jobs under failures, restarts, batch replays and late data."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rosterdock.model import AUDIT_EVENTS_SCHEMA, ERRORS, RAW_ROWS_SCHEMA, STAGING
from rosterdock.plans.members import MemberTables
from rosterdock.streaming.base import read_stream
from rosterdock.streaming.members import merge_new_uploads
from rosterdock.streaming.monitors import (
    watch_duplicate_cnics,
    watch_error_counts,
    watch_stalled_uploads,
)
from rosterdock.streaming.workbooks import import_new_files, ingest_new_files
from tests.handmade import build_employee_workbook
from tests.helpers import employee, create_df, count_rows_on_disk, stopping_at, values


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def arrive(spark, inbox):
    """Return a function that appends rows to the inbox and returns a streaming DataFrame over it."""

    def append_and_read_stream(schema, *rows):
        create_df(spark, rows, schema).coalesce(1).write.parquet(
            str(inbox), mode="append"
        )
        return read_stream(spark, str(inbox), schema)

    return append_and_read_stream


def test_each_workbook_is_uploaded_exactly_once(
    store, inbox, checkpoint, monkeypatch, tmp_path
):
    (inbox / "b.xlsx").write_bytes(build_employee_workbook("1", "1", "2"))
    (inbox / "c.xlsx").write_bytes(b"not a workbook")
    with stopping_at(monkeypatch, "upload_audit"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        ingest_new_files(str(inbox), store, checkpoint)

    (inbox / "a.xlsx").write_bytes(build_employee_workbook("3"))
    (inbox / "empty.xlsx").write_bytes(b"")
    ingest_new_files(str(inbox), store, checkpoint)
    assert values(
        store.intake.read(), "file_id", "file_name", "status", "upload_id"
    ) == [
        (1, "b.xlsx", "LOADED", 1),
        (2, "c.xlsx", "UNREADABLE", None),
        (3, "a.xlsx", "LOADED", 2),
        (4, "empty.xlsx", "UNREADABLE", None),
    ]
    tables = store.staging, store.duplicates, store.accepted, store.errors, store.audit
    assert [values(table.read(), "upload_id") for table in tables] == [
        [1, 1, 1, 2],
        [1, 1],
        [1, 2],
        [1, 1],
        [1, 2],
    ]

    files_before = sorted((tmp_path / "tables").rglob("*"))
    ingest_new_files(str(inbox), store, checkpoint)
    assert sorted((tmp_path / "tables").rglob("*")) == files_before


def test_ingest_includes_underscore_prefixed_paths_and_respects_batch_size(
    store, inbox, checkpoint
):
    (inbox / "_march").mkdir()
    for name in ("a.xlsx", "_b.xlsx", "_march/c.xlsx"):
        (inbox / name).write_bytes(build_employee_workbook("1"))
    ingest_new_files(str(inbox), store, checkpoint, files_per_batch=2)
    loaded_df = store.intake.read().filter("status = 'LOADED'")
    assert values(loaded_df, "file_name") == ["_b.xlsx", "a.xlsx", "c.xlsx"]
    assert values(loaded_df.groupBy("run_id").count(), "count") == [1, 2]


def test_late_upload_does_not_overwrite_newer_upload(warehouse, arrive, checkpoint):
    tables = MemberTables(warehouse)
    merge_new_uploads(arrive(STAGING, employee(5, 2)), tables, checkpoint)
    merge_new_uploads(
        arrive(STAGING, employee(4, 2), employee(4, 3), employee(4, 4, cnic=None)),
        tables,
        checkpoint,
    )
    assert values(tables.members.read(), "emp_code", "upload_id") == [
        ("E2", 5),
        ("E3", 4),
    ]
    assert values(tables.quarantine.read(), "emp_code") == ["E4"]


def test_sparse_upsert_has_low_write_amplification(
    spark, warehouse, arrive, checkpoint
):
    tables = MemberTables(warehouse)
    tables.members.append(
        spark.range(80_000).selectExpr(
            "'A' AS client_code", "concat('E', id) AS emp_code"
        )
    )
    tables.members.compact()
    rows_before = count_rows_on_disk(warehouse.root)
    merge_new_uploads(
        arrive(STAGING, *(employee(1, row_no) for row_no in range(0, 80_000, 5000))),
        tables,
        checkpoint,
    )
    assert count_rows_on_disk(warehouse.root) - rows_before == 16 + 1
    assert values(
        tables.members.read().groupBy("upload_id").count(), "upload_id", "count"
    ) == [(None, 79_984), (1, 16)]


def test_batch_does_not_rewrite_alerts_of_other_uploads(warehouse, arrive, checkpoint):
    def make_start_event(upload_id, day):
        return upload_id, None, None, "STARTED", datetime(2024, 1, day)

    overdue = [make_start_event(upload_id, 1) for upload_id in range(500)]
    watch_stalled_uploads(
        arrive(AUDIT_EVENTS_SCHEMA, *overdue, make_start_event(500, 2)),
        warehouse,
        checkpoint,
    )
    rows_before = count_rows_on_disk(warehouse.root)
    alerts = watch_stalled_uploads(
        arrive(AUDIT_EVENTS_SCHEMA, make_start_event(501, 3)), warehouse, checkpoint
    )
    assert (
        values(alerts.read(), "upload_id") == list(range(501))
        and count_rows_on_disk(warehouse.root) - rows_before < 10
    )


def test_replayed_batch_does_not_double_count_cnics(
    warehouse, arrive, checkpoint, monkeypatch
):
    def make_raw_row(file_id, emp_code):
        return {
            "file_id": file_id,
            "cnic": "1",
            "client_code": "A",
            "emp_code": emp_code,
        }

    table = watch_duplicate_cnics(
        arrive(RAW_ROWS_SCHEMA, make_raw_row(5, "E1"), make_raw_row(6, "N/A")),
        warehouse,
        checkpoint,
    )
    assert table.read().isEmpty()
    stream = arrive(RAW_ROWS_SCHEMA, make_raw_row(9, "E1"), make_raw_row(2, "E2"))
    with stopping_at(monkeypatch, "duplicate_cnics"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        watch_duplicate_cnics(stream, warehouse, checkpoint)
    watch_duplicate_cnics(stream, warehouse, checkpoint)
    assert [tuple(row) for row in table.read().collect()] == [("1", 2, 3, 2, 9)]
    assert "RocksDBStateStoreProvider" in Path(checkpoint, "offsets", "0").read_text()


def test_late_errors_update_daily_counts_and_are_deduplicated(
    spark, warehouse, arrive, checkpoint, tmp_path
):
    def make_error(message, logged_at):
        return {"upload_id": 1, "message": message, "logged_at": logged_at}

    early_time = datetime(2022, 1, 1, 8)
    quarantine_path = str(tmp_path / "untimed")
    batches = [
        [make_error(None, early_time), make_error("x", datetime(2024, 1, 1))],
        [
            make_error(None, early_time),
            make_error("", early_time),
            make_error("y", None),
        ],
    ]
    for batch in batches:
        table = watch_error_counts(
            arrive(ERRORS, *batch), warehouse, checkpoint, quarantine_path
        )
    counts = values(table.read(), "log_date", "error_code", "errors")
    assert counts == [(early_time.date(), None, 2), (date(2024, 1, 1), None, 1)]
    assert values(spark.read.parquet(quarantine_path), "message") == ["y"]


def test_alert_fires_on_event_time_and_clears_on_late_terminal_event(
    warehouse, arrive, checkpoint
):
    def get_alerts_after_event(upload_id, status, hour, minute):
        stream = arrive(
            AUDIT_EVENTS_SCHEMA,
            (upload_id, None, None, status, datetime(2024, 1, 1, hour, minute)),
        )
        return values(
            watch_stalled_uploads(stream, warehouse, checkpoint).read(), "upload_id"
        )

    assert get_alerts_after_event(1, "STARTED", 8, 0) == []
    assert get_alerts_after_event(2, None, 9, 1) == [1]
    assert get_alerts_after_event(1, "FAILED", 9, 0) == []
