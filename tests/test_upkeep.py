"""Tests for maintenance jobs that modify stored data: member merges, withdrawal, archiving and export."""

import csv
from datetime import date, datetime

import pytest

from rosterdock.model import AUDIT_EVENTS_SCHEMA, ERRORS, FIELDS, MEMBERS_SCHEMA
from rosterdock.operators.members import get_latest_records
from rosterdock.plans.erasure import erase_lapsed_people
from rosterdock.plans.housekeeping import (
    archive_staging,
    get_upload_locations,
    withdraw_reloaded_uploads,
)
from rosterdock.plans.members import MemberTables, merge_members
from rosterdock.queries import members as member_queries
from rosterdock.sources.datasets import get_table_path
from tests.helpers import (
    employee,
    create_df,
    get_physical_plan,
    settings,
    staged,
    stopping_at,
    values,
    written_plans,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_merge_is_resumable_and_idempotent(spark, warehouse, monkeypatch):
    tables = MemberTables(warehouse)
    tables.members.append(create_df(spark, [("A", "E2", "By hand")], MEMBERS_SCHEMA))
    uploads_df = staged(
        spark,
        employee(1, 2, emp_name="Old"),
        employee(2, 2, emp_name="New"),
        employee(2, 3, cnic=None),
    )
    with stopping_at(monkeypatch, "members"), pytest.raises(
        RuntimeError, match="stopped"
    ):
        merge_members(uploads_df, tables)
    assert values(tables.members.read(), "emp_name") == ["By hand"]

    assert values(merge_members(uploads_df, tables), "merge_action") == ["UPDATED"]
    assert merge_members(uploads_df, tables).isEmpty()
    assert values(tables.members.read(), "emp_name", "upload_id") == [("New", 2)]
    assert values(tables.quarantine.read(), "row_no", "error_codes") == [
        (3, "MISSING_CNIC")
    ]


def test_merge_query_shuffles_full_rows_once_and_handles_null_and_duplicate_keys(
    spark, tmp_path
):
    existing_rows = [
        ("A", "E1", 1),
        ("A", "E2", None),
        ("A", "E3", 9),
        ("A", "E3", 9),
        ("A", None, 1),
        (None, None, None),
    ]
    members = [
        dict(zip(["client_code", "emp_code", "upload_id"], member))
        for member in existing_rows
    ]
    rows = [
        *(employee(2, row_no) for row_no in range(1, 5)),
        employee(2, 5, emp_code=None),
        *[employee(3, 4)] * 2,
    ]
    create_df(spark, members, MEMBERS_SCHEMA).write.parquet(
        get_table_path(tmp_path, "insured_members")
    )
    staged(spark, *rows).write.parquet(get_table_path(tmp_path, "staging_rows"))
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = member_queries.merge_members(spark, str(tmp_path))
        plan = get_physical_plan(merged_df)
    assert values(merged_df, "emp_code", "upload_id", "merge_action") == [
        (None, None, "KEPT"),
        (None, 1, "KEPT"),
        ("E1", 2, "UPDATED"),
        ("E2", 2, "UPDATED"),
        *[("E3", 9, "KEPT")] * 2,
        ("E4", 2, "INSERTED"),
    ]
    # One exchange for the full rows, two for the latest version per key, and one for the merge actions.
    assert plan.count("Exchange") == 4


def test_latest_record_is_selected_before_shuffle_and_nulls_rank_lowest(spark):
    record_versions = [
        ("E", None, 9),
        ("E", 2, None),
        ("E", 2, 3),
        ("E", 2, 3),
        ("E", 1, 7),
        (None, None, None),
    ]
    staged_df = staged(
        spark,
        *(
            employee(upload_id, row_no, emp_code=code)
            for code, upload_id, row_no in record_versions
        )
    )
    latest_df = get_latest_records(staged_df, ["emp_code"], ["upload_id", "row_no"])
    assert "WindowGroupLimit" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert values(latest_df, *latest_df.columns) == [(None, None, None), ("E", 2, 3)]


def test_interrupted_withdrawal_completes_on_rerun(spark, store, monkeypatch):
    shared_fields = {"emp_code": "E", "cnic": "1"}
    store.staging.append(
        staged(
            spark,
            employee(1, 2, **shared_fields),
            employee(2, 9, **shared_fields),
            employee(3, 2),
        )
    )
    store.errors.append(create_df(spark, [(1,), (1,), (2,), (50,)], ERRORS))
    with stopping_at(monkeypatch, "error_log"), pytest.raises(
        RuntimeError, match="stopped"
    ):
        withdraw_reloaded_uploads(store)

    withdraw_reloaded_uploads(store)
    assert values(store.staging.read(), "upload_id") == [2, 3]
    assert values(store.errors.read(), "upload_id") == [2, 50]
    assert values(
        store.withdrawals.read(), "upload_id", "kept_upload_id", "error_rows"
    ) == [(1, 2, 2)]
    paths = store.staging.paths(), store.errors.paths()
    assert withdraw_reloaded_uploads(store).isEmpty()
    assert (store.staging.paths(), store.errors.paths()) == paths


@pytest.mark.parametrize("table", ["archive_2022", "staging"])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, store, monkeypatch, table
):
    completion_times = {
        1: datetime(2021, 5, 1),
        2: datetime(2022, 5, 1),
        3: datetime(2022, 5, 2, 23),
        4: datetime(2021, 5, 1),
    }
    store.staging.append(
        staged(spark, *(employee(upload_id, 2) for upload_id in completion_times))
    )
    audit_events = [
        (upload_id, None, None, "DONE", completed_at)
        for upload_id, completed_at in completion_times.items()
    ]
    store.audit.append(
        create_df(
            spark,
            [*audit_events, (9, None, None, None, datetime(2022, 5, 12))],
            AUDIT_EVENTS_SCHEMA,
        )
    )
    with stopping_at(monkeypatch, table), pytest.raises(RuntimeError, match="stopped"):
        archive_staging(store, retention_days=10)
    assert store.staging.read().count() == 4

    archive_staging(store, retention_days=10)
    locations = values(
        get_upload_locations(store), "upload_id", "archive_year", "stored_rows"
    )
    assert locations == [(1, 2021, 1), (2, 2022, 1), (3, None, 1), (4, None, 1)]


@pytest.mark.parametrize("table", ["error_log", "members", "staging"])
def test_interrupted_erasure_completes_on_rerun(spark, store, monkeypatch, table):
    lapsed_cnic = "12345-6789012-3"
    renewed_cnic = "3210987654321"
    expiry_date = date(2020, 1, 1)
    rows = [
        employee(1, row_no, cnic=cnic, ins_end_date=expiry_date)
        for row_no, cnic in enumerate([lapsed_cnic, renewed_cnic, "1" * 13])
    ]
    members = MemberTables(store.warehouse).members
    members.append(
        staged(spark, rows[0], employee(1, 1, cnic=renewed_cnic)).select(
            *MEMBERS_SCHEMA.names
        )
    )
    store.errors.append(
        create_df(spark, [(1, 0, "E0"), (1, 0, "E0"), (1, None, "E1")], ERRORS)
    )
    for target_table in (store.staging, store.accepted):
        target_table.append(staged(spark, *rows))
    with stopping_at(monkeypatch, table), pytest.raises(RuntimeError, match="stopped"):
        erase_lapsed_people(store, date(2020, 1, 2))

    erase_lapsed_people(store, date(2020, 1, 2))
    active_files = [
        table.read().inputFiles()
        for table in (store.staging, store.accepted, store.errors, members)
    ]
    assert [
        values(spark.read.parquet(*files), "emp_code") for files in active_files
    ] == [["E1", "E2"]] * 2 + [["E1"]] * 2
    erase_lapsed_people(store, date(2020, 1, 2))
    assert [
        table.read().inputFiles()
        for table in (store.staging, store.accepted, store.errors, members)
    ] == active_files


def test_erasure_shuffles_each_table_once_and_handles_null_and_duplicate_keys(
    spark, store, monkeypatch
):
    # The CNICs (personal IDs) are synthetic test data.
    lapsed_cnic = "12345-6789012-3"
    open_ended_cnic = "3210987654321"
    expiry_date = date(2020, 1, 1)
    coverages = [
        (1, lapsed_cnic, expiry_date),
        (1, lapsed_cnic, expiry_date),
        (None, lapsed_cnic.replace("-", " "), expiry_date),
    ]
    coverages += [
        (2, open_ended_cnic, expiry_date),
        (3, open_ended_cnic, None),
        (4, None, expiry_date),
        (4, None, expiry_date),
    ]
    staged_df = staged(
        spark,
        *(
            employee(1, row_no, cnic=cnic, ins_end_date=end_date)
            for row_no, cnic, end_date in coverages
        )
    )
    members = MemberTables(store.warehouse).members
    members.base.append(staged_df.select(*MEMBERS_SCHEMA.names).replace("ENone", None))
    store.staging.append(staged_df)
    store.errors.append(
        create_df(
            spark,
            [(1, 1), (1, 1), (1, None), (1, 2), (1, 2), (2, None), (2, 1)],
            ERRORS,
        )
    )
    with settings(spark, NO_BROADCAST_CONF), written_plans(monkeypatch) as plans:
        erase_lapsed_people(store, date(2020, 1, 2))

    assert values(store.staging.read(), "row_no") == [2, 3, 4, 4]
    assert values(members.read(), "emp_code") == ["E2", "E3", "E4", "E4"]
    assert values(store.errors.read(), "upload_id", "row_no") == [
        (1, 2),
        (1, 2),
        (2, None),
        (2, 1),
    ]
    for table in (store.staging, store.errors, members.base):
        [rewrite_plan] = (plan for path, plan in plans.items() if table.root in path)
        assert (
            rewrite_plan.count("Exchange")
            == rewrite_plan.count("Exchange rangepartitioning")
            == 1
        )
