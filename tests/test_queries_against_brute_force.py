"""Compare queries that cannot be expressed in SQL against plain Python reference implementations."""

import re
from collections import Counter, defaultdict

import pytest

from rosterdock.model import FIELDS
from rosterdock.queries import identity, streams, workbooks
from rosterdock.sources.datasets import load
from tests import brute_force
from tests.helpers import to_multiset, records


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def iter_sheets(data_dir, table):
    for file in records(data_dir, table):
        for index, sheet in enumerate(brute_force.read_workbook(file["content"]) or []):
            yield file["file_id"], index, sheet


def test_scan_sheet(spark, tables):
    expected = [
        (file_id, row_no, sheet.headers, [cell and cell[1] for cell in row])
        for file_id, _, sheet in iter_sheets(tables, "upload_files")
        for row_no, row in enumerate(sheet.rows, 2)
        if sheet.name == "EMPLOYEES"
    ]
    assert to_multiset(workbooks.scan_sheet(spark, tables)) == to_multiset(expected)


def test_scan_workbooks(spark, tables):
    expected = [
        (file_id, index, sheet.name, row_no, column, *cell)
        for file_id, index, sheet in iter_sheets(tables, "import_files")
        for row_no, row in enumerate([sheet.header_cells, *sheet.rows], 1)
        for column, cell in enumerate(row)
        if cell
    ]
    assert to_multiset(workbooks.scan_workbooks(spark, tables)) == to_multiset(expected)


def test_check_workbooks(spark, tables):
    report, _ = brute_force.upload(records(tables, "upload_files"), first_id=1)
    expected = [
        (file_id, status.replace("LOADED", "READY"), status == "LOADED")
        for file_id, _, status, *_ in report
    ]
    checked_df = workbooks.check_workbooks(spark, tables)
    assert to_multiset(
        checked_df.selectExpr("file_id", "status", "reason IS NULL")
    ) == to_multiset(expected)


def test_run_upload(spark, tables):
    first_id = max(row["upload_id"] for row in records(tables, "staging_rows")) + 1
    report, _ = brute_force.upload(records(tables, "upload_files"), first_id)
    assert to_multiset(workbooks.run_upload(spark, tables)) == to_multiset(report)


def test_ingest_new_files(spark, odd_dir):
    report, _ = brute_force.upload(records(odd_dir, "upload_files"), first_id=1)
    expected = [(row[0], *row[2:6], *row[7:]) for row in report]
    assert to_multiset(streams.ingest_new_files(spark, odd_dir)) == to_multiset(
        expected
    )


def test_import_workbooks(spark, tables):
    _, schemas, rows_by_table = brute_force.import_files(
        records(tables, "import_files")
    )
    expected = []
    for table, columns in schemas.items():
        for index, (name, type_name) in enumerate(columns.items()):
            non_null = [
                row[index] for _, row in rows_by_table[table] if row[index] is not None
            ]
            expected.append(
                (
                    table,
                    index,
                    name,
                    type_name,
                    len(rows_by_table[table]),
                    len(non_null),
                    len(set(non_null)),
                )
            )
    assert to_multiset(workbooks.import_workbooks(spark, tables)) == to_multiset(
        expected
    )


def test_stream_import_workbooks(spark, odd_dir):
    _, _, rows_by_table = brute_force.import_files(records(odd_dir, "import_files"))
    row_counts, cell_counts = Counter(), Counter()
    for table, table_rows in rows_by_table.items():
        for file_id, row in table_rows:
            row_counts[table, file_id] += 1
            cell_counts[table, file_id] += len(row) - row.count(None)
    assert to_multiset(streams.stream_import_workbooks(spark, odd_dir)) == to_multiset(
        (*key, row_counts[key], cell_counts[key]) for key in row_counts
    )


def test_identity_clusters(spark, tables):
    employees = set()
    employees_by_identifier = defaultdict(list)
    for row in records(tables, "staging_rows"):
        employee = row["client_code"], row["emp_code"]
        if None not in employee:
            employees.add(employee)
            for column in ("cnic", "passport_no"):
                if len(set(re.findall("[0-9]", row[column] or ""))) > 1:
                    employees_by_identifier[
                        column, re.sub("[- ]", "", row[column])
                    ].append(employee)
    clusters = brute_force.find_connected_components(
        employees,
        [
            (group[0], other)
            for group in employees_by_identifier.values()
            for other in group
        ],
    )
    expected = [
        (*employee, *min(clusters[employee]), len(clusters[employee]))
        for employee in employees
    ]
    assert to_multiset(identity.identity_clusters(spark, tables)) == to_multiset(
        expected
    )
