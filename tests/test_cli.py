"""End-to-end CLI tests, from workbook generation to store compaction."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from rosterdock.cli import main
from rosterdock.session import get_shared_folder
from rosterdock.sources.files import get_input_paths
from tests.handmade import HEADERS, workbook
from tests.helpers import employee, staged, values


def test_workbooks_are_generated_uploaded_twice_and_withdrawn_once(
    store, warehouse, inbox, capsys
):
    store_args = ["--store", warehouse.root]
    main(["generate", "--rows", "5", "--client", "ACME", "--workbooks", str(inbox)])
    main(["check", str(inbox)])
    assert "READY" in capsys.readouterr().out
    main(["upload", str(inbox), *store_args])
    main(
        [
            "ingest",
            str(inbox),
            "--checkpoint",
            str(inbox.parent / "checkpoint"),
            *store_args,
        ]
    )
    capsys.readouterr()
    main(["show", "2", *store_args])
    assert "ACME" in capsys.readouterr().out

    for command in (
        ["resume"],
        ["withdraw"],
        ["archive"],
        ["merge-members"],
        ["export-rejected", str(inbox / "out")],
    ):
        main([*command, *store_args])
    assert "INSERTED|    5" in capsys.readouterr().out
    paths_before = get_input_paths(store.staging.read())
    main(["compact", "staging", *store_args])
    assert set(paths_before) <= set(capsys.readouterr().out.splitlines())
    assert values(store.staging.read(), "upload_id") == [2] * 5

    main(
        [
            "export-members",
            str(inbox / "renewal"),
            "--rows-per-workbook",
            "3",
            *store_args,
        ]
    )
    assert len(list(inbox.glob("renewal/current/to=ACME_*/*.xlsx"))) == 2


def test_erase_lists_obsolete_files_to_delete(spark, store, warehouse, capsys):
    store.staging.append(
        staged(
            spark, employee(1, 2, cnic="1234567890123", ins_end_date=date(2020, 1, 1))
        )
    )
    paths_before = get_input_paths(store.staging.read())
    main(["erase", "2021-01-01", "--store", warehouse.root])
    obsolete_paths = set(paths_before) - set(get_input_paths(store.staging.read()))
    assert (
        store.staging.read().isEmpty()
        and obsolete_paths
        and obsolete_paths <= set(capsys.readouterr().out.splitlines())
    )


def test_free_form_dates_are_uploaded_into_existing_tables(warehouse, inbox):
    sheet = [
        [*HEADERS, "DOB"],
        ["A", "E1", "Name", "1", "3/4/99"],
        ["A", "E2", "Name", "2", "4.3.1999"],
    ]
    (inbox / "a.xlsx").write_bytes(workbook({"EMPLOYEES": sheet}))
    tables = {
        name: warehouse.table(name, StructType.fromDDL("UPLOAD_ID int, dob date"))
        for name in "sae"
    }
    for table in tables.values():
        table.create()
    date_args = [
        "--free-form-dates",
        "--current-year",
        "2025",
        "--date-spelling",
        "d.M.yyyy",
    ]
    main(
        [
            "upload",
            str(inbox),
            "--store",
            warehouse.root,
            "--existing-tables",
            *tables,
            *date_args,
        ]
    )
    assert values(tables["s"].read(), "UPLOAD_ID", "dob") == [(1, date(1999, 3, 4))] * 2
    assert all(
        warehouse.existing_schema(name) == table.schema
        for name, table in tables.items()
    )


def test_query_writes_full_result(spark, small_dir, tmp_path):
    main(["query", "load_counts", small_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "load_counts")).columns == [
        "upload_id",
        "rows_loaded",
    ]


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
