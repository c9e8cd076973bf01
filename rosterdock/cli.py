"""Load staff-list workbooks into typed, validated and audited tables."""

import json
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions.dates import DATE_FORMATS, FREE_FORM_DATE_FORMATS
from rosterdock.model import EMPLOYEE_SHEET
from rosterdock.operators import synthetic
from rosterdock.operators.routing import BASE_TABLE
from rosterdock.plans import (
    erasure,
    export,
    housekeeping,
    importer,
    load_test,
    members,
    processing,
)
from rosterdock.plans.upload import Conventions, check_workbooks, upload_folder
from rosterdock.queries import all_queries
from rosterdock.session import build_session
from rosterdock.sources.catalog import CatalogWarehouse
from rosterdock.sources.database import Database
from rosterdock.sources.folders import FolderWarehouse
from rosterdock.sources.store import ExistingStore, UploadStore
from rosterdock.sources.tables import Warehouse
from rosterdock.sources.workbooks import read_workbooks, scan_sheet, scan_workbooks
from rosterdock.streaming.workbooks import import_new_files, ingest_new_files

Results = dict[str, DataFrame]
Command = Callable[[SparkSession, Namespace], Results]


def _create_database(spark: SparkSession, options_file: Path) -> Database:
    return Database(spark, **json.loads(options_file.read_text()))


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.store:
        return FolderWarehouse(spark, args.store)
    if args.database:
        return _create_database(spark, args.database)
    return CatalogWarehouse(spark, args.namespace)


def _create_upload_store(spark: SparkSession, args: Namespace) -> UploadStore:
    if getattr(args, "existing_tables", None):
        records_warehouse = args.records and FolderWarehouse(spark, args.records)
        return ExistingStore(
            _create_warehouse(spark, args), *args.existing_tables, records_warehouse
        )
    return UploadStore(_create_warehouse(spark, args))


def _build_conventions(args: Namespace) -> Conventions:
    date_formats = (
        *(FREE_FORM_DATE_FORMATS if args.free_form_dates else DATE_FORMATS),
        *args.date_spelling,
    )
    log_attempts = getattr(args, "log_attempts", False)
    return Conventions(
        spellings=date_formats,
        current_year=args.current_year,
        log_attempts=log_attempts,
    )


def _scan(spark: SparkSession, args: Namespace) -> Results:
    """Read a folder's workbooks without loading them: all cells, or with --sheet the rows of that sheet."""
    workbooks = read_workbooks(spark, args.folder)
    rows_df, errors_df = (
        scan_workbooks(workbooks)
        if args.sheet is None
        else scan_sheet(workbooks, args.sheet)
    )
    return {"rows": rows_df, "errors": errors_df}


def _check(spark: SparkSession, args: Namespace) -> Results:
    """Validate each workbook in a folder as a dry run, without writing anything."""
    return {
        "files": check_workbooks(
            read_workbooks(spark, args.folder), args.sheet, _build_conventions(args)
        )
    }


def _upload(spark: SparkSession, args: Namespace) -> Results:
    """Load every workbook in a folder as an upload."""
    if args.run_id and args.existing_tables and not args.records:
        raise SystemExit(
            "a named run into existing tables needs --records, or repeating it would load the files twice"
        )
    store = _create_upload_store(spark, args)
    uploads = upload_folder(
        args.folder, store, args.sheet, _build_conventions(args), args.run_id
    )
    return {
        "files": uploads.report().drop("path"),
        "duplicates": uploads.read(store.duplicates),
        "errors": uploads.read(store.errors),
    }


def _ingest(spark: SparkSession, args: Namespace) -> Results:
    """Incrementally load the new workbooks in a folder, then exit."""
    store = _create_upload_store(spark, args)
    ingest_new_files(
        args.folder,
        store,
        args.checkpoint,
        args.sheet,
        _build_conventions(args),
        files_per_batch=args.files_per_batch,
    )
    return {"files so far": store.intake.read().groupBy("status").count()}


def _resume(spark: SparkSession, args: Namespace) -> Results:
    """Resume the uploads that were staged but never completed."""
    return {
        "uploads": processing.resume_uploads(
            _create_upload_store(spark, args), log_attempts=args.log_attempts
        )
    }


def _show_upload(spark: SparkSession, args: Namespace) -> Results:
    """Fetch the audit rows and the errors of one upload."""
    store = _create_upload_store(spark, args)
    return {
        "audit": store.audit_for_upload(args.upload_id),
        "errors": store.errors_for_upload(args.upload_id),
    }


def _import(spark: SparkSession, args: Namespace) -> Results:
    """Import all sheets of a folder's workbooks into typed tables; with --checkpoint, only new workbooks."""
    warehouse = _create_warehouse(spark, args)
    if args.checkpoint:
        import_new_files(args.folder, warehouse, args.checkpoint, args.base)
        import_result = importer.all_imports(warehouse, args.base)
    else:
        import_result = importer.import_folder(
            args.folder, warehouse, args.base, args.run_id
        )
    return {
        "tables": import_result.rows_per_table(),
        "refused": import_result.refused(),
    }


def _merge_members(spark: SparkSession, args: Namespace) -> Results:
    """Upsert the accepted staging rows into the insured members table."""
    store = _create_upload_store(spark, args)
    changes_df = members.merge_members(
        store.staging.read(), members.MemberTables(store.warehouse)
    )
    return {"changes": changes_df.groupBy("merge_action").count()}


def _export_rejected(spark: SparkSession, args: Namespace) -> Results:
    """Write each sender's rejected rows as CSV files."""
    print(
        "written to",
        export.export_rejected_rows(
            _create_upload_store(spark, args).staging.read(), args.folder
        ),
    )
    return {
        "senders": export.read_rejected_rows(spark, args.folder)
        .groupBy("sender")
        .count()
    }


def _export_members(spark: SparkSession, args: Namespace) -> Results:
    """Export each client's insured members as workbooks that the client can update and resubmit."""
    members_df = members.MemberTables(_create_warehouse(spark, args)).members.read()
    print(
        "written to",
        export.export_member_workbooks(members_df, args.folder, args.rows_per_workbook),
    )
    return {"clients": members_df.groupBy("client_code").count()}


def _erase_expired_members(spark: SparkSession, args: Namespace) -> Results:
    """Erase the people whose coverage periods all ended before the cutoff date."""
    erasure.erase_lapsed_people(_create_upload_store(spark, args), args.cutoff)
    if args.store:
        store = UploadStore.in_folder(spark, args.store)
        members_table = members.MemberTables(store.warehouse).members
        print(
            "These superseded files may still hold erased rows; delete them to finish:"
        )
        for table in (
            store.staging,
            store.accepted,
            store.duplicates,
            store.errors,
            members_table,
        ):
            print(*table.unused_files(), sep="\n")
    return {}


def _withdraw_duplicate_uploads(spark: SparkSession, args: Namespace) -> Results:
    """Withdraw the uploads that were reloaded under a later id."""
    return {
        "withdrawn": housekeeping.withdraw_reloaded_uploads(
            _create_upload_store(spark, args)
        )
    }


def _archive(spark: SparkSession, args: Namespace) -> Results:
    """Move completed uploads past the retention period from staging to the yearly archive."""
    return {
        "archived": housekeeping.archive_staging(
            _create_upload_store(spark, args), args.retention_days
        )
    }


def _compact(spark: SparkSession, args: Namespace) -> Results:
    """Compact a table's small files and print the files that it no longer references."""
    table = getattr(UploadStore.in_folder(spark, args.store), args.table)
    table.compact()
    print(*table.unused_files(), sep="\n")
    return {}


def _export_from_database(spark: SparkSession, args: Namespace) -> Results:
    """Export a table or query result from a database over parallel connections."""
    source_options = {
        "table": args.table,
        "query": args.query,
        "split_by": args.split_by,
        "upload_id": args.upload_id,
    }
    return {
        "copy": export.copy_from_database(
            _create_database(spark, args.database), args.folder, **source_options
        )
    }


def _generate(spark: SparkSession, args: Namespace) -> Results:
    """Generate synthetic employees for load tests, as a table or with --workbooks as .xlsx files."""
    if args.workbooks:
        num_written = load_test.write_generated_workbooks(
            spark, args.workbooks, args.rows, args.seed, args.client
        )
        print(num_written, "workbook(s) written to", args.workbooks)
    return {
        "employees": synthetic.generate_employees(
            spark, args.rows, args.seed, args.client
        )
    }


def _query(spark: SparkSession, args: Namespace) -> Results:
    """Run a named query over the Parquet tables in a data folder."""
    return {args.name: all_queries()[args.name](spark, args.data_dir)}


def _add_command(
    subparsers: Action, name: str, handler: Command, tables: bool = True
) -> ArgumentParser:
    """Register a subcommand with the common options. If ``tables`` is true, it also requires a storage location."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--output",
        help="new folder for the whole results; otherwise their first rows are shown",
    )
    if tables:
        location_group = parser.add_mutually_exclusive_group(required=True)
        location_group.add_argument("--store", help="folder that holds the tables")
        location_group.add_argument(
            "--database",
            type=Path,
            help="JSON file with the url and properties of a database",
        )
        if handler is _import:
            location_group.add_argument(
                "--namespace", help="namespace of the Spark catalog"
            )
    if handler in (_upload, _show_upload):
        table_kwargs = {"nargs": 3, "metavar": ("STAGING", "AUDIT", "ERRORS")}
        parser.add_argument(
            "--existing-tables",
            **table_kwargs,
            help="your own tables, whose columns stay as they are",
        )
        parser.add_argument(
            "--records",
            help="with --existing-tables, a lasting folder for the other tables",
        )
    if handler in (_upload, _ingest, _resume):
        parser.add_argument(
            "--log-attempts",
            action="store_true",
            help="also log starts and failures of validation",
        )
    return parser


def _add_workbook_commands(subparsers: Action) -> None:
    scan = _add_command(subparsers, "scan", _scan, tables=False)
    check = _add_command(subparsers, "check", _check, tables=False)
    upload = _add_command(subparsers, "upload", _upload)
    ingest = _add_command(subparsers, "ingest", _ingest)
    import_parser = _add_command(subparsers, "import", _import)
    for parser in (scan, check, upload, ingest, import_parser):
        parser.add_argument("folder", help="folder of .xlsx files")
    for parser in (check, upload, ingest):
        parser.add_argument(
            "--sheet", default=EMPLOYEE_SHEET, help="exact name of the sheet to load"
        )
        parser.add_argument(
            "--free-form-dates",
            action="store_true",
            help="read ISO times, AM/PM and short years",
        )
        parser.add_argument(
            "--date-spelling",
            action="append",
            default=[],
            help="a further one, such as d.M.yyyy",
        )
        parser.add_argument(
            "--current-year",
            type=int,
            help="the year around which two-digit years are placed",
        )
    for parser in (upload, import_parser):
        parser.add_argument(
            "--run-id",
            help="name of the run; repeating it redoes that run instead of adding one",
        )
    for parser in (ingest, import_parser):
        parser.add_argument(
            "--checkpoint",
            required=parser is ingest,
            help="folder that remembers the files seen",
        )
    scan.add_argument("--sheet", help="exact name of the one sheet to read")
    ingest.add_argument(
        "--files-per-batch", type=int, help="most files to load in one batch"
    )
    import_parser.add_argument(
        "--base", default=BASE_TABLE, help="name of the table for first sheets"
    )


def _add_store_commands(subparsers: Action) -> None:
    _add_command(subparsers, "resume", _resume)
    _add_command(subparsers, "show", _show_upload).add_argument("upload_id", type=int)
    _add_command(subparsers, "merge-members", _merge_members)
    _add_command(subparsers, "export-rejected", _export_rejected).add_argument(
        "folder", help="folder for the export"
    )
    export_members = _add_command(subparsers, "export-members", _export_members)
    export_members.add_argument("folder", help="folder for the export")
    export_members.add_argument(
        "--rows-per-workbook", type=int, default=export.ROWS_PER_WORKBOOK
    )
    _add_command(subparsers, "erase", _erase_expired_members).add_argument(
        "cutoff", type=date.fromisoformat, help="the day, as yyyy-MM-dd"
    )
    _add_command(subparsers, "withdraw", _withdraw_duplicate_uploads)
    archive = _add_command(subparsers, "archive", _archive)
    archive.add_argument(
        "--retention-days", type=int, default=housekeeping.RETENTION_DAYS
    )
    compact = _add_command(subparsers, "compact", _compact, tables=False)
    compact.add_argument(
        "table",
        choices=["intake", "staging", "duplicates", "accepted", "errors", "audit"],
    )
    compact.add_argument("--store", required=True, help="folder that holds the tables")


def _add_data_commands(subparsers: Action) -> None:
    copy_out = _add_command(subparsers, "copy-out", _export_from_database, tables=False)
    copy_out.add_argument(
        "database",
        type=Path,
        help="JSON file with the url and properties of the database",
    )
    copy_out.add_argument("folder", help="folder for the copy")
    source_group = copy_out.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table")
    source_group.add_argument("--query")
    copy_out.add_argument(
        "--split-by", nargs="+", default=[], help="one or two whole-number columns"
    )
    copy_out.add_argument("--upload-id", type=int, help="copy only this upload's rows")

    generate = _add_command(subparsers, "generate", _generate, tables=False)
    generate.add_argument("--rows", type=int, default=synthetic.DEFAULT_EMPLOYEE_COUNT)
    generate.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    generate.add_argument("--client", default=synthetic.DEFAULT_CLIENT)
    generate.add_argument(
        "--workbooks", help="folder to write the employees to as workbooks"
    )

    query = _add_command(subparsers, "query", _query, tables=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterdock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_workbook_commands(subparsers)
    _add_store_commands(subparsers)
    _add_data_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and other Spark settings come from ``spark-submit`` or its defaults."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for title, df in args.run(spark, args).items():
        if args.output:
            df.write.parquet(f"{args.output}/{title.replace(' ', '_')}")
        else:
            print(f"{title}:")
            df.show(truncate=60)
