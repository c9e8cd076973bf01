"""Queries that scan, upload and import incoming workbooks."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.model import FIELD_TYPES, LONG, make_schema
from rosterdock.operators import copies
from rosterdock.plans import importer, upload
from rosterdock.queries.workspace import create_store, create_warehouse, workbooks
from rosterdock.sources import workbooks as scans
from rosterdock.sources.datasets import SCHEMAS, load, get_table_path
from rosterdock.sources.store import ExistingStore


def scan_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of each uploaded workbook's employee sheet, with cell values as strings."""
    rows_df, _ = scans.scan_sheet(workbooks(spark, data_dir, "upload_files"))
    return rows_df


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-blank cell in the workbooks to import, with its position and type."""
    cells_df, _ = scans.scan_workbooks(workbooks(spark, data_dir, "import_files"))
    return cells_df


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upload, reporting whether each workbook would load and what its sender must correct."""
    return upload.check_workbooks(workbooks(spark, data_dir, "upload_files"))


def run_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded workbooks into a store seeded with earlier uploads and return one row per file."""
    store = create_store(spark, data_dir, staging="staging_rows")
    uploads = upload.upload_workbooks(workbooks(spark, data_dir, "upload_files"), store)
    return uploads.report().drop("path", "reason")


def upload_into_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks into an existing 13-column staging table and custom-schema logs, and return all staged rows."""
    warehouse = create_warehouse(spark)
    schemas = {**SCHEMAS, "staging_rows": make_schema(upload_id=LONG, **FIELD_TYPES)}
    table_names = ("staging_rows", "audit_history", "error_history")
    for name in table_names:
        warehouse.table(name, schemas[name]).adopt(get_table_path(data_dir, name))
    store = ExistingStore(warehouse, *table_names)
    upload.upload_workbooks(workbooks(spark, data_dir, "upload_files"), store)
    return store.staging.read()


def import_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all sheets into typed tables and return one summary row per table column."""
    return importer.import_workbooks(
        workbooks(spark, data_dir, "import_files"), create_warehouse(spark)
    ).columns()


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded workbook, flagging byte-identical duplicates of earlier files."""
    return copies.find_duplicate_workbooks(load(spark, data_dir, "upload_files"))


RESENT_WORKBOOKS_SQL = """
SELECT file_id, octet_length(content) AS size_bytes, count(*) OVER (PARTITION BY content) AS copies,
    first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS original_file_id,
    file_id <> original_file_id AS is_resend
FROM upload_files"""
