"""Input tables in a data folder, each stored as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock import model
from rosterdock.sources.sheets import OpenedSheets

SCHEMAS = {
    "upload_files": model.WORKBOOKS_SCHEMA,
    "import_files": model.WORKBOOKS_SCHEMA,
    "sheet_heads": model.SHEET_HEADERS_SCHEMA,
    "sheet_rows": model.SHEET_ROWS_SCHEMA,
    "employee_files": model.RAW_FILES_SCHEMA,
    "employee_rows": model.RAW_ROWS_SCHEMA,
    "match_reviews": model.MATCH_REVIEWS_SCHEMA,
    "staging_rows": model.STAGING,
    "audit_history": model.AUDIT_EVENTS_SCHEMA,
    "error_history": model.ERRORS,
    "insured_members": model.MEMBERS_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def load_sheets(spark: SparkSession, data_dir: str) -> OpenedSheets:
    """Load the previously parsed sheets stored in ``sheet_heads`` and ``sheet_rows``."""
    return OpenedSheets(
        load(spark, data_dir, "sheet_heads"), load(spark, data_dir, "sheet_rows")
    )
