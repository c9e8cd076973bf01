"""The upload pipeline's tables, stored together in a folder or an SQL database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterdock import model
from rosterdock.model import INT, LONG, TEXT, make_schema
from rosterdock.operators.groups import join_lookup_skip_nulls
from rosterdock.session import new_scratch_path
from rosterdock.sources.folders import FolderWarehouse
from rosterdock.sources.tables import Table, Warehouse

INTAKE_SCHEMA = make_schema(
    run_id=TEXT,
    file_id=LONG,
    file_name=TEXT,
    path=TEXT,
    status=TEXT,
    reason=TEXT,
    upload_id=LONG,
)
DUPLICATES_SCHEMA = make_schema(
    upload_id=LONG,
    row_no=LONG,
    **dict.fromkeys(model.REQUIRED_FIELDS, TEXT),
    occurrences=LONG,
    first_row_no=LONG,
)
WITHDRAWALS_SCHEMA = make_schema(
    upload_id=LONG, kept_upload_id=LONG, staged_rows=LONG, error_rows=LONG
)
ARCHIVED_UPLOADS_SCHEMA = make_schema(upload_id=LONG, archive_year=INT)


class UploadStore:
    """The tables used by the upload pipeline. A store supports one writer at a time.

    ``intake`` records each file's ingestion status, ``staging`` holds every row of the loaded files, and
    ``duplicates`` reports their duplicate CNICs. Validation populates ``accepted`` and ``errors``, and a
    ``DONE`` row in ``audit`` marks an upload as complete. ``withdrawals`` and ``archived`` record the
    uploads that were later removed from staging, and where they went.

    ``name_overrides`` maps default table names to custom ones, for databases with their own naming conventions.
    """

    def __init__(
        self, warehouse: Warehouse, name_overrides: Mapping[str, str] | None = None
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._names = dict(name_overrides or {})
        self.intake = self._table("intake", INTAKE_SCHEMA, ["file_id"])
        self.staging = self._table("staging", model.STAGING, model.ROW_KEY)
        self.duplicates = self._table("duplicates", DUPLICATES_SCHEMA, model.ROW_KEY)
        self.accepted = self._table("accepted", model.STAGING, model.ROW_KEY)
        self.errors = self._table("error_log", model.ERRORS, model.ROW_KEY)
        self.audit = self._table("upload_audit", model.AUDIT, ["upload_id"])
        self.withdrawals = self._table("withdrawals", WITHDRAWALS_SCHEMA, ["upload_id"])
        self.archived = self._table("archived", ARCHIVED_UPLOADS_SCHEMA, ["upload_id"])

    def _table(self, default_name: str, schema: StructType, key: list[str]) -> Table:
        return self.warehouse.table(
            self._names.get(default_name, default_name), schema, key
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "UploadStore":
        """Return a store whose tables are subfolders of ``root``."""
        return cls(FolderWarehouse(spark, root))

    def archive(self, year: int) -> Table:
        """Return the archive table holding the staged rows of uploads completed in ``year``."""
        return self._table(f"archive_{year}", model.STAGING, model.ROW_KEY)

    def next_upload_id(self) -> int:
        """Return the highest staged ID plus one, starting at 1. IDs that were reserved but never staged are skipped."""
        return (
            self.staging.highest("upload_id", at_least=self.intake.highest("upload_id"))
            or 0
        ) + 1

    def audit_for_upload(self, upload_id: int) -> DataFrame:
        """Return the audit rows for one upload. The filter is pushed down to the Parquet scan or the database."""
        return self.audit.read_range("upload_id", upload_id, upload_id)

    def errors_for_upload(self, upload_id: int) -> DataFrame:
        """Return the logged errors for one upload, enriched with the employee name and CNIC if the row is staged."""
        errors, staged = (
            table.read_range("upload_id", upload_id, upload_id)
            for table in (self.errors, self.staging)
        )
        if "row_no" not in errors.columns or "row_no" not in staged.columns:
            return errors
        employees = staged.select(
            "row_no", F.lit(True).alias("staged"), "emp_name", "cnic"
        )
        return join_lookup_skip_nulls(
            errors, employees, ["row_no"], errors.columns
        ).fillna(False, "staged")


class ExistingTable:
    """An adapter that substitutes an externally managed table for ``default_table``.

    Jobs write only the columns that the table has, and read all of them. A column whose name differs from a default
    column only by case is exposed under the default name.
    """

    def __init__(self, warehouse: Warehouse, name: str, default_table: Table):
        stored_schema = warehouse.existing_schema(name) or StructType()
        self._stored = {
            (c.lower() if c.lower() in default_table.schema.names else c): c
            for c in stored_schema.names
        }
        if "upload_id" not in self._stored:
            raise ValueError(f"there is no table {name} with a column upload_id")
        self.schema = make_schema(
            **{
                alias: stored_schema[column].dataType
                for alias, column in self._stored.items()
            }
        )
        self.key = [key for key in default_table.key if key in self._stored]
        self._table = warehouse.table(
            name, stored_schema, [self._stored[key] for key in self.key]
        )

    def create(self) -> bool:
        """Do nothing and return ``False``, since the table already exists."""
        return False

    def read(self) -> DataFrame:
        """Read the table."""
        return self._table.read().toDF(*self._stored)

    def read_range(self, column: str, low: int | None, high: int | None) -> DataFrame:
        """Read rows where an integer column is in ``[low, high]``."""
        return self._table.read_range(self._stored[column], low, high).toDF(
            *self._stored
        )

    def highest(self, column: str, at_least: int | None = None) -> int | None:
        """Return the maximum of an integer column, or ``at_least`` if no value exceeds it."""
        max_value = self._table.highest(self._stored[column], at_least)
        return None if max_value is None else int(max_value)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name and dropping any that the table lacks."""
        self._table.append(self._fitted(rows))

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Delete the rows that match ``keys`` and insert ``rows``. Every column in ``keys`` must exist in the table."""
        self._table.replace(
            keys.withColumnsRenamed(self._stored),
            None if rows is None else self._fitted(rows),
        )

    def _fitted(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(
                F.col(name).alias(self._stored[name])
                for name in rows.columns
                if name in self._stored
            )
        )


class ExistingStore(UploadStore):
    """A store whose staging, audit and error tables already exist in ``warehouse`` with their own schemas.

    Those schemas are never altered, and each must include ``upload_id``; columns are matched case-insensitively by
    name. The store's other tables go to ``records``, which defaults to a new scratch path in the shared folder. Pass
    a persistent warehouse to rerun a named run or to ingest a stream.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staging: str,
        audit: str,
        errors: str,
        records: Warehouse | None = None,
    ):
        super().__init__(
            records
            or FolderWarehouse(
                warehouse.spark, new_scratch_path(warehouse.spark, "records")
            )
        )
        self.staging = ExistingTable(warehouse, staging, self.staging)
        self.audit = ExistingTable(warehouse, audit, self.audit)
        self.errors = ExistingTable(warehouse, errors, self.errors)
