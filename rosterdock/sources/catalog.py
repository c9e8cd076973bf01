"""Spark catalog tables, for imports that analysts query by name with SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterdock.functions.text import quote_identifier
from rosterdock.sources.tables import align_by_name, highest_in, create_empty_df


@dataclass(frozen=True)
class CatalogWarehouse:
    """A Spark catalog namespace, created at ``location`` on first use if it does not exist."""

    spark: SparkSession
    namespace: str
    location: str | None = None

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> "CatalogTable":
        """Return a handle to the table ``name``, which may not exist yet."""
        return CatalogTable(
            self,
            f"{quote_identifier(self.namespace)}.{quote_identifier(name)}",
            schema,
            key,
        )

    def existing_schema(self, name: str) -> StructType | None:
        """Return the schema of the table ``name``, or ``None`` if it does not exist."""
        table = self.table(name, StructType())
        return table.read().schema if table.exists() else None


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the catalog. It is append-only, since Spark does not support ``DELETE`` on such tables."""

    warehouse: CatalogWarehouse
    name: str
    schema: StructType
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.warehouse.spark.catalog.tableExists(self.name)

    def create(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.exists():
            return False
        spark = self.warehouse.spark
        location = self.warehouse.location
        location_clause = f"LOCATION {str(location)!r}" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.warehouse.namespace)} {location_clause}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet"
        )
        return True

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been created yet."""
        spark = self.warehouse.spark
        return (
            spark.table(self.name)
            if self.exists()
            else create_empty_df(spark, self.schema)
        )

    def read_range(self, column: str, low: int | None, high: int | None) -> DataFrame:
        """Read rows where an integer column is in ``[low, high]``, using Parquet statistics for data skipping."""
        return self.read().filter(F.col(column).between(low, high))

    def highest(self, column: str, at_least: int | None = None) -> int | None:
        """Return the maximum of an integer column, or ``at_least`` if no value exceeds it."""
        return highest_in(self.read(), column, at_least)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self.create()
        rows = align_by_name(rows, self.read().schema)
        (rows.sortWithinPartitions(*self.key) if self.key else rows).write.insertInto(
            self.name
        )

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Not supported: jobs that reprocess a batch need a ``FolderWarehouse`` or a ``Database``."""
        raise NotImplementedError(
            f"rows of the catalog table {self.name} cannot be replaced"
        )
