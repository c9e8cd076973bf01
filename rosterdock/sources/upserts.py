"""Merge-on-read folder tables for frequent small upserts, where write cost scales with the change, not the table.

Changes are appended to a change log table with an increasing version. Reads return the latest version of each
changed key, and the base rows of all other keys. The change log is compacted periodically, or merged into the
base table once it has grown to half the base table's size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from rosterdock.model import LONG, make_schema
from rosterdock.operators.groups import join_lookup
from rosterdock.sources.folders import FolderTable, FolderWarehouse
from rosterdock.sources.tables import Table, Warehouse, align_by_name, filter_by_keys

CHANGES_BEFORE_TIDYING = 16


@dataclass(frozen=True)
class UpsertTable:
    """A table whose rows are upserted by ``key``. Rows that share a key are replaced together."""

    base: FolderTable
    changes: FolderTable

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return self.base.schema

    @property
    def key(self) -> Sequence[str]:
        """The upsert key columns."""
        return self.base.key

    def adopt(self, path: str) -> "UpsertTable":
        """Register existing files as the base table, without ever copying or modifying them."""
        self.base.adopt(path)
        return self

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``keys`` before the change log is merged in."""
        apply_key_filter = (lambda rows: rows) if keys is None else filter_by_keys(keys)
        if not self.changes.paths():
            return apply_key_filter(self.base.read())
        changes_df = apply_key_filter(self.changes.read())
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_newest")
        )
        # Base rows have a null version, so the null-safe comparison keeps them only if their key has no changes.
        combined_df = apply_key_filter(self.base.read()).unionByName(
            changes_df.filter("NOT _gone"), allowMissingColumns=True
        )
        return (
            join_lookup(combined_df, latest_versions_df, self.key, "left")
            .filter("_version <=> _newest")
            .select(*self.schema.names)
        )

    def stored_rows(self) -> int:
        """Count the rows in the base table and the change log, including superseded ones."""
        return sum(
            table.read().count() for table in (self.base, self.changes) if table.paths()
        )

    def append(self, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing any existing rows with the same keys."""
        self.replace(None, rows)

    def replace(self, keys: DataFrame | None, rows: DataFrame | None = None) -> None:
        """Atomically delete the rows matching ``keys``, which must be distinct, and upsert ``rows``."""
        changes_df = align_by_name(
            keys if rows is None else rows, self.schema
        ).withColumn("_gone", F.lit(rows is None))
        if keys is not None and rows is not None:
            tombstones_df = join_lookup(
                keys, changes_df.select(*self.key), self.key, "left_anti"
            ).withColumn("_gone", F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.changes.append(
            changes_df.withColumn("_version", F.lit(self.changes.version()))
        )
        if len(self.changes.paths()) >= CHANGES_BEFORE_TIDYING:
            self._tidy()

    def compact(self) -> None:
        """Merge the change log into the base table, then clear it. If interrupted, reapplying it is idempotent."""
        changes_df = self.changes.read()
        if self.changes.paths() and changes_df.filter("NOT _gone").isEmpty():
            self.base.compact(without=changes_df.select(*self.key))
        else:
            self.base.compact(self.read())
        self.changes.clear()

    def unused_files(self) -> list[str]:
        """List the data files superseded by compaction or orphaned by an interrupted job."""
        return self.base.unused_files() + self.changes.unused_files()

    def _tidy(self) -> None:
        changes_df = self.changes.read()
        if 2 * changes_df.count() >= self.base.read().count():
            self.compact()
        else:
            self.changes.compact()


def get_upsert_table(
    warehouse: Warehouse, name: str, schema: StructType, key: Sequence[str]
) -> UpsertTable | Table:
    """Return the table ``name`` in a form suited to small upserts. Database tables need no wrapper."""
    table = warehouse.table(name, schema, key)
    if not isinstance(warehouse, FolderWarehouse):
        return table
    change_log_schema = StructType(
        [*schema, *make_schema(_gone=BooleanType(), _version=LONG)]
    )
    return UpsertTable(
        table, warehouse.table(f"changes/{name}", change_log_schema, key)
    )


def upsert(table: UpsertTable | Table, rows: DataFrame) -> None:
    """Upsert ``rows`` into the table by key. Keys must be unique within ``rows``."""
    table.replace(
        None if isinstance(table, UpsertTable) else rows.select(*table.key), rows
    )


def lookup_by_keys(
    table: UpsertTable | Table, keys: DataFrame, others_allowed: bool = False
) -> DataFrame:
    """Return the table's rows that match ``keys``.

    Set ``others_allowed`` if the caller joins on the keys anyway. A folder table with fewer rows than there are
    keys is then returned unfiltered, since distributing the keys would cost more than the filter saves.
    """
    if not isinstance(table, UpsertTable):
        return filter_by_keys(keys)(table.read())
    return (
        table.read()
        if others_allowed and table.stored_rows() < keys.count()
        else table.read(keys)
    )
