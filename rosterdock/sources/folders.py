"""Tables stored as plain Parquet folders on any file system that Spark can write to.

Overwriting a folder in place loses rows if the job fails midway, and breaks concurrent readers. Each write
therefore goes to a new subfolder and is then committed by a small manifest in ``_listings`` that lists the
table's paths. This module never deletes files; ``unused_files`` reports what a cleanup job may expire.
A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterdock.operators.groups import join_lookup
from rosterdock.sources import files
from rosterdock.sources.tables import (
    align_by_name,
    highest_in,
    build_pushdown_filter,
    create_empty_df,
)

_LISTING_NAME = "{:012d}.json"


@dataclass(frozen=True)
class FolderTable:
    """A table stored in the folder ``root``. ``read`` returns a snapshot that later writes do not affect.

    Files are sorted by ``key``, so that lookups can skip irrelevant row groups.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def paths(self) -> list[str]:
        """Return the data folders and files in the current snapshot."""
        return self._latest()["paths"]

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest()["number"]

    def stored_schema(self) -> StructType | None:
        """Return the schema of the latest commit, or ``None`` if the table does not exist."""
        schema_json = self._latest().get("schema")
        return StructType.fromJson(schema_json) if schema_json else None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._read(self.paths())

    def read_range(self, column: str, low: int | None, high: int | None) -> DataFrame:
        """Read rows where an integer column is in ``[low, high]``, using Parquet statistics for data skipping."""
        return self.read().filter(F.col(column).between(low, high))

    def highest(self, column: str, at_least: int | None = None) -> int | None:
        """Return the maximum of an integer column, or ``at_least`` if no value exceeds it.

        IDs increase as a table grows. If ``at_least`` is omitted, the maximum in the last file is therefore used as
        a lower bound, so that Parquet statistics can prune the other files.
        """
        paths = self.paths()
        if not paths:
            return at_least
        df = self._read(paths)
        if at_least is None:
            input_files = files.get_input_paths(df)
            latest_files = [path for path in input_files if path.startswith(paths[-1])]
            if latest_files and len(input_files) > 1:
                max_row = (
                    self._read([max(latest_files)])
                    .select(column)
                    .orderBy(F.desc(column))
                    .first()
                )
                at_least = max_row[0] if max_row else None
        return highest_in(df, column, at_least)

    def create(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        manifest = self._latest()
        if manifest["number"] == 0:
            self._publish(manifest, [])
        return manifest["number"] == 0

    def adopt(self, path: str) -> "FolderTable":
        """Register existing files with the table in place. They are never copied or modified."""
        manifest = self._latest()
        self._publish(
            manifest,
            list(
                dict.fromkeys(
                    [*manifest["paths"], files.qualify_path(self.spark, path)]
                )
            ),
        )
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        manifest = self._latest()
        self._publish(manifest, [*manifest["paths"], self._write(rows)])

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._publish(self._latest(), [self._write(rows)])

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Delete the rows that match ``keys`` and insert ``rows``, rewriting only the files that contain a match.

        Rewritten files are range-partitioned by ``key``, so that later changes to a few keys touch few files.
        """
        manifest = self._latest()
        current_df = self._read(manifest["paths"])
        matched_files = (
            self._files_holding(current_df, keys) if manifest["paths"] else set()
        )
        if matched_files:
            rewritten_df = self._replaced_in_ranges(
                self._read(sorted(matched_files)), keys, rows
            )
            all_files = set(files.get_input_paths(current_df))
            if not matched_files <= all_files:
                raise RuntimeError(
                    f"cannot tell which file of {self.root} is meant by {min(matched_files - all_files)}"
                )
            self._publish(
                manifest,
                [*sorted(all_files - matched_files), self._write(rewritten_df)],
            )
        elif rows is not None:
            self.append(rows)

    def clear(self) -> None:
        """Truncate the table."""
        self._publish(self._latest(), [])

    def compact(
        self, rows: DataFrame | None = None, without: DataFrame | None = None
    ) -> None:
        """Compact the table into a few files range-partitioned by ``key``, replacing its data with ``rows`` if given.

        Rows that match the keys in ``without`` are dropped.
        """
        rows = self.read() if rows is None else rows
        self.overwrite(
            self._in_ranges(rows)
            if without is None
            else self._replaced_in_ranges(rows, without)
        )

    def unused_files(self) -> list[str]:
        """List data files under ``root`` that were superseded by a later write or orphaned by a failed job."""
        if self._latest()["number"] == 0:
            return []
        all_files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.root)
        )
        return sorted(
            set(files.get_input_paths(all_files_df))
            - set(files.get_input_paths(self.read()))
        )

    def _is_whole_key(self, keys: DataFrame) -> bool:
        return dict(keys.dtypes) == {
            name: self.schema[name].dataType.simpleString() for name in self.key
        }

    def _files_holding(self, rows: DataFrame, keys: DataFrame) -> set[str]:
        key_files_df = rows.filter(build_pushdown_filter(keys)).select(
            *keys.columns, F.input_file_name().alias("_file")
        )
        # Full keys are nearly unique, so deduplicating them is not worth the shuffle.
        if not self._is_whole_key(keys):
            key_files_df = key_files_df.distinct()
        matched_files_df = (
            join_lookup(key_files_df, keys, keys.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        return {files.uri_to_path(uri) for (uri,) in matched_files_df.collect()}

    def _replaced_in_ranges(
        self, base_df: DataFrame, keys: DataFrame, rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``base_df`` rows that do not match ``keys``, plus the new ``rows``, range-partitioned by ``key``.

        For a delete-only change on the full key, the keys are unioned in as tombstones and applied with a window
        after range partitioning. This avoids shuffling the rows a second time for an anti join.
        """
        if rows is None and self._is_whole_key(keys):
            df = base_df.unionByName(
                keys.withColumn("_unwanted", F.lit(True)), allowMissingColumns=True
            )
            is_deleted = F.max("_unwanted").over(Window.partitionBy(*self.key))
            return (
                self._in_ranges(df)
                .withColumn("_unwanted", is_deleted)
                .filter("_unwanted IS NULL")
                .drop("_unwanted")
            )
        unmatched_df = join_lookup(base_df, keys, keys.columns, "left_anti")
        return self._in_ranges(
            unmatched_df
            if rows is None
            else unmatched_df.unionByName(align_by_name(rows, self.schema))
        )

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionByRange(*self.key) if self.key else rows.hint("rebalance")
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> str:
        output_dir = files.qualify_path(
            self.spark, f"{self.root}/rows-{uuid.uuid4().hex}"
        )
        rows = align_by_name(rows, self.schema)
        if self.key:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.key)
        rows.write.parquet(output_dir, partitionBy=list(self.partition_by))
        return output_dir

    def _latest(self) -> dict:
        manifest_json = files.read_last_numbered_file(
            self.spark, f"{self.root}/_listings", _LISTING_NAME.format
        )
        return (
            {"number": 0, "paths": []}
            if manifest_json is None
            else json.loads(manifest_json)
        )

    def _publish(self, base_manifest: dict, paths: list[str]) -> None:
        """Commit ``paths`` as the next version. Fails if another job has committed since ``base_manifest`` was read."""
        version = base_manifest["number"] + 1
        manifest_json = json.dumps(
            {"number": version, "schema": self.schema.jsonValue(), "paths": paths},
            indent=1,
        )
        files.create_file_atomically(
            self.spark,
            f"{self.root}/_listings/{_LISTING_NAME.format(version)}",
            manifest_json.encode(),
        )


@dataclass(frozen=True)
class FolderWarehouse:
    """A folder with one ``FolderTable`` per subfolder."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> FolderTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        return FolderTable(
            self.spark, f"{str(self.root).rstrip('/')}/{name}", schema, key
        )

    def existing_schema(self, name: str) -> StructType | None:
        """Return the schema of the table ``name``, or ``None`` if it does not exist."""
        return self.table(name, StructType()).stored_schema()
