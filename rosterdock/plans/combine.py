"""Union same-named sheets across workbooks into one table per name, with schema merging and type widening."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rosterdock.functions import cells
from rosterdock.functions.text import (
    collection_literal,
    all_not_null,
    quote_identifier,
    safe_name,
)
from rosterdock.model import LONG, TEXT, make_schema
from rosterdock.operators.groups import join_lookup, broadcast_if_small
from rosterdock.operators.headers import filter_valid_sheets
from rosterdock.operators.inference import filled_cells, sheet_columns
from rosterdock.operators.routing import (
    name_in_sheets,
    sheet_fields,
    sheet_group,
    stored_rows,
    with_lineage,
    with_positions,
)
from rosterdock.session import materialize, run_concurrently
from rosterdock.sources.folders import FolderTable, FolderWarehouse
from rosterdock.sources.scratch import set_aside
from rosterdock.sources.sheets import Sheets
from rosterdock.sources.tables import create_empty_df

_COUNTS_SCHEMA = make_schema(
    table_name=TEXT, table_rows=LONG, column_name=TEXT, filled_rows=LONG
)


@dataclass(frozen=True)
class SheetGroupTable:
    """A sheet group's table, stored as one partition of the folder shared by all groups with the same schema."""

    alike: FolderTable
    name: str

    def read(self) -> DataFrame:
        """Read the group's partition."""
        [partition_column] = self.alike.partition_by
        return (
            self.alike.read()
            .filter(F.col(partition_column) == self.name)
            .drop(partition_column)
        )


@dataclass(frozen=True)
class SheetGroupTables:
    """Tables keyed by sheet group. ``directory`` maps ``sheet_group`` to ``table_name`` and ``shape`` (schema ID)."""

    directory: DataFrame
    by_shape: dict[str, FolderTable]

    def __getitem__(self, group: str) -> SheetGroupTable:
        entry = self.directory.filter(F.col("sheet_group") == group).first()
        if entry is None:
            raise KeyError(group)
        return SheetGroupTable(self.by_shape[entry.shape], entry.table_name)


@dataclass(frozen=True)
class CombineResult:
    """The ``columns`` and table of each sheet group, and the ``quarantine`` table of cells that could not be cast."""

    columns: DataFrame
    tables: SheetGroupTables
    quarantine: FolderTable

    def report(self) -> DataFrame:
        """Return one row per sheet group and column, with counts read back from the written tables."""
        count_dfs = []
        for table in self.tables.by_shape.values():
            fields = sheet_fields(table.schema)
            non_null_counts = F.expr(
                "array("
                + ", ".join(
                    f"count({quote_identifier(field.name)})" for field in fields
                )
                + ")"
            )
            counts_df = (
                table.read()
                .groupBy(*table.partition_by)
                .agg(F.count("*").alias("rows"), non_null_counts.alias("filled"))
            )
            counts_by_column = F.map_from_arrays(
                collection_literal(list(map(name_in_sheets, fields)), "array<string>"),
                "filled",
            )
            count_dfs.append(
                counts_df.select(
                    *table.partition_by, "rows", F.explode(counts_by_column)
                )
            )
        stored_counts_df = reduce(
            DataFrame.union,
            count_dfs,
            create_empty_df(self.columns.sparkSession, _COUNTS_SCHEMA),
        )
        quarantine_counts_df = (
            self.quarantine.read()
            .groupBy("sheet_group", "column_name")
            .agg(F.count("*").alias("unfit_cells"))
        )
        return (
            self.columns.withColumn("table_name", _table_name())
            .join(stored_counts_df, ["table_name", "column_name"], "left")
            .join(quarantine_counts_df, ["sheet_group", "column_name"], "left")
            .drop("table_name")
            .fillna(0, ["table_rows", "filled_rows", "unfit_cells"])
        )


def _table_name() -> Column:
    return F.concat(F.lit("sheets_"), safe_name("sheet_group"))


def _with_table_layout(headers_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add each sheet's ``table_name``, the ``positions`` of that table's columns and the sheet's column ``types``."""
    with_positions_df = with_positions(
        join_lookup(headers_df, layouts_df, ["sheet_group"]),
        F.col("layout.column_name"),
    )
    return with_positions_df.withColumn(
        "types", F.transform("names", lambda name: F.map_from_entries("layout")[name])
    )


def _find_uncastable_cells(rows: DataFrame, blanks: Collection[str]) -> DataFrame:
    return (
        filled_cells(rows, blanks)
        .withColumns(
            {
                "column_name": F.get("names", "column_index"),
                "storage_type": F.get("types", "column_index"),
            }
        )
        .filter(all_not_null("column_name"))
        .filter(
            ~cells.fits_storage_type(
                F.col("kind"), F.col("text"), F.col("storage_type")
            )
        )
        .select(
            "sheet_group",
            "column_name",
            "storage_type",
            "sheet_id",
            "row_no",
            F.col("text").alias("cell_text"),
        )
    )


def _write_same_schema_groups(
    shape: Row, rows: DataFrame, blanks: Collection[str], warehouse: FolderWarehouse
) -> FolderTable:
    """Write all sheet groups that share a schema in a single write, with one partition per group."""
    fields = (
        StructField(name, cells.STORAGE_TYPES_BY_NAME[type_name])
        for name, type_name in shape.layout
    )
    schema = with_lineage(
        fields, sheet_id=rows.schema["sheet_id"].dataType, row_no=LONG, sheet_table=TEXT
    )
    table = replace(
        warehouse.table(shape.shape, schema), partition_by=schema.names[-1:]
    )
    matching_df = rows.filter(F.col("shape") == shape.shape).withColumnRenamed(
        "table_name", "sheet_table"
    )
    table.overwrite(
        stored_rows(matching_df, schema, blanks).hint("rebalance", *table.partition_by)
    )
    return table


def combine_sheets_by_name(sheets: Sheets, warehouse: FolderWarehouse) -> CombineResult:
    """Write one typed table per sheet name, ignoring case and surrounding spaces. A rerun overwrites the tables.

    A write supports only one schema, so there is one write per distinct schema (``shape``), regardless of how many
    sheet names share it. Rows are first partitioned by schema in a single pass, so each write scans only its own
    partition. The ``sheet_groups`` table records each group's location.
    """
    grouped_sheets = sheets.per_sheet(
        lambda headers_df: filter_valid_sheets(headers_df).withColumn(
            "sheet_group", sheet_group("sheet_name")
        )
    )
    columns_df = materialize(
        sheet_columns(grouped_sheets.heads, sheets)
        .groupBy("sheet_group", "column_name")
        .agg(
            cells.storage_type(F.bit_or("content.needed")).alias("storage_type"),
            F.count("*").alias("sheets"),
        )
    )
    layout = F.sort_array(F.collect_list(F.struct("column_name", "storage_type")))
    schema_id = F.concat(
        F.lit("shape_"), F.substring(F.sha2(F.to_json(layout), 256), 1, 24)
    )
    layouts_df = materialize(
        columns_df.groupBy("sheet_group").agg(
            _table_name().alias("table_name"),
            schema_id.alias("shape"),
            layout.alias("layout"),
        )
    )
    schema_rows = layouts_df.select("shape", "layout").distinct().collect()
    groups_df = layouts_df.drop("layout")
    with_headers_df = grouped_sheets.per_sheet(
        lambda headers_df: _with_table_layout(
            headers_df, broadcast_if_small(layouts_df)
        )
    ).headed_rows
    projected_df = with_headers_df.select(
        *groups_df.columns, "sheet_id", "row_no", "names", "types", "positions", "cells"
    )
    with set_aside(projected_df, "shape") as partitioned_df:
        uncastable_df = _find_uncastable_cells(partitioned_df, sheets.blanks)
        quarantine_table = warehouse.table("unfit_cells", uncastable_df.schema)
        directory_table = warehouse.table("sheet_groups", groups_df.schema)
        write_tasks = [
            partial(quarantine_table.overwrite, uncastable_df),
            partial(directory_table.overwrite, groups_df),
        ]
        write_tasks += [
            partial(
                _write_same_schema_groups,
                schema_row,
                partitioned_df,
                sheets.blanks,
                warehouse,
            )
            for schema_row in schema_rows
        ]
        _, _, *tables = run_concurrently(warehouse.spark, write_tasks)
    tables_by_schema_id = {
        schema_row.shape: table for schema_row, table in zip(schema_rows, tables)
    }
    return CombineResult(
        columns_df,
        SheetGroupTables(directory_table.read(), tables_by_schema_id),
        quarantine_table,
    )
