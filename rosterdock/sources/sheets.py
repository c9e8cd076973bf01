"""Collections of sheets with arbitrary columns, represented as DataFrames with a fixed schema.

``heads`` has one row per sheet: ``sheet_id``, ``file_id``, ``sheet_index``, ``sheet_name`` and ``headers``.
``rows`` has one row per data row: ``sheet_id``, ``row_no`` and ``cells``. Cells map to headers by position,
and a row may have more or fewer cells than there are headers.

Operators use ``per_sheet`` to derive metadata from the headers once per sheet, and then read
``headed_rows``, which attaches that metadata to each data row.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import NULL_TOKENS
from rosterdock.operators.groups import DataFrameTransform, join_lookup_salted

FIRST_DATA_ROW = 2


@dataclass(frozen=True)
class OpenedSheets:
    """Sheets stored as two tables. ``headed_rows`` excludes rows whose sheet is missing from ``heads``."""

    heads: DataFrame
    rows: DataFrame
    blanks: Collection[str] = NULL_TOKENS

    def per_sheet(self, transform: DataFrameTransform) -> "OpenedSheets":
        """Apply a transform that filters sheets or adds sheet-level columns."""
        return replace(self, heads=transform(self.heads))

    @property
    def headed_rows(self) -> DataFrame:
        """The data rows joined with their sheet-level columns. Rows are counted first to detect skewed sheets."""
        return join_lookup_salted(self.rows, self.heads, ["sheet_id"])


@dataclass(frozen=True)
class WorkbookSheets:
    """Sheets decoded directly from workbooks, as blocks of rows that each include their sheet's headers.

    Attaching headers to rows therefore needs no join. A file that yields no sheet is one block with ``problem`` set.
    """

    blocks: DataFrame
    # Blank cells were already normalized during decoding.
    blanks: Collection[str] = ()

    def per_sheet(self, transform: DataFrameTransform) -> "WorkbookSheets":
        """Apply a transform that filters sheets or adds sheet-level columns."""
        return replace(self, blocks=transform(self.blocks))

    @property
    def heads(self) -> DataFrame:
        """One row per sheet."""
        return self.blocks.filter(F.col("first_row_no") == FIRST_DATA_ROW).drop(
            "first_row_no", "block"
        )

    @property
    def headed_rows(self) -> DataFrame:
        """The data rows with their sheet-level columns."""
        exploded_df = self.blocks.select(
            "*", F.posexplode("block").alias("row_no", "cells")
        )
        return exploded_df.withColumn(
            "row_no", F.col("first_row_no") + F.col("row_no")
        ).drop("first_row_no", "block")

    @property
    def rows(self) -> DataFrame:
        """One row per data row."""
        return self.headed_rows.select("sheet_id", "row_no", "cells")

    @property
    def errors(self) -> DataFrame:
        """One row per file that cannot be read (``UNREADABLE``) or lacks the requested sheet (``NO_SHEET``)."""
        failed_df = self.blocks.filter(F.col("problem").isNotNull())
        return failed_df.select("file_id", "file_name", "problem", "reason")


def file_open_error() -> Column:
    """Return a struct of ``status`` and ``reason`` if the block's file failed to open, otherwise null."""
    return F.when(
        F.col("problem").isNotNull(),
        F.struct(F.col("problem").alias("status"), "reason"),
    )


Sheets = OpenedSheets | WorkbookSheets
