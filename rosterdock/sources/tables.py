"""Table and warehouse interfaces shared by the folder, Spark catalog and SQL database backends."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterdock.operators.groups import (
    DataFrameTransform,
    join_lookup,
    broadcast_if_small,
)

_MAX_IN_LIST_KEYS = 100


class Table(Protocol):
    """A table with a declared schema. It is created on first write and reads as empty until then."""

    schema: StructType
    key: Sequence[str]

    def create(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""

    def read(self) -> DataFrame:
        """Return all rows in the table."""

    def read_range(self, column: str, low: int | None, high: int | None) -> DataFrame:
        """Return the rows where an integer column is between ``low`` and ``high``, without scanning the rest."""

    def highest(self, column: str, at_least: int | None = None) -> int | None:
        """Return the maximum of an integer column, or ``at_least`` if no value exceeds it."""

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns are null, and unknown columns raise an error."""

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Atomically delete the rows that match ``keys`` on its columns and insert ``rows``."""


class Warehouse(Protocol):
    """A collection of named tables."""

    spark: SparkSession

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Return a handle to the table ``name``, whether or not it exists yet.

        ``key`` lists the columns typically used to look up or replace rows. It need not be unique and
        only affects performance.
        """

    def existing_schema(self, name: str) -> StructType | None:
        """Return the schema of the table ``name``, or ``None`` if the table does not exist."""


def align_by_name(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``rows`` to match ``schema``, filling missing columns with nulls."""
    unknown_columns = [name for name in rows.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    return rows.to(schema.toNullable())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return align_by_name(spark.range(1).select(), schema).filter(F.lit(False))


def highest_in(rows: DataFrame, column: str, at_least: int | None = None) -> int | None:
    """Implement ``Table.highest`` for Parquet. With ``at_least``, file statistics let the scan skip most files."""
    candidates_df = rows if at_least is None else rows.filter(F.col(column) > at_least)
    [(max_value,)] = candidates_df.agg(F.max(column)).collect()
    return at_least if max_value is None else max_value


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate on the first column of ``keys``: an IN list if it has few values, otherwise a range.

    Every row matching ``keys`` satisfies it. A join alone scans the whole table, whereas this predicate lets
    the scan skip files using their statistics.
    """
    key_col = F.col(keys.columns[0])
    data_type = keys.schema[0].dataType
    # Collect the values as strings to avoid time zone conversion.
    key_values = [
        value
        for (value,) in keys.select(key_col.cast("string"))
        .distinct()
        .take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return (
            key_col.isin(
                [
                    F.lit(value).cast(data_type)
                    for value in key_values
                    if value is not None
                ]
            )
            | key_col.isNull()
        )
    [bounds] = keys.agg(
        F.min(key_col).cast("string"), F.max(key_col).cast("string")
    ).collect()
    return (
        key_col.between(*(F.lit(bound).cast(data_type) for bound in bounds))
        | key_col.isNull()
    )


def filter_by_keys(keys: DataFrame) -> DataFrameTransform:
    """Return a transform that keeps the rows matching ``keys``. Small key sets are broadcast to avoid a shuffle."""
    pushdown_filter = build_pushdown_filter(keys)
    lookup_df = broadcast_if_small(keys)
    return lambda rows: join_lookup(
        rows.filter(pushdown_filter), lookup_df, keys.columns, "left_semi"
    )
