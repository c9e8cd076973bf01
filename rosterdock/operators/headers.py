"""Normalize header whitespace and case so that sheet columns can be matched by name."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import UNNAMED, WHITESPACE, column_name


def _find_duplicate_names(names: Column) -> Column:
    duplicate_names = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names),
        F.array_distinct(duplicate_names),
    )


def with_column_names(headers_df: DataFrame) -> DataFrame:
    """Add each sheet's normalized column ``names``, and any duplicates as ``clashing`` (null if there are none)."""
    named_df = headers_df.withColumn("names", F.transform("headers", column_name))
    return named_df.withColumn("clashing", _find_duplicate_names(F.col("names")))


def filter_valid_sheets(headers_df: DataFrame) -> DataFrame:
    """Return the sheets that have at least one header and no duplicate names, with their column ``names``."""
    return with_column_names(headers_df).filter(
        (F.size("headers") > 0) & F.col("clashing").isNull()
    )


def normalize_headers(headers_df: DataFrame) -> DataFrame:
    """Return one row per header with its raw text, its normalized name and whether that name is duplicated."""
    columns_df = with_column_names(headers_df).select(
        "*", F.posexplode("names").alias("column_index", "column_name")
    )
    return columns_df.select(
        "sheet_id",
        "column_index",
        F.get("headers", "column_index").alias("raw_header"),
        "column_name",
        F.array_contains("clashing", F.col("column_name"))
        .eqNullSafe(True)
        .alias("clashes"),
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize a DataFrame's column names (e.g. from a CSV file) like sheet headers. Raise on duplicates."""
    names = [
        header.strip(WHITESPACE).upper() or f"{UNNAMED}{index}"
        for index, header in enumerate(df.columns)
    ]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise ValueError(f"more than one column is called {', '.join(duplicate_names)}")
    return df.toDF(*names)
