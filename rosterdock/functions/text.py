"""Helpers for normalizing null values, column names and personal ids."""

import json
from collections.abc import Callable, Collection, Mapping
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as null: the empty string and the usual spreadsheet and pandas markers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNNAMED = "UNNAMED: "


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks, as sheet headers do."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map from a single literal, regardless of the number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it.

    Spark also skips codegen for lambdas. A wide projection of such columns therefore does not generate a
    method too large for the JVM to JIT-compile, which would run ten times slower.
    """
    return F.transform(F.array(value), func)[0]


def all_not_null(*column_names: str) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in column_names)
    )


@cache
def _token_array(tokens: tuple[str, ...]) -> Column:
    return F.lit(np.array(tokens))


def blank_to_null(
    text: Column | str, null_tokens: Collection[str] = NULL_TOKENS
) -> Column:
    """Replace any of ``null_tokens`` with null. Other values, including whitespace-only text, are unchanged."""
    text = as_column(text)
    return (
        F.when(~F.array_contains(_token_array(tuple(null_tokens)), text), text)
        if null_tokens
        else text
    )


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def upper_case(text: Column) -> Column:
    """Uppercase using full Unicode rules. Plain ``upper`` depends on the JVM locale, e.g. the Turkish dotted I."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def column_name(header: Column, position: Column) -> Column:
    """Strip and uppercase a header, falling back to ``UNNAMED: <position>`` if it is null or empty."""
    stripped = strip_whitespace(header)
    default_name = F.concat(F.lit(UNNAMED), position.cast("string"))
    return F.when(stripped != "", upper_case(stripped)).otherwise(default_name)


def normalize_id(text: Column | str) -> Column:
    """Remove hyphens and spaces from a manually entered id."""
    return F.replace(F.replace(text, F.lit("-")), F.lit(" "))


def valid_id_or_null(text: Column | str) -> Column:
    """Apply ``normalize_id``, or return null for a placeholder (a value with fewer than two distinct digits)."""
    return F.when(
        as_column(text).rlike(r"([0-9])[^0-9]*+(?!\1)[0-9]"), normalize_id(text)
    )


def person_id(cnic: Column | str) -> Column:
    """Return the 13 digits of a personal id, or null if it is malformed or a placeholder of one repeated digit."""
    digits = normalize_id(cnic)
    return F.when(full_match(digits, r"([0-9])(?!\1{12})[0-9]{12}"), digits)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def safe_name(text: Column | str) -> Column:
    """Build a folder or table name that is unique to the text, even on case-insensitive systems.

    A sanitized prefix keeps the name readable, and a hash of the full text keeps it unique.
    """
    prefix = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", ""), 1, 40)
    return F.concat_ws(
        "_", F.nullif(prefix, F.lit("")), F.substring(F.sha2(text, 256), 1, 24)
    )
