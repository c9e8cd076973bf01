"""Parsing of manually entered dates, whose format can vary from cell to cell."""

import re
from collections.abc import Callable, Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from rosterdock.functions.text import (
    as_column,
    collection_literal,
    full_match,
    evaluate_once,
)

# Accepted formats in priority order: an ambiguous 03/04/2020 is parsed month first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "d-MMM-yyyy",
    "MMMM d, yyyy",
    "yyyyMMdd",
)
# Adds formats that other systems export: ISO timestamps, fractional seconds, AM/PM and two-digit years.
FREE_FORM_DATE_FORMATS = (
    *DATE_FORMATS,
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "M/d/yyyy h:mm a",
    "dd-MMM-yy",
    "M/d/yy",
    "d/M/yy",
)

_CENTURY_LOOKBACK_YEARS = 50
_DATE_CELL_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?"
_MONTHS = "january february march april may june july august september october november december".split()

# The regex for each format token. Year, month and day tokens have one capture group each.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)([0-9]{4})",
    "yy": "([0-9]{2})",
    "MMMM": f"(?=([A-Za-z]{{3}}))(?i:{'|'.join(_MONTHS)})",
    "MMM": f"((?i:{'|'.join(month[:3] for month in _MONTHS)}))",
    "MM": "(0[1-9]|1[0-2])",
    "M": "(1[0-2]|0?[1-9])",
    "dd": "(0[1-9]|[12][0-9]|3[01])",
    "d": "([12][0-9]|3[01]|0?[1-9])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:2[0-3]|[01]?[0-9])",
    "hh": "(?:0[1-9]|1[0-2])",
    "h": "(?:1[0-2]|0?[1-9])",
    "mm": "[0-5][0-9]",
    "m": "[0-5]?[0-9]",
    "ss": "[0-5][0-9]",
    "s": "[0-5]?[0-9]",
    "SSS": "[0-9]{3}",
    "S": "[0-9]{1,9}",
    "a": "(?i:[ap]m)",
    "X": "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)",
}
_FORMAT_TOKEN_REGEX = re.compile(
    r"'(?P<literal>[^']*)'|(?P<letters>([A-Za-z])\3*)|(?P<other>.)", re.DOTALL
)


def _build_iso_rewrite(formats: Sequence[str]) -> tuple[str, str]:
    """Build a regex and replacement that rewrite any of ``formats`` to year-month-day, and other text to ``--``.

    The formats are combined into one alternation. Only one branch matches and the others' groups stay empty,
    so the replacement simply concatenates all year groups, all month groups and all day groups.
    """
    patterns = []
    group_refs = {"y": "", "M": "", "d": ""}
    group_counter = count(1)
    for fmt in formats:
        matches = list(_FORMAT_TOKEN_REGEX.finditer(fmt))
        tokens = [m["letters"] for m in matches if m["letters"]]
        fields = [token[0] for token in tokens if token[0] in group_refs]
        if not _FORMAT_TOKEN_PATTERNS.keys() >= set(tokens) or sorted(fields) != sorted(
            group_refs
        ):
            raise ValueError(
                f"{fmt!r} must have one year, month and day, out of {', '.join(_FORMAT_TOKEN_PATTERNS)}"
            )
        for field in fields:
            group_refs[field] += f"${next(group_counter)}"
        patterns.append(
            "".join(
                _FORMAT_TOKEN_PATTERNS.get(m["letters"]) or re.escape(m[m.lastgroup])
                for m in matches
            )
        )
    return rf"\A(?: *+(?:{'|'.join(patterns)}) *+\z|(?s:.*))", "-".join(
        group_refs.values()
    )


def _has_two_digit_year(iso: Column) -> Column:
    return F.substring(iso, 3, 1) == "-"


def _expand_two_digit_year(iso: Column, current_year: int) -> Column:
    first_year = current_year - _CENTURY_LOOKBACK_YEARS
    century = F.when(
        F.substring(iso, 1, 2) >= f"{first_year % 100:02}", f"{first_year // 100:02}"
    )
    return F.when(
        _has_two_digit_year(iso),
        F.concat(century.otherwise(f"{first_year // 100 + 1:02}"), iso),
    ).otherwise(iso)


def _parse_iso_date(iso: Column) -> Column:
    has_month_name = F.substring(iso, 6, 1) >= "A"
    return F.when(has_month_name, F.try_to_date(iso, "yyyy-MMM-d")).when(
        iso != "--", iso.try_cast(DateType())
    )


def _parse_first_valid_format(
    text: Column,
    formats: Sequence[str],
    current_year: int | None,
    build_result: Callable[[Column, Column], Column],
) -> Column:
    """Return ``build_result(iso, date)`` for the first format that yields a valid date.

    ``build_result`` must return null for a null date. A single regex finds the first matching format, and the formats
    are tried one by one only if that match is not a valid date. Calling ``try_to_date`` per format would cost an
    exception for every miss, and would generate more code than the JVM will compile.
    """
    has_short_years = any("yyyy" not in fmt for fmt in formats)

    def parse_iso(iso: Column) -> Column:
        return build_result(
            iso,
            _parse_iso_date(
                _expand_two_digit_year(iso, current_year or date.today().year)
                if has_short_years
                else iso
            ),
        )

    first_match = F.regexp_replace(text, *_build_iso_rewrite(formats))
    if tuple(formats[:2]) == DATE_FORMATS[:2]:
        # Fast path: most cells are native date cells, whose text needs no rewriting.
        first_match = F.when(
            full_match(text, _DATE_CELL_PATTERN), F.substring(text, 1, 10)
        ).otherwise(first_match)
    rules = collection_literal(
        [_build_iso_rewrite([fmt]) for fmt in formats[1:]], "array<array<string>>"
    )
    fallbacks = F.transform(
        F.transform(rules, lambda rule: F.regexp_replace(text, rule[0], rule[1])),
        parse_iso,
    )
    return evaluate_once(
        first_match,
        lambda iso: F.coalesce(
            parse_iso(iso), F.when(iso != "--", F.get(F.array_compact(fallbacks), 0))
        ),
    )


def parse_date(
    text: Column | str,
    formats: Sequence[str] = DATE_FORMATS,
    strict: bool = False,
    current_year: int | None = None,
) -> Column:
    """Parse text with the first format that yields a valid date, ignoring surrounding spaces, time and time zone.

    Unparseable text returns null, or fails the job if ``strict``. Two-digit years resolve to between 50 years before
    and 49 years after ``current_year``, which defaults to this year. Literal letters in a format must be quoted.
    """
    text = as_column(text)
    parsed_date = _parse_first_valid_format(
        text, formats, current_year, lambda _, parsed_date: parsed_date
    )
    if strict:
        return F.coalesce(
            parsed_date,
            F.when(
                text.isNotNull(), F.raise_error(F.concat(F.lit("not a date: "), text))
            ),
        )
    return parsed_date


def read_date(
    text: Column | str, formats: Sequence[str], current_year: int | None = None
) -> Column:
    """Like ``parse_date``, but return a struct of ``date`` and ``century_guessed``, which flags two-digit years."""

    def build_struct(iso: Column, parsed_date: Column) -> Column:
        century_guessed = _has_two_digit_year(iso).alias("century_guessed")
        return evaluate_once(
            parsed_date,
            lambda d: F.when(d.isNotNull(), F.struct(d.alias("date"), century_guessed)),
        )

    return _parse_first_valid_format(
        as_column(text), formats, current_year, build_struct
    )


def add_days(start_date: Column | str, days: Column | int) -> Column:
    """Add ``days`` to a date. Unlike ``date_add``, this also accepts a 64-bit count."""
    return F.date_add(start_date, F.lit(days).cast("int"))


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, which reduces month arithmetic to integer addition."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))
