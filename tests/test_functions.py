"""Tests for column expressions: null tokens, column names, date parsing, cell casts and random values."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from rosterdock.functions import cells, draws, text
from rosterdock.functions.dates import (
    FREE_FORM_DATE_FORMATS,
    add_days,
    parse_date,
    read_date,
)
from rosterdock.operators.headers import normalize_columns
from tests import brute_force, helpers
from tests.helpers import create_df
from tests.odd_tables import VALID_DATES, INVALID_DATES


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_df(spark, enumerate(inputs), f"place int, value {data_type}").orderBy(
        "place"
    )
    return [result for (result,) in df.select(expression).collect()]


def test_blank_to_null_matches_only_exact_tokens(spark):
    inputs = ["", "N/A", "null", None, " ", "N/A ", "Null", "0"]
    assert (
        evaluate_expression(spark, text.blank_to_null("value"), inputs)
        == [None] * 4 + inputs[4:]
    )
    assert evaluate_expression(
        spark, text.blank_to_null("value", ["-"]), ["-", "N/A"]
    ) == [None, "N/A"]


def test_column_name_trims_uppercases_and_is_idempotent(spark):
    name_expr = text.column_name(F.col("value"), F.col("place"))
    names = evaluate_expression(
        spark, name_expr, ["\xa0\tEmp Name\n", "größe", None, "　 ", "rate (%)"]
    )
    assert names == ["EMP NAME", "GRÖSSE", "UNNAMED: 2", "UNNAMED: 3", "RATE (%)"]
    assert evaluate_expression(spark, name_expr, names) == names


@pytest.mark.parametrize("language", ["tr", "lt", "el"])
def test_column_names_are_locale_independent(spark, language):
    headers = ["prämie id", "i\u0307é", "όνομα"]
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(language))
    try:
        names = evaluate_expression(
            spark, text.column_name(F.col("value"), F.col("place")), headers
        )
    finally:
        locale_class.setDefault(original_locale)
    assert names == [header.upper() for header in headers]


def test_normalize_columns_renames_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1, 2, 3")
    assert normalize_columns(df.toDF(" cnic\xa0", "Größe", "")).columns == [
        "CNIC",
        "GRÖSSE",
        "UNNAMED: 2",
    ]
    with pytest.raises(ValueError, match="CNIC"):
        normalize_columns(df.toDF("cnic", "CNIC ", "other"))


def test_person_id_requires_13_digits_not_all_identical(spark):
    inputs = [
        "12345-1234567-1",
        " 1111111111112",
        "1111111111111",
        "123451234567",
        "1234512345671\n",
        None,
    ]
    assert evaluate_expression(spark, text.person_id("value"), inputs) == [
        "1234512345671",
        "1111111111112",
        *[None] * 4,
    ]


def test_safe_names_stay_unique_ignoring_case_and_punctuation(spark):
    names = evaluate_expression(
        spark, text.safe_name("value"), ["a", "A", "a ", "", "../a", "é", "x" * 999]
    )
    assert len({name.lower() for name in names}) == 7
    assert all(
        name.replace("_", "").isalnum() and name.isascii() and len(name) < 70
        for name in names
    )


def test_parse_date_prefers_month_first_and_falls_back_to_day_first(spark):
    inputs = ["03/04/2020", "13/04/2020", "3-4-2020", "13-04-2020"]
    assert (
        evaluate_expression(spark, parse_date("value"), inputs)
        == [date(2020, 3, 4), date(2020, 4, 13)] * 2
    )


def test_parse_date_tries_next_format_when_match_is_invalid(spark):
    actual = evaluate_expression(
        spark,
        parse_date("value", ["yyyyMMdd", "ddMMyyyy"]),
        ["01020230", "01020228", "31020230"],
    )
    assert actual == [date(230, 2, 1), date(102, 2, 28), None]


def test_free_form_dates_are_opt_in_and_flag_inferred_centuries(spark):
    day = date(2021, 3, 4)
    expected = dict.fromkeys(
        ["2021-03-04T15:04:05", "2021-03-04 15:04:05.678", " 3/4/2021 3:04 pm"],
        (day, False),
    )
    expected |= dict.fromkeys(["04-MAR-21", "3/4/21"], (day, True))
    expected |= {
        "13/4/74": (date(2074, 4, 13), True),
        "1/1/75": (date(1975, 1, 1), True),
    }
    expected |= {
        "2/29/00": (date(2000, 2, 29), True),
        "2/29/01": None,
        "3/4/2021 13:04 PM": None,
        None: None,
    }
    assert evaluate_expression(
        spark, read_date("value", FREE_FORM_DATE_FORMATS, current_year=2025), expected
    ) == [*expected.values()]
    assert evaluate_expression(spark, parse_date("value"), expected) == [None] * len(
        expected
    )
    zoned_expr = parse_date("value", ["yyyy-MM-dd'T'HH:mm:ss.SX"])
    assert evaluate_expression(
        spark,
        zoned_expr,
        ["2021-03-04T23:59:59.1Z", "2021-03-04T00:00:00.123456+05:00"],
    ) == [day, day]


def test_parse_date_matches_standard_library_on_edge_cases(spark):
    inputs = [value for value in VALID_DATES + INVALID_DATES if value] + [
        "31-Feb-2020",
        "Mar 5, 2020",
        "--",
        "$1",
    ]
    assert evaluate_expression(spark, parse_date("value"), inputs) == [
        brute_force.read_date(value) for value in inputs
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dates(date(1600, 1, 1)), min_size=40, max_size=40))
def test_dates_round_trip_through_unambiguous_formats(spark, days):
    formats = [
        "%Y-%m-%d",
        "%Y-%m-%d 23:59:59",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%m-%d-%Y",
        "%d-%b-%Y",
        "%B %d, %Y",
        "%Y%m%d",
    ]
    assert evaluate_expression(
        spark, parse_date("value"), [day.strftime(f) for f in formats for day in days]
    ) == days * len(formats)


def test_parse_date_ignores_session_time_zone(spark):
    with helpers.settings(spark, {"spark.sql.session.timeZone": "America/Nuuk"}):
        assert evaluate_expression(
            spark, parse_date("value"), ["2024-03-30 23:30:00"]
        ) == [date(2024, 3, 30)]


def test_date_formats_can_be_overridden(spark):
    assert evaluate_expression(
        spark, parse_date("value", ["dd.MM.yyyy"]), ["03.04.2020", "03x04x2020"]
    ) == [date(2020, 4, 3), None]
    with pytest.raises(ValueError, match="one year, month and day"):
        parse_date("value", ["yyyy-ww"])


def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark):
    assert evaluate_expression(spark, parse_date("value", strict=True), [None]) == [
        None
    ]
    with pytest.raises(SparkRuntimeException, match="not a date: 45292"):
        evaluate_expression(spark, parse_date("value", strict=True), ["45292"])


def test_add_days_counts_leap_day(spark):
    assert evaluate_expression(
        spark, add_days("value", 365), [date(2023, 6, 1)], "date"
    ) == [date(2024, 5, 31)]


@pytest.mark.parametrize(
    ("kind", "data_type", "cases"),
    [
        (
            "number",
            cells.INTEGER_TYPE,
            {
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1.5": None,
                "1e3": None,
                "2.0": 2,
            },
        ),
        (
            "number",
            cells.BIG_INTEGER_TYPE,
            {"9" * 38: Decimal("9" * 38), "1" + "0" * 38: None},
        ),
        (
            "number",
            cells.DECIMAL_TYPE,
            {"-1.00005": Decimal("-1.0001"), "0." + "3" * 60: Decimal("0.3333")},
        ),
        (
            "number",
            cells.DECIMAL_TYPE,
            {str(10**14): None, "99999999999999.99995": None},
        ),
        ("text", cells.INTEGER_TYPE, {"12": None}),
        (
            "date",
            cells.TIMESTAMP_TYPE,
            {
                "2024-02-29 01:02:03": datetime(2024, 2, 29, 1, 2, 3),
                "2023-02-29 00:00:00": None,
            },
        ),
        ("date", DateType(), {"2024-02-29 01:02:03": date(2024, 2, 29)}),
        ("boolean", BooleanType(), {"TRUE": True}),
        (
            "text",
            cells.STRING_TYPE,
            {"\U0001f600" * 4000: "\U0001f600" * 4000, "x" * 4001: None},
        ),
    ],
)
def test_cast_cell_returns_null_unless_value_fits_type(spark, kind, data_type, cases):
    assert evaluate_expression(
        spark, cells.cast_cell(F.lit(kind), F.col("value"), data_type), cases
    ) == list(cases.values())


def test_sequence_codes_are_padded_but_never_truncated(spark):
    code = draws.sequence_code(F.col("value"), "EMP", 5)
    assert evaluate_expression(spark, code, [7, 123456, None], "long") == [
        "EMP00007",
        "EMP123456",
        None,
    ]


def test_random_values_are_uniform_and_include_both_bounds(spark):
    random_bits = draws.draw(1, "test", "value")
    code_counts = Counter(
        evaluate_expression(
            spark, draws.random_code("P", 10, 13, random_bits), range(8000), "long"
        )
    )
    assert (
        set(code_counts) == {"P10", "P11", "P12", "P13"}
        and min(code_counts.values()) > 1850
    )
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    days = evaluate_expression(
        spark,
        draws.random_date(F.lit(start), F.lit(end), random_bits),
        range(100),
        "long",
    )
    assert set(days) == {start, date(2024, 2, 29), end}
    assert evaluate_expression(
        spark, draws.random_date(F.lit(end), F.lit(start), random_bits), [1], "long"
    ) == [None]


def test_permute_digits_is_a_seed_dependent_permutation(spark):
    shuffled = evaluate_expression(
        spark, draws.permute_digits(F.col("value"), 3, seed=1), range(1000), "long"
    )
    assert sorted(shuffled) == [f"{number:03d}" for number in range(1000)] != shuffled
    assert (
        evaluate_expression(
            spark, draws.permute_digits(F.col("value"), 3, seed=2), range(1000), "long"
        )
        != shuffled
    )
