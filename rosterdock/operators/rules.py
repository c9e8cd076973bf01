"""Validate raw rows against caller-supplied rules. Blank values pass every rule."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import blank_to_null, full_match, quote_identifier
from rosterdock.model import LONG, TEXT, make_schema
from rosterdock.operators.validation import duplicate_rows
from rosterdock.sources.tables import create_empty_df

FAILURES_SCHEMA = make_schema(
    file_id=LONG, row_no=LONG, error_code=TEXT, bad_value=TEXT
)


@dataclass(frozen=True)
class Rule:
    """A validation rule on one ``column``, reported as ``code``. Subclass and implement ``passes`` to add a rule type."""

    code: str
    column: str

    def passes(self, value: Column) -> Column:
        """Return a boolean column indicating whether a non-blank value is valid."""
        raise NotImplementedError


@dataclass(frozen=True)
class Matches(Rule):
    """The whole value must match a Java regular expression."""

    pattern: str

    def passes(self, value: Column) -> Column:
        return full_match(value, self.pattern)


@dataclass(frozen=True)
class OneOf(Rule):
    """The value must be exactly one of ``allowed``."""

    allowed: Collection[str]

    def passes(self, value: Column) -> Column:
        return value.isin(list(self.allowed))


@dataclass(frozen=True)
class MaxLength(Rule):
    """The value may have at most ``limit`` code points."""

    limit: int

    def passes(self, value: Column) -> Column:
        return F.length(value) <= self.limit


@dataclass(frozen=True)
class UniqueInFile:
    """The value must not occur in another row of the same file."""

    code: str
    column: str


STAFF_LIST_RULES = (
    Matches("CNIC_FORMAT", "cnic", "[0-9]{13}|[0-9]{5}-[0-9]{7}-[0-9]"),
    Matches("MOBILE_FORMAT", "mobile_no", "0[0-9]{10}"),
    Matches("EMAIL_FORMAT", "email", r"[^@\s]+@[^@\s][^@\s.]*\.[^@\s]+"),
    OneOf("GENDER_VALUE", "gender", ("M", "F", "X", "Male", "Female")),
    MaxLength("NAME_LENGTH", "emp_name", 100),
    UniqueInFile("DUPLICATE_EMP_CODE", "emp_code"),
)


def validate(
    raw_df: DataFrame, rules: Sequence[Rule | UniqueInFile] = STAFF_LIST_RULES
) -> DataFrame:
    """Return one row per input row and failed rule. All row-level rules run in a single pass without a shuffle."""
    invalid_rules = [
        f"{rule.code} ({rule.column})"
        for rule in rules
        if rule.column not in raw_df.columns
    ]
    if invalid_rules:
        raise ValueError(f"rules name unknown columns: {', '.join(invalid_rules)}")

    def get_value(rule: Rule | UniqueInFile) -> Column:
        return blank_to_null(F.col(quote_identifier(rule.column)).cast("string"))

    def build_error_columns(rule: Rule | UniqueInFile) -> list[Column]:
        return [
            F.lit(rule.code).alias("error_code"),
            get_value(rule).alias("bad_value"),
        ]

    has_value = F.col("bad_value").isNotNull()
    failure_dfs = [
        duplicate_rows(
            raw_df.select("file_id", "row_no", *build_error_columns(rule)).filter(
                has_value
            ),
            ["bad_value"],
        )
        for rule in rules
        if isinstance(rule, UniqueInFile)
    ]
    rule_results = [
        F.struct(
            *build_error_columns(rule), rule.passes(get_value(rule)).alias("passes")
        )
        for rule in rules
        if isinstance(rule, Rule)
    ]
    if rule_results:
        failure_dfs.append(
            raw_df.select("file_id", "row_no", F.inline(F.array(*rule_results))).filter(
                has_value & ~F.col("passes")
            )
        )
    return reduce(
        DataFrame.union,
        (df.select(*FAILURES_SCHEMA.names) for df in failure_dfs),
        create_empty_df(raw_df.sparkSession, FAILURES_SCHEMA),
    )
