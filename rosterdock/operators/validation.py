"""Validate staged rows, split them into accepted and rejected, and report errors and totals per upload."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.functions.text import concat_matching_names
from rosterdock.model import REQUIRED_FIELDS
from rosterdock.operators.groups import (
    transform_with_skew_split,
    with_salted_aggregates,
)

ErrorConditions = Mapping[str, str]

# Maps each error code to the SQL predicate that triggers it; a predicate that evaluates to null is not an error.
# Besides the staged columns, a predicate can reference ``sender``, the client in the upload's first row, and
# ``cnic_rows``, the number of rows in the upload with the same CNIC (0 if the CNIC is null).
ROW_ERROR_CONDITIONS: ErrorConditions = {
    **{f"MISSING_{field.upper()}": f"{field} IS NULL" for field in REQUIRED_FIELDS},
    "DUPLICATE_CNIC": "cnic_rows > 1",
    "CLIENT_MISMATCH": "client_code <> sender",
    "DATE_ORDER": "dob >= join_date OR join_date > ins_start_date OR ins_start_date >= ins_end_date",
}


def _duplicate_aggregates() -> list[Column]:
    return [F.count("*").alias("occurrences"), F.min("row_no").alias("first_row_no")]


def duplicate_rows(
    df: DataFrame, keys: Sequence[str] = ("cnic",), group_column: str = "file_id"
) -> DataFrame:
    """Return all rows with duplicate ``keys`` within a file, including the first occurrence. Matching is null-safe."""
    return with_salted_aggregates(
        df,
        [group_column, *keys],
        _duplicate_aggregates(),
        having=F.col("occurrences") > 1,
        how="inner",
    )


def _sender_aggregate() -> Column:
    return F.min_by("client_code", "row_no")


def with_sender(staged: DataFrame, position: Column | str = "row_no") -> DataFrame:
    """Add ``sender``, the client code in the first row of each upload, which may be null."""
    return with_salted_aggregates(
        staged, ["upload_id"], [_sender_aggregate().alias("sender")], position=position
    )


def _with_context_unsalted(staged: DataFrame) -> DataFrame:
    """Add the upload context with a single shuffle and sort, for uploads known to be small."""
    ordered_window = Window.partitionBy("upload_id").orderBy("cnic")
    upload_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cnic_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    return staged.withColumns(
        {
            "sender": _sender_aggregate().over(upload_window),
            "occurrences": F.count("*").over(cnic_window),
            "first_row_no": F.min("row_no").over(cnic_window),
        }
    )


def _with_context_salted(staged: DataFrame) -> DataFrame:
    """Add the upload context with salted joins, for uploads of any size."""
    is_duplicate = F.col("occurrences") > 1
    position = F.coalesce("row_no", F.lit(0))
    with_sender_df = with_sender(staged, position)
    with_counts_df = with_salted_aggregates(
        with_sender_df,
        ["upload_id", "cnic"],
        _duplicate_aggregates(),
        position=position,
        having=is_duplicate,
        among=staged,
    )
    return with_counts_df.fillna(1, "occurrences").withColumn(
        "first_row_no", F.coalesce("first_row_no", "row_no")
    )


def with_upload_context(
    staged: DataFrame, hot_upload_ids: list[int] | None = None
) -> DataFrame:
    """Add the upload's ``sender``, and the ``occurrences`` and ``first_row_no`` of each row's CNIC within its
    upload. CNIC matching is null-safe.

    Only uploads too large for one task incur the cost of salting. They are detected by row count unless
    ``hot_upload_ids`` is provided.
    """
    return transform_with_skew_split(
        staged,
        ["upload_id"],
        _with_context_unsalted,
        _with_context_salted,
        hot_upload_ids,
    )


def apply_error_conditions(
    context_df: DataFrame, error_conditions: ErrorConditions = ROW_ERROR_CONDITIONS
) -> DataFrame:
    """Validate the output of ``with_upload_context`` as ``judge`` does, without a shuffle."""
    if any(not code or "," in code for code in error_conditions):
        raise ValueError("an error code must not be empty or hold a comma")
    return (
        context_df.withColumn(
            "cnic_rows",
            F.when(F.col("cnic").isNull(), 0).otherwise(F.col("occurrences")),
        )
        .withColumn(
            "error_codes",
            concat_matching_names(
                {
                    code: F.expr(error_conditions[code])
                    for code in sorted(error_conditions)
                }
            ),
        )
        .withColumn("rejected", F.col("error_codes") != "")
        .drop("cnic_rows", "occurrences", "first_row_no")
    )


def judge(
    staged: DataFrame, error_conditions: ErrorConditions = ROW_ERROR_CONDITIONS
) -> DataFrame:
    """Validate complete uploads, adding ``sender``, ``error_codes`` (sorted, comma-separated) and ``rejected``."""
    return apply_error_conditions(with_upload_context(staged), error_conditions)


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with only their staged columns."""
    return validated_df.filter(~F.col("rejected")).drop(
        "sender", "error_codes", "rejected"
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``sender`` and ``error_codes``."""
    return validated_df.filter("rejected").drop("rejected")


def error_log(validated_df: DataFrame) -> DataFrame:
    """Return one row per staged row and failed validation rule."""
    error_code = F.explode(F.split("error_codes", ",")).alias("error_code")
    return rejected_rows(validated_df).select(
        "upload_id", "row_no", "emp_code", error_code
    )


def upload_audit(validated_df: DataFrame) -> DataFrame:
    """Return each upload's client, file name and row counts. A row that fails several rules is counted once."""
    return validated_df.groupBy("upload_id").agg(
        _sender_aggregate().alias("client_code"),
        F.min_by("file_name", "row_no").alias("file_name"),
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("rejected")).alias("accepted_rows"),
        F.count_if("rejected").alias("rejected_rows"),
    )
