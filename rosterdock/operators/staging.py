"""Transform raw text rows from source files into typed staging rows with upload IDs."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.dates import (
    DATE_FORMATS,
    FREE_FORM_DATE_FORMATS,
    parse_date,
    read_date,
)
from rosterdock.functions.text import (
    NULL_TOKENS,
    blank_to_null,
    full_match,
    concat_matching_names,
)
from rosterdock.model import DATE_FIELDS, FIELDS, LONG_FIELD_NAMES
from rosterdock.operators.groups import (
    join_lookup_salted,
    shuffle_hash_if_large,
    with_salted_aggregates,
)
from rosterdock.operators.ordering import with_row_numbers

# Maps each staging field to its raw source column.
RAW_SOURCES = {field: LONG_FIELD_NAMES.get(field, field) for field in FIELDS}
RAW_DATE_COLUMNS = [RAW_SOURCES[field] for field in DATE_FIELDS]


def nullify_blanks(
    raw_df: DataFrame,
    columns: Collection[str],
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace blank values in ``columns`` with null."""
    return raw_df.withColumns(
        {name: blank_to_null(name, null_tokens) for name in columns}
    )


def project_staging(
    raw_df: DataFrame,
    column_mapping: Mapping[str, str] = RAW_SOURCES,
    *,
    date_fields: Sequence[str] = DATE_FIELDS,
    spellings: Sequence[str] = DATE_FORMATS,
    current_year: int | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
    passthrough_columns: Sequence[str] = ("file_id", "row_no"),
    strict: bool = False,
) -> DataFrame:
    """Select ``passthrough_columns`` and one typed column per entry of ``column_mapping`` (field to raw column).

    A date that matches none of the formats in ``spellings`` becomes null and its field is listed in ``junk_fields``.
    With ``strict``, the job fails instead, with an error that identifies the file, row and field.
    """
    mapped_date_fields = [field for field in column_mapping if field in date_fields]
    text_df = raw_df.select(
        *passthrough_columns,
        *(
            blank_to_null(column, null_tokens).alias(field)
            for field, column in column_mapping.items()
        ),
    )

    def parse_date_field(field: str) -> Column:
        parsed = parse_date(field, spellings, current_year=current_year)
        if not strict:
            return parsed
        message = F.format_string(
            f"file %s, row %s: {field} is not a date: %s", "file_id", "row_no", field
        )
        return F.coalesce(
            parsed, F.when(F.col(field).isNotNull(), F.raise_error(message))
        )

    parse_failures = {
        field: F.col(field).isNotNull() & F.col(f"_{field}").isNull()
        for field in mapped_date_fields
    }
    return text_df.withColumns(
        {f"_{field}": parse_date_field(field) for field in mapped_date_fields}
    ).select(
        *passthrough_columns,
        *(
            F.col(f"_{field}").alias(field) if field in mapped_date_fields else field
            for field in column_mapping
        ),
        concat_matching_names(parse_failures).alias("junk_fields"),
    )


def date_cells(
    raw_df: DataFrame, columns: Sequence[str] = RAW_DATE_COLUMNS
) -> DataFrame:
    """Unpivot the date columns into one row per non-blank cell, with its row key, ``column_name`` and ``cell_text``."""
    cells_df = raw_df.unpivot(
        ["file_id", "row_no"], list(columns), "column_name", "cell_text"
    )
    return cells_df.filter(blank_to_null("cell_text").isNotNull())


def parse_free_form_dates(
    cells_df: DataFrame, current_year: int | None = None
) -> DataFrame:
    """Parse the output of ``date_cells`` with all known formats, adding ``read_date`` and ``century_guessed``."""
    return (
        cells_df.withColumn(
            "reading", read_date("cell_text", FREE_FORM_DATE_FORMATS, current_year)
        )
        .withColumn("read_date", F.col("reading.date"))
        .withColumn(
            "century_guessed", F.col("reading.century_guessed").eqNullSafe(True)
        )
        .drop("reading")
    )


def repair_day_first_dates(
    raw_df: DataFrame, columns: Sequence[str] = RAW_DATE_COLUMNS
) -> DataFrame:
    """Return corrections for dates that are loaded as month-first but come from a day-first file.

    A file is day-first if it has an unambiguous day-first date, such as 25/03/2020, and no unambiguous
    month-first date.
    """
    loaded_date = F.col("loaded_date")
    repaired_date = F.col("repaired_date")
    parsed_df = (
        raw_df.unpivot(["file_id", "row_no"], list(columns), "column_name", "cell_text")
        .filter(full_match("cell_text", " *[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4} *"))
        .withColumn("loaded_date", parse_date("cell_text", ["M/d/yyyy", "M-d-yyyy"]))
        .withColumn("repaired_date", parse_date("cell_text", ["d/M/yyyy", "d-M-yyyy"]))
    )
    has_day_first = F.bool_or(loaded_date.isNull() & repaired_date.isNotNull())
    has_month_first = F.bool_or(repaired_date.isNull() & loaded_date.isNotNull())
    is_day_first = (has_day_first & ~has_month_first).alias("day_first")
    return with_salted_aggregates(
        parsed_df.filter(loaded_date != repaired_date),
        ["file_id"],
        [is_day_first],
        having=F.col("day_first"),
        how="inner",
        among=parsed_df,
    ).drop("day_first")


def get_first_row_value(
    df: DataFrame, column: str = "client_code", per: str = "file_id"
) -> DataFrame:
    """Return the value of ``column`` in each file's first row, even if null, with no fallback to later rows."""
    return df.groupBy(per).agg(F.min_by(column, "row_no").alias(column))


def load_counts(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the row count per group as ``rows_loaded``."""
    return df.groupBy(*group_columns).agg(F.count("*").alias("rows_loaded"))


def find_empty_files(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return the files that have no data rows."""
    return files_df.join(rows_df.select("file_id").distinct(), "file_id", "left_anti")


def require_non_empty(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return ``rows_df``, or raise ``ValueError`` if any file is empty. Intended for all-or-nothing loads."""
    empty_summary = (
        find_empty_files(files_df, rows_df)
        .agg(F.count("*"), F.min_by("file_name", "file_id"))
        .first()
    )
    if empty_summary[0]:
        raise ValueError(
            f"{empty_summary[0]} file(s) have no data rows, the first being {empty_summary[1]}"
        )
    return rows_df


def precheck_uploads(files_df: DataFrame, typed_df: DataFrame) -> DataFrame:
    """Dry-run the load on the output of ``project_staging``, returning each file's client, counts and status.

    Pre-aggregating by file and client avoids a join when counting rows that belong to other clients.
    """
    has_invalid_date = F.col("junk_fields") != ""
    client_stats_df = typed_df.groupBy("file_id", "client_code").agg(
        F.count("*").alias("rows"),
        F.min("row_no").alias("row_no"),
        F.count_if(has_invalid_date).alias("junk_rows"),
        F.min(F.when(has_invalid_date, F.col("row_no"))).alias("junk_row_no"),
    )
    rows_with_client = F.when(F.col("client_code").isNotNull(), F.col("rows"))
    file_stats_df = client_stats_df.groupBy("file_id").agg(
        F.min_by("client_code", "row_no").alias("client_code"),
        F.sum("rows").alias("total_rows"),
        (F.sum(rows_with_client) - F.min_by(rows_with_client, "row_no")).alias(
            "other_client_rows"
        ),
        F.sum("junk_rows").alias("junk_date_rows"),
        F.min("junk_row_no").alias("first_junk_row_no"),
    )
    count_columns = ["total_rows", "other_client_rows", "junk_date_rows"]
    status = (
        F.when(F.col("listed").isNull(), "UNLISTED")
        .when(F.col("total_rows") == 0, "EMPTY")
        .when(F.col("junk_date_rows") > 0, "BAD_DATE")
        .otherwise("READY")
    )
    return (
        files_df.select("file_id", "file_name", F.lit(True).alias("listed"))
        .join(file_stats_df, "file_id", "full")
        .fillna(0, count_columns)
        .select(
            "file_id",
            "file_name",
            status.alias("status"),
            "client_code",
            *count_columns,
            "first_junk_row_no",
        )
    )


def next_upload_id(staging_df: DataFrame) -> DataFrame:
    """Return one row with the maximum staged upload ID plus one, or 1 for an empty table. Gaps are not filled."""
    return staging_df.agg(
        (F.coalesce(F.max("upload_id"), F.lit(0)) + 1).alias("next_upload_id")
    )


def assign_upload_ids(files_df: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive ``upload_id`` values starting at ``first_id``, ordered by ``file_id``."""
    return with_row_numbers(files_df, ["file_id"], "upload_id", first_id)


def attach_upload_id(
    rows_df: DataFrame, uploads_df: DataFrame, hot_file_ids: list[int] | None = None
) -> DataFrame:
    """Join each row to its file's ``upload_id`` and ``file_name``, dropping rows from files with no upload ID."""
    lookup_df = uploads_df.filter(F.col("upload_id").isNotNull()).select(
        "file_id", "file_name", "upload_id"
    )
    return join_lookup_salted(
        rows_df.drop("file_name"),
        shuffle_hash_if_large(lookup_df),
        ["file_id"],
        known_hot=hot_file_ids,
    )
