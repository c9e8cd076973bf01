"""Track employees across uploads: latest records, upserts, version history and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.functions.text import concat_matching_names, all_not_null
from rosterdock.model import EMPLOYEE_KEY, FIELDS, MEMBERS_SCHEMA, ROW_KEY
from rosterdock.operators.groups import join_lookup_salted
from rosterdock.operators.ordering import apply_with_hot_key_bucketing, with_neighbours
from rosterdock.operators.staging import get_first_row_value
from rosterdock.session import materialize

VERSIONED_FIELDS = ("emp_name", "cnic", "ins_start_date", "ins_end_date")


def _upload_bucket() -> Column:
    """Bucket upload ids into ranges of 4,096, which caps the rows sorted together for a hot employee or client."""
    return F.shiftright("upload_id", 12)


def get_latest_records(
    staged_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest row per ``keys``, ordered by upload id and then row number.

    Spark keeps only each task's top row per key before the shuffle, so a hot key does not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, ROW_KEY))
    )
    non_key_columns = (name for name in columns if name not in keys)
    return (
        staged_df.withColumn("_place", row_number)
        .filter("_place = 1")
        .select(*keys, *non_key_columns)
    )


def compute_member_upserts(members_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the member rows to upsert from ``accepted_df``, with ``merge_action`` ``INSERTED`` or ``UPDATED``.

    Members last written by the same or a later upload are skipped, so late and replayed uploads do not overwrite them.
    """
    current_df = members_df.select(
        *EMPLOYEE_KEY,
        F.col("upload_id").alias("set_by"),
        F.lit("UPDATED").alias("action"),
    )
    return (
        get_latest_records(accepted_df, EMPLOYEE_KEY, MEMBERS_SCHEMA.names)
        .join(current_df, EMPLOYEE_KEY, "left")
        .filter(F.col("set_by").isNull() | (F.col("set_by") < F.col("upload_id")))
        .select(
            *MEMBERS_SCHEMA.names,
            F.coalesce("action", F.lit("INSERTED")).alias("merge_action"),
        )
    )


def _detect_versions(
    sightings: DataFrame, keys: Sequence[str], bucket: Column | None, values: Column
) -> DataFrame:
    """Keep rows whose ``values`` differ from the previous row's, adding each version's position and adjacent upload ids."""
    with_previous_df = with_neighbours(
        sightings, keys, bucket, F.struct("upload_id", values.alias("values"))
    )
    version_starts_df = with_previous_df.filter(
        ~F.col("previous.values").eqNullSafe(values)
    ).select(*sightings.columns)
    return with_neighbours(version_starts_df, keys, bucket, F.col("upload_id"))


def member_history(
    accepted_df: DataFrame, fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of each employee's ``fields``, each version valid from its upload to the next change."""
    snapshots_df = materialize(
        get_latest_records(accepted_df, ["upload_id", *EMPLOYEE_KEY], fields)
    )
    return apply_with_hot_key_bucketing(
        _detect_versions,
        snapshots_df,
        EMPLOYEE_KEY,
        _upload_bucket(),
        values=F.struct(*fields),
    ).select(
        *EMPLOYEE_KEY,
        F.col("position").cast("int").alias("version_no"),
        F.col("upload_id").alias("from_upload_id"),
        F.col("following").alias("to_upload_id"),
        *fields,
    )


def compare_uploads(staged_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Pair each upload's employees with those of the same client's previous upload.

    ``now`` and ``before`` hold an employee's ``fields`` in each upload, or null if the employee is absent from it.
    Each row is emitted for its own upload and for the next one, so a single aggregation replaces a self-join.
    """
    uploads_df = materialize(
        get_first_row_value(staged_df, per="upload_id").filter(
            all_not_null("client_code")
        )
    )
    upload_sequence_df = apply_with_hot_key_bucketing(
        with_neighbours,
        uploads_df,
        ["client_code"],
        _upload_bucket(),
        entry=F.col("upload_id"),
    )

    def build_comparison_side(
        upload_column: str, previous_column: str, is_current: bool
    ) -> Column:
        columns = {
            "upload_id": F.col(upload_column),
            "previous_upload_id": F.col(previous_column),
            "is_now": F.lit(is_current),
        }
        return F.struct(*(value.alias(name) for name, value in columns.items()))

    comparison_sides = F.array(
        build_comparison_side("upload_id", "previous", True),
        build_comparison_side("following", "upload_id", False),
    )
    row_no = F.col("row_no")
    is_current = F.col("is_now")
    adjacent_uploads_df = upload_sequence_df.select(
        "upload_id", "previous", "following"
    )
    return (
        join_lookup_salted(staged_df, adjacent_uploads_df, ["upload_id"])
        .filter(all_not_null("emp_code"))
        .select(
            F.inline(comparison_sides),
            "emp_code",
            "row_no",
            F.struct(*fields).alias("values"),
        )
        .filter(all_not_null("upload_id", "previous_upload_id"))
        .groupBy("upload_id", "previous_upload_id", "emp_code")
        .agg(
            F.max_by("values", F.when(is_current, row_no)).alias("now"),
            F.max_by("values", F.when(~is_current, row_no)).alias("before"),
        )
    )


def compute_upload_changes(staged_df: DataFrame) -> DataFrame:
    """Return employees ``ADDED``, ``REMOVED`` or ``CHANGED`` since the client's previous upload, with changed fields."""
    current, previous = F.col("now"), F.col("before")
    changed_fields = concat_matching_names(
        {field: ~current[field].eqNullSafe(previous[field]) for field in FIELDS}
    )
    change_type = (
        F.when(previous.isNull(), "ADDED")
        .when(current.isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        compare_uploads(staged_df)
        .filter(~current.eqNullSafe(previous))
        .withColumns(
            {
                "change_type": change_type,
                "changed_fields": F.when(change_type == "CHANGED", changed_fields),
            }
        )
        .drop("now", "before")
    )
