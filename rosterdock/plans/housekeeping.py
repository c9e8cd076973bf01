"""Clean up staging by removing duplicate uploads and archiving uploads past the retention period.

Both jobs log their planned changes first and then apply everything in the log. This makes them resumable and
idempotent: the next run completes any interrupted work, and a run with no pending work is a no-op.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.operators.copies import find_duplicate_uploads
from rosterdock.operators.groups import join_lookup_salted
from rosterdock.operators.logs import DONE
from rosterdock.session import materialize, run_concurrently
from rosterdock.sources.store import UploadStore
from rosterdock.sources.tables import Table

RETENTION_DAYS = 365


def _record_new_uploads(log_table: Table, uploads_df: DataFrame) -> DataFrame:
    new_uploads_df = materialize(
        uploads_df.join(log_table.read(), "upload_id", "left_anti")
    )
    if not new_uploads_df.isEmpty():
        log_table.append(new_uploads_df)
    return new_uploads_df


def withdraw_reloaded_uploads(store: UploadStore) -> DataFrame:
    """Delete uploads duplicated by a later upload from staging and the error log, and return the new withdrawals."""
    error_counts_df = (
        store.errors.read().groupBy("upload_id").agg(F.count("*").alias("error_rows"))
    )
    duplicates_df = (
        find_duplicate_uploads(store.staging.read())
        .join(error_counts_df, "upload_id", "left")
        .fillna(0, "error_rows")
    )
    new_withdrawals_df = _record_new_uploads(store.withdrawals, duplicates_df)
    withdrawn_ids_df = store.withdrawals.read().select("upload_id")
    run_concurrently(
        store.spark,
        [
            partial(table.replace, withdrawn_ids_df)
            for table in (store.staging, store.errors)
        ],
    )
    return new_withdrawals_df


def _get_completion_dates(audit_df: DataFrame) -> DataFrame:
    completed_df = audit_df.filter(F.col("status") == DONE)
    return completed_df.groupBy("upload_id").agg(
        F.to_date(F.max("logged_at")).alias("done_date")
    )


def archive_staging(
    store: UploadStore, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive uploads completed over ``retention_days`` ago by completion year, and return those newly archived.

    Age is measured from the latest audit log entry. The upload with the highest ID always stays in staging so that
    its ID is never reused. Uploads are deleted from staging only after they have been written to the archive.
    """
    staged_df = store.staging.read()
    audit_df = store.audit.read()
    upload_ids_df = materialize(staged_df.select("upload_id").distinct())
    as_of_date = audit_df.agg(F.to_date(F.max("logged_at"))).scalar()
    expired_df = (
        upload_ids_df.join(_get_completion_dates(audit_df), "upload_id")
        .filter(F.datediff(as_of_date, "done_date") > retention_days)
        .filter(F.col("upload_id") < upload_ids_df.agg(F.max("upload_id")).scalar())
        .select("upload_id", F.year("done_date").alias("archive_year"))
    )
    newly_archived_df = _record_new_uploads(store.archived, expired_df)
    pending_df = materialize(
        store.archived.read().join(upload_ids_df, "upload_id", "left_semi")
    )

    def copy_to_archive(year: int, min_id: int, max_id: int) -> None:
        ids_df = pending_df.filter(F.col("archive_year") == year).select("upload_id")
        in_range_df = staged_df.filter(F.col("upload_id").between(min_id, max_id))
        store.archive(year).replace(
            ids_df, join_lookup_salted(in_range_df, ids_df, ["upload_id"], "left_semi")
        )

    yearly_id_ranges = (
        pending_df.groupBy("archive_year")
        .agg(F.min("upload_id"), F.max("upload_id"))
        .collect()
    )
    if yearly_id_ranges:
        run_concurrently(
            store.spark,
            [partial(copy_to_archive, *id_range) for id_range in yearly_id_ranges],
        )
        store.staging.replace(pending_df.select("upload_id"))
    return newly_archived_df


def get_upload_locations(store: UploadStore) -> DataFrame:
    """Return each upload's current location (``STAGING`` or a yearly ``ARCHIVE``) and row count."""
    years = [
        year
        for (year,) in store.archived.read().select("archive_year").distinct().collect()
    ]
    tables_by_year = {
        None: store.staging,
        **{year: store.archive(year) for year in years},
    }
    location_dfs = (
        table.read().select("upload_id", F.lit(year).cast("int").alias("archive_year"))
        for year, table in tables_by_year.items()
    )
    stored_in = F.when(F.col("archive_year").isNull(), "STAGING").otherwise("ARCHIVE")
    return (
        reduce(DataFrame.union, location_dfs)
        .groupBy("upload_id", "archive_year")
        .agg(F.count("*").alias("stored_rows"))
        .join(_get_completion_dates(store.audit.read()), "upload_id", "left")
        .select(
            "upload_id",
            stored_in.alias("stored_in"),
            "done_date",
            "archive_year",
            "stored_rows",
        )
    )
