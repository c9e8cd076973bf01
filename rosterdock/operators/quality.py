"""Data quality reports across uploads: rejection status per employee and rejection rate per client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import all_not_null
from rosterdock.model import EMPLOYEE_KEY, ROW_KEY
from rosterdock.operators.groups import with_salted_aggregates
from rosterdock.operators.ordering import with_row_numbers
from rosterdock.session import materialize


def get_rejection_statuses(validated_df: DataFrame) -> DataFrame:
    """Return the status of each employee ever rejected: ``FIXED`` by a later upload, ``NEVER_ACCEPTED`` or ``OPEN``."""
    results_df = materialize(
        validated_df.filter(all_not_null(*EMPLOYEE_KEY)).select(
            *EMPLOYEE_KEY, *ROW_KEY, "rejected"
        )
    )
    rejected_upload_id = F.when(F.col("rejected"), F.col("upload_id"))
    ever_rejected = F.bool_or("rejected")
    rejection_aggs = [
        F.count_distinct(rejected_upload_id).alias("rejected_uploads"),
        F.max(rejected_upload_id).alias("last_rejected_upload_id"),
    ]
    # Every row after the last rejection was accepted.
    fixed_upload_id = F.min(
        F.when(
            F.col("upload_id") > F.col("last_rejected_upload_id"), F.col("upload_id")
        )
    )
    outcome = (
        F.when(fixed_upload_id.isNotNull(), "FIXED")
        .when(F.bool_and("rejected"), "NEVER_ACCEPTED")
        .otherwise("OPEN")
    )
    return (
        with_salted_aggregates(
            results_df,
            EMPLOYEE_KEY,
            rejection_aggs,
            position=F.xxhash64(*ROW_KEY),
            having=ever_rejected,
            how="inner",
        )
        .groupBy(*EMPLOYEE_KEY, "rejected_uploads", "last_rejected_upload_id")
        .agg(fixed_upload_id.alias("fixed_upload_id"), outcome.alias("outcome"))
    )


def rank_clients_by_rejection_rate(audit_df: DataFrame) -> DataFrame:
    """Rank the clients in ``upload_audit`` by row rejection rate, highest first. Ties share a rank."""
    client_stats_df = (
        audit_df.filter(all_not_null("client_code"))
        .groupBy("client_code")
        .agg(
            F.count("*").alias("uploads"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
            (F.sum("rejected_rows") / F.sum("total_rows")).alias("reject_rate"),
            F.max_by(F.col("rejected_rows") / F.col("total_rows"), "upload_id").alias(
                "latest_reject_rate"
            ),
        )
    )
    numbered_df = with_row_numbers(
        client_stats_df, [F.desc("reject_rate"), "client_code"], "place"
    )
    rank = F.min("place").alias("worst_rank")
    return with_salted_aggregates(
        numbered_df, ["reject_rate"], [rank], position="place"
    ).drop("place")
