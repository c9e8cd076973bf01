"""Streaming merge of uploads into the insured member tables."""

from pyspark.sql import DataFrame

from rosterdock.operators.validation import ROW_ERROR_CONDITIONS, ErrorConditions
from rosterdock.plans.members import MemberTables, merge_members
from rosterdock.streaming.base import process_available_batches


def merge_new_uploads(
    staged: DataFrame,
    tables: MemberTables,
    checkpoint: str,
    faults: ErrorConditions = ROW_ERROR_CONDITIONS,
) -> None:
    """Merge each micro-batch of staged rows into the member tables. An upload must not span micro-batches.

    Each member row records the upload that last set it, so late uploads never overwrite newer data and
    replaying a batch is idempotent, without any streaming state.
    """
    process_available_batches(
        staged, checkpoint, lambda batch_df, _: merge_members(batch_df, tables, faults)
    )
