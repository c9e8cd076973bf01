"""Erase the personal data of people whose coverage ended before a retention cutoff."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import all_not_null, person_id
from rosterdock.model import EMPLOYEE_KEY, ROW_KEY
from rosterdock.operators.groups import join_lookup
from rosterdock.plans.members import MemberTables
from rosterdock.session import materialize, run_concurrently
from rosterdock.sources.store import UploadStore
from rosterdock.sources.upserts import UpsertTable


def _select_person_ids(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, person_id("cnic").alias("person")).filter(
        all_not_null("person")
    )


def find_lapsed_people(
    staged_df: DataFrame, members_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return each ``person`` whose coverage ends before ``cutoff`` in all of their rows, across all clients.

    A null end date counts as active coverage.
    """
    coverage_df = _select_person_ids(staged_df, "ins_end_date").union(
        _select_person_ids(members_df, "ins_end_date")
    )
    is_lapsed = F.bool_and((F.col("ins_end_date") < cutoff).eqNullSafe(True))
    return (
        coverage_df.groupBy("person")
        .agg(is_lapsed.alias("lapsed"))
        .filter("lapsed")
        .drop("lapsed")
    )


def erase_lapsed_people(store: UploadStore, cutoff: date) -> None:
    """Delete the people returned by ``find_lapsed_people`` from the members and staging tables, and from the
    tables derived from staging: errors, accepted rows and duplicates.

    Staging is deleted last because it supplies the row keys for the derived tables. An interrupted run therefore
    finds the same people on retry, with no need to persist a list of them. In a database, the rows are deleted
    outright. In folder tables, they are removed from all active files but remain in superseded files until each
    table's ``unused_files`` are deleted. Archives and the quarantine table of rejected members are not modified.
    """
    staged_df = store.staging.read()
    members_table = MemberTables(store.warehouse).members
    lapsed_df = materialize(find_lapsed_people(staged_df, members_table.read(), cutoff))

    def get_keys_to_delete(df: DataFrame, key_columns: list[str]) -> DataFrame:
        expired_df = df.filter(F.col("ins_end_date") < cutoff)
        return materialize(
            join_lookup(
                _select_person_ids(expired_df, *key_columns),
                lapsed_df,
                ["person"],
                "left_semi",
            ).select(*key_columns)
        )

    def erase_members() -> None:
        if not (
            member_keys_df := get_keys_to_delete(members_table.read(), EMPLOYEE_KEY)
        ).isEmpty():
            members_table.replace(member_keys_df)
        if isinstance(members_table, UpsertTable) and members_table.changes.paths():
            members_table.compact()

    row_keys_df = get_keys_to_delete(staged_df, ROW_KEY)
    delete_tasks = [
        partial(table.replace, row_keys_df)
        for table in (store.errors, store.accepted, store.duplicates)
    ]
    run_concurrently(store.spark, [erase_members, *delete_tasks])
    store.staging.replace(row_keys_df)
