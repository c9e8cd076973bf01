"""Keep the insured members table and its history in sync with the uploads."""

from pyspark.sql import DataFrame

from rosterdock.model import (
    DATE,
    EMPLOYEE_KEY,
    INT,
    LONG,
    MEMBERS_SCHEMA,
    REJECTED_SCHEMA,
    TEXT,
    make_schema,
)
from rosterdock.operators.members import compute_member_upserts, member_history
from rosterdock.operators.validation import (
    ROW_ERROR_CONDITIONS,
    ErrorConditions,
    accepted_rows,
    judge,
    rejected_rows,
)
from rosterdock.session import materialize
from rosterdock.sources.folders import FolderWarehouse
from rosterdock.sources.tables import Warehouse
from rosterdock.sources.upserts import lookup_by_keys, upsert, get_upsert_table

MEMBER_HISTORY_SCHEMA = make_schema(
    client_code=TEXT,
    emp_code=TEXT,
    version_no=INT,
    from_upload_id=LONG,
    to_upload_id=LONG,
    emp_name=TEXT,
    cnic=TEXT,
    ins_start_date=DATE,
    ins_end_date=DATE,
)


class MemberTables:
    """The insured ``members`` table, with one row per employee, and the ``quarantine`` table of rejected rows."""

    def __init__(self, warehouse: Warehouse):
        self.members = get_upsert_table(
            warehouse, "members", MEMBERS_SCHEMA, EMPLOYEE_KEY
        )
        self.quarantine = get_upsert_table(
            warehouse, "rejected_members", REJECTED_SCHEMA, ["upload_id"]
        )


def merge_members(
    staged_df: DataFrame,
    tables: MemberTables,
    error_conditions: ErrorConditions = ROW_ERROR_CONDITIONS,
) -> DataFrame:
    """Upsert the accepted rows of complete uploads and return the changed rows. The latest upload takes precedence.

    Each table is updated atomically, and the merge is idempotent. When the uploads are smaller than the table,
    only the members they reference are looked up. Only changed members are written.
    """
    validated_df = materialize(judge(staged_df, error_conditions).drop("file_name"))
    tables.quarantine.replace(
        validated_df.select("upload_id").distinct(),
        rejected_rows(validated_df).select(*REJECTED_SCHEMA.names),
    )
    accepted_df = accepted_rows(validated_df)
    members_df = lookup_by_keys(
        tables.members, accepted_df.select(*EMPLOYEE_KEY), others_allowed=True
    )
    changes_df = materialize(compute_member_upserts(members_df, accepted_df))
    if not changes_df.isEmpty():
        upsert(tables.members, changes_df.drop("merge_action"))
    return changes_df


def write_member_history(
    staged_df: DataFrame,
    warehouse: FolderWarehouse,
    error_conditions: ErrorConditions = ROW_ERROR_CONDITIONS,
) -> DataFrame:
    """Rebuild the ``member_history`` table from the accepted rows of all uploads and return its contents."""
    table = warehouse.table("member_history", MEMBER_HISTORY_SCHEMA, EMPLOYEE_KEY)
    table.overwrite(member_history(accepted_rows(judge(staged_df, error_conditions))))
    return table.read()
