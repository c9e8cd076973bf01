"""Estimate distinct people incrementally from one small stored sketch per client, without rescanning old rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from rosterdock.model import LONG, TEXT, make_schema
from rosterdock.operators.profiles import (
    estimate_distinct_people,
    merge_sketches,
    people_sketches,
)
from rosterdock.sources.folders import FolderTable, FolderWarehouse

SKETCHES_SCHEMA = make_schema(client_code=TEXT, id_rows=LONG, sketch=BinaryType())


def _get_sketches_table(warehouse: FolderWarehouse) -> FolderTable:
    return warehouse.table("people_sketches", SKETCHES_SCHEMA)


def update_people_sketches(raw_df: DataFrame, warehouse: FolderWarehouse) -> None:
    """Merge the CNICs from the rows of new files into the stored sketches."""
    table = _get_sketches_table(warehouse)
    table.overwrite(merge_sketches(table.read().unionByName(people_sketches(raw_df))))


def count_people(warehouse: FolderWarehouse) -> DataFrame:
    """Return the count of rows with a CNIC and the approximate distinct count of people, per client and overall."""
    return estimate_distinct_people(_get_sketches_table(warehouse).read())
