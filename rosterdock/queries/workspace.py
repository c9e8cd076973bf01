"""Scratch tables, input loaders and settings shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.plans.members import MemberTables
from rosterdock.session import new_scratch_path, ensure_min_parallelism
from rosterdock.sources.datasets import load, get_table_path
from rosterdock.sources.folders import FolderWarehouse
from rosterdock.sources.store import UploadStore

SEED = 42


def create_warehouse(spark: SparkSession) -> FolderWarehouse:
    """Create an empty warehouse in the shared folder."""
    return FolderWarehouse(spark, new_scratch_path(spark, "tables"))


def create_store(spark: SparkSession, data_dir: str, **seed_tables: str) -> UploadStore:
    """Create a store, seeding each table in ``seed_tables`` from the given input table without copying data."""
    store = UploadStore(create_warehouse(spark))
    for table_name, source_name in seed_tables.items():
        getattr(store, table_name).adopt(get_table_path(data_dir, source_name))
    return store


def create_member_tables(spark: SparkSession, data_dir: str) -> MemberTables:
    """Create member tables seeded from ``insured_members``."""
    tables = MemberTables(create_warehouse(spark))
    tables.members.adopt(get_table_path(data_dir, "insured_members"))
    return tables


def workbooks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of workbooks, repartitioning if needed to parallelize decoding."""
    return ensure_min_parallelism(load(spark, data_dir, name), "file_id")


def load_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``employee_rows``, repartitioning if needed to parallelize expensive per-row work such as date parsing."""
    return ensure_min_parallelism(
        load(spark, data_dir, "employee_rows"), "file_id", "row_no"
    )
