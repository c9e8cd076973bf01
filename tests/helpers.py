"""Helpers for building test inputs and comparing results. All people and IDs in the tests are fictional."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterdock.model import STAGING
from rosterdock.sources.datasets import get_table_path
from rosterdock.sources.folders import FolderTable


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def employee(upload_id, row_no, **overrides):
    """Build a staged employee row from valid defaults and any ``overrides``."""
    defaults = {
        "client_code": "A",
        "emp_code": f"E{row_no}",
        "emp_name": "Name",
        "cnic": f"id-{row_no}",
    }
    return {
        "upload_id": upload_id,
        "row_no": row_no,
        "file_name": f"{upload_id}.xlsx",
        **defaults,
        **overrides,
    }


def staged(spark, *rows):
    return create_df(spark, rows, STAGING)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def values(df, *columns):
    """Collect ``columns`` as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def records(data_dir, name):
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write within the block, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def count_rows_on_disk(folder):
    """Count the rows in all Parquet files under ``folder``, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(monkeypatch, table_name):
    """Simulate a job failure after a table's data files are written but before they are committed."""
    original_publish = FolderTable._publish

    def publish_or_fail(table, *args):
        if table.root.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        original_publish(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "_publish", publish_or_fail)
        yield
