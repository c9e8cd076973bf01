"""Tests for folder-backed, catalog and SQL database tables."""

import uuid
from datetime import date

import pytest
from pyspark.sql.types import StructType
from rosterdock.sources import folders, upserts
from rosterdock.sources.catalog import CatalogWarehouse
from tests.helpers import to_multiset, create_df, settings, stopping_at, values

PAIRS_SCHEMA = "upload_id long, name string"


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogWarehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "namespace")
    )


def create_pairs_table(warehouse, *batches):
    table = warehouse.table("pairs", StructType.fromDDL(PAIRS_SCHEMA))
    for rows in batches:
        table.append(create_df(warehouse.spark, rows, PAIRS_SCHEMA))
    return table


def test_replace_rewrites_only_matching_files_and_keeps_old_files(spark, warehouse):
    table = create_pairs_table(warehouse, [(1, "a")], [(2, "b")])
    snapshot_df = table.read()
    table.replace(create_df(spark, [(2,)], "upload_id long"))
    assert values(snapshot_df, "name") == ["a", "b"]
    assert values(spark.read.parquet(*table.unused_files()), "name") == ["b"]
    paths = table.paths()
    table.replace(create_df(spark, [(2,)], "upload_id long"))
    assert table.paths() == paths


@pytest.mark.parametrize(
    ("appends", "bound", "highest"),
    [
        ([[1, 2], [3, 3, None]], 3, 3),
        ([[9], [2]], 2, 9),
        ([[-4], [None]], None, -4),
        ([[5], []], None, 5),
    ],
)
def test_max_id_search_uses_last_file_as_lower_bound(
    spark, warehouse, monkeypatch, appends, bound, highest
):
    table = create_pairs_table(warehouse)
    bounds = []
    original_highest_in = folders.highest_in
    for ids in appends:
        table.append(
            create_df(
                spark, [(upload_id,) for upload_id in ids], PAIRS_SCHEMA
            ).coalesce(1)
        )
    monkeypatch.setattr(
        folders,
        "highest_in",
        lambda *args: bounds.append(args[-1]) or original_highest_in(*args),
    )
    assert (table.highest("upload_id"), table.highest("upload_id", at_least=20)) == (
        highest,
        20,
    )
    assert bounds == [bound, 20]


def test_delete_by_key_writes_range_partitioned_files(spark, warehouse):
    table = warehouse.table("pairs", StructType.fromDDL(PAIRS_SCHEMA), ["upload_id"])
    ids_df = spark.range(300).toDF("upload_id")
    table.append(ids_df.repartition(3))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(ids_df.filter("upload_id % 3 = 0"))
    keys_per_file = sorted(
        values(spark.read.parquet(file), "upload_id")
        for file in table.read().inputFiles()
    )
    assert len(keys_per_file) > 1 and [
        key for file_keys in keys_per_file for key in file_keys
    ] == [key for key in range(300) if key % 3]
    table.replace(ids_df)
    assert table.read().isEmpty()


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "CHANGES_BEFORE_TIDYING", 3)
    table, expected = (
        upserts.get_upsert_table(
            warehouse, "pairs", StructType.fromDDL(PAIRS_SCHEMA), ["upload_id"]
        ),
        [],
    )
    batches = [
        (range(30), range(30)),
        ([1, 2], [1, 1]),
        ([None], [None]),
        ([1, 3], [3]),
        ([None, 2], [2]),
        ([3], []),
    ]
    for name, (keys, inserted_keys) in zip("abcdef", batches):
        rows = [(key, name) for key in inserted_keys]
        table.replace(
            create_df(spark, [(key,) for key in keys], "upload_id long"),
            create_df(spark, rows, PAIRS_SCHEMA),
        )
        expected = [row for row in expected if row[0] not in keys] + rows
        assert to_multiset(table.read()) == to_multiset(expected)
    assert table.base.version() == 1 and len(table.changes.paths()) == 1
    assert to_multiset(
        table.read(create_df(spark, [(1,), (2,), (4,)], "upload_id long"))
    ) == to_multiset([(2, "e"), (4, "a")])


def test_lookup_may_skip_key_filter_when_keys_outnumber_rows(spark, warehouse):
    table = upserts.get_upsert_table(
        warehouse, "pairs", StructType.fromDDL(PAIRS_SCHEMA), ["upload_id"]
    )
    few_keys_df, many_keys_df = (
        create_df(spark, [(None,), (1,)] * repeats, "upload_id long")
        for repeats in (1, 2)
    )
    assert upserts.lookup_by_keys(table, many_keys_df, others_allowed=True).isEmpty()
    table.append(create_df(spark, [(None, "a"), (1, "b"), (2, "c")], PAIRS_SCHEMA))
    assert values(
        upserts.lookup_by_keys(table, many_keys_df, others_allowed=True), "name"
    ) == ["a", "b", "c"]
    assert values(
        upserts.lookup_by_keys(table, few_keys_df, others_allowed=True), "name"
    ) == ["a", "b"]
    assert values(upserts.lookup_by_keys(table, many_keys_df), "name") == ["a", "b"]


def test_interrupted_write_leaves_table_unchanged(spark, warehouse, monkeypatch):
    table = create_pairs_table(warehouse, [(1, "a")])
    with stopping_at(monkeypatch, "pairs"), pytest.raises(
        RuntimeError, match="stopped"
    ):
        table.overwrite(create_df(spark, [(2, "b")], PAIRS_SCHEMA))
    assert values(table.read(), "name") == ["a"]


def test_adopted_external_files_are_never_modified(spark, warehouse, inbox):
    history_path = str(inbox / "history 50%")
    create_df(spark, [(1, "a"), (2, "b")], PAIRS_SCHEMA).repartition(2).write.parquet(
        history_path
    )
    table = create_pairs_table(warehouse).adopt(history_path).adopt(history_path)
    table.replace(create_df(spark, [(1,)], "upload_id long"))
    assert values(table.read(), "name") == ["b"]
    assert values(spark.read.parquet(history_path), "name") == ["a", "b"]


def test_compaction_preserves_rows_and_reduces_file_count(warehouse):
    table = create_pairs_table(warehouse, [(2, "b")], [(1, "a")], [(1, "a")])
    table.compact()
    assert (
        values(table.read(), "name") == ["a", "a", "b"]
        and len(table.read().inputFiles()) == 1
    )
