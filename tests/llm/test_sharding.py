import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterdock.llm.queries import document_shards
from rosterdock.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import to_multiset, records, settings


def compute_shard_move_fractions(spark, old_shards, new_shards):
    key = F.col("id")
    counts_df = (
        spark.range(40_000)
        .groupBy(shard_for_key(key, old_shards), shard_for_key(key, new_shards))
        .count()
    )
    return {
        (old, new): row_count / 40_000 for old, new, row_count in counts_df.collect()
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_moves_proportional_fraction_to_new_shard_only(spark):
    moved_fractions = {
        move: fraction
        for move, fraction in compute_shard_move_fractions(spark, 16, 17).items()
        if move[0] != move[1]
    }
    assert {new for _, new in moved_fractions} == {16}
    assert sum(moved_fractions.values()) == pytest.approx(1 / 17, rel=0.1)


def test_shard_sizes_follow_weights_and_removing_shard_moves_only_its_rows(spark):
    move_fractions = compute_shard_move_fractions(spark, [1, 2, 3, 4], [1, 0, 3, 4])
    shard_fractions = [
        sum(fraction for (old, _), fraction in move_fractions.items() if old == shard)
        for shard in range(4)
    ]
    assert shard_fractions == pytest.approx([0.1, 0.2, 0.3, 0.4], abs=0.01)
    assert all(new != 1 and old in (new, 1) for old, new in move_fractions)


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), shards)


def test_assignment_is_independent_of_partitioning_and_key_width(spark):
    expected = to_multiset(assign_shards(spark.range(3000), 5, key_column="id"))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        int_key_df = spark.range(3000).select(F.col("id").cast("int")).repartition(7)
        assert to_multiset(assign_shards(int_key_df, 5, key_column="id")) == expected


def test_slot_assignment_for_skewed_key_is_spread_across_tasks(spark):
    skewed_df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_rows = (
            assign_shards(skewed_df, 4)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len({row.shard for row in assigned_rows if row.doc_id is None}) == 1
    assert max(Counter(row.task for row in assigned_rows).values()) < 15_000
    assert_contiguous_slots(assigned_rows)


def test_document_shards_query(spark, data_dir):
    rows = document_shards(spark, data_dir).collect()
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in records(data_dir, "documents")
    }
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (key, len(text) + 1, zlib.crc32(text)) for key, text in contents.items()
    )
    assert {row.shard for row in rows} == set(range(16)) and all(
        row.grown_shard in (row.shard, 16) for row in rows
    )
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_sharded_and_written(spark, odd_documents, tmp_path):
    write_shards(assign_shards(odd_documents, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        odd_documents.drop("shard", "slot")
    )
    rows = written_df.collect()
    assert set(
        Counter(
            doc_id for doc_id, _ in {(row.doc_id, row.shard) for row in rows}
        ).values()
    ) == {1}
    assert_contiguous_slots(rows)


def test_empty_input(no_documents):
    assert assign_shards(no_documents, 4).collect() == []
