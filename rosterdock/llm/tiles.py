"""Helpers shared by both near-duplicate searches: comparing rows in bounded-size tiles and labeling clusters."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.frames import dedup_priority, with_group_aggregates
from rosterdock.operators.components import EDGES_PER_BATCH, connected_components
from rosterdock.session import materialize, get_shuffle_partitions

TileComparator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_TILES_PER_BATCH = 256


def _iter_tiles(
    keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one tile per run of equal ``keys`` in sorted batches, deduplicating each run by ``node`` while streaming."""
    buffer, prev_key = [], None
    for batch in filter(len, batches):
        row_keys = np.column_stack([batch[name].to_numpy() for name in (*keys, "node")])
        changed = row_keys != np.vstack(
            [~row_keys[0] if prev_key is None else prev_key, row_keys[:-1]]
        )
        prev_key = row_keys[-1]
        is_new = changed.any(axis=1)
        batch = batch if is_new.all() else batch.filter(is_new)
        run_starts = np.flatnonzero(changed[is_new, :-1].any(axis=1)).tolist()
        for run_idx, (start, end) in enumerate(pairwise([0, *run_starts, len(batch)])):
            if run_idx and buffer:
                yield pa.concat_batches(buffer)
                buffer = []
            if end > start:
                buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


def _compare_partition(
    keys: Sequence[str], compare: TileComparator, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(
        pa.concat_batches,
        batched(compare(_iter_tiles(keys, batches)), _TILES_PER_BATCH),
    )


def compare_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: TileComparator,
    result_schema: str,
    sort_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to a stream of tiles, which are rows grouped by the integer columns ``keys`` and ``sort_keys``.

    Tiles with equal ``keys`` arrive consecutively, ordered by ``sort_keys``. Tiles are small and numerous, so each
    task streams through its sorted partition instead of making one UDF call per tile.
    """
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    tile_keys = [*keys, *sort_keys]
    return partitioned_df.sortWithinPartitions(*tile_keys, "node").mapInArrow(
        partial(_compare_partition, tile_keys, compare), result_schema
    )


def replicate_to_tiles(df: DataFrame, num_strips: Column) -> DataFrame:
    """Replicate each row to the (``low``, ``high``) tiles that pair its ``strip`` with the first ``num_strips`` strips."""
    paired_df = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_strips - 1))
    )
    return paired_df.withColumns(
        {"low": F.least("strip", "partner"), "high": F.greatest("strip", "partner")}
    )


def merge_spanning_forests(forests: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in the ``node``-``root`` edges, ignoring self-loops."""
    edges = forests.select(F.col("node").alias("a"), F.col("root").alias("b")).filter(
        "a <> b"
    )
    # Larger partitions allow more local contraction, so coalesce to about one full batch of edges per task.
    return connected_components(edges.coalesce(edges.count() // EDGES_PER_BATCH + 1))


def with_components(
    df: DataFrame, components: DataFrame, *duplicate_aggs: Column
) -> DataFrame:
    """Add ``component_id``, ``kept`` and the per-digest aggregates ``duplicate_aggs`` to rows with a ``row_no``.

    Rows with the same ``digest`` are exact duplicates, and only the first of them is a graph node. Rows with a
    null digest are singletons.
    """
    nodes = df.join(components.withColumnRenamed("node", "row_no"), "row_no", "left")
    nodes = materialize(
        nodes.withColumn("alone", F.when(F.isnull("digest"), F.col("row_no")))
    )
    group_id = F.coalesce(F.max("component"), F.min("row_no")).alias("group")
    grouped_df = materialize(
        with_group_aggregates(
            nodes, ["digest", "alone"], [group_id, *duplicate_aggs], "row_no"
        ).drop("digest")
    )
    labeled_df = with_group_aggregates(
        grouped_df, ["group"], [F.min(dedup_priority()).alias("first")], "row_no"
    )
    return labeled_df.withColumns(
        {
            "component_id": F.col("first.id"),
            "kept": F.col("row_no") == F.col("first.row_no"),
        }
    )
