"""Find near-duplicate embeddings with a subspace pigeonhole join, which has no false negatives.

Unit vectors with a cosine similarity of at least c lie within a squared distance of 2 - 2c. A random rotation spreads
that distance evenly, and the coordinates are split into blocks: at least one block then stays within its proportional
share of it. Each block is range-joined on a grid under that bound. A vector is replicated to every cell within half
the radius, so both vectors of a close pair reach the cell containing their midpoint. A pair is counted only in that
cell of its first matching block, where it is verified by exact cosine similarity. Tasks therefore count each edge
once without emitting an edge list, and return only counts and spanning forests.

The range joins run on quantized codes of one byte per rotated coordinate. Clipping only shortens distances and the
bound is widened by the rounding error, so no pair is lost and all tasks agree on where a pair is counted. A full
vector is shuffled only to tiles where its code has a candidate that also passes the distance check over all blocks.

Identical vectors are deduplicated before the join, and a skewed cell is split into strips that are compared pairwise
in tiles. Each tile is swept along one coordinate. The grid gets finer as a label grows, which keeps cells small but
increases replication: per block, about two cells per code for thousands of vectors, and several for millions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rosterdock.llm.arrays import (
    get_string_bytes,
    get_lengths,
    label_components,
    lengths_to_offsets,
    positions_in_runs,
)
from rosterdock.llm.frames import (
    make_chunked_udf,
    literal_name_col,
    materialize_with_row_no,
    with_group_aggregates,
)
from rosterdock.llm.tiles import (
    compare_tiles,
    merge_spanning_forests,
    with_components,
    replicate_to_tiles,
)
from rosterdock.operators.groups import broadcast_if_small
from rosterdock.session import materialize, ensure_min_parallelism

# Quantization saturates at three standard deviations of a coordinate.
_LARGEST_CODE, _CODED_DEVIATIONS = 127, 3
_ROUNDING_TOLERANCE = 0.01
# Cells are four radii wide. Once the grid uses all of a block's coordinates, they narrow to one radius in steps.
_CELL_RADII, _NARROWING_STEPS = 4, 8
_VECTORS_PER_BATCH = 512
_STRIP_COMPONENTS = 1 << 20
_MIN_STRIPS = 24
_SWEEP_ROWS, _SWEEP_COLUMNS = 128, 1024
_CELL_KEY = ["space", "block", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]
_TILE_ASSIGNMENT_COLUMNS = ["node", "strip", *_TILE_KEY]
_CELL_ASSIGNMENT_SCHEMA = "node long, space long, depth long, per_strip long, code binary, block long, cell long"


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _unpack_codes(batch: pa.RecordBatch, *shape: int) -> np.ndarray:
    return (
        get_string_bytes(batch["code"]).view(np.int8).reshape(shape).astype(np.float64)
    )


def _quantization_scale(dim: np.ndarray | int) -> np.ndarray:
    """Return the scale factor applied to a rotated unit vector before it is rounded to int8 codes."""
    return _LARGEST_CODE * np.maximum(np.sqrt(dim) / _CODED_DEVIATIONS, 1)


def _within_distance(
    a: np.ndarray, b: np.ndarray, max_squared_distance: float
) -> np.ndarray:
    """Return a pairwise mask of the rows of ``a`` and ``b`` that are within ``max_squared_distance``."""
    return (
        2 * a @ b.T - (b * b).sum(axis=1)
        >= (a * a).sum(axis=1, keepdims=True) - max_squared_distance
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _sweep_candidates(
    values: np.ndarray, is_left: np.ndarray, is_right: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of left and right indices, covering each pair of values within ``radius`` once."""
    order = np.argsort(values)
    left_indices = order[is_left[order]]
    right_indices = order[is_right[order]]
    right_values = values[right_indices]
    for start in range(0, len(left_indices), _SWEEP_ROWS):
        left = left_indices[start : start + _SWEEP_ROWS]
        in_range = right_indices[
            slice(
                *np.searchsorted(
                    right_values,
                    [values[left[0]] - radius, values[left[-1]] + radius + 1],
                )
            )
        ]
        yield from (
            (left, in_range[i : i + _SWEEP_COLUMNS])
            for i in range(0, len(in_range), _SWEEP_COLUMNS)
        )


@dataclass(frozen=True)
class PigeonholeJoin:
    """Similarity threshold and partitioning settings for the join. Only ``threshold`` affects the result.

    A block has ``block_size`` coordinates; raise it for vectors with many hundreds of dimensions. The grid uses one
    more coordinate each time a label's vector count doubles, and then narrower cells. A strip is limited to about
    ``strip_vectors`` vectors and about a million vector elements.
    """

    threshold: float = 0.98
    block_size: int = 8
    strip_vectors: int = 1 << 14
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold <= 1
            or min(self.block_size, self.strip_vectors) < 1
        ):
            raise ValueError(f"impossible settings: {self}")

    @cached_property
    def _rotations(self) -> dict[int, np.ndarray]:
        return {}

    def _padded(self, dim: np.ndarray | int) -> np.ndarray | int:
        return -(-dim // self.block_size) * self.block_size

    def _rotation(self, dim: int) -> np.ndarray:
        if dim not in self._rotations:
            gaussian = np.random.default_rng(self.seed).standard_normal(
                (self._padded(dim), dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).T
        return self._rotations[dim]

    def _radius(self, num_blocks: np.ndarray | int) -> np.ndarray:
        """Return the per-block search radius in quantized coordinates, allowing for rounding error."""
        exact_radius = _quantization_scale(num_blocks * self.block_size) * np.sqrt(
            (2 - 2 * self.threshold) / num_blocks
        )
        return np.ceil(exact_radius + math.sqrt(self.block_size) + _ROUNDING_TOLERANCE)

    def _width(self, radius: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        steps = np.maximum(depth - self.block_size, 0)
        return (
            radius
            * (_CELL_RADII * _NARROWING_STEPS - (_CELL_RADII - 1) * steps)
            // _NARROWING_STEPS
            + 1
        )

    def _cell(self, grid_indices: np.ndarray) -> np.ndarray:
        """Hash each row of grid indices to a cell id."""
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 63, size=self.block_size) | 1
        )
        return grid_indices.astype(np.int64) @ multipliers[: grid_indices.shape[1]]

    def encode(self, vectors: pa.Array) -> pa.BinaryArray:
        """Normalize each vector, rotate it into a whole number of blocks and quantize it to int8."""
        dims = get_lengths(vectors)
        offsets = lengths_to_offsets(self._padded(dims)).astype(np.int32)
        codes = np.empty(offsets[-1], np.int8)
        for dim in np.unique(dims).tolist():
            matrix = _rescale_vectors(_to_matrix(vectors.filter(dims == dim)))
            rotated = (
                matrix
                / np.linalg.norm(matrix, axis=1, keepdims=True)
                @ self._rotation(dim)
            )
            quantized = np.rint(_quantization_scale(rotated.shape[1]) * rotated).clip(
                -_LARGEST_CODE, _LARGEST_CODE
            )
            codes[offsets[:-1][dims == dim, None] + np.arange(rotated.shape[1])] = (
                quantized
            )
        return pa.Array.from_buffers(
            pa.binary(),
            len(vectors),
            [None, pa.py_buffer(offsets), pa.py_buffer(codes)],
        )

    def _cells_near(self, nodes: pa.RecordBatch) -> pa.RecordBatch:
        num_blocks = get_lengths(nodes["code"]) // self.block_size
        node_idx = np.repeat(np.arange(len(nodes)), num_blocks)
        points = _unpack_codes(nodes, -1, self.block_size)
        radius = self._radius(num_blocks)[node_idx]
        depth = nodes["depth"].to_numpy()[node_idx]
        width = self._width(radius, depth)
        grid_indices, cell_offsets = np.divmod(points, width[:, None])
        grid_indices[np.arange(self.block_size) >= depth[:, None]] = 0

        point_idx, sq_budget = np.arange(len(points)), (radius / 2) ** 2
        for axis in range(min(depth.max(), self.block_size)):
            lower_dist = cell_offsets[point_idx, axis]
            upper_dist = width[point_idx] - cell_offsets[point_idx, axis]
            remaining_budget = sq_budget - np.minimum(lower_dist, upper_dist) ** 2
            crosses_boundary = (remaining_budget >= 0) & (axis < depth[point_idx])
            neighbours = grid_indices[crosses_boundary]
            neighbours[:, axis] += np.where(lower_dist < upper_dist, -1, 1)[
                crosses_boundary
            ]
            grid_indices, point_idx = np.vstack([grid_indices, neighbours]), np.append(
                point_idx, point_idx[crosses_boundary]
            )
            sq_budget = np.append(sq_budget, remaining_budget[crosses_boundary])
        columns = {
            name: nodes[name].take(node_idx[point_idx])
            for name in ("node", "space", "depth", "per_strip", "code")
        }
        return pa.record_batch(
            {
                **columns,
                "block": positions_in_runs(num_blocks)[point_idx],
                "cell": self._cell(grid_indices),
            }
        )

    def cells(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per vector, block and grid cell within half the radius."""
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                yield self._cells_near(batch[start : start + _VECTORS_PER_BATCH])

    def _candidates(
        self, tile: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range-join a tile in bounded batches, yielding left rows, right rows and a mask of pairs counted here."""
        block, cell, depth, low, high = (
            tile[name][0].as_py() for name in ("block", "cell", "depth", "low", "high")
        )
        points = _unpack_codes(tile, len(tile), -1, self.block_size)
        strips = tile["strip"].to_numpy()
        radius = self._radius(points.shape[1])

        def within_radius(
            left: np.ndarray, right: np.ndarray, block_idx: int
        ) -> np.ndarray:
            return _within_distance(
                points[left, block_idx], points[right, block_idx], radius**2
            )

        for left, right in _sweep_candidates(
            points[:, block, -1], strips == low, strips == high, radius
        ):
            pair_mask = within_radius(left, right, block)
            if low == high:
                pair_mask &= left[:, None] < right
            for earlier_block in range(block + 1):
                rows = pair_mask.any(axis=1)
                columns = pair_mask.any(axis=0)
                left, right, pair_mask = (
                    left[rows],
                    right[columns],
                    pair_mask[rows][:, columns],
                )
                if earlier_block == block or not pair_mask.size:
                    break
                pair_mask &= ~within_radius(left, right, earlier_block)
            if pair_mask.size:
                rows, columns = np.nonzero(pair_mask)
                midpoints = (
                    points[left[rows], block, :depth]
                    + points[right[columns], block, :depth]
                ) / 2
                pair_mask[rows, columns] = (
                    self._cell(midpoints // self._width(radius, depth)) == cell
                )
                yield left, right, pair_mask

    def suspects(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return the tile's rows with a candidate whose full code is within the combined bound of all blocks."""
        codes = _unpack_codes(tile, len(tile), -1)
        has_candidate = np.zeros(len(tile), bool)
        num_blocks = codes.shape[1] // self.block_size
        for left, right, pair_mask in self._candidates(tile):
            is_close = pair_mask & _within_distance(
                codes[left], codes[right], num_blocks * self._radius(num_blocks) ** 2
            )
            has_candidate[left] |= is_close.any(axis=1)
            has_candidate[right] |= is_close.any(axis=0)
        return tile.select(_TILE_ASSIGNMENT_COLUMNS).filter(has_candidate)

    def links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return each matched ``node`` with its component ``root`` in this tile and its number of matching vectors."""
        copies = tile["copies"].to_numpy()
        counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, pair_mask in self._candidates(tile):
            a, b = (
                _rescale_vectors(_to_matrix(tile["vector"].take(side)))
                for side in (left, right)
            )
            cosines = (
                a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
            )
            is_match = pair_mask & (cosines >= self.threshold)
            counts[left] += is_match @ copies[right]
            counts[right] += copies[left] @ is_match
            rows, columns = np.nonzero(is_match)
            roots = label_components(
                len(tile), roots[left[rows]], roots[right[columns]]
            )[roots]
        result = pa.record_batch(
            {"node": tile["node"], "root": tile["node"].take(roots), "links": counts}
        )
        return result.filter(counts > 0)


def _similarity_join(nodes: DataFrame, method: PigeonholeJoin) -> DataFrame:
    """Self-join distinct vectors and return per-tile matches. A ``space`` groups vectors by label and dimension."""
    # Split even a small table finely enough that a dense cluster is spread across many tasks.
    max_strip_size = min(
        method.strip_vectors, max(nodes.count() // _MIN_STRIPS, _SWEEP_ROWS)
    )
    per_strip = F.least(
        F.lit(max_strip_size), F.ceil(_STRIP_COMPONENTS / F.col("length"))
    )
    doublings = F.ceil(F.log2(1.5 * F.count("*") / per_strip))
    depth = F.least(
        F.greatest(doublings, F.lit(1)), F.lit(method.block_size + _NARROWING_STEPS)
    )
    space_aggs = [
        F.min("node").alias("space"),
        depth.alias("depth"),
        per_strip.alias("per_strip"),
    ]
    nodes = with_group_aggregates(
        nodes.withColumn("length", F.size("vector")),
        ["label", "length"],
        space_aggs,
        "node",
        few=True,
    )
    code = make_chunked_udf(method.encode, "binary")(F.col("vector"))
    nodes = materialize(nodes.drop("label", "length").withColumn("code", code))

    cell_assignments = ensure_min_parallelism(
        nodes.drop("vector", "copies")
    ).mapInArrow(method.cells, _CELL_ASSIGNMENT_SCHEMA)
    num_strips = F.ceil(F.count("*") / F.min("per_strip")).alias("strips")
    with_strip_counts = with_group_aggregates(
        cell_assignments,
        _CELL_KEY,
        [num_strips],
        "node",
        having=F.col("strips") > 1,
        few=True,
    ).fillna(1, "strips")
    tiles = replicate_to_tiles(
        with_strip_counts.withColumn("strip", F.pmod(F.xxhash64("node"), "strips")),
        F.col("strips"),
    )
    candidate_schema = ", ".join(f"{name} long" for name in _TILE_ASSIGNMENT_COLUMNS)
    candidates = compare_tiles(
        tiles.select(*_TILE_ASSIGNMENT_COLUMNS, "depth", "code"),
        _TILE_KEY,
        partial(map, method.suspects),
        candidate_schema,
    )

    candidate_vectors = nodes.drop("space", "per_strip").join(
        broadcast_if_small(materialize(candidates)), "node"
    )
    return materialize(
        compare_tiles(
            candidate_vectors,
            _TILE_KEY,
            partial(map, method.links),
            "node long, root long, links long",
        )
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Keep the first row per ``digest`` as a ``node``, with the group's row count as ``copies``."""
    digest_aggs = [F.min("row_no").alias("first"), F.count("*").alias("copies")]
    with_counts = with_group_aggregates(
        df, ["digest"], digest_aggs, "row_no", having=F.col("copies") > 1, few=True
    )
    deduplicated = with_counts.filter(
        F.coalesce("first", "row_no") == F.col("row_no")
    ).fillna(1, "copies")
    return deduplicated.select(
        F.col("row_no").alias("node"), "copies", "label", "vector"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    method: PigeonholeJoin = PigeonholeJoin(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, match count ``n_links``, ``component_id`` (smallest id in its component) and ``kept``.

    Two rows match if they have the same label and dimension, and their double-precision cosine similarity reaches
    the threshold. Without a ``label_column`` all rows are compared. A row matches nothing if its label is null, or
    its vector is null, empty or zero or has a null or non-finite element. Exact duplicates match each other.
    Exactly one row per connected component is kept: the one with the smallest id, nulls last. Other columns are
    ignored, and an empty input gives an empty result.
    """
    is_float32 = (
        getattr(
            embeddings.select(literal_name_col(vector_column)).schema[0].dataType,
            "elementType",
            None,
        )
        == FloatType()
    )
    vector = literal_name_col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    label = literal_name_col(label_column) if label_column else F.lit(0)
    is_valid = (
        F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
        & label.isNotNull()
    )
    rows = embeddings.select(
        literal_name_col(id_column).alias("id"),
        label.alias("label"),
        F.when(is_valid, vector).alias("vector"),
    )
    digest_parts = (
        F.xxhash64(F.lit(seed), "label", "vector").alias(f"half_{seed}")
        for seed in range(2)
    )
    rows = materialize_with_row_no(
        rows.withColumn(
            "digest", F.when(F.isnotnull("vector"), F.struct(*digest_parts))
        )
    )
    matches = _similarity_join(
        materialize(_deduplicate_vectors(rows.filter("digest IS NOT NULL"))), method
    )

    match_counts = matches.groupBy(F.col("node").alias("row_no")).agg(
        F.sum("links").alias("links")
    )
    n_links = (F.coalesce(F.max("links"), F.lit(0)) + F.count("*") - 1).alias("n_links")
    with_counts = rows.select("id", "row_no", "digest").join(
        match_counts, "row_no", "left"
    )
    result = with_components(with_counts, merge_spanning_forests(matches), n_links)
    return result.select(
        F.col("id").alias(id_column), "n_links", "component_id", "kept"
    )
