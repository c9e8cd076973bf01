"""Near-duplicate detection with circulant MinHash (Li and Li, "C-MinHash", 2022), verified on full shingle sets.

1. Compute each text's signature from two permutations and split it into LSH bands. Texts with identical shingle
   sets collapse into one node, and nodes that match on a band share a bucket.
2. Select the most central node of each bucket as its pivot. Buckets with the same pivot form a neighborhood, so
   every candidate pair is in some neighborhood, but each text is shuffled to only a few, however many bands match.
3. Split each neighborhood into blocks of bounded size ("strips"). A task computes exact similarities over a strip
   and its pivot, and returns a spanning forest instead of pairs. This resolves small neighborhoods and all texts
   similar to a pivot.
4. Find edges between the strips of large neighborhoods without comparing all strip pairs, using the exact prefix
   filter of Xiao et al. (PPJoin, 2008): similar sets share one of their rarest shingles. Only texts that pass the
   prefix and size filters and are not yet connected are compared, again in tiles of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.llm.arrays import (
    to_list_array,
    to_struct_array,
    chunks,
    hash_shingles,
    hash_words,
    label_components,
    sorted_unique_per_run,
    split_words,
)
from rosterdock.llm.frames import (
    make_chunked_udf,
    filter_kept_rows,
    materialize_with_row_no,
    row_key,
    text_or_empty,
    with_group_aggregates,
)
from rosterdock.llm.tiles import (
    compare_tiles,
    merge_spanning_forests,
    with_components,
    replicate_to_tiles,
)
from rosterdock.operators.groups import broadcast_if_small
from rosterdock.session import materialize, get_shuffle_partitions

_SHINGLES_AT_ONCE = 1024
_FREQUENT_SHINGLES = 1 << 20
_PIVOT_STRIP = -1
_FOREST = "node long, root long"


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = np.concatenate([[True], np.diff(shingles[order]) != 0])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order][
        is_shared
    ]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_AT_ONCE]))
        incidence = np.zeros((len(sets), _SHINGLES_AT_ONCE), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity threshold and LSH candidate generation settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability about (1 - s ** ``band_size``) ** ``bands``: by
    default 2 in a million at the threshold, and 5 in a billion at 0.8. Shingles are hashed to ``universe``
    positions for the signature only. A strip is limited to roughly ``strip_texts`` texts and ``strip_shingles``
    shingles.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    universe: int = 1 << 22
    seed: int = 0
    strip_texts: int = 128
    strip_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_size,
            self.strip_texts,
            self.strip_shingles,
        )
        if (
            not 0 < self.threshold <= 1
            or min(sizes) < 1
            or self.universe < self.bands * self.band_size
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a view whose row i holds the second permutation at i for each circular shift."""
        rng = np.random.default_rng(self.seed)
        num_shifts = self.bands * self.band_size
        initial, circulant = (
            np.arange(self.universe + padding, dtype=np.int32)
            for padding in (0, num_shifts - 1)
        )
        rng.shuffle(initial)
        rng.shuffle(circulant[: self.universe])
        circulant[self.universe :] = circulant[: num_shifts - 1]
        return initial, sliding_window_view(circulant, num_shifts)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words, counts = split_words(texts)
        return list(
            sorted_unique_per_run(
                *hash_shingles(hash_words(words), counts, self.shingle_words)
            )
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Element k is the set's minimum after applying the initial permutation, then the second one shifted by k.
        """
        initial, shifted = self.permutations
        positions = initial[shingles % np.uint64(self.universe)]
        min_hashes = np.full(shifted.shape[1], self.universe, np.int32)
        for start in range(0, len(positions), _SHINGLES_AT_ONCE):
            np.minimum(
                min_hashes,
                shifted[positions[start : start + _SHINGLES_AT_ONCE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        shape = (self.bands, self.band_size)
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        ) | np.uint64(1)
        signatures = np.array(
            [self.signature(shingles) + 1 for shingles in sets], np.uint64
        )
        buckets = (
            (signatures.reshape(-1, *shape) * multipliers).sum(axis=2).view(np.int64)
        )
        return to_struct_array(
            n_shingles=np.array(list(map(len, sets))),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=to_list_array(buckets.ravel(), np.full(len(sets), self.bands)),
        )

    def forest(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return a tile's spanning forest: each non-root ``node`` with the ``root`` of its component in the tile."""
        sets, (numerator, denominator) = self.shingle_sets(tile["text"]), self.ratio
        sizes = np.array(list(map(len, sets)))
        overlaps = _intersection_sizes(sets)
        is_match = denominator * overlaps >= numerator * (
            sizes[:, None] + sizes - overlaps
        )
        roots = label_components(len(sets), *np.nonzero(is_match))
        forest = pa.record_batch(
            {"node": tile["node"], "root": tile["node"].take(roots)}
        )
        return forest.filter(roots != np.arange(len(sets)))

    def forests_with_pivots(
        self, strips: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``forest`` of each strip combined with its pivot. Each pivot must precede its strips."""
        for strip in strips:
            if strip["strip"][0].as_py() == _PIVOT_STRIP:
                pivot = strip
            else:
                yield self.forest(pa.concat_batches([pivot, strip]))

    def shingle_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each ``shingle`` with its document frequency (``count``), per chunk of texts."""
        for batch in batches:
            for chunk in chunks(batch["text"]):
                shingles, counts = np.unique(
                    np.concatenate(self.shingle_sets(batch["text"][chunk])),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "count": counts}
                )

    def prefixes(
        self, frequent_shingles: np.ndarray, counts: np.ndarray, texts: pa.Array
    ) -> pa.ListArray:
        """Return each text's prefix: its rarest shingles, enough to include the first one shared with any match.

        ``frequent_shingles`` is sorted and aligned with ``counts``. All other shingles are treated as rarest, and
        ties are broken by hash.
        """
        numerator, denominator = self.ratio
        prefixes = []
        for shingles in (
            unsigned.view(np.int64) for unsigned in self.shingle_sets(texts)
        ):
            left, right = (
                np.searchsorted(frequent_shingles, shingles, side)
                for side in ("left", "right")
            )
            frequency = np.zeros(len(shingles), np.int64)
            frequency[right > left] = counts[left[right > left]]
            max_unmatched = len(shingles) * (denominator - numerator) // denominator
            prefixes.append(
                shingles[np.argsort(frequency, kind="stable")[: max_unmatched + 1]]
            )
        return to_list_array(np.concatenate(prefixes), list(map(len, prefixes)))

    def strips_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of strips needed by the rows matching ``condition``."""
        num_texts = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.least(
            num_texts,
            F.ceil(
                F.greatest(
                    num_texts / self.strip_texts, num_shingles / self.strip_shingles
                )
            ),
        )


def _build_pivot_neighborhoods(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return one row per ``pivot`` and ``node`` in its buckets, with the neighborhood's number of ``strips``."""
    nodes = sketches.groupBy("digest").agg(
        F.min("row_no").alias("node"), F.first("buckets").alias("buckets")
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    neighbor_count = (F.count("*") - 1).alias("company")
    collisions = with_group_aggregates(
        members,
        ["bucket"],
        [neighbor_count],
        "node",
        having=F.col("company") > 0,
        how="inner",
    )
    centrality = F.sum("company").over(Window.partitionBy("node"))
    scored = materialize(
        collisions.select("bucket", "node", centrality.alias("centrality"))
    )
    pivot = F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    assignments = (
        with_group_aggregates(scored, ["bucket"], [pivot], "node")
        .select("pivot", "node", "centrality")
        .distinct()
    )
    enriched = materialize(
        assignments.join(
            sketches.select(F.col("row_no").alias("node"), "key", "n_shingles"), "node"
        )
    )
    return materialize(
        with_group_aggregates(
            enriched,
            ["pivot"],
            [method.strips_for(F.lit(True)).alias("strips")],
            "node",
        )
    )


def _with_texts(placed: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    return texts.join(broadcast_if_small(placed.select("node", *columns)), "node")


def _find_pivot_edges(
    texts: DataFrame, neighborhoods: DataFrame, method: MinHash
) -> DataFrame:
    """Compare each strip with its pivot.

    Strips are assigned round-robin to a ``lane`` (a salt), so a pivot is replicated at most once per task.
    """
    is_pivot = F.col("node") == F.col("pivot")
    num_lanes = F.least("strips", F.lit(get_shuffle_partitions(texts.sparkSession)))
    assigned_lanes = F.when(is_pivot, F.sequence(F.lit(0), num_lanes - 1)).otherwise(
        F.array(F.col("strip") % num_lanes)
    )
    strip = F.when(is_pivot, _PIVOT_STRIP).otherwise(
        F.pmod(F.xxhash64("key"), "strips")
    )
    assignments = neighborhoods.withColumn("strip", strip).withColumn(
        "lane", F.explode(assigned_lanes)
    )
    strips = _with_texts(assignments, texts, "pivot", "lane", "strip")
    return materialize(
        compare_tiles(
            strips, ["pivot", "lane"], method.forests_with_pivots, _FOREST, ["strip"]
        )
    )


def _build_prefix_index(
    texts: DataFrame, nodes: DataFrame, total_shingles: int, method: MinHash
) -> DataFrame:
    """Explode ``nodes`` to one row per prefix ``shingle``.

    ``reach`` is the size of the largest set that can match if this is the first shared shingle. Sets of sizes m
    and n match if they share (m + n) * t / (1 + t) shingles, all of them at or after that position.
    """
    texts = texts.join(broadcast_if_small(nodes), "node")
    shingle_counts = texts.select("text").mapInArrow(
        method.shingle_counts, "shingle long, count long"
    )
    shingle_counts = shingle_counts.groupBy("shingle").agg(
        F.sum("count").alias("count")
    )
    # The frequency cutoff only affects performance: any ordering is correct as long as all texts use the same one.
    frequent_shingles = (
        shingle_counts.filter(F.col("count") > 1 + total_shingles // _FREQUENT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    prefix_udf = make_chunked_udf(
        partial(method.prefixes, *(c.to_numpy() for c in frequent_shingles.columns)),
        "array<long>",
    )
    numerator, denominator = method.ratio
    max_match_size = F.expr(
        f"(n_shingles - place) * {numerator + denominator} DIV {numerator} - n_shingles"
    )
    prefixed = texts.withColumn("prefix", prefix_udf(F.col("text")))
    return prefixed.select(
        *nodes.columns, F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("reach", max_match_size)


def _build_residual_neighborhoods(prefix_index: DataFrame) -> DataFrame:
    """Build neighborhoods covering every pair in ``prefix_index`` that could connect two components.

    A shingle's ``home`` is the component of the most central node containing it. Nodes that contain it but belong
    to another component are flagged ``stray``. Every covered pair includes such a node.
    """
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    is_stray = F.col("component") != F.col("home")
    home_component = F.max(F.struct("centrality", "component"))["component"].alias(
        "home"
    )
    aggregates = [
        home_component,
        F.min(size).alias("smallest"),
        F.max(max_match_size).alias("widest"),
    ]
    spans_components = F.min("component") != F.max("component")
    candidates = with_group_aggregates(
        materialize(prefix_index),
        ["shingle"],
        aggregates,
        "node",
        having=spans_components,
        how="inner",
    )
    candidates = materialize(
        candidates.filter(
            (max_match_size >= F.col("smallest")) & (size <= F.col("widest"))
        )
    )

    def aggregate_strays(
        agg_func: Callable[[Column], Column], value: Column, name: str
    ) -> Column:
        return agg_func(F.when(is_stray, value)).alias(name)

    aggregates = [
        aggregate_strays(F.min, F.col("node"), "pivot"),
        aggregate_strays(F.min, size, "low"),
        aggregate_strays(F.max, max_match_size, "high"),
    ]
    return (
        with_group_aggregates(
            candidates,
            ["shingle"],
            aggregates,
            "node",
            having=spans_components,
            how="inner",
        )
        .filter(is_stray | (max_match_size >= F.col("low")) & (size <= F.col("high")))
        .groupBy("pivot", "node", "n_shingles")
        .agg(F.bool_or(is_stray).alias("stray"))
    )


def _find_residual_edges(
    texts: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Compare each strip of ``stray`` nodes with every other strip in its neighborhood."""
    strip_counts = [
        method.strips_for(F.col("stray")).alias("open"),
        method.strips_for(~F.col("stray")).alias("settled"),
    ]
    with_counts = with_group_aggregates(
        materialize(members),
        ["pivot"],
        strip_counts,
        "node",
        having=F.col("open") > 0,
        how="inner",
    )
    node_hash = F.xxhash64("node")
    strip = F.when(F.col("stray"), F.pmod(node_hash, "open")).otherwise(
        F.col("open") + F.pmod(node_hash, "settled")
    )
    num_paired_strips = F.col("open") + F.when(
        F.col("stray"), F.col("settled")
    ).otherwise(0)
    assignments = replicate_to_tiles(
        materialize(with_counts.withColumn("strip", strip)), num_paired_strips
    )
    tile_keys = ["pivot", "low", "high"]
    return materialize(
        compare_tiles(
            _with_texts(assignments, texts, *tile_keys),
            tile_keys,
            partial(map, method.forest),
            _FOREST,
        )
    )


def _mark_duplicates(
    documents: DataFrame, method: MinHash, id_column: str, text_column: str
) -> DataFrame:
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    sketch_udf = make_chunked_udf(
        method.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches = materialize_with_row_no(
        texts.select("key", sketch_udf(F.col("text")).alias("sketch")).select(
            "key", "sketch.*"
        )
    )

    neighborhoods = _build_pivot_neighborhoods(
        sketches.filter("n_shingles > 0"), method
    )
    candidate_keys = broadcast_if_small(
        materialize(neighborhoods.select("key", "node").distinct())
    )
    candidates = materialize(texts.join(candidate_keys, "key").select("node", "text"))
    forests = _find_pivot_edges(candidates, neighborhoods, method)
    multi_strip_nodes = (
        neighborhoods.filter("strips > 1")
        .select("node", "n_shingles", "centrality")
        .distinct()
    )
    if total_shingles := multi_strip_nodes.agg(F.sum("n_shingles")).first()[0]:
        multi_strip_nodes = multi_strip_nodes.join(
            merge_spanning_forests(forests), "node", "left"
        )
        multi_strip_nodes = materialize(
            multi_strip_nodes.withColumn("component", F.coalesce("component", "node"))
        )
        members = _build_residual_neighborhoods(
            _build_prefix_index(candidates, multi_strip_nodes, total_shingles, method)
        )
        forests = forests.union(_find_residual_edges(candidates, members, method))

    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")
    rows = sketches.select(
        "key", F.col("key.id").alias("id"), "row_no", "n_shingles", digest
    )
    return with_components(rows, merge_spanning_forests(forests))


def find_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle, and long texts are never truncated. A null or blank text matches nothing, so it is always kept.
    Exactly one row per connected component is kept: the one with the smallest id (nulls last), and only one copy
    if that row is duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    marked = _mark_duplicates(documents, method, id_column, text_column)
    return marked.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_rows(
        documents,
        row_key(id_column, text_column),
        _mark_duplicates(documents, method, id_column, text_column),
    )
