import math

import numpy as np
import pytest

from rosterdock.llm.embedding_dedup import PigeonholeJoin, find_near_duplicate_vectors
from rosterdock.llm.queries import near_vectors
from rosterdock.operators import groups
from tests.helpers import to_multiset, create_df, records, settings
from tests.llm.corpora import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while (
        component_ids
        != (component_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
    ).any():
        pass
    return zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
        (component_ids == ids).tolist(),
    )


def generate_clustered_vectors(dimensions, spread):
    """Generate clusters with pairwise similarities both above and below the threshold.

    One cluster holds a third of the rows, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))[
        np.maximum(rng.integers(-20, 40, 900), 0)
    ]
    vectors = (
        centroids
        + rng.normal(size=centroids.shape) * rng.uniform(0.3, 1.5, (900, 1)) * spread
    )
    vectors = np.vstack([vectors * rng.uniform(0.1, 9, (900, 1)), *[vectors[:20]] * 3])
    return [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    ("length", "spread", "method"),
    [
        (64, 0.14, PigeonholeJoin()),
        (64, 0.14, PigeonholeJoin(strip_vectors=48)),
        (10, 0.3, PigeonholeJoin(threshold=0.9, block_size=4, strip_vectors=40)),
        (4, 0.1, PigeonholeJoin(threshold=0.999, block_size=2, strip_vectors=2)),
        (3, 0.1, PigeonholeJoin(strip_vectors=30)),
    ],
)
def test_counts_each_similar_pair_once(spark, length, spread, method):
    rows = generate_clustered_vectors(length, spread)
    result_df = find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(3), method
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_dedup(rows, method.threshold)
    )


def generate_threshold_pairs(base_vectors):
    """Pair each base vector with one whose cosine similarity is alternately just above or just below 0.98."""
    unit_vectors = base_vectors / np.linalg.norm(base_vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(1).normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    cosines = 0.98 + 1e-10 * (-1) ** np.arange(len(unit_vectors))[:, None]
    neighbors = cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(np.vstack([unit_vectors, neighbors]))
    ]


def test_rounding_and_clipping_preserve_pairs_at_threshold(spark):
    method = PigeonholeJoin(strip_vectors=64)
    rotated_axes = method._rotation(64).T
    rows = generate_threshold_pairs(
        np.vstack([np.random.default_rng(2).normal(size=(1000, 64)), rotated_axes])
    )
    expected = list(brute_force_dedup(rows))
    assert sum(n_links for _, n_links, _, _ in expected) == len(rows) // 2
    assert to_multiset(
        find_near_duplicate_vectors(create_df(spark, rows, EMBEDDINGS_SCHEMA), method)
    ) == to_multiset(expected)


def test_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", -1)
    rows = generate_clustered_vectors(64, 0.14)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(
            find_near_duplicate_vectors(create_df(spark, rows, EMBEDDINGS_SCHEMA))
        ) == to_multiset(brute_force_dedup(rows))


def test_near_vectors_query_matches_brute_force(spark, data_dir):
    rows = [tuple(row.values()) for row in records(data_dir, "embeddings")]
    assert to_multiset(near_vectors(spark, data_dir)) == to_multiset(
        brute_force_dedup(rows)
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
    ]
    rows += [(7, [1.0] * 1000, 1), (8, [1.0] * 999 + [2.0], 1)]
    duplicates = [
        (5, 3, 5, True),
        (5, 3, 5, False),
        (None, 3, 5, False),
        (6, 3, 5, False),
    ]
    duplicates += [(7, 1, 7, True), (8, 1, 7, False)]
    assert to_multiset(
        find_near_duplicate_vectors(
            with_clashing_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
        )
    ) == to_multiset(singletons + duplicates)


def test_compares_all_rows_without_label_column(spark):
    df = create_df(
        spark, [(1, [3.0, 4.0], 1), (2, [3.0, 4.1], None)], EMBEDDINGS_SCHEMA
    )
    assert to_multiset(
        find_near_duplicate_vectors(df, label_column=None)
    ) == to_multiset([(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
