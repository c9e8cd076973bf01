import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterdock.llm import minhash
from rosterdock.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from rosterdock.llm.queries import near_copies
from tests.helpers import to_multiset, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_prose,
    split_words,
)


def get_shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [get_shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    roots = list(range(len(rows)))
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if roots[a] != roots[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    ]


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_near_copies_query_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]
    assert to_multiset(near_copies(spark, data_dir)) == to_multiset(
        brute_force_dedup(rows)
    )


def test_signature_uses_circular_shifts_of_second_permutation():
    method = MinHash(bands=4, band_size=3, universe=64)
    initial, shifted = method.permutations
    second = shifted[:, 0]
    assert sorted(initial) == sorted(second) == list(range(64))
    items = np.array([3, 17, 40, 63], np.uint64)
    assert list(method.signature(items)) == [
        min(second[(initial[items] + k) % 64]) for k in range(12)
    ]


def test_signatures_estimate_jaccard_similarity():
    method = MinHash(bands=400, band_size=5)
    a, b = map(
        method.signature,
        method.shingle_sets(
            pa.array([numbered_words(0, 3004), numbered_words(1000, 4004)])
        ),
    )
    assert (a == b).mean() == pytest.approx(0.5, abs=0.04)


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    at_threshold = [(1, numbered_words(0, 304)), (2, numbered_words(0, 404))]
    below_threshold = [(3, numbered_words(1000, 1303)), (4, numbered_words(1000, 1404))]
    chain = [
        (50 - step, numbered_words(2000 + 10 * step, 2104 + 10 * step))
        for step in range(30)
    ]
    result_df = find_near_duplicates(
        documents(spark, at_threshold + below_threshold + chain)
    )
    assert Counter(row.component_id for row in result_df.collect()) == {
        1: 2,
        3: 1,
        4: 1,
        21: 30,
    }


def test_finds_matches_across_strips_of_oversized_bucket(spark):
    original = generate_prose(1, 200)
    variants = [replace_random_words(original, seed, 7) for seed in range(12)]
    texts = [replace_random_words(original, seed, seed % 9) for seed in range(100, 190)]
    texts += [
        replace_random_words(variants[seed % 12], seed, seed % 5)
        for seed in range(200, 250)
    ]
    texts += [
        f"{original} {generate_prose(seed, 10 * (seed % 20))}"
        for seed in range(300, 330)
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows).repartition(4), MinHash(strip_texts=8)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows))


def test_outlier_finds_its_only_match_among_texts_connected_to_pivot(spark):
    original = generate_prose(1, 200)
    variants = [replace_random_words(original, seed, 4) for seed in range(40)]
    second_order_variants = [
        replace_random_words(variant, 100 + seed, 4)
        for seed, variant in enumerate(variants)
    ]
    rows = list(enumerate([original, *variants, *second_order_variants]))
    # With universe=1 all texts hash to the same bucket, so candidate pairs can only come from the tiles.
    single_bucket_method = MinHash(bands=1, band_size=1, universe=1, strip_texts=8)
    for ordered_rows in (rows, rows[::-1]):
        assert to_multiset(
            find_near_duplicates(documents(spark, ordered_rows), single_bucket_method)
        ) == to_multiset(brute_force_dedup(rows))


@pytest.fixture
def placements(monkeypatch):
    """Record how many texts are assigned to the pivot strips, then how many to the outlier tiles."""
    counts = []
    original_with_texts = minhash._with_texts

    def spy_with_texts(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_with_texts(assignments_df, *args)

    monkeypatch.setattr(minhash, "_with_texts", spy_with_texts)
    return counts


def generate_near_duplicates(num_rows, lengths):
    """Yield near-duplicates of two similar texts.

    Random words are replaced by runs of common words, with run lengths sampled from ``lengths``.
    """
    rng = random.Random(0)
    originals = (
        generate_prose(1, 150),
        replace_random_words(generate_prose(1, 150), 0, 7),
    )
    for doc_id in range(num_rows):
        words = originals[doc_id % 2].split()
        for position in rng.sample(range(140), doc_id % 7):
            words[position : position + 1] = rng.choices(
                "abcdefgh", k=rng.choice(lengths)
            )
        yield doc_id, " ".join(words)


@pytest.mark.parametrize("listed", [1, 1 << 20])
def test_prefix_filter_preserves_matches_for_any_frequent_shingle_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(minhash, "_FREQUENT_SHINGLES", listed)
    rows = list(generate_near_duplicates(300, lengths=[0, 1, 1, 9]))
    single_bucket_method = MinHash(bands=1, band_size=1, universe=1, strip_texts=20)
    assert to_multiset(
        find_near_duplicates(documents(spark, rows), single_bucket_method)
    ) == to_multiset(brute_force_dedup(rows))


def test_outliers_in_oversized_bucket_have_few_candidates(spark, placements):
    find_near_duplicates(documents(spark, generate_near_duplicates(6000, lengths=[1])))
    pivot_assignments, outlier_assignments = placements
    assert outlier_assignments < pivot_assignments < 15 * 6000


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, placements):
    rows = [
        (i, f"{generate_prose(-1, 150)} {generate_prose(i + 2, 50)}")
        for i in range(400)
    ]
    assert (
        find_near_duplicates(documents(spark, rows), MinHash(strip_texts=16))
        .filter("kept")
        .count()
        == 400
    )
    assert placements[0] > 400 and placements[1] == 0


def test_edge_case_rows(odd_documents):
    expected = brute_force_dedup(EDGE_CASE_ROWS)
    assert to_multiset(find_near_duplicates(odd_documents)) == to_multiset(expected)
    deduplicated_rows = to_multiset(drop_near_duplicates(odd_documents))
    assert deduplicated_rows <= to_multiset(odd_documents)
    assert Counter(row[0] for row in deduplicated_rows.elements()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_duplicates_exceeding_batch_size_and_long_texts_with_shared_prefix(spark):
    text = generate_prose(1, 60)
    long_text = generate_prose(2, 100_000)
    rows = [(1, text)] * 12_000 + [
        (2, text + " end"),
        (3, long_text),
        (4, long_text + " end"),
    ]
    rows.append((5, f"{long_text} {generate_prose(3, 50_000)}"))
    result_df = find_near_duplicates(documents(spark, rows))
    assert to_multiset(result_df.filter("kept").select("doc_id")) == to_multiset(
        [(1,), (3,), (5,)]
    )


def test_empty_input(no_documents):
    assert (
        find_near_duplicates(no_documents).collect()
        == drop_near_duplicates(no_documents).collect()
        == []
    )
