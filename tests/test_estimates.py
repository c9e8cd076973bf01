"""Test that approximate aggregates stay within their error bounds and similarity searches find every matching pair."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations, product

import pytest

from rosterdock.functions.text import NULL_TOKENS
from rosterdock.model import RAW_ROWS_SCHEMA
from rosterdock.operators import copies
from rosterdock.operators.identity import find_mistyped_cnics
from rosterdock.plans.people import update_people_sketches, count_people
from rosterdock.queries import profiles
from tests.helpers import to_multiset, employee, create_df, records, staged, values


def test_approx_distinct_people_is_exact_at_low_cardinality(spark, odd_dir):
    cnics_by_group = defaultdict(list)
    for row in records(odd_dir, "employee_rows"):
        if row["cnic"] not in (None, *NULL_TOKENS):
            cnics_by_group[
                "CLIENT",
                None if row["client_code"] in NULL_TOKENS else row["client_code"],
            ].append(row["cnic"])
            cnics_by_group["TOTAL", None].append(row["cnic"])
    expected = [
        (*group, len(cnics), len(set(cnics))) for group, cnics in cnics_by_group.items()
    ]
    assert to_multiset(profiles.approx_distinct_people(spark, odd_dir)) == to_multiset(
        expected
    )


def test_sketches_count_new_ids_and_ignore_duplicates(spark, warehouse):
    def create_people_df(client, start, end):
        return spark.range(start, end).selectExpr(
            f"'{client}' AS client_code", "string(id) AS cnic"
        )

    assert values(count_people(warehouse), "grain", "id_rows", "people") == [
        ("TOTAL", 0, 0)
    ]
    update_people_sketches(create_people_df("A", 0, 200_000), warehouse)
    update_people_sketches(create_people_df("B", 150_000, 250_000), warehouse)
    estimates = values(count_people(warehouse), "client_code", "people")
    assert dict(estimates) == pytest.approx(
        {None: 250_000, "A": 200_000, "B": 100_000}, rel=0.04
    )
    update_people_sketches(create_people_df("A", 0, 90_000).repartition(3), warehouse)
    assert values(count_people(warehouse), "client_code", "people") == estimates


def test_age_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    ages = defaultdict(list)
    for row in records(data_dir, "insured_members"):
        if row["dob"] and row["ins_start_date"] and row["dob"] <= row["ins_start_date"]:
            for group in (row["client_code"], None):
                ages[group].append((row["ins_start_date"] - row["dob"]).days)
    actual = profiles.approx_age_quantiles(spark, data_dir).collect()
    assert {row.client_code: row.members for row in actual} == {
        group: len(days) for group, days in ages.items()
    }
    for row in actual:
        days, tolerance = sorted(ages[row.client_code]), 0.001 * row.members + 1
        for quantile, age in zip((0.1, 0.5, 0.9), row[3:]):
            assert age in days
            assert (
                bisect_left(days, age) + 1 - tolerance
                <= quantile * row.members
                <= bisect_right(days, age) + tolerance
            )


def test_each_typo_is_found_once_in_ids_with_repeated_digits(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) != len(b):
            return any(
                longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
            )
        mismatches = [i for i in range(len(a)) if a[i] != b[i]]
        return len(mismatches) == 1 or (
            mismatches[-1] == mismatches[0] + 1 and sorted(a) == sorted(b)
        )

    affixes = [
        "".join(digits) for size in (2, 3, 4) for digits in product("012", repeat=size)
    ]
    ids = sorted(
        {
            pattern.format(affix)
            for affix in affixes
            for pattern in ("0000000000{}", "{}0000000000")
        }
    )
    staging_df = staged(
        spark,
        *(
            employee(1, row_no, cnic=cnic, dob=date(1950, 1, 1))
            for row_no, cnic in enumerate(ids)
        ),
    )
    expected = [pair for pair in combinations(ids, 2) if is_one_edit_apart(*pair)]
    assert values(find_mistyped_cnics(staging_df), "cnic_a", "cnic_b") == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_files_match_all_pairs_comparison(spark, monkeypatch, threshold):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 3)
    rng = random.Random(0)
    rosters = [
        rng.sample(range(120), rng.choice([1, 2, 4, 5, 10, 40])) for _ in range(25)
    ]
    id_sets = [
        {"placeholder", *(str(n) for n in rng.choice(rosters) if rng.random() < 0.92)}
        for _ in range(200)
    ]
    rows = [
        {"file_id": file_id, "cnic": cnic}
        for file_id, ids in enumerate(id_sets)
        for cnic in [*ids, "N/A", min(ids)]
    ]
    pairs = (
        (a, b, len(id_sets[a] & id_sets[b]) / len(id_sets[a] | id_sets[b]))
        for a, b in combinations(range(200), 2)
    )
    similar_df = copies.find_similar_files(
        create_df(spark, rows, RAW_ROWS_SCHEMA), threshold
    )
    assert to_multiset(similar_df) == to_multiset(
        pair for pair in pairs if pair[2] >= threshold
    )


def test_large_file_pairs_at_threshold_are_reported(spark):
    def create_files_df(start, end, side):
        df = spark.range(start, end).selectExpr("id", "explode(sequence(0, 4)) AS pair")
        return df.selectExpr(
            f"bigint(2 * pair + {side}) AS file_id", "concat(pair, '-', id) AS cnic"
        )

    actual = copies.find_similar_files(
        create_files_df(0, 180_000, 0).union(create_files_df(20_000, 200_000, 1))
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (2 * pair, 2 * pair + 1) for pair in range(5)
    ]
    assert all(row.similarity == pytest.approx(0.8, abs=0.02) for row in actual)
