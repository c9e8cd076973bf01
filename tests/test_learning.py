"""Tests for the ML models, evaluated on held-out data."""

import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, median

from pyspark.sql import functions as F

from rosterdock.learning.column_roles import (
    train_column_role_model,
    predict_column_roles,
)
from rosterdock.learning.person_match import train_person_match_model, score_pairs
from rosterdock.learning.unusual_uploads import detect_anomalous_uploads
from rosterdock.model import FIELDS
from rosterdock.queries import learning
from rosterdock.sources.datasets import load, load_sheets
from tests.helpers import to_multiset, employee, records, staged, values


def test_column_roles_are_predicted_without_headers(
    spark, data_dir, small_dir, tmp_path
):
    roles = train_column_role_model(load_sheets(spark, data_dir), str(tmp_path))
    accuracy = roles.accuracy().collect()
    assert {row.known_field for row in accuracy} == set(FIELDS)
    assert (
        sum(row.columns * row.accuracy for row in accuracy)
        / sum(row.columns for row in accuracy)
        > 0.88
    )
    proposals = dict(values(roles.proposals(), "column_name", "proposed_field"))
    assert proposals["PASSPORT #"] == "passport_no" and not {"PREMIUM", "CNIC"} & set(
        proposals
    )

    test_sheets = load_sheets(spark, small_dir)
    masked_sheets = test_sheets.per_sheet(
        lambda df: df.withColumn(
            "headers", F.transform("headers", lambda _: F.lit("?"))
        )
    )
    output_columns = ("sheet_id", "column_index", "predicted_field", "confidence")
    predictions_df = predict_column_roles(test_sheets, str(tmp_path))
    assert values(
        predict_column_roles(masked_sheets, str(tmp_path)), *output_columns
    ) == values(predictions_df, *output_columns)
    assert (
        predictions_df.selectExpr("avg(int(known_field = predicted_field))").first()[0]
        > 0.8
    )


def test_sheet_labels_do_not_leak_into_own_predictions(spark, small_dir, tmp_path):
    sheets = load_sheets(spark, small_dir)
    is_target_sheet = F.col("sheet_id") == min(
        values(sheets.heads.filter("sheet_name = 'EMPLOYEES'"), "sheet_id")
    )
    headers = F.when(is_target_sheet, F.reverse("headers")).otherwise(F.col("headers"))
    baseline, mislabelled = (
        to_multiset(
            train_column_role_model(training_sheets, str(tmp_path))
            .predictions.filter(is_target_sheet)
            .drop("column_name", "known_field")
        )
        for training_sheets in (
            sheets,
            sheets.per_sheet(lambda df: df.withColumn("headers", headers)),
        )
    )
    assert baseline and baseline == mislabelled


def test_person_match_is_accurate_and_symmetric(spark, data_dir, tmp_path):
    reviews_df = load(spark, data_dir, "match_reviews")
    raw_df = load(spark, data_dir, "employee_rows")
    swapped_df = reviews_df.toDF(
        "pair_id",
        "right_file_id",
        "right_row_no",
        "left_file_id",
        "left_row_no",
        "same_person",
    )
    result = train_person_match_model(reviews_df, raw_df, str(tmp_path / "model"))
    metrics = result.quality().first()
    assert min(metrics.accuracy, metrics.precision, metrics.recall) > 0.95
    assert to_multiset(
        train_person_match_model(
            swapped_df.repartition(3), raw_df, str(tmp_path / "again")
        ).scores
    ) == to_multiset(result.scores)

    scored_df = score_pairs(swapped_df, raw_df, str(tmp_path / "model"))
    assert scored_df.selectExpr("avg(int(predicted = same_person))").first()[0] > 0.95


def test_models_return_predictions_for_all_edge_case_rows(spark, odd_dir):
    assert all(
        0 <= score <= 1
        for score in values(learning.learn_person_match(spark, odd_dir), "score")
    )
    for field, confidence in values(
        learning.learn_column_roles(spark, odd_dir), "predicted_field", "confidence"
    ):
        assert field in FIELDS and 0 < confidence <= 1
    upload_ids = sorted({row["upload_id"] for row in records(odd_dir, "staging_rows")})
    assert values(learning.unusual_uploads(spark, odd_dir), "upload_id") == upload_ids


def test_partial_uploads_shifted_columns_nulls_and_placeholder_dates_are_flagged(spark):
    def generate_upload(upload_id, client, staff=range(100), slide=0, **overrides):
        for number in staff:
            person_fields = {
                "passport_no": f"P{number + slide}",
                "dob": date(1970, 1, 1) + timedelta(number * 97 % 9000),
            }
            yield employee(
                upload_id,
                number,
                client_code=client,
                **{"email": "a@b.c", "gender": "F", **person_fields, **overrides},
            )

    anomalies = {
        "": {"staff": range(3, 106)},
        "FEWER_ROWS": {"staff": range(0, 100, 5)},
        "HIGH_TURNOVER": {"staff": range(70, 170)},
        "IDS_CHANGED": {"slide": 1},
        "MORE_BLANKS": {"email": None},
        "DATES_BUNCHED": {"dob": date(1950, 1, 1)},
    }
    rows = [*generate_upload(1000, "new client", range(3))]
    for client, anomaly in enumerate(anomalies.values()):
        rows += [
            row
            for n in range(4)
            for row in generate_upload(
                client * 10 + n, str(client), range(n % 2, 100 + n)
            )
        ]
        rows += generate_upload(client * 10 + 9, str(client), **anomaly)
    scored_df = detect_anomalous_uploads(staged(spark, *rows))
    expected = [
        (client * 10 + 9, reasons)
        for client, reasons in enumerate(anomalies)
        if reasons
    ]
    assert values(scored_df.filter("unusual"), "upload_id", "reasons") == expected
    assert values(scored_df.filter("score IS NULL"), "upload_id") == [1000]


def test_injected_anomalies_are_detected_with_few_false_positives(spark, large_dir):
    uploads = defaultdict(list)
    upload_ids_by_client = defaultdict(list)
    rng = random.Random(0)
    for row in sorted(
        records(large_dir, "staging_rows"),
        key=lambda row: (row["upload_id"], row["row_no"]),
    ):
        uploads[row["upload_id"]].append(row)
    for upload_id, rows in uploads.items():
        upload_ids_by_client[rows[0]["client_code"]].append(upload_id)
    upload_ids_by_client.pop(None, None)

    # The dataset already contains partial uploads, so only those near their client's median size count as normal.
    injected = {}
    for index, upload_ids in enumerate(
        ids for ids in upload_ids_by_client.values() if len(ids) >= 4
    ):
        median_size = median(len(uploads[upload_id]) for upload_id in upload_ids)
        normal_ids = [
            upload_id
            for upload_id in upload_ids
            if abs(len(uploads[upload_id]) / median_size - 1) < 0.2
        ]
        injected |= dict.fromkeys(normal_ids, "nothing")
        anomaly = ("partial", "cnic", "passport_no")[index % 3]
        if eligible := [
            u
            for u in normal_ids
            if anomaly == "partial" or any(row[anomaly] for row in uploads[u])
        ]:
            injected[rng.choice(eligible)] = anomaly
    for upload_id, anomaly in injected.items():
        rows = uploads[upload_id]
        if anomaly == "partial":
            del rows[len(rows) // 2 :]
        elif anomaly != "nothing":
            rows[1:] = [
                {**row, anomaly: prev_row[anomaly]}
                for prev_row, row in zip(rows, rows[1:])
            ]

    scored_df = detect_anomalous_uploads(
        staged(spark, *(row for rows in uploads.values() for row in rows))
    )
    flagged = set(values(scored_df.filter("unusual"), "upload_id"))
    rates = {
        anomaly: mean(u in flagged for u in injected if injected[u] == anomaly)
        for anomaly in set(injected.values())
    }
    assert (
        rates.pop("nothing") <= 0.04 and len(rates) == 3 and min(rates.values()) >= 0.8
    ), rates
