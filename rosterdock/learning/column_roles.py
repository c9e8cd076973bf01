"""Classify sheet columns into fields from their cell values alone, to propose mappings for unknown headers.

Columns with a known header are the labeled examples. Each cell yields a few features, such as its character pattern
or date bucket, and a naive Bayes model over the features' relative frequencies predicts the field. Training is a
single aggregation, and the models that hold out a fold of sheets are derived from the same sums, so cross-validation
needs no extra pass. Feature hashing bounds the model size; the hashed feature index is stored in the ``clue`` column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterdock.functions.dates import month_index, parse_date
from rosterdock.functions.draws import draw
from rosterdock.functions.text import (
    UNNAMED,
    collection_literal,
    all_not_null,
    strip_whitespace,
)
from rosterdock.model import EMPLOYEE_SHEET, FIELDS, INT, LONG, make_schema
from rosterdock.operators.headers import with_column_names
from rosterdock.operators.inference import filled_cells
from rosterdock.operators.layout import EMPLOYEE_LAYOUT
from rosterdock.session import materialize
from rosterdock.sources.folders import FolderTable
from rosterdock.sources.sheets import Sheets

NUM_FOLDS = 5
NUM_FEATURES = 1 << 16
# Smoothing: the relative frequency assumed for a feature that was never observed for a field.
UNSEEN_FEATURE_FREQUENCY = 0.001
# Frequencies and weights are fixed-point integers (millionths), so sums do not depend on the order of addition.
FIXED_POINT_SCALE = 1_000_000
# A column's cells are far from independent, so its confidence treats them as only this many observations.
EVIDENCE_WEIGHT = 3

MODEL_SCHEMA = make_schema(clue=INT, weights=ArrayType(LONG))
_COLUMN_KEY = ["sheet_id", "column_index", "column_name"]
_FIELD_BY_HEADER = {
    name: field for field, names in EMPLOYEE_LAYOUT.fields.items() for name in names
}


def _extract_cell_features(text: Column, parsed_date: Column) -> Column:
    """Extract three features per cell: time buckets for a date in any format, character patterns for other text."""
    shape = F.regexp_replace(
        F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9"
    )
    short_shape = F.regexp_replace(shape, "9+", "9")
    month = month_index(parsed_date)
    date_features = [
        F.concat(F.lit(f"date {span}:"), F.floor(month / span)) for span in (3, 12, 48)
    ]
    text_features = [
        F.concat(F.lit("="), shape),
        F.concat(F.lit("~"), short_shape),
        F.concat(F.length(text), short_shape),
    ]
    return F.when(parsed_date.isNotNull(), F.array(*date_features)).otherwise(
        F.array(*text_features)
    )


def _compute_feature_frequencies(sheets: Sheets, sheet_name: str) -> DataFrame:
    """Compute each feature's relative frequency (``share``) within each column."""
    named_sheets = sheets.per_sheet(
        lambda headers_df: with_column_names(
            headers_df.filter(F.col("sheet_name") == sheet_name)
        )
    )
    counts_df = materialize(
        filled_cells(named_sheets.headed_rows, sheets.blanks)
        .withColumn("column_name", F.get("names", "column_index"))
        .filter(all_not_null("column_name"))
        .withColumn("date", parse_date("text"))
        .withColumn(
            "clue",
            F.explode(_extract_cell_features(strip_whitespace("text"), F.col("date"))),
        )
        .groupBy(
            *_COLUMN_KEY, F.pmod(F.hash("clue"), F.lit(NUM_FEATURES)).alias("clue")
        )
        .count()
    )
    totals_df = counts_df.groupBy(*_COLUMN_KEY).agg(F.sum("count").alias("total"))
    frequency = (F.col("count") / F.col("total") * FIXED_POINT_SCALE).cast("long")
    return counts_df.join(totals_df, _COLUMN_KEY).select(
        *_COLUMN_KEY, "clue", frequency.alias("share")
    )


def _field_from_header() -> Column:
    return F.try_element_at(
        collection_literal(_FIELD_BY_HEADER, "map<string,string>"), "column_name"
    )


def _assign_fold() -> Column:
    return F.pmod(draw(0, "fold", "sheet_id"), F.lit(NUM_FOLDS)).cast("int")


def _train(features_df: DataFrame) -> DataFrame:
    """Compute per-field weights for each feature and ``held_out`` fold. Fold ``NUM_FOLDS`` trains on all the data."""
    labeled_df = features_df.withColumns(
        {"field": _field_from_header(), "fold": _assign_fold()}
    ).filter(all_not_null("field"))
    sums_df = (
        labeled_df.groupBy("fold", "clue")
        .agg(
            *(
                F.sum(
                    F.when(F.col("field") == field, F.col("share")).otherwise(0)
                ).alias(field)
                for field in FIELDS
            )
        )
        .withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS))))
        .filter("held_out <> fold")
        .groupBy("held_out", "clue")
        .agg(*(F.sum(field).alias(field) for field in FIELDS))
    )
    totals_df = sums_df.groupBy("held_out").agg(
        *(F.sum(field).alias(f"all_{field}") for field in FIELDS)
    )
    likelihoods = [
        F.coalesce(F.try_divide(field, f"all_{field}"), F.lit(0.0)) for field in FIELDS
    ]
    weights = F.array(
        *(
            (F.log1p(p / UNSEEN_FEATURE_FREQUENCY) * FIXED_POINT_SCALE).cast("long")
            for p in likelihoods
        )
    )
    return sums_df.join(totals_df, "held_out").select(
        "held_out", "clue", weights.alias("weights")
    )


def _predict(
    features_df: DataFrame, model_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Score each column. The broadcast model has at most ``NUM_FEATURES`` rows per fold, regardless of data size."""
    field_scores = [
        F.sum(F.col("share") * F.coalesce(F.col("weights")[i], F.lit(0)))
        for i in range(len(FIELDS))
    ]
    max_score = F.array_max("scores")
    softmax_denominator = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc
        + F.exp(EVIDENCE_WEIGHT * (score - max_score) / FIXED_POINT_SCALE**2),
    )
    predicted_field = F.get(
        collection_literal(list(FIELDS), "array<string>"),
        (F.array_position("scores", max_score) - 1).cast("int"),
    )
    return (
        features_df.join(F.broadcast(model_df), join_keys, "left")
        .groupBy(*_COLUMN_KEY)
        .agg(F.array(*field_scores).alias("scores"))
        .select(
            *_COLUMN_KEY,
            _field_from_header().alias("known_field"),
            predicted_field.alias("predicted_field"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )


@dataclass(frozen=True)
class ColumnRoleResult:
    """Out-of-fold ``predictions`` for every non-empty column, each from a model trained without that column's sheet."""

    predictions: DataFrame

    def accuracy(self) -> DataFrame:
        """Return the number of labeled columns and the prediction accuracy for each field."""
        is_correct = (F.col("predicted_field") == F.col("known_field")).cast("int")
        labeled_by_field = self.predictions.filter(all_not_null("known_field")).groupBy(
            "known_field"
        )
        return labeled_by_field.agg(
            F.count("*").alias("columns"), F.avg(is_correct).alias("accuracy")
        )

    def proposals(self, min_confidence: float = 0.5) -> DataFrame:
        """For each unknown column name, propose the field confidently predicted for a majority of its columns.

        After manual review, the proposals can be passed to ``Layout.also_accepting``.
        """
        confident_field = F.when(
            F.col("confidence") >= min_confidence, F.col("predicted_field")
        )
        votes = F.when(all_not_null("field"), F.col("count"))
        return (
            self.predictions.filter(
                F.col("known_field").isNull()
                & ~F.col("column_name").startswith(UNNAMED)
            )
            .groupBy("column_name", confident_field.alias("field"))
            .count()
            .groupBy("column_name")
            .agg(
                F.max_by("field", F.struct(votes, "field")).alias("proposed_field"),
                F.max(votes).alias("agreeing_columns"),
                F.sum("count").alias("columns"),
            )
            .filter("2 * agreeing_columns > columns")
        )


def _model_table(spark: SparkSession, folder: str) -> FolderTable:
    return FolderTable(spark, folder, MODEL_SCHEMA)


def train_column_role_model(
    sheets: Sheets, model_folder: str, sheet_name: str = EMPLOYEE_SHEET
) -> ColumnRoleResult:
    """Cross-validate on the sheets named ``sheet_name``, and save the model trained on all of them."""
    features_df = _compute_feature_frequencies(sheets, sheet_name)
    models_df = materialize(_train(features_df))
    _model_table(features_df.sparkSession, model_folder).overwrite(
        models_df.filter(F.col("held_out") == NUM_FOLDS).drop("held_out")
    )
    return ColumnRoleResult(
        _predict(
            features_df.withColumn("held_out", _assign_fold()),
            models_df,
            ["held_out", "clue"],
        )
    )


def predict_column_roles(
    sheets: Sheets, model_folder: str, sheet_name: str = EMPLOYEE_SHEET
) -> DataFrame:
    """Score the columns of new sheets with a saved model."""
    features_df = _compute_feature_frequencies(sheets, sheet_name)
    model_table = _model_table(features_df.sparkSession, model_folder)
    if model_table.stored_schema() is None:
        raise FileNotFoundError(f"no model is saved in {model_folder}")
    return _predict(features_df, model_table.read(), ["clue"])
