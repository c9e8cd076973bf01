"""Queries that train models and report their predictions."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.learning import column_roles, person_match
from rosterdock.learning import unusual_uploads as usual_patterns
from rosterdock.queries.workspace import load_raw_rows
from rosterdock.session import new_scratch_path
from rosterdock.sources.datasets import load, load_sheets


def learn_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the field for each non-empty column of an employee sheet, using only its cell values."""
    model_path = new_scratch_path(spark, "column-roles")
    return column_roles.train_column_role_model(
        load_sheets(spark, data_dir), model_path
    ).predictions


def column_role_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-field prediction accuracy on held-out sheets."""
    return column_roles.ColumnRoleResult(learn_column_roles(spark, data_dir)).accuracy()


def propose_header_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a field for each unknown header, based on predictions across all sheets that use it."""
    return column_roles.ColumnRoleResult(
        learn_column_roles(spark, data_dir)
    ).proposals()


def learn_person_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each candidate pair of rows refers to the same person."""
    reviews_df = load(spark, data_dir, "match_reviews")
    raw_df = load_raw_rows(spark, data_dir)
    return person_match.train_person_match_model(
        reviews_df, raw_df, new_scratch_path(spark, "person-match")
    ).scores


def person_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy, precision and recall of person matching on held-out pairs."""
    return person_match.PersonMatchResult(learn_person_match(spark, data_dir)).quality()


def unusual_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's metrics, and whether and why it is anomalous relative to its client's baseline."""
    return usual_patterns.detect_anomalous_uploads(
        load(spark, data_dir, "staging_rows")
    )
