"""Train a model on clerk review labels to predict whether two similar employee rows are the same person.

Each field of a pair is encoded as a match, a mismatch or missing, regardless of the order of the two rows. Pairs
with the same comparison pattern are interchangeable, so logistic regression is trained on one weighted row per
pattern: training cost is bounded by the number of patterns rather than the number of pairs.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.draws import draw
from rosterdock.functions.text import (
    collection_literal,
    all_not_null,
    valid_id_or_null,
    strip_whitespace,
    upper_case,
)
from rosterdock.operators.groups import join_lookup
from rosterdock.operators.staging import project_staging
from rosterdock.session import materialize, run_concurrently

NUM_FOLDS = 4
# Maximum Levenshtein distance at which two names, or two personal ids, count as a fuzzy match.
MAX_EDIT_DISTANCES = {"name": 3, "cnic": 2}

_SIDES = ("left", "right")


def _pair_key_columns() -> list[Column]:
    """Return a ``(file_id, row_no)`` key struct for each side of a pair."""
    return [
        F.struct(*(F.col(f"{side}_{key}").alias(key) for key in ("file_id", "row_no")))
        for side in _SIDES
    ]


def _normalize_record() -> dict[str, Column]:
    """Return a typed row's comparison fields, normalized for case, whitespace, punctuation and placeholders."""

    def normalize_text(field: str) -> Column:
        return F.nullif(upper_case(strip_whitespace(field)), F.lit(""))

    name_tokens = F.split(
        F.regexp_replace(normalize_text("emp_name"), r"\p{M}", ""), r"(?U)[\s,]+"
    )
    return {
        "client": normalize_text("client_code"),
        "staff_no": F.concat(
            normalize_text("client_code"), F.lit("/"), normalize_text("emp_code")
        ),
        "name": F.array_join(F.sort_array(name_tokens), " "),
        "given_name": F.get(name_tokens, 0),
        "family_name": F.try_element_at(name_tokens, F.lit(-1)),
        "cnic": valid_id_or_null(normalize_text("cnic")),
        "passport": valid_id_or_null(normalize_text("passport_no")),
        "dob": F.col("dob"),
        "gender": F.regexp_replace(
            normalize_text("gender"), "(?<=^f)emale$|(?<=^m)ale$", ""
        ),
        "mobile": F.ltrim(valid_id_or_null(normalize_text("mobile_no")), F.lit("0")),
        "email": normalize_text("email"),
        "joined": F.col("join_date"),
    }


def _comparison_features() -> list[Column]:
    """Return boolean features comparing the ``left`` and ``right`` records. A missing value yields null."""
    left, right = map(F.col, _SIDES)
    exact_matches = [left[name] == right[name] for name in _normalize_record()]
    fuzzy_matches = [
        F.levenshtein(left[name], right[name], limit) >= 0
        for name, limit in MAX_EDIT_DISTANCES.items()
    ]
    return [*exact_matches, *(~is_match for is_match in exact_matches), *fuzzy_matches]


def compare_pairs(pairs: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the comparison feature vector ``pattern`` to each pair whose rows both exist in ``raw``."""
    row_keys = pairs.select(F.inline(F.array(*_pair_key_columns()))).distinct()
    record = F.struct(
        *(value.alias(name) for name, value in _normalize_record().items())
    )
    records = materialize(
        project_staging(raw.join(row_keys, ["file_id", "row_no"], "left_semi")).select(
            "file_id", "row_no", record
        )
    )
    joined = pairs
    for side in _SIDES:
        join_keys = [f"{side}_file_id", f"{side}_row_no"]
        joined = join_lookup(joined, records.toDF(*join_keys, side), join_keys)
    pattern = F.transform(
        F.array(*_comparison_features()),
        lambda feature: feature.eqNullSafe(True).cast("double"),
    )
    return joined.select(*pairs.columns, pattern.alias("pattern"))


def _fit_model(patterns: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=30, tol=1e-4, family="binomial"
    ).fit(patterns)


def _with_scores(
    features: DataFrame, models: list[LogisticRegressionModel], model_index: Column
) -> DataFrame:
    weights = F.get(
        collection_literal(
            [[*m.coefficients.toArray(), m.intercept] for m in models],
            "array<array<double>>",
        ),
        model_index,
    )
    products = F.zip_with(
        F.array_append("pattern", 1.0),
        weights,
        lambda feature, weight: feature * weight,
    )
    log_odds = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    scored = features.withColumn("score", F.round(1 / (1 + F.exp(-log_odds)), 6))
    return scored.withColumn("predicted", F.col("score") >= 0.5).drop("pattern")


@dataclass(frozen=True)
class PersonMatchResult:
    """Out-of-fold ``scores`` for all pairs: each is scored by a model that was not trained on its label."""

    scores: DataFrame

    def quality(self) -> DataFrame:
        """Return one row with the held-out accuracy, precision and recall over the labelled pairs."""
        label = F.col("same_person")
        predicted = F.col("predicted")
        true_positives = F.count_if(label & predicted)
        return self.scores.filter(all_not_null("same_person")).agg(
            F.count("*").alias("labelled_pairs"),
            F.avg((label == predicted).cast("int")).alias("accuracy"),
            F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
            F.try_divide(true_positives, F.count_if(label)).alias("recall"),
        )


def train_person_match_model(
    reviews: DataFrame, raw: DataFrame, model_folder: str
) -> PersonMatchResult:
    """Cross-validate on the labelled pairs, score all pairs, and save a final model trained on all labels.

    Fold assignment depends on a pair's two row keys but not on their order, so duplicate pairs are held out
    together. ``model_folder`` must not exist yet.
    """
    row_keys = _pair_key_columns()
    fold = F.pmod(
        draw(0, "fold", F.least(*row_keys), F.greatest(*row_keys)), F.lit(NUM_FOLDS)
    ).cast("int")
    features = materialize(
        compare_pairs(reviews, raw).select(
            "pair_id", "same_person", "pattern", fold.alias("fold")
        )
    )

    # One all-zero example per class keeps the fit well defined when there are few or no labels.
    pseudo_examples = reviews.sparkSession.range(2, numPartitions=1).select(
        F.lit(-1),
        F.array_repeat(F.lit(0.0), len(_comparison_features())),
        F.col("id") == 1,
        F.lit(1),
    )
    counts = (
        features.filter(all_not_null("same_person"))
        .groupBy("fold", "pattern", "same_person")
        .count()
    )
    patterns = materialize(
        counts.union(pseudo_examples).select(
            "fold",
            "count",
            array_to_vector("pattern").alias("features"),
            F.col("same_person").cast("double").alias("label"),
        )
    )
    fit_jobs = [
        partial(_fit_model, patterns.filter(F.col("fold") != held_out))
        for held_out in range(NUM_FOLDS + 1)
    ]
    *fold_models, final_model = run_concurrently(reviews.sparkSession, fit_jobs)
    final_model.save(str(model_folder))
    return PersonMatchResult(
        _with_scores(features, fold_models, F.col("fold")).drop("fold")
    )


def score_pairs(pairs: DataFrame, raw: DataFrame, model_folder: str) -> DataFrame:
    """Add ``score`` and ``predicted`` to new pairs of rows using a saved model."""
    return _with_scores(
        compare_pairs(pairs, raw),
        [LogisticRegressionModel.load(str(model_folder))],
        F.lit(0),
    )
