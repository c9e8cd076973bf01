"""Detect uploads that deviate from their client's history, such as partial lists or shifted columns.

Each upload is summarized by a few metrics. A client's baseline for a metric is its median, and the spread is
the median absolute deviation (MAD), so a few bad uploads cannot escape detection by skewing the baseline.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import normalize_id, all_not_null
from rosterdock.model import FIELDS, REQUIRED_FIELDS
from rosterdock.operators.groups import join_lookup
from rosterdock.operators.members import compare_uploads
from rosterdock.session import materialize

# Minimum number of observations per client before a metric is scored.
MIN_HISTORY = 3
ANOMALY_THRESHOLD = 3.5
# A deviation is common if this fraction of all uploads deviates at least as much.
COMMON_SHARE = 0.05
# Converts a MAD to a standard deviation, assuming normally distributed values.
_MAD_TO_STDDEV = 1.4826
_ID_FIELDS = ("cnic", "passport_no")


@dataclass(frozen=True)
class UploadMetric:
    """A metric used to score uploads, with the reason codes to report when it is too high or too low.

    ``value`` and ``least_spread`` are SQL expressions over the output of ``compute_upload_metrics``.
    ``least_spread`` is a floor on the spread: it keeps very consistent clients from being flagged for minor
    deviations, and is higher for small uploads, whose rates are noisier. Deviations in ``forgivable`` metrics
    are pooled and tolerated if common across all clients, as omitting an optional column may be.
    """

    value: str
    least_spread: str
    too_high: str
    too_low: str = ""
    forgivable: bool = False


UPLOAD_METRICS = (
    # The median takes the lower of two middle values, so negate to make the larger (full) list the baseline.
    UploadMetric(
        "-ln(total_rows)", "0.08 + 0.15 / sqrt(total_rows)", "FEWER_ROWS", "MORE_ROWS"
    ),
    UploadMetric("turnover", "0.06 + 0.2 / sqrt(total_rows)", "HIGH_TURNOVER"),
    UploadMetric(
        "changed_id_share", "0.02 + 0.25 / sqrt(greatest(stayers, 1))", "IDS_CHANGED"
    ),
    UploadMetric(
        "log1p(date_spread_days)",
        "0.1 + 0.7 / sqrt(total_rows)",
        "DATES_SCATTERED",
        "DATES_BUNCHED",
    ),
    *(
        UploadMetric(
            f"blank_shares.{f}",
            "0.05 + 0.5 / sqrt(total_rows)",
            "MORE_BLANKS",
            "",
            f not in REQUIRED_FIELDS,
        )
        for f in FIELDS
    ),
)


def _compute_id_change_rates(pairs: DataFrame) -> DataFrame:
    """Return each upload's rate of ``changed`` ids that is not attributable to its adjacent uploads.

    An upload with shifted columns differs from both the previous and the next upload. Each neighbour's change
    rate against its other neighbour is therefore subtracted, and the lower of the adjusted rates is used.
    """
    pair_keys = ["upload_id", "previous_upload_id"]
    edges = pairs.select(*pair_keys, "changed", "stayers").union(
        pairs.select(*pair_keys[::-1], "changed", "stayers")
    )
    edges = edges.withColumnRenamed("previous_upload_id", "neighbour")
    neighbour_totals = edges.groupBy("neighbour").agg(F.sum("changed").alias("both"))
    adjusted_rate = F.greatest(2 * F.col("changed") - F.col("both"), F.lit(0.0)).alias(
        "changed_id_share"
    )
    min_rates = (
        edges.join(neighbour_totals, "neighbour")
        .groupBy("upload_id")
        .agg(F.min(F.struct(adjusted_rate, "stayers")))
    )
    return min_rates.toDF("upload_id", "least").select("upload_id", "least.*")


def compute_upload_metrics(staged: DataFrame) -> DataFrame:
    """Return one row per upload with its client and profile metrics.

    ``blank_shares`` holds each field's null rate. ``turnover`` compares the upload with the client's previous
    one: it is the fraction of the shorter list missing from the other. ``changed_id_share`` is the rate of
    personal id or passport changes attributable to this upload, among members also in an adjacent upload
    (``stayers``). ``date_spread_days`` is the standard deviation of the birth dates.
    """
    null_rates_sql = ", ".join(
        f"1 - count({field}) / count(*) AS {field}" for field in FIELDS
    )
    upload_stats = staged.groupBy("upload_id").agg(
        F.min_by("client_code", "row_no").alias("client_code"),
        F.count("*").alias("total_rows"),
        F.expr(f"struct({null_rates_sql})").alias("blank_shares"),
        F.round(F.stddev(F.unix_date("dob")), 3).alias("date_spread_days"),
    )
    current, previous = F.col("now"), F.col("before")
    retained_count = F.count_if(current.isNotNull() & previous.isNotNull())
    id_mismatches = [
        normalize_id(current[field]) != normalize_id(previous[field])
        for field in _ID_FIELDS
    ]
    change_rate = F.greatest(
        *(
            F.try_divide(F.count_if(mismatch), F.count(mismatch))
            for mismatch in id_mismatches
        )
    )
    pairs = materialize(
        compare_uploads(staged, _ID_FIELDS)
        .groupBy("upload_id", "previous_upload_id")
        .agg(
            retained_count.alias("stayers"),
            (
                1
                - F.try_divide(
                    retained_count, F.least(F.count(current), F.count(previous))
                )
            ).alias("turnover"),
            change_rate.alias("changed"),
        )
    )
    with_turnover = upload_stats.join(
        pairs.select("upload_id", "turnover"), "upload_id", "left"
    )
    return with_turnover.join(
        _compute_id_change_rates(pairs.filter(all_not_null("changed"))),
        "upload_id",
        "left",
    )


def _with_client_median(
    metrics: DataFrame, value: Column, output_column: str
) -> DataFrame:
    keys = ["client_code", "measure"]
    medians = metrics.groupBy(*keys).agg(
        F.percentile_approx(value, 0.5).alias(output_column),
        F.count("*").alias("count"),
    )
    return join_lookup(
        metrics, medians.filter(F.col("count") >= MIN_HISTORY).drop("count"), keys
    )


def detect_anomalous_uploads(
    staged: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every upload with its metrics, an anomaly ``score``, an ``unusual`` flag and the ``reasons``.

    The score is the largest robust z-score among deviations whose direction has a reason code. It is null if
    the upload has no client or the client has too little history.
    """
    uploads = materialize(compute_upload_metrics(staged))
    metrics_sql = ", ".join(
        f"struct({index} AS measure, {m.value} AS value, {m.least_spread} AS least_spread, "
        f"'{m.too_high}' AS too_high, '{m.too_low}' AS too_low, {m.forgivable} AS forgivable)"
        for index, m in enumerate(UPLOAD_METRICS)
    )
    metrics = uploads.selectExpr(
        "upload_id", "client_code", f"inline(array({metrics_sql}))"
    )
    metrics = _with_client_median(
        metrics.filter(all_not_null("client_code", "value")), F.col("value"), "usual"
    )
    deviation = F.col("value") - F.col("usual")
    max_deviations = (
        metrics.filter("forgivable")
        .groupBy("upload_id")
        .agg(F.max(deviation).alias("departure"))
    )
    common_deviation = F.when(
        F.col("forgivable"),
        max_deviations.agg(F.percentile_approx("departure", 1 - COMMON_SHARE)).scalar(),
    )
    metrics = _with_client_median(metrics, F.abs(deviation), "spread")

    reason = F.when(deviation > 0, F.col("too_high")).otherwise(F.col("too_low"))
    spread = F.greatest(
        F.col("spread") * _MAD_TO_STDDEV, "least_spread", common_deviation
    )
    z_score = F.when(reason != "", F.abs(deviation) / spread)
    scores = metrics.groupBy("upload_id").agg(
        F.round(F.max(z_score), 3).alias("score"),
        F.concat_ws(
            ",", F.sort_array(F.collect_set(F.when(z_score > threshold, reason)))
        ).alias("reasons"),
    )
    mean_null_rate = F.expr(
        " + ".join(f"blank_shares.{field}" for field in FIELDS)
    ) / len(FIELDS)
    return (
        uploads.join(scores, "upload_id", "left")
        .fillna("", "reasons")
        .select(
            "upload_id",
            "client_code",
            "total_rows",
            mean_null_rate.alias("blank_share"),
            "turnover",
            "changed_id_share",
            "date_spread_days",
            "score",
            (F.col("reasons") != "").alias("unusual"),
            "reasons",
        )
    )
