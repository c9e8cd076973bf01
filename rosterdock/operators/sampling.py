"""Sample uploads for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.draws import draw, leading_bits
from rosterdock.model import ROW_KEY
from rosterdock.operators.ordering import apply_with_hot_key_bucketing, lowest_rows


def sample_for_review(staged_df: DataFrame, seed: int, one_in: int = 50) -> DataFrame:
    """Sample exactly ``1 / one_in`` of each upload's rows, rounded up, adding its row count as ``upload_rows``.

    Rows with the lowest seeded random keys are selected, so a sample depends only on the seed and the upload.
    """
    random_key = draw(seed, "review", *ROW_KEY)
    sample_df = apply_with_hot_key_bucketing(
        lowest_rows,
        staged_df,
        ["upload_id"],
        bucket=leading_bits(random_key, 12),
        order=[random_key, "row_no"],
        quota=lambda row_count: F.call_function(
            "div", row_count + one_in - 1, F.lit(one_in)
        ),
    )
    return sample_df.withColumnRenamed("group_rows", "upload_rows").drop("position")
