"""Data profiling: column statistics, placeholder values, distinct person counts and age quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterdock.functions.text import blank_to_null, all_not_null, strip_whitespace
from rosterdock.operators.staging import nullify_blanks

IDENTIFIER_COLUMNS = ("cnic", "passport_no", "mobile_no", "email")
HASH_BUCKETS = 16_384

# A sketch keeps the 2 ** 13 smallest hashes (64 KiB). It is exact up to that many ids, with about 1% error beyond.
SKETCH_BITS = 13
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def _unpivot_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one (``column_name``, ``value``) row per cell, converting blanks to null."""
    return raw_df.unpivot([], list(columns), "column_name", "value").withColumn(
        "value", blank_to_null("value")
    )


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact blank, distinct and padded counts, length range and top value in a single scan."""
    value, count = F.col("value"), F.col("count")
    column_names_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    value_counts_df = (
        _unpivot_columns(raw_df, columns).groupBy("column_name", "value").count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    return (
        value_counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(F.lit(True)).alias("total_rows"),
            count_rows_where(value.isNull()).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            count_rows_where(strip_whitespace(value) != value).alias("padded_rows"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "top_value"
            ),
            F.coalesce(F.max(F.when(value.isNotNull(), count)), F.lit(0)).alias(
                "top_rows"
            ),
        )
    )


def find_frequent_identifiers(
    raw_df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS, one_in: int = 500
) -> DataFrame:
    """Return exact counts of the values that make up at least ``1 / one_in`` of their column's non-blank cells.

    Nearly all ids are distinct, so counting them all would shuffle the whole table. A first pass counts a fixed
    number of hash buckets instead: a frequent value must be in a frequent bucket, and a column has at most
    ``one_in`` of those. These buckets are broadcast, and only their values are counted.
    """
    values_df = (
        _unpivot_columns(raw_df, columns)
        .filter(all_not_null("value"))
        .withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(HASH_BUCKETS)))
    )
    is_frequent = F.col("count") * one_in >= F.col("filled_rows")
    frequent_buckets_df = (
        values_df.groupBy("column_name", "bucket")
        .count()
        .withColumn(
            "filled_rows", F.sum("count").over(Window.partitionBy("column_name"))
        )
        .filter(is_frequent)
        .drop("count")
    )
    return (
        values_df.join(F.broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", F.col("value").alias("id_value"), "filled_rows")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "est_rows")
    )


def people_sketches(raw_df: DataFrame) -> DataFrame:
    """Count each client's rows with a personal id and build a bounded-size Theta sketch of those ids."""
    with_cnic_df = nullify_blanks(raw_df, ["client_code", "cnic"]).filter(
        all_not_null("cnic")
    )
    sketch = F.theta_sketch_agg("cnic", SKETCH_BITS)
    return with_cnic_df.groupBy("client_code").agg(
        F.count("*").alias("id_rows"), sketch.alias("sketch")
    )


def _merged() -> list[Column]:
    id_rows = F.coalesce(F.sum("id_rows"), F.lit(0))
    return [
        id_rows.alias("id_rows"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    ]


def merge_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge into one sketch per client. The sketch depends only on the set of ids, not on order or duplicates."""
    return sketches_df.groupBy("client_code").agg(*_merged())


def estimate_distinct_people(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct personal ids per ``CLIENT`` and in ``TOTAL``, where an id shared by clients counts once."""
    clients_df = merge_sketches(sketches_df).withColumn("grain", F.lit("CLIENT"))
    total_df = sketches_df.agg(*_merged()).withColumn("grain", F.lit("TOTAL"))
    return clients_df.unionByName(total_df, allowMissingColumns=True).select(
        "grain",
        "client_code",
        "id_rows",
        F.theta_sketch_estimate("sketch").alias("people"),
    )


def compute_age_quantiles(members_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of age in days at coverage start, per client and in total."""
    quantiles = F.percentile_approx("age", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        members_df.select(
            "client_code", F.datediff("ins_start_date", "dob").alias("age")
        )
        .filter(F.col("age") >= 0)
        .rollup("client_code")
        .agg(
            F.when(F.grouping("client_code") == 1, "TOTAL")
            .otherwise("CLIENT")
            .alias("grain"),
            F.count("*").alias("members"),
            *(
                quantiles[index].alias(f"p{percentile}_days")
                for index, percentile in enumerate((10, 50, 90))
            ),
        )
        .select("grain", "client_code", "members", "p10_days", "p50_days", "p90_days")
    )
