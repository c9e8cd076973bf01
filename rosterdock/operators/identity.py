"""Identity resolution across uploads: shared and mistyped personal ids, golden records and employee clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.text import (
    normalize_id,
    full_match,
    all_not_null,
    person_id,
    valid_id_or_null,
)
from rosterdock.model import EMPLOYEE_KEY, ROW_KEY
from rosterdock.operators.components import connected_components
from rosterdock.operators.groups import join_lookup, with_salted_aggregates
from rosterdock.session import materialize


def _filter_with_person_id(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumn("person_id", person_id("cnic")).filter(
        all_not_null("person_id")
    )


def find_shared_cnics(staged_df: DataFrame) -> DataFrame:
    """Return the personal ids shared by two or more employees, across all uploads and clients."""
    return (
        _filter_with_person_id(staged_df.filter(all_not_null(*EMPLOYEE_KEY)))
        .groupBy("person_id")
        .agg(
            F.count_distinct(*EMPLOYEE_KEY).alias("employees"),
            F.count_distinct("client_code").alias("client_count"),
            F.count_distinct("upload_id").alias("uploads"),
            F.count_distinct("dob").alias("birth_dates"),
            F.min("upload_id").alias("first_upload_id"),
            F.max("upload_id").alias("last_upload_id"),
        )
        .filter(F.col("employees") > 1)
    )


def build_golden_records(staged_df: DataFrame) -> DataFrame:
    """Build one record per person from the most frequent name and birth date and the latest passport and contacts.

    The first aggregation counts names and birth dates per person using grouping sets; the second selects the values.
    """
    mode_fields = ("emp_name", "dob")
    latest_fields = ("passport_no", "mobile_no", "email")

    def when_not_null(field: str, sort_key: Column) -> Column:
        return F.when(F.col(field).isNotNull(), sort_key)

    value_counts_df = (
        _filter_with_person_id(staged_df)
        .groupingSets(
            [["person_id", field] for field in mode_fields], "person_id", *mode_fields
        )
        .agg(
            F.count("*").alias("votes"),
            F.max(F.struct(*ROW_KEY)).alias("last_row"),
            *(
                F.max(when_not_null(field, F.struct(*ROW_KEY, field))).alias(field)
                for field in latest_fields
            ),
        )
    )
    return value_counts_df.groupBy("person_id").agg(
        *(
            F.max_by(field, when_not_null(field, F.struct("votes", "last_row"))).alias(
                field
            )
            for field in mode_fields
        ),
        *(F.max(field)[field].alias(field) for field in latest_fields),
        F.expr(f"sum(votes) div {len(mode_fields)}").alias("source_rows"),
        F.max("last_row.upload_id").alias("last_upload_id"),
    )


def _filter_typo_candidates(ids_df: DataFrame) -> DataFrame:
    """Keep the ids that share a blocking key (birth date plus first six or last five digits) with another id.

    A single typo cannot change both the prefix and the suffix of twelve or more digits, so no pair is missed.
    """
    blocking_keys_df = ids_df.withColumn(
        "end", F.explode(F.array(F.substring("id", 1, 6), F.substring("id", -5, 5)))
    )
    shared_keys_df = (
        blocking_keys_df.groupBy("dob", "end")
        .agg(F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    return (
        join_lookup(blocking_keys_df, shared_keys_df, ["dob", "end"], "left_semi")
        .drop("end")
        .distinct()
    )


def find_mistyped_cnics(staged_df: DataFrame) -> DataFrame:
    """Find id pairs with the same birth date that differ by one substitution, insertion, deletion or transposition.

    Ids are not compared pairwise, because millions can share a placeholder birth date. Each id is indexed by
    itself and by every variant with one digit masked, then probes that index with its masked, deleted-digit and
    transposed variants. At most ten ids share a variant, and the join produces no false positives.
    """
    ids_df = materialize(
        staged_df.select("dob", normalize_id("cnic").alias("id"))
        .filter(F.col("dob").isNotNull() & full_match("id", "[0-9]{12,14}"))
        .groupBy("dob", "id")
        .count()
    )
    digits, position = F.col("id"), F.col("at")
    masked = F.overlay(digits, F.lit("?"), position)
    deleted = F.overlay(digits, F.lit(""), position, 1)
    transposed = F.overlay(
        digits, F.reverse(F.substring(digits, position, 2)), position
    )
    # Avoid duplicate pairs: deleting any digit in a run of equal digits gives the same id; transpose only the lower id.
    is_run_end = F.substring(digits, position, 1) != F.substring(
        digits, position + 1, 1
    )
    variants = F.array(
        masked, F.when(is_run_end, deleted), F.when(digits < transposed, transposed)
    )

    positions_df = materialize(_filter_typo_candidates(ids_df)).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(digits)))
    )
    probe_df = positions_df.select(
        "dob", F.explode(variants).alias("form"), F.struct("id", "count").alias("one")
    )
    index_df = positions_df.select(
        "dob",
        F.explode(F.array(masked, F.when(position == 1, digits))).alias("form"),
        F.struct("id", "count").alias("other"),
    )
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    return (
        # Force a sort-merge join: Spark's size estimate ignores explode, so it might broadcast a large side.
        probe_df.join(index_df.hint("merge"), ["dob", "form"])
        .filter(~F.col("form").contains("?") | (F.col("one.id") < F.col("other.id")))
        .select(
            "dob",
            first["id"].alias("cnic_a"),
            second["id"].alias("cnic_b"),
            first["count"].alias("rows_a"),
            second["count"].alias("rows_b"),
        )
    )


def cluster_identities(staged_df: DataFrame) -> DataFrame:
    """Cluster employees by shared ids, returning each with its cluster's root (lowest employee key) and size.

    A value with fewer than two distinct digits is a placeholder and creates no edges. Employees sharing an id are
    linked only to the lowest node among them, so a widely shared id costs one edge per employee, not one per pair.
    """
    identifiers = F.array(
        *(
            F.concat(F.lit(f"{column}:"), valid_id_or_null(column))
            for column in ("cnic", "passport_no")
        )
    )
    node = F.concat_ws(":", F.length("client_code"), *EMPLOYEE_KEY).alias("node")
    keyed_df = staged_df.filter(all_not_null(*EMPLOYEE_KEY))
    node_identifiers_df = (
        keyed_df.select(node, F.explode(identifiers).alias("identifier"))
        .filter(all_not_null("identifier"))
        .distinct()
    )
    min_node = F.min("node").alias("a")
    is_shared = F.count("*") > 1
    edges_df = with_salted_aggregates(
        node_identifiers_df,
        ["identifier"],
        [min_node],
        position=F.xxhash64("node"),
        having=is_shared,
        how="inner",
    )
    components_df = connected_components(
        edges_df.filter("a <> node").select("a", F.col("node").alias("b"))
    )

    employees_df = materialize(
        keyed_df.select(*EMPLOYEE_KEY)
        .distinct()
        .select("*", node)
        .join(components_df, "node", "left")
        .drop("node")
    )
    linked_df = employees_df.filter(all_not_null("component"))
    employee_key = F.struct(*EMPLOYEE_KEY)
    cluster_aggs = [
        F.min(employee_key).alias("root"),
        F.count("*").alias("cluster_size"),
    ]
    singletons_df = employees_df.filter(F.col("component").isNull()).withColumns(
        {"root": employee_key, "cluster_size": F.lit(1)}
    )
    return (
        with_salted_aggregates(
            linked_df, ["component"], cluster_aggs, position=F.xxhash64(employee_key)
        )
        .unionByName(singletons_df)
        .select(
            *EMPLOYEE_KEY,
            *(F.col("root")[key].alias(f"root_{key}") for key in EMPLOYEE_KEY),
            "cluster_size",
        )
    )
