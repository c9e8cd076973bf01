"""Duplicate detection for files and uploads: byte-identical, row-identical and near-duplicate."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.functions.draws import leading_bits
from rosterdock.functions.text import blank_to_null
from rosterdock.model import FIELDS
from rosterdock.operators.groups import (
    join_lookup,
    compute_fingerprints,
    with_salted_aggregates,
)
from rosterdock.operators.ordering import apply_with_hot_key_bucketing, lowest_rows
from rosterdock.session import materialize, get_shuffle_partitions

# Large groups of files are joined in blocks of this size, so each block can run as a separate task.
COPIES_PER_BLOCK = 256
# A file's sketch is exact for up to 2 ** 16 IDs; beyond that, overlap estimates have an error of about 0.4%.
SKETCH_BITS = 16
# Estimated similarities up to this far below the threshold (over five standard errors) are still reported.
ESTIMATE_MARGIN = 0.04


def find_duplicate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each workbook with its count of byte-identical copies and the earliest one. Only digests are shuffled."""
    digests = materialize(
        workbooks.select(
            "file_id",
            "received_at",
            F.length("content").cast("long").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    earliest_file_id = F.min_by("file_id", F.struct("received_at", "file_id"))
    aggregates = [
        F.count("*").alias("copies"),
        earliest_file_id.alias("original_file_id"),
    ]
    return (
        with_salted_aggregates(digests, ["digest"], aggregates, position="file_id")
        .withColumn("is_resend", F.col("file_id") != F.col("original_file_id"))
        .drop("received_at", "digest")
    )


def find_duplicate_uploads(staged_df: DataFrame) -> DataFrame:
    """Return uploads with exactly the same rows, in any order, as a later upload, identified by ``kept_upload_id``."""
    fingerprints = materialize(
        compute_fingerprints(staged_df, "upload_id", F.to_json(F.struct(*FIELDS)))
    )
    latest_upload_id = F.max("upload_id").alias("kept_upload_id")
    return (
        with_salted_aggregates(
            fingerprints, ["fingerprint"], [latest_upload_id], position="upload_id"
        )
        .filter(F.col("upload_id") != F.col("kept_upload_id"))
        .select("upload_id", "kept_upload_id", F.col("size").alias("staged_rows"))
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using exact integer arithmetic."""
    return F.call_function(
        "div",
        size * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )


def _repartition_by_block(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ahead of a fan-out join. Spark would otherwise coalesce the small input into too few partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key, "block")


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all set pairs that could reach ``threshold``, using the prefix filter of Xiao et al. (PPJoin, 2008).

    With each set sorted by ascending ID frequency, a qualifying pair must share an ID in both prefixes.
    Placeholders and other frequent IDs sort last, so they do not generate candidates.
    """
    # An ID unique to one set occupies a prefix position but can never produce a match.
    shared_ids = (
        members.groupBy("cnic").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    size = F.col("group_rows")
    position = F.col("position")
    prefixes = materialize(
        apply_with_hot_key_bucketing(
            lowest_rows,
            materialize(
                join_lookup(members, shared_ids, ["cnic"], "left").fillna(1, "sets")
            ),
            ["file_id"],
            bucket=F.shiftleft("sets", 8) + leading_bits(F.xxhash64("cnic"), 8),
            order=["sets", F.xxhash64("cnic"), "cnic"],
            quota=lambda rows: rows - _ceil_fraction(rows, threshold) + 1,
        )
        .filter("sets > 1")
        .select(
            "cnic",
            "sets",
            position,
            size,
            F.struct(size.alias("size"), "file_id").alias("file"),
        )
    )
    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix is enough on that side.
    in_short_prefix = (
        position <= size - _ceil_fraction(size, 2 * threshold / (1 + threshold)) + 1
    )
    num_blocks = F.ceil(F.col("sets") / COPIES_PER_BLOCK)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    assigned_block = F.pmod(F.xxhash64("file"), num_blocks)
    smaller = prefixes.filter(in_short_prefix).select(
        "cnic", all_blocks.alias("block"), F.col("file").alias("smaller")
    )
    larger = prefixes.select(
        "cnic", assigned_block.alias("block"), F.col("file").alias("larger")
    )
    return (
        _repartition_by_block(larger, "cnic")
        .join(smaller.hint("merge"), ["cnic", "block"])
        .filter(F.col("smaller") < F.col("larger"))
        .filter(
            F.col("smaller.size") >= _ceil_fraction(F.col("larger.size"), threshold)
        )
        .select("smaller", "larger")
        .distinct()
    )


def _find_similar_sets(
    members: DataFrame, excluded_files: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return file pairs (``one``, ``other``) whose ``similarity`` reaches ``threshold``, ignoring ``excluded_files``.

    Candidates are verified with Theta sketches, so each pair costs one row regardless of how many IDs the files have.
    """
    sketches = members.groupBy("file_id").agg(F.theta_sketch_agg("cnic", SKETCH_BITS))
    pairs = _generate_candidate_pairs(
        join_lookup(members, excluded_files, ["file_id"], "left_anti"), threshold
    ).withColumns({"one": F.col("smaller.file_id"), "other": F.col("larger.file_id")})
    for side in ("one", "other"):
        pairs = join_lookup(pairs, sketches.toDF(side, f"{side}_ids"), [side])
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("one_ids", "other_ids")),
        "smaller.size",
    )
    similarity = intersection_size / (
        F.col("smaller.size") + F.col("larger.size") - intersection_size
    )
    margin = F.when(F.col("larger.size") > 1 << SKETCH_BITS, ESTIMATE_MARGIN).otherwise(
        0
    )
    return pairs.filter(similarity >= float(threshold) - margin).select(
        "one", "other", similarity.alias("similarity")
    )


def _expand_to_file_pairs(set_pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand each (``one``, ``other``) set pair into all its file pairs, joining the ``other`` side block by block."""
    left = files.select(F.col("first").alias("one"), F.col("file_id").alias("left"))
    right = files.select(
        F.col("first").alias("other"),
        F.pmod(F.xxhash64("file_id"), F.col("blocks")).alias("block"),
        F.col("file_id").alias("right"),
    )
    left_by_block = set_pairs.join(
        right.select("other", "block").distinct(), "other"
    ).join(left, "one")
    return (
        _repartition_by_block(left_by_block, "other")
        .join(right.hint("shuffle_hash"), ["other", "block"])
        .filter((F.col("one") != F.col("other")) | (F.col("left") < F.col("right")))
        .select(
            F.least("left", "right").alias("file_id_a"),
            F.greatest("left", "right").alias("file_id_b"),
            "similarity",
        )
    )


def find_similar_files(raw_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of files whose sets of personal IDs have a Jaccard similarity of at least ``threshold``.

    Results are exact for files with up to 65,536 IDs. For larger files the similarity is a close estimate, and
    pairs up to ``ESTIMATE_MARGIN`` below the threshold are also returned to avoid false negatives.
    Files with identical sets are compared only once, using the first as their representative. Pairs within and
    between these duplicate groups are expanded at the end, in blocks, so no single task handles a large group.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(
        raw_df.select("file_id", blank_to_null("cnic").alias("cnic"))
        .dropna()
        .distinct()
    )
    aggregates = [
        F.min("file_id").alias("first"),
        F.ceil(F.count("*") / COPIES_PER_BLOCK).alias("blocks"),
    ]
    files = materialize(
        with_salted_aggregates(
            compute_fingerprints(members, "file_id", F.col("cnic")),
            ["fingerprint"],
            aggregates,
            position="file_id",
        ).select("file_id", "first", "blocks")
    )
    duplicate_files = files.filter(F.col("file_id") != F.col("first"))
    similar_pairs = _find_similar_sets(
        members,
        duplicate_files.select("file_id"),
        Fraction(threshold).limit_denominator(10_000),
    )
    identical_pairs = duplicate_files.select(
        F.col("first").alias("one"), F.col("first").alias("other")
    ).distinct()
    set_pairs = similar_pairs.unionByName(
        identical_pairs.withColumn("similarity", F.lit(1.0))
    )
    return _expand_to_file_pairs(set_pairs, files)
