"""Fuzzy matching of misspelled location names to listed locations, without comparing all pairs.

Each listed name is split into a fixed number of segments. Two edits affect at most two segments, so
with those two masked, the rest of the name appears in the misspelling, shifted by at most two
characters. Joining on a hash of the unmasked segments (the blocking key) finds every candidate, and
the edit distance of the full names then verifies the match. This follows the pigeonhole filter of
Pass-Join (Li et al., VLDB 2012).

A misspelling generates hundreds of blocking keys, so codes with few listed names use brute-force comparison.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.text import normalize_text
from meterledger.operators.joins import distinct_keys
from meterledger.operators.partitions import repartition_by_row_count
from meterledger.schemas import PROPERTY_KEY
from meterledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 12
BRUTE_FORCE_MAX_NAMES = 32


def find_nearest_locations(
    unmatched_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """For each unmatched property, return the closest reference location with the same code, within two edits.

    Both inputs must hold distinct, non-null code and location pairs. Case and Unicode composition are
    ignored. Ties resolve to the lexicographically smallest name, with ``unrivalled`` set to false.
    Properties with no match get nulls.
    """
    normalized_df = materialize(
        unmatched_df.withColumn("spelling", normalize_text("location_name")),
        "spellings",
    )
    candidates_df = (
        reference_df.join(
            distinct_keys(normalized_df, ["property_code"]),
            "property_code",
            "left_semi",
        )
        .groupBy("property_code", normalize_text("location_name").alias("spelling"))
        .agg(
            F.min("location_name").alias("least"),
            F.max("location_name").alias("greatest"),
        )
    )
    best_matches_df = (
        _generate_candidate_pairs(
            normalized_df, materialize(candidates_df, "candidates")
        )
        .withColumn(
            "distance", F.levenshtein("spelling", "listed_spelling", MAX_EDIT_DISTANCE)
        )
        .where(F.col("distance") >= 0)
        .groupBy(PROPERTY_KEY)
        .agg(
            F.min(F.struct("distance", "least")).alias("first"),
            F.max(F.struct(-F.col("distance"), "greatest")).alias("last"),
        )
    )
    return normalized_df.join(best_matches_df, PROPERTY_KEY, "left").select(
        *PROPERTY_KEY,
        F.col("first.least").alias("suggested_location"),
        "first.distance",
        (F.col("first.least") == F.col("last.greatest")).alias("unrivalled"),
    )


def _generate_candidate_pairs(
    unmatched_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Pair each unmatched name with every close ``listed_spelling`` of its code. May include false positives."""
    code_key = ["property_code"]
    rename_map = {"spelling": "listed_spelling"}
    large_groups_df = distinct_keys(
        candidates_df.groupBy(code_key)
        .count()
        .where(F.col("count") > BRUTE_FORCE_MAX_NAMES),
        code_key,
    )
    brute_force_pairs_df = unmatched_df.join(
        candidates_df.join(large_groups_df, code_key, "left_anti").withColumnsRenamed(
            rename_map
        ),
        code_key,
    )
    probes_df = _with_blocking_keys(
        unmatched_df.join(large_groups_df, code_key, "left_semi"), MAX_EDIT_DISTANCE
    )
    index_df = _with_blocking_keys(
        candidates_df.join(large_groups_df, code_key, "left_semi"), 0
    ).withColumnsRenamed(rename_map)
    # Force a sort-merge join: Spark estimates an exploded DataFrame at its input size and would broadcast millions of keys.
    blocking_pairs_df = probes_df.join(
        index_df.hint("merge"), [*code_key, "search_key"]
    )
    return brute_force_pairs_df.unionByName(
        blocking_pairs_df.select(brute_force_pairs_df.columns)
    )


def _with_blocking_keys(names_df: DataFrame, max_shift: int) -> DataFrame:
    """Add a ``search_key`` row for each way to mask two segments whose lengths change by up to ``max_shift`` in total."""

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    left_segment = F.col("left_segment")
    right_segment = F.col("right_segment")
    left_growth = F.col("left_growth")
    right_growth = F.col("right_growth")
    remaining_shift = max_shift - F.abs(left_growth)
    keys_per_name = math.comb(NUM_SEGMENTS, 2) * (2 * max_shift * (max_shift + 1) + 1)
    masks_df = (
        repartition_by_row_count(
            names_df, ["property_code", "spelling"], names_df.count() * keys_per_name
        )
        .withColumn("left_segment", explode_range(0, NUM_SEGMENTS - 2))
        .withColumn("right_segment", explode_range(left_segment + 1, NUM_SEGMENTS - 1))
        .withColumn("left_growth", explode_range(-max_shift, max_shift))
        .withColumn("right_growth", explode_range(-remaining_shift, remaining_shift))
    )
    reference_length = F.length("spelling") - left_growth - right_growth

    def slice_segments(first: Column, stop: Column, shift: Column) -> Column:
        start, end = (
            (reference_length * index / NUM_SEGMENTS).cast("int")
            for index in (first, stop)
        )
        return F.substring("spelling", start + shift + 1, end - start)

    blocking_key = F.xxhash64(
        reference_length,
        left_segment,
        right_segment,
        slice_segments(F.lit(0), left_segment, F.lit(0)),
        slice_segments(left_segment + 1, right_segment, left_growth),
        slice_segments(
            right_segment + 1, F.lit(NUM_SEGMENTS), left_growth + right_growth
        ),
    )
    return masks_df.withColumn("search_key", blocking_key)
