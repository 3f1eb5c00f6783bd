"""Cleansing and auditing the property list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions.text import split_on_delimiters, strip_white_space
from meterledger.operators.components import connected_components
from meterledger.operators.joins import as_skew_join_side
from meterledger.schemas import PROPERTY, PROPERTY_KEY
from meterledger.sources.frames import create_small_df

# Delimiters between multiple codes in one field: a comma, or the Finnish word for "and".
COMMA = ","
CONJUNCTION = " ja "
CODE_DELIMITERS = (COMMA, CONJUNCTION)

MAX_COLLECTED_PROPERTIES = 10_000

CANDIDATE_KEYS = {
    "code": ["property_code"],
    "code_location": PROPERTY_KEY,
    "whole_row": PROPERTY.names,
}


def filter_nonempty_codes(properties: DataFrame) -> DataFrame:
    """Keep rows whose code is neither null nor empty. Whitespace-only codes are kept."""
    return properties.where(F.col("property_code") != "")


def split_codes(
    properties: DataFrame, delimiters: Sequence[str] = CODE_DELIMITERS
) -> DataFrame:
    """Explode delimited codes into one row per code, preserving the other columns."""
    return properties.withColumn(
        "property_code", F.explode(split_on_delimiters("property_code", delimiters))
    )


def cleanse_codes(
    properties: DataFrame,
    delimiters: Sequence[str] = CODE_DELIMITERS,
    trim: bool = False,
) -> DataFrame:
    """Drop rows without a code and explode delimited codes into one row per code.

    By default the split codes are kept as is, even if padded, empty or duplicated, because stored
    readings are keyed by those exact strings. ``trim`` strips whitespace and drops empty codes.
    """
    exploded_df = split_codes(filter_nonempty_codes(properties), delimiters)
    if not trim:
        return exploded_df
    return filter_nonempty_codes(
        exploded_df.withColumn("property_code", strip_white_space("property_code"))
    )


def count_by(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(F.count("*").alias("counts"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the values of ``key_cols`` that occur in more than one row. Nulls are treated as equal."""
    return count_by(df, key_cols).where(F.col("counts") > 1)


def count_rows_and_locations_by_code(properties: DataFrame) -> DataFrame:
    """Count the rows and distinct locations for each code."""
    return (
        count_by(properties, PROPERTY_KEY)
        .groupBy("property_code")
        .agg(
            F.sum("counts").alias("counts"), F.count("location_name").alias("locations")
        )
        .withColumn("repeated", F.col("counts") > 1)
    )


def audit_keys(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count the distinct and duplicated values of each candidate key.

    All keys are counted in a single pass, and each gets a result row even if the input is empty.
    """
    columns = list(
        dict.fromkeys(
            column for key_cols in candidate_keys.values() for column in key_cols
        )
    )
    grouping_sets = [
        list(key_cols)
        for key_cols in dict.fromkeys(
            tuple(sorted(key_cols)) for key_cols in candidate_keys.values()
        )
    ]
    counts_df = df.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().alias("left_out"), F.count("*").alias("counts")
    )

    def summarize_key(name: str, key_cols: Sequence[str]):
        grouping_id = int(
            "".join("0" if column in key_cols else "1" for column in columns), 2
        )
        in_grouping_set = F.col("left_out") == grouping_id
        return F.struct(
            F.lit(name).alias("key_name"),
            F.count_if(in_grouping_set).alias("key_values"),
            F.count_if(in_grouping_set & (F.col("counts") > 1)).alias(
                "repeated_values"
            ),
        )

    return (
        counts_df.agg(
            F.array(
                *[
                    summarize_key(name, key_cols)
                    for name, key_cols in candidate_keys.items()
                ]
            ).alias("keys")
        )
        .select(F.inline("keys"))
        .withColumn("is_unique", F.col("repeated_values") == 0)
    )


def get_first_properties(properties: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by location, code and name, so trial runs are deterministic."""
    sort_order = map(
        F.asc_nulls_last, ("location_name", "property_code", "property_name")
    )
    return properties.orderBy(*sort_order).limit(limit)


def materialize_first_properties(properties: DataFrame, limit: int) -> DataFrame:
    """Materialize ``get_first_properties``. ``limit`` is capped because the rows are collected to the driver."""
    if not 0 <= limit <= MAX_COLLECTED_PROPERTIES:
        raise ValueError(
            f"a short list has at most {MAX_COLLECTED_PROPERTIES} rows; give a selection instead"
        )
    selected_df = get_first_properties(properties.select(PROPERTY.names), limit)
    return create_small_df(properties.sparkSession, selected_df.collect(), PROPERTY)


def get_unique_property_names(properties: DataFrame) -> DataFrame:
    """Deduplicate to one row per property, keeping the minimum name, so that joins do not fan out."""
    names_df = properties.groupBy(PROPERTY_KEY).agg(
        F.min("property_name").alias("property_name")
    )
    return as_skew_join_side(names_df)


def diff_property_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the properties that were added, removed or renamed between ``old`` and ``new``."""
    combined_df = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    name = F.col("property_name")
    comparison_df = combined_df.groupBy(PROPERTY_KEY).agg(
        F.bool_and(is_new).alias("only_new"),
        F.bool_and(~is_new).alias("only_old"),
        F.min(F.when(~is_new, name)).alias("old_name"),
        F.min(F.when(is_new, name)).alias("new_name"),
    )
    change_kind = (
        F.when(F.col("only_new"), "added")
        .when(F.col("only_old"), "removed")
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed")
    )
    return comparison_df.select(
        *PROPERTY_KEY, change_kind.alias("change_kind"), "old_name", "new_name"
    ).where(F.col("change_kind").isNotNull())


def find_connected_properties(properties: DataFrame) -> DataFrame:
    """Group properties into connected components linked by shared codes or shared locations.

    Each code at a location gets an edge only to that location's minimum code. This yields the same
    components as linking all pairs, with fewer edges than there are properties.
    """
    has_nonblank_key = (F.trim("property_code") != "") & (F.trim("location_name") != "")
    property_keys_df = (
        properties.where(has_nonblank_key).select(PROPERTY_KEY).distinct()
    )
    anchors_df = property_keys_df.groupBy("location_name").agg(
        F.min("property_code").alias("anchor")
    )
    anchored_df = property_keys_df.join(as_skew_join_side(anchors_df), "location_name")
    edges_df = anchored_df.select(
        F.col("property_code").alias("source"), F.col("anchor").alias("target")
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "property_code"
    )
    members_df = anchored_df.join(components_df, "property_code", "left").withColumn(
        "component", F.coalesce("component", "property_code")
    )
    component_stats_df = members_df.groupBy("component").agg(
        F.min("property_code").alias("group_code"),
        F.count_distinct("property_code").alias("group_codes"),
        F.count_if(F.col("property_code") == F.col("anchor")).alias("group_locations"),
    )
    return members_df.join(as_skew_join_side(component_stats_df), "component").select(
        *PROPERTY_KEY, "group_code", "group_codes", "group_locations"
    )
