"""Join helpers for handling data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_skew_join_side(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join to a larger, possibly skewed DataFrame, leaving its rows unchanged.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle.
    An aggregate on the join key reuses its existing partitioning, which silently disables skew join
    optimization. Passing it through a generator hides that partitioning, at the cost of reshuffling
    this smaller side. Spark still broadcasts it instead if it is small enough.
    """
    return aggregated_df.select(F.inline(F.array(F.struct(*aggregated_df.columns))))


def distinct_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the distinct keys of ``df`` for use as the right side of a semi or anti join."""
    return as_skew_join_side(df.select(key_cols).distinct())


def anti_join_aggregate(
    aggregated_df: DataFrame, right_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Anti join an aggregate grouped by ``key_cols`` to ``right_df``. Null keys never match.

    Spark may push a plain anti join below the aggregation, which shuffles and sorts every input row.
    This uses a left outer join and a null filter instead, because outer joins are not pushed down.
    """
    right_keys_df = (
        right_df.select(key_cols).distinct().withColumn("key_found", F.lit(True))
    )
    return (
        aggregated_df.join(right_keys_df, key_cols, "left")
        .where(F.col("key_found").isNull())
        .drop("key_found")
    )
