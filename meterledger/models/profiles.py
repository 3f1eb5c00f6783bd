"""Peer groups of buildings with a like weekly pattern of use."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.dates import day_of_week
from meterledger.operators.series import array_sum, get_daily_values_by_meter
from meterledger.schemas import PROPERTY_KEY
from meterledger.sources.scratch import cached, materialize

DAYS_OF_WEEK = range(1, 8)
PROFILES_PER_TASK = 100_000

# Sums depend on the order of rows in their last digits. Cutting those off before and after the
# training gives the same clusters on every run.
ROUNDING_DECIMALS = 9


def weekly_profiles(
    readings: DataFrame, energy_type: str = "Electricity", min_days: int = 4
) -> DataFrame:
    """Per property, its mean positive use from Monday to Sunday relative to the week's mean.

    Properties with fewer than ``min_days`` values on any day of the week are left out.
    """
    value = F.col("reading_value")
    by_day = [F.when(F.col("day_of_week") == day, value) for day in DAYS_OF_WEEK]
    return (
        get_daily_values_by_meter(
            readings.where((F.col("energy_type") == energy_type) & (value > 0))
        )
        .withColumn("day_of_week", day_of_week("recorded_date"))
        .groupBy(PROPERTY_KEY)
        .agg(
            F.least(*map(F.count, by_day)).alias("fewest_days"),
            F.array(*map(F.avg, by_day)).alias("means"),
        )
        .where(F.col("fewest_days") >= min_days)
        .withColumn("week_mean", array_sum("means") / len(DAYS_OF_WEEK))
        .withColumn(
            "profile", F.transform("means", lambda mean: mean / F.col("week_mean"))
        )
        .select(*PROPERTY_KEY, "profile")
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Add to each profile the number and centre of the nearest of at most ``clusters`` k-means."""
    profiles = materialize(profiles, "profiles")
    centres = _fit_centroids(profiles, clusters, seed)
    known = F.lit(centres).cast("array<array<double>>")
    distances = F.transform(
        known, lambda centre: _squared_distance(F.col("profile"), centre)
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return (
        profiles.withColumn("distances", distances)
        .withColumn("cluster_id", nearest)
        .withColumn("centre", F.get(known, "cluster_id"))
        .drop("distances")
    )


def _fit_centroids(profiles: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    pattern = F.transform("profile", lambda share: F.round(share, ROUNDING_DECIMALS))
    # With no more patterns than clusters there is nothing to learn, and k-means would fail.
    patterns = profiles.select(pattern).distinct().take(clusters + 1)
    if len(patterns) <= clusters:
        return sorted(row[0] for row in patterns)
    # The seeded start of k-means draws by position, so positions must not depend on the cluster.
    points = (
        profiles.repartition(1 + profiles.count() // PROFILES_PER_TASK, *PROPERTY_KEY)
        .sortWithinPartitions(PROPERTY_KEY)
        .select(array_to_vector(pattern).alias("features"))
    )
    with cached(points):
        model = KMeans(k=clusters, seed=seed, tol=1e-3).fit(points)
    return sorted(
        centre.round(ROUNDING_DECIMALS).tolist() for centre in model.clusterCenters()
    )


def _squared_distance(a: Column, b: Column) -> Column:
    return array_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))
