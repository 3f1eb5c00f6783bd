"""Version history of readings (SCD Type 2): each meter-day value with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.operators.records import normalize_records
from meterledger.operators.responses import extract_response_readings
from meterledger.operators.series import filter_valid_readings
from meterledger.schemas import METER_DAY_KEY, READING, READING_VERSION


def union_fetched_readings(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the valid readings from parsed records and successful responses, keeping ``fetched_at``."""
    return filter_valid_readings(
        normalize_records(records, "fetched_at").unionByName(
            extract_response_readings(responses, "fetched_at")
        )
    )


def reading_versions(fetched_readings: DataFrame) -> DataFrame:
    """Return one row per interval in which the service reported the same value for a meter and day.

    A version starts (``known_from``) at the first fetch and at each fetch that changes the value, including
    a revert to an earlier one. ``known_until`` is the start of the next version, or null for the latest,
    which holds the final value. If several values share a fetch timestamp, the maximum is kept.

    Partial aggregation combines duplicates before the first shuffle, so each meter and day is reduced to
    one row per service call that returned it, regardless of its input row count.
    """
    value = F.col("reading_value")
    version_window = Window.partitionBy(METER_DAY_KEY).orderBy("known_from")
    return (
        fetched_readings.groupBy(
            *METER_DAY_KEY, F.col("fetched_at").alias("known_from")
        )
        .agg(F.max(value).alias("reading_value"))
        .withColumn("earlier_value", F.lag(value).over(version_window))
        .where(~value.eqNullSafe(F.col("earlier_value")))
        .withColumn("known_until", F.lead("known_from").over(version_window))
        .select(READING_VERSION.names)
    )


def get_readings_as_of(versions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the reading for each meter and day at ``as_of``, including fetches at exactly that time.

    If ``as_of`` is omitted, return the final values. Either way, the filter is pushed down to the file scan.
    """
    is_current = F.col("known_until").isNull()
    if as_of is None:
        return versions.where(is_current).select(READING.names)
    if as_of.tzinfo is None:
        raise ValueError("the instant needs a time zone")
    is_effective = (F.col("known_from") <= as_of) & (
        is_current | (F.col("known_until") > as_of)
    )
    return versions.where(is_effective).select(READING.names)
