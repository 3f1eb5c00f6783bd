"""Health metrics and incidents for the readings service, derived from its responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.operators.responses import is_outage, with_outcome

MICROS_PER_MINUTE = 60_000_000

OUTCOME_COUNT_COLUMNS = {
    "ok": "ok_calls",
    "empty": "empty_calls",
    "bad_payload": "bad_payloads",
    "http_error": "http_errors",
    "transport_error": "transport_errors",
}


def count_outcomes_per_window(
    responses: DataFrame, window_duration: str = "15 minutes"
) -> DataFrame:
    """Count calls by outcome per energy type and time window. Also supports streaming DataFrames."""
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in OUTCOME_COUNT_COLUMNS.items()
    ]
    return (
        with_outcome(responses)
        .groupBy(F.window("fetched_at", window_duration), "reporting_group")
        .agg(F.count("*").alias("calls"), *outcome_counts)
        .select(
            F.col("window.start").alias("window_start"),
            "reporting_group",
            "calls",
            *OUTCOME_COUNT_COLUMNS.values(),
        )
    )


def failures_to_incidents(responses: DataFrame) -> DataFrame:
    """Return one incident for each call that failed because of a service outage."""
    return responses.where(is_outage()).select(
        "property_code",
        F.col("fetched_at").alias("first_failure"),
        F.col("fetched_at").alias("last_failure"),
        F.lit(1).cast("long").alias("failures"),
    )


def merge_incidents(incidents: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge incidents of the same property code that overlap or are at most ``gap_minutes`` apart.

    Incidents that start in the same ``gap_minutes`` time bucket always merge, so they are
    pre-aggregated before the shuffle. The window then sees at most one row per code and bucket.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    agg_exprs = [
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("failures").alias("failures"),
    ]
    start_micros = F.unix_micros("first_failure")
    bucket = (start_micros - F.pmod(start_micros, gap_micros)).alias("slot")
    buckets_df = incidents.groupBy("property_code", bucket).agg(*agg_exprs)
    code_window = Window.partitionBy("property_code").orderBy("slot")
    preceding_window = code_window.rowsBetween(Window.unboundedPreceding, -1)
    micros_since_last_failure = start_micros - F.unix_micros(
        F.max("last_failure").over(preceding_window)
    )
    return (
        buckets_df.withColumn("opens", micros_since_last_failure > gap_micros)
        .withColumn("incident", F.count_if("opens").over(code_window))
        .groupBy("property_code", "incident")
        .agg(*agg_exprs)
        .drop("incident")
    )
