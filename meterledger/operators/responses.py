"""Classify and parse raw responses from the readings service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.documents import json_array_size, parse_json_objects
from meterledger.operators.records import normalize_records
from meterledger.schemas import READING_JSON, REQUEST_KEY

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR = 500

# Ordered from best to worst.
OUTCOMES = ("ok", "empty", "bad_payload", "http_error", "transport_error")
FAILURE_OUTCOMES = OUTCOMES[2:]
UNANSWERED = "unanswered"


def _successful_body() -> Column:
    return F.when(F.col("http_status") == HTTP_OK, F.col("response_body"))


def record_count() -> Column:
    """Return the length of a successful response's JSON array, or null for any failure."""
    return json_array_size(_successful_body())


def classify_outcome(num_records: Column) -> Column:
    """Classify a response as one of ``OUTCOMES`` from its HTTP status and record count."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "transport_error")
        .when(status != HTTP_OK, "http_error")
        .when(num_records.isNull(), "bad_payload")
        .when(num_records == 0, "empty")
        .otherwise("ok")
    )


def is_final_response() -> Column:
    """Return true if no retry is needed: the response is a 200 with a JSON array, or a 404."""
    return F.col("http_status").eqNullSafe(HTTP_NOT_FOUND) | record_count().isNotNull()


def is_outage() -> Column:
    """Return true for a transport error, rate limiting (429) or a server error (5xx)."""
    status = F.col("http_status")
    return (
        status.isNull()
        | (status == HTTP_TOO_MANY_REQUESTS)
        | (status >= HTTP_SERVER_ERROR)
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add the ``records`` count and ``outcome`` without materializing the records."""
    with_counts = responses.withColumn("records", record_count())
    return with_counts.withColumn("outcome", classify_outcome(F.col("records")))


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Replace the body with ``payload``, its parsed array of records, and add ``outcome``."""
    return (
        responses.withColumn(
            "payload", parse_json_objects(_successful_body(), READING_JSON)
        )
        .withColumn("outcome", classify_outcome(F.array_size("payload")))
        .drop("response_body")
    )


def explode_payload(parsed_responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``payload`` into one row per record, leaving the values unchanged.

    Records do not include the requested property code, so it is taken from the request.
    """
    # Use posexplode_outer so Spark does not infer a filter that would parse each body again.
    exploded = parsed_responses.select(
        *passthrough_cols,
        "property_code",
        F.posexplode_outer("payload").alias("record_index", "record"),
    )
    return exploded.where(F.col("record").isNotNull()).select(
        *passthrough_cols,
        "record_index",
        "property_code",
        F.col("record.timestamp").alias("reading_time"),
        F.col("record.reportingGroup").alias("reporting_group"),
        F.col("record.locationName").alias("location_name"),
        F.col("record.value").alias("reading_value"),
        F.col("record.unit").alias("unit_name"),
    )


def decode(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse successful responses into one row per record, keeping ``passthrough_cols``."""
    return explode_payload(
        parse_response_bodies(responses.where(F.col("http_status") == HTTP_OK)),
        *passthrough_cols,
    )


def extract_response_readings(
    responses: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract readings from successful responses, normalized to the reading table schema."""
    return normalize_records(decode(responses, *passthrough_cols), *passthrough_cols)


def summarize_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the response count, best outcome and total record count for each request."""
    outcomes = F.lit([*OUTCOMES, UNANSWERED])
    response_stats = (
        with_outcome(responses)
        .groupBy(REQUEST_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.min(F.array_position(outcomes, F.col("outcome")).cast("int")).alias(
                "best"
            ),
            F.sum("records").alias("records"),
        )
    )
    return requests.join(response_stats, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        F.coalesce("responses", F.lit(0)).alias("responses"),
        F.element_at(outcomes, F.coalesce("best", F.array_size(outcomes))).alias(
            "outcome"
        ),
        F.coalesce("records", F.lit(0)).alias("records"),
    )


def find_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests with no response, successful or failed, that overlaps their date range."""
    response_keys = (
        responses.select(REQUEST_KEY)
        .distinct()
        .toDF("code", "group", "first_day", "last_day")
    )
    keys_match = F.expr("property_code = code AND reporting_group = group")
    dates_overlap = F.expr("first_day <= end_date AND start_date <= last_day")
    return requests.join(response_keys, keys_match & dates_overlap, "left_anti")


def find_requests_to_retry(responses: DataFrame) -> DataFrame:
    """Return requests that never got a final response, with details of their last attempt."""
    attempt = F.struct("fetched_at", "response_id", "http_status", "error_text")
    return (
        responses.select(
            *REQUEST_KEY, is_final_response().alias("settled"), attempt.alias("attempt")
        )
        .groupBy(REQUEST_KEY)
        .agg(
            F.bool_or("settled").alias("settled"),
            F.count("*").alias("attempts"),
            F.max("attempt").alias("last"),
        )
        .where(~F.col("settled"))
        .select(
            *REQUEST_KEY,
            "attempts",
            F.col("last.fetched_at").alias("last_fetched_at"),
            F.col("last.http_status").alias("last_status"),
            F.col("last.error_text").alias("last_error"),
        )
    )


def compute_coverage_by_type(responses: DataFrame) -> DataFrame:
    """Compute the share of requested property codes that returned data, per run and energy type."""
    code_stats = (
        responses.withColumn("records", record_count())
        .groupBy("end_date", "reporting_group", "property_code")
        .agg(F.count("*").alias("calls"), F.max("records").alias("records"))
    )
    return (
        code_stats.groupBy("end_date", "reporting_group")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("asked_codes"),
            F.count_if(F.col("records") > 0).alias("codes_with_data"),
        )
        .withColumn("coverage", F.col("codes_with_data") / F.col("asked_codes"))
    )
