"""Build requests for the readings service."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.dates import date_literal
from meterledger.functions.text import percent_encode
from meterledger.operators.joins import distinct_keys
from meterledger.schemas import MAIN_ENERGY_TYPES

# Readings are published up to two weeks late, so every run refetches the last two weeks.
LOOKBACK_DAYS = 14

# The query string that the service expects.
QUERY_STRING = (
    "Record=PropertyCode&SearchString=%s&ReportingGroup=%s&StartTime=%s&EndTime=%s"
)


@dataclass(frozen=True)
class FetchRun:
    """Parameters for fetching ``energy_types`` for ``run_date`` and the preceding ``lookback_days``."""

    run_date: date = field(default_factory=date.today)
    lookback_days: int = LOOKBACK_DAYS
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES

    def __post_init__(self):
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if isinstance(self.energy_types, str) or not self.energy_types:
            raise ValueError("energy_types must be a list of at least one name")

    @property
    def start_date(self) -> date:
        return self.run_date - timedelta(days=self.lookback_days)


def explode_energy_types(energy_types: Sequence[str]) -> Column:
    """Return a column that explodes each row into one row per distinct energy type."""
    return F.explode(F.lit(list(dict.fromkeys(energy_types))))


def with_date_range(df: DataFrame, run: FetchRun) -> DataFrame:
    return df.withColumns(
        {
            "start_date": date_literal(run.start_date),
            "end_date": date_literal(run.run_date),
        }
    )


def build_requests_per_row(properties: DataFrame, run: FetchRun) -> DataFrame:
    """Build one request per input row and energy type, keeping the input columns."""
    return with_date_range(
        properties.withColumn(
            "reporting_group", explode_energy_types(run.energy_types)
        ),
        run,
    )


def build_distinct_requests(properties: DataFrame, run: FetchRun) -> DataFrame:
    """Build one request per property code and energy type; a response covers all of a code's locations."""
    properties_with_code = properties.dropna(subset=["property_code"])
    return build_requests_per_row(
        distinct_keys(properties_with_code, ["property_code"]), run
    )


def with_request_url(requests: DataFrame, base_url: str) -> DataFrame:
    """Add ``request_url``. Values are percent-encoded, so a code with ``&`` cannot alter the request."""
    query = F.format_string(
        QUERY_STRING,
        percent_encode("property_code"),
        percent_encode("reporting_group"),
        F.col("start_date").cast("string"),
        F.col("end_date").cast("string"),
    )
    url_prefix = base_url + ("&" if "?" in base_url else "?")
    return requests.withColumn("request_url", F.concat(F.lit(url_prefix), query))
