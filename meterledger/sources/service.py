"""Spark interface to the readings service: maps a DataFrame of requests to a DataFrame of responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.schemas import REQUEST_KEY, RESPONSE, SERIES_KEY


class Service(Protocol):
    def call(self, requests_df: DataFrame) -> DataFrame:
        """Return the status, body and error of every call for the distinct requests in ``requests_df``.

        A request can have zero or more responses. Failed calls are returned as rows and never
        raised as exceptions. Reusing the result must not repeat the calls.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays stored responses, so that a run can be repeated without calling the live service."""

    responses: DataFrame

    def call(self, requests_df: DataFrame) -> DataFrame:
        return self.responses.join(requests_df, REQUEST_KEY, "left_semi").select(
            RESPONSE.names
        )


@dataclass(frozen=True)
class ArchivedService:
    """Serves requests for any date range from archived responses that were fetched for other ranges.

    A request receives every response that overlaps its date range, with the dates clipped to the overlap.
    """

    responses: DataFrame

    def call(self, requests_df: DataFrame) -> DataFrame:
        ranges_df = requests_df.select(REQUEST_KEY).toDF(
            *SERIES_KEY, "asked_from", "asked_to"
        )
        start = F.greatest("start_date", "asked_from")
        end = F.least("end_date", "asked_to")
        clipped_df = self.responses.join(ranges_df, SERIES_KEY).withColumns(
            {"start_date": start, "end_date": end}
        )
        return clipped_df.where("start_date <= end_date").select(RESPONSE.names)
