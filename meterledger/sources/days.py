"""Date ranges covered by a batch of rows, used to limit a load's table reads to the affected dates."""

import calendar
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.dates import date_literal, month_start

DateRange = tuple[date, date]


@dataclass(frozen=True)
class Days:
    """Sorted, inclusive date ranges. ``undated`` is whether null dates are included."""

    spans: tuple[DateRange, ...] = ()
    undated: bool = False

    @classmethod
    def of(cls, df: DataFrame, date_col: Column) -> "Days":
        """Compute ranges covering every row, from the min to the max date of each month with data.

        An outlier dated 1970 therefore adds one day rather than fifty years. Collects one row per
        calendar month, regardless of input size.
        """
        return cls.with_count(df, date_col)[0]

    @classmethod
    def with_count(cls, df: DataFrame, date_col: Column) -> tuple["Days", int]:
        """Compute ``Days.of`` and the row count in a single pass."""
        month_stats = (
            df.groupBy(month_start(date_col))
            .agg(F.min(date_col), F.max(date_col), F.count("*"))
            .collect()
        )
        return cls._covering([(start, end) for _, start, end, _ in month_stats]), sum(
            count for *_, count in month_stats
        )

    @classmethod
    def of_each(
        cls, df: DataFrame, date_col: Column, batch: Column
    ) -> dict[Any, "Days"]:
        """Compute ``Days.of`` for each value of ``batch`` in a single pass. ``batch`` must have low cardinality."""
        ranges_by_batch = defaultdict(list)
        month_stats = (
            df.groupBy(batch, month_start(date_col))
            .agg(F.min(date_col), F.max(date_col))
            .collect()
        )
        for batch_key, _, start, end in month_stats:
            ranges_by_batch[batch_key].append((start, end))
        return {
            batch_key: cls._covering(ranges)
            for batch_key, ranges in ranges_by_batch.items()
        }

    @classmethod
    def _covering(cls, ranges: list[tuple[date | None, date | None]]) -> "Days":
        spans = _merge_spans((start, end) for start, end in ranges if start)
        return cls(spans, undated=(None, None) in ranges)

    @classmethod
    def since(cls, start_date: date) -> "Days":
        return cls(((start_date, date.max),))

    def __bool__(self) -> bool:
        return bool(self.spans) or self.undated

    def __or__(self, other: "Days") -> "Days":
        return Days(
            _merge_spans(self.spans + other.spans), self.undated or other.undated
        )

    def whole_months(self) -> "Days":
        spans = (
            (start.replace(day=1), _last_day_of_month(end)) for start, end in self.spans
        )
        return Days(_merge_spans(spans), self.undated)

    def touch_month(self, month: date | None) -> bool:
        if month is None:
            return self.undated
        return any(
            start <= _last_day_of_month(month) and month <= end
            for start, end in self.spans
        )

    def contain(self, date_col: Column) -> Column:
        """Build a predicate for these dates that is never null and can be pushed down to Parquet statistics."""
        if self == ALL_DAYS:
            return F.lit(True)
        in_ranges = (
            _in_date_ranges(date_col, self.spans) if self.spans else F.lit(False)
        )
        return (
            date_col.isNull() | in_ranges
            if self.undated
            else date_col.isNotNull() & in_ranges
        )


ALL_DAYS = Days(((date.min, date.max),), undated=True)


def _in_date_ranges(date_col: Column, spans: Sequence[DateRange]) -> Column:
    """Build the range predicate as a binary search, keeping expression depth and per-row cost logarithmic."""
    within_bounds = date_col.between(
        date_literal(spans[0][0]), date_literal(spans[-1][1])
    )
    if len(spans) == 1:
        return within_bounds
    middle = len(spans) // 2
    return within_bounds & (
        _in_date_ranges(date_col, spans[:middle])
        | _in_date_ranges(date_col, spans[middle:])
    )


def _last_day_of_month(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def _merge_spans(spans: Iterable[DateRange]) -> tuple[DateRange, ...]:
    merged: list[DateRange] = []
    for start, end in sorted(spans):
        if merged and (start - merged[-1][1]).days <= 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return tuple(merged)
