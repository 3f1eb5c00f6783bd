"""Summarize selected property codes as a few ranges, so a scan can skip files and pages with no matches.

Join keys are not pushed down to a Parquet scan, and an IN list would grow with the selection. Ranges can
be pushed down and are bounded in number: a few codes get one range each, and more codes share wider ones.
They work on any files sorted by code, at least within each day, and need no layout or index other than
Parquet's own statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each range adds two comparisons to the scan's generated code, which must stay short enough to be compiled.
MAX_RANGES = 16

CodeRange = tuple[bytes, bytes]


@dataclass(frozen=True)
class CodeRanges:
    """Sorted, inclusive ranges of UTF-8 encoded codes. ``uncoded`` is whether null codes are included."""

    spans: tuple[CodeRange, ...] = ()
    uncoded: bool = False

    @classmethod
    def of(cls, keys_df: DataFrame, most_ranges: int = MAX_RANGES) -> "CodeRanges":
        """Compute ranges covering every ``property_code``. Collects one row per range, regardless of key count."""
        codes_df = keys_df.select(
            F.col("property_code").cast("binary").alias("code")
        ).distinct()
        by_partition = codes_df.repartitionByRange(most_ranges, "code").groupBy(
            F.spark_partition_id().alias("run")
        )
        bounds = (
            by_partition.agg(F.min("code"), F.max("code"), F.bool_or(F.isnull("code")))
            .drop("run")
            .collect()
        )
        ranges = sorted(
            (bytes(min_code), bytes(max_code))
            for min_code, max_code, _ in bounds
            if min_code is not None
        )
        return cls(tuple(ranges), any(has_null for *_, has_null in bounds))

    def condition(self) -> Column:
        """Build a predicate for these ranges that can be pushed down to Parquet statistics."""
        predicates = ["property_code IS NULL"] if self.uncoded else []
        if self.spans:
            lower = _to_hex_literal(self.spans[0][0])
            upper = _to_hex_literal(self.spans[-1][1])
            predicates.append(
                f"property_code >= {lower} AND property_code <= {upper} AND {_build_range_predicate(self.spans)}"
            )
        return F.expr(" OR ".join(predicates) or "false")


def _build_range_predicate(ranges: Sequence[CodeRange]) -> str:
    """Build a SQL predicate that excludes the gaps between ranges, structured as a binary search."""
    if len(ranges) == 1:
        return "true"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"(property_code <= {_to_hex_literal(lower[-1][1])} AND {_build_range_predicate(lower)} "
        f"OR property_code >= {_to_hex_literal(upper[0][0])} AND {_build_range_predicate(upper)})"
    )


def _to_hex_literal(code: bytes) -> str:
    """Encode a code as a hex literal to prevent SQL injection."""
    return f"string(X'{code.hex()}')"
