"""Column helpers for operators that pass the caller's other columns through unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into columns, replacing any with the same name. The struct is evaluated once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often lambdas in the body reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(
    values: Column, combine: Callable[[Column, Column], Column], chunk_size: int = 128
) -> Column:
    """Return the running totals of a non-empty array, with a leading 0.

    Each append copies the array, so totals are built in chunks of ``chunk_size`` and flattened at the end.
    """

    def append_total(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_in_chunks(values: Column) -> Column:
        def append_chunk(chunks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(chunks, -1), -1, 1)
            totals = F.aggregate(
                F.slice(values, start, chunk_size), carry, append_total
            )
            return F.array_append(chunks, F.slice(totals, 2, chunk_size))

        starts = F.sequence(F.lit(1), F.size(values), F.lit(chunk_size))
        return F.flatten(
            F.aggregate(
                starts,
                F.array(F.array(F.lit(0))).cast("array<array<int>>"),
                append_chunk,
            )
        )

    return let(values, scan_in_chunks)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return each leftmost ``match`` with its ``start`` and exclusive ``end`` offsets in code points.

    Null text yields an empty array. Spark does not report match offsets, so they are computed from
    the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            return F.struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            )

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        ends = prefix_sums(strides, lambda acc, stride: acc + stride)
        return F.zip_with(matches, F.slice(ends, 2, F.size(matches)), to_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).toDF("doc_id", "text")
