import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterledger.operators import sketches
from tests.helpers import INF, NAN, to_multiset, day, readings_of, collect_rows

EDGE_CASE_READINGS = [
    ("A", "L", day(1), "Heat", NAN),
    ("A", "L", day(1), "Heat", INF),
    ("A", "L", day(1), "Heat", None),
    ("A", "L", None, "Heat", 1.0),
    ("A", None, day(1), "Heat", 1.0),
    (None, "L", day(1), "Heat", 1.0),
    ("A", "L", day(1), None, 1.0),
    ("ab", "c", day(1), "Water", 1.0),
    ("a", "bc", day(1), "Water", 2.0),
]


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic readings with a few frequent codes and too many properties for any sketch to be exact."""
    rng = random.Random(2)
    code_weights = {"third": 0.33, "big": 0.011, "between": 0.007, "small": 0.004}
    codes = rng.choices(
        [*code_weights, None],
        [*code_weights.values(), 1 - sum(code_weights.values())],
        k=60_000,
    )
    return EDGE_CASE_READINGS + [
        (
            code or f"c{i}",
            f"l{i % 45_000}",
            day(rng.randint(-20, 20)),
            "Heat",
            rng.expovariate(0.1),
        )
        for i, code in enumerate(codes)
    ]


@pytest.fixture(scope="module")
def readings(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sketches") / "readings")
    readings_of(spark, rows).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def test_distinct_property_estimates_are_within_tolerance_and_ignore_duplicates(
    readings, rows
):
    exact = defaultdict(list)
    for code, location, recorded_date, energy_type, value in rows:
        if None not in (
            code,
            location,
            recorded_date,
            energy_type,
            value,
        ) and math.isfinite(value):
            for month in (recorded_date.replace(day=1), None):
                exact[energy_type, month].append((code, location))

    estimated = collect_rows(sketches.estimate_distinct_properties(readings))
    assert {row[:2] for row in estimated} == set(exact)
    for energy_type, month, row_count, property_count in estimated:
        assert row_count == len(exact[energy_type, month])
        assert property_count == pytest.approx(
            len(set(exact[energy_type, month])), rel=0.03
        )
    with_duplicates_df = sketches.estimate_distinct_properties(
        readings.union(readings).repartition(7)
    )
    assert to_multiset(with_duplicates_df) == to_multiset(
        [(t, m, 2 * count, n) for t, m, count, n in estimated]
    )


def test_quantile_estimates_are_within_rank_error_bound(readings, rows):
    exact = defaultdict(list)
    for _, _, recorded_date, energy_type, value in rows:
        if None not in (recorded_date, energy_type, value) and math.isfinite(value):
            exact[energy_type, recorded_date.replace(day=1)].append(value)

    estimated = collect_rows(sketches.estimate_reading_quantiles(readings))
    assert {row[:2] for row in estimated} == set(exact)
    for energy_type, month, count, *estimates in estimated:
        values = sorted(exact[energy_type, month])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_finds_frequent_codes_among_many_rare_codes(readings, rows):
    exact = Counter(row[0] for row in rows if row[0] is not None)
    frequent_codes = collect_rows(sketches.find_frequent_codes(readings))
    assert (
        {"third", "big"}
        <= {row[0] for row in frequent_codes}
        <= {"third", "big", "between"}
    )
    for code, estimate, total in frequent_codes:
        assert total == exact.total() and abs(estimate - exact[code]) <= total / 400


def test_sampling_keeps_complete_histories_and_is_deterministic(readings, rows):
    sample = collect_rows(sketches.sample_properties(readings, 0.1, seed=1))
    sampled_keys = {row[:2] for row in sample}
    all_keys = {row[:2] for row in rows if None not in row[:2]}
    assert (
        to_multiset(sample)
        == to_multiset([row for row in rows if row[:2] in sampled_keys])
        and sampled_keys < all_keys
    )
    assert abs(len(sampled_keys) - len(all_keys) / 10) <= 1.5 * math.sqrt(len(all_keys))
    top_code_keys = [
        {key for key in keys if key[0] == "third"} for keys in (sampled_keys, all_keys)
    ]
    assert len(top_code_keys[0]) / len(top_code_keys[1]) == pytest.approx(
        0.1, abs=0.015
    )

    extended_df = readings.union(
        readings.withColumn("reading_value", F.lit(0.0))
    ).repartition(3)
    assert {
        row[:2] for row in collect_rows(sketches.sample_properties(extended_df, 0.1, 1))
    } == sampled_keys
    assert {
        row[:2] for row in collect_rows(sketches.sample_properties(readings, 0.1, 2))
    } != sampled_keys
    assert sketches.sample_properties(readings, 0, 1).isEmpty()
    assert {
        row[:2] for row in collect_rows(sketches.sample_properties(readings, 1, 1))
    } == all_keys
