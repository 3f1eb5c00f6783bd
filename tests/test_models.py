import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterledger.models import adjusted, baselines, faults, profiles
from meterledger.models.day_factors import day_factors
from meterledger.models.forecast import forecast_usage
from meterledger.queries import models
from meterledger.queries.shared_sql import DAILY_READINGS
from meterledger.sources.snapshot import Snapshot
from tests.helpers import (
    INF,
    NAN,
    to_multiset,
    day,
    connect_duckdb,
    readings_of,
    collect_rows,
)
from tests.odd_snapshot import write_snapshot

START = date(2023, 1, 1)
EDGE_CASE_READINGS = [
    ("odd", "L", day(1), "Electricity", value) for value in (NAN, INF, None)
]
EDGE_CASE_READINGS += [
    (None, "L", day(1), "Electricity", 1.0),
    ("odd", "L", None, "Electricity", 1.0),
]


def history(code, usage_fn, day_offsets=range(400), energy_type="Electricity"):
    """Generate synthetic readings for one meter; ``usage_fn`` maps each date to its value."""
    dates = [START + timedelta(days=offset) for offset in day_offsets]
    return [(code, "L", dt, energy_type, float(usage_fn(dt))) for dt in dates]


def seasonal_angle(dt: date) -> float:
    return 2 * math.pi * (dt - START).days / 365.25


@pytest.fixture(scope="module")
def stored_histories(snapshot_dir):
    histories = defaultdict(dict)
    for code, location, dt, energy_type, value in (
        connect_duckdb(snapshot_dir).sql(DAILY_READINGS).fetchall()
    ):
        histories[code, location, energy_type][dt] = value
    return histories


def test_day_factors_are_stable_when_large_meter_starts_reporting(spark):
    def weather_factor(dt):
        return 1 + 0.5 * math.sin(dt.toordinal())

    rows = history("small", weather_factor, range(40)) + history(
        "other", lambda d: 3 * weather_factor(d), range(40)
    )
    rows += (
        history("large", lambda d: 6 * weather_factor(d), range(20, 40))
        + EDGE_CASE_READINGS
    )
    fitted = {
        dt: factor
        for _, dt, factor, _ in collect_rows(day_factors(readings_of(spark, rows)))
    }
    scale = fmean(map(weather_factor, fitted))
    assert fitted == pytest.approx(
        {dt: weather_factor(dt) / scale for dt in fitted}, rel=1e-3
    )
    assert len(fitted) == 40


def test_outlier_clipping_iterates_until_convergence(spark):
    values = [9.0, 11.0] * 20 + [10.0**power for power in range(2, 14)]
    rows = history("spiky", lambda d: values[(d - START).days], range(len(values)))
    rows += (
        history("flat", lambda _: 0.1, range(30))
        + history("single", lambda _: -2, [0])
        + EDGE_CASE_READINGS
    )
    baselines_df = baselines.clipped_baselines(readings_of(spark, rows))
    assert sorted(collect_rows(baselines_df.drop("location_name", "energy_type"))) == [
        ("flat", 30, 0, pytest.approx(0.1)),
        ("single", 1, 0, -2.0),
        ("spiky", 40, 12, 10.0),
    ]


def test_seasonal_fit_matches_numpy_least_squares(
    spark, snapshot_dir, stored_histories
):
    expected = {}
    for meter, values in stored_histories.items():
        design = np.array(
            [
                [
                    1,
                    math.cos(seasonal_angle(d)),
                    math.sin(seasonal_angle(d)),
                    d.weekday() >= 5,
                ]
                for d in values
            ]
        )
        if len(values) >= 180 and 0 < design[:, 3].mean() < 1:
            usage = np.array(list(values.values()))
            coefficients = np.linalg.lstsq(design, usage)[0]
            expected[meter] = (
                len(usage),
                *coefficients,
                math.sqrt(np.mean((design @ coefficients - usage) ** 2)),
            )

    fitted = {
        row[:3]: row[3:]
        for row in collect_rows(models.fit_seasonal_baseline(spark, snapshot_dir))
    }
    assert expected and fitted.keys() == expected.keys()
    for meter in expected:
        assert fitted[meter] == pytest.approx(expected[meter], rel=1e-8, abs=1e-7)


def test_seasonal_fit_recovers_coefficients_and_skips_insufficient_data(spark):
    def usage(dt):
        return (
            1e6
            + 3 * math.cos(seasonal_angle(dt))
            - 2 * math.sin(seasonal_angle(dt))
            + 5 * (dt.weekday() >= 5)
        )

    rows = (
        history("exact", usage, range(180))
        + history("short", usage, range(179))
        + EDGE_CASE_READINGS
    )
    rows += [row for row in history("weekdays", usage) if row[2].weekday() < 5]
    (fitted,) = collect_rows(baselines.fit_seasonal_baselines(readings_of(spark, rows)))
    assert fitted[0] == "exact" and fitted[3:] == pytest.approx(
        (180, 1e6, 3, -2, 5, 0), abs=1e-4
    )


def test_forecast_outperforms_recent_mean_on_holdout_days(
    spark, snapshot_dir, stored_histories
):
    forecasts = collect_rows(models.forecast_daily_use(spark, snapshot_dir))
    recent_values = {
        meter: [value for dt, value in values.items() if day(-17) <= dt <= day(10)]
        for meter, values in stored_histories.items()
        if meter[2] in ("Electricity", "Heat")
    }
    expected_keys = [
        (*meter, day(n))
        for meter in recent_values
        if len(recent_values[meter]) >= 14
        for n in range(11, 25)
    ]
    assert to_multiset([row[:4] for row in forecasts]) == to_multiset(expected_keys)
    assert all(0 <= row[4] < INF for row in forecasts)

    errors, naive_errors = [], []
    for *meter, dt, forecast in forecasts:
        actual = stored_histories[tuple(meter)].get(dt, 0)
        if actual > 0:
            errors.append(abs(forecast - actual) / actual)
            naive_errors.append(
                abs(fmean(recent_values[tuple(meter)]) - actual) / actual
            )
    assert median(errors) <= 0.7 * median(naive_errors)

    stored_df = Snapshot(spark, snapshot_dir).read("stored_readings")
    training_df = stored_df.where(F.col("recorded_date") <= day(10)).repartition(5)
    assert to_multiset(forecast_usage(training_df, day(10))) == to_multiset(forecasts)


def test_forecast_without_prior_year_keeps_weekday_and_weekend_levels(spark):
    rows = (
        history("school", lambda d: 2 if d.weekday() >= 5 else 10, range(28))
        + EDGE_CASE_READINGS
    )
    rows += history("backwards", lambda _: -1, range(28))
    forecasts_df = forecast_usage(
        readings_of(spark, rows), date(2023, 1, 28), horizon_days=2
    )
    sunday = date(2023, 1, 29)
    monday = date(2023, 1, 30)
    assert to_multiset(
        forecasts_df.drop("location_name", "energy_type")
    ) == to_multiset(
        [
            ("school", sunday, 2),
            ("school", monday, 10),
            ("backwards", sunday, 0),
            ("backwards", monday, 0),
        ]
    )


def test_clustering_is_compact_deterministic_and_assigns_nearest_centroid(
    spark, snapshot_dir, stored_histories
):
    expected = {}
    for (*key, energy_type), values in stored_histories.items():
        values_by_weekday = [
            [v for d, v in values.items() if v > 0 and d.weekday() == n]
            for n in range(7)
        ]
        if energy_type == "Electricity" and min(map(len, values_by_weekday)) >= 4:
            means = np.array(list(map(fmean, values_by_weekday)))
            expected[tuple(key)] = means / means.mean()

    clustered = sorted(collect_rows(models.cluster_load_profiles(spark, snapshot_dir)))
    assert [row[:2] for row in clustered] == sorted(expected)
    points, assigned_centroids = (
        np.array([row[column] for row in clustered]) for column in (2, 4)
    )
    np.testing.assert_allclose(points, [expected[key] for key in sorted(expected)])
    clusters = {(row[3], *row[4]) for row in clustered}
    assert len(clusters) == len({row[3] for row in clustered}) and {
        cluster_id for cluster_id, *_ in clusters
    } <= set(range(6))
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert all(
        (squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-12).all()
        for _, *centroid in clusters
    )
    assert squared_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()

    repartitioned_df = (
        Snapshot(spark, snapshot_dir).read("stored_readings").repartition(5)
    )
    reclustered = sorted(
        collect_rows(
            profiles.cluster_profiles(profiles.weekly_profiles(repartitioned_df))
        )
    )
    assert [row[3:] for row in reclustered] == [row[3:] for row in clustered]


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        row for code in "ABC" for row in history(code, lambda _: 5, range(28))
    ] + EDGE_CASE_READINGS
    clustered_df = profiles.cluster_profiles(
        profiles.weekly_profiles(readings_of(spark, rows))
    )
    assert sorted(collect_rows(clustered_df)) == [
        (code, "L", [1.0] * 7, 0, [1.0] * 7) for code in "ABC"
    ]


def test_injected_faults_rank_highest_with_correct_symptom(spark):
    rng = random.Random(4)

    def healthy_usage(dt):
        return (
            (2 + math.cos(seasonal_angle(dt)))
            * (0.6 if dt.weekday() >= 5 else 1)
            * rng.gauss(1, 0.04)
        )

    injected_faults = {
        "negative_values": lambda d: healthy_usage(d)
        * (-1 if d.day == 3 or d.day == 17 else 1),
        "zero_values": lambda d: healthy_usage(d) * (d.month not in (3, 4, 5, 6)),
        "frozen_values": lambda d: 2.5 if d.month in (3, 4, 5) else healthy_usage(d),
        "spikes": lambda d: healthy_usage(d) * (20 if d.day in (3, 17) else 1),
        "erratic_use": lambda d: healthy_usage(d) * math.exp(rng.gauss(0, 0.4)),
        "rising_use": lambda d: healthy_usage(d) * (2 if d >= date(2024, 1, 5) else 1),
    }
    rows = [
        row
        for symptom, usage_fn in injected_faults.items()
        for row in history(symptom, usage_fn)
    ]
    rows += (
        history("missing_days", healthy_usage, [n for n in range(400) if n % 40 < 25])
        + EDGE_CASE_READINGS
    )
    for index in range(40):
        scale = rng.uniform(1, 1000)
        rows += history(
            f"sound{index}",
            lambda d: scale * healthy_usage(d),
            range(rng.randrange(300), 400),
        )

    rows += history("new", healthy_usage, range(5)) + history(
        "other", healthy_usage, energy_type="heat"
    )

    ranking = faults.rank_meters_for_inspection(readings_of(spark, rows)).collect()
    symptoms = [*injected_faults, "missing_days"]
    unscored = [(row.property_code, row.score, row.days) for row in ranking[-2:]]
    assert unscored == [("new", None, 5), ("other", None, 400)]
    assert len(ranking) == len(symptoms) + 42
    faulty_meters = ranking[: len(symptoms)]
    healthy_meters = ranking[len(symptoms) :]
    assert {(row.property_code, row.main_symptom) for row in faulty_meters} == set(
        zip(symptoms, symptoms)
    )
    assert faulty_meters[-1].score > 3 * healthy_meters[0].score


def test_detects_injected_level_shifts_without_false_positives(spark):
    rng = random.Random(6)

    def generate_readings(code, ratio=1.0, shift_date=date.max, weekend_factor=1.0):
        def usage(dt):
            level = (ratio if dt >= shift_date else 1) * (
                weekend_factor if dt.weekday() >= 5 else 1
            )
            return level * (2 + math.cos(seasonal_angle(dt))) * rng.gauss(1, 0.05)

        return history(code, usage, range(200))

    shifts = {"up": (2.0, date(2023, 3, 1)), "down": (0.6, date(2023, 6, 10))}
    rows = [
        row for code, shift in shifts.items() for row in generate_readings(code, *shift)
    ] + EDGE_CASE_READINGS
    rows += generate_readings("slight", 1.1, date(2023, 4, 1)) + history(
        "unused", lambda _: 0
    )
    rows += [
        row
        for n in range(40)
        for row in generate_readings(f"sound{n}", weekend_factor=rng.uniform(0.2, 1))
    ]
    readings_df = readings_of(spark, rows)
    detected = adjusted.detect_level_shifts(
        readings_df, day_factors(readings_df)
    ).collect()
    assert {row.property_code: (row.ratio, row.shift_date) for row in detected} == {
        code: (pytest.approx(ratio, rel=0.05), shift_date)
        for code, (ratio, shift_date) in shifts.items()
    }


def test_adjusts_rare_energy_types_without_dropping_meters(spark, tmp_path):
    rng = random.Random(8)
    shift_date = date(2023, 4, 1)

    def generate_water_readings(code, ratio=1.0):
        def usage(dt):
            return (
                (ratio if dt >= shift_date else 1)
                * (2 + math.cos(seasonal_angle(dt)))
                * rng.gauss(1, 0.03)
            )

        return history(code, usage, range(200), "Water")

    rows = generate_water_readings("leak", 2.0) + [
        row for n in range(20) for row in generate_water_readings(f"sound{n}")
    ]
    rows += history("misspelled", lambda _: 3, range(2), "water") + history(
        "idle", lambda _: 0, range(2), "Heat"
    )
    snapshot_path = write_snapshot(tmp_path, {"stored_readings": rows})
    assert [
        (row.property_code, row.shift_date)
        for row in models.usage_level_shifts(spark, snapshot_path).collect()
    ] == [("leak", shift_date)]
    monthly_totals = {
        row.property_code: row.adjusted_total
        for row in models.weather_adjusted_use(spark, snapshot_path).collect()
    }
    assert set(monthly_totals) == {row[0] for row in rows} and (
        monthly_totals["misspelled"],
        monthly_totals["idle"],
    ) == (6, 0)
