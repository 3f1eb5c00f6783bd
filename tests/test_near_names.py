import random
import re
import unicodedata

from meterledger.operators.near_names import find_nearest_locations
from meterledger.plans.maintenance import repair_locations
from meterledger.queries.loads import repair_orphan_locations
from meterledger.queries.quality import match_orphan_locations
from meterledger.queries.shared_sql import STORED_READINGS
from meterledger.schemas import PROPERTY_KEY
from meterledger.sources.tables import reading_table
from tests.helpers import (
    to_multiset,
    connect_duckdb,
    create_properties_df,
    collect_plan_metrics,
)

LETTERS = "abÄä 1" + chr(0x1F3E0)


def edit_distance(a: str, b: str) -> int:
    a, b = (unicodedata.normalize("NFC", name).lower() for name in (a, b))
    if abs(len(a) - len(b)) > 2:
        return 3
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def brute_force_matches(lookup_keys, listed_keys) -> list[tuple]:
    results = []
    for code, name in lookup_keys:
        scored = [
            (edit_distance(name, listed_name), listed_name)
            for listed_code, listed_name in listed_keys
            if listed_code == code
        ]
        distance, nearest = min([s for s in scored if s[0] <= 2], default=(None, None))
        results.append((code, name, nearest, distance))
    return results


def misspell(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(name))
        name = (
            name[:index]
            + rng.choice(["", rng.choice(LETTERS)])
            + name[index + rng.randint(0, 1) :]
        )
    return rng.choice([name, name.upper(), unicodedata.normalize("NFD", name)])


def test_masked_key_search_matches_brute_force(spark):
    rng = random.Random(5)
    lengths = [0, 1, 2, 3, 5, 11, 12, 13, 25, 40, 130]
    listed_keys = {
        (rng.choice("AAAAAAAAAB"), "".join(rng.choices(LETTERS, k=rng.choice(lengths))))
        for _ in range(90)
    }
    lookup_keys = {
        (code, misspell(rng, name)) for code, name in sorted(listed_keys) * 4
    } | {("C", "ab")}

    def create_keys_df(pairs):
        return create_properties_df(spark, [(*pair, None) for pair in pairs]).select(
            PROPERTY_KEY
        )

    matches_df = find_nearest_locations(
        create_keys_df(lookup_keys), create_keys_df(listed_keys)
    )
    assert to_multiset(matches_df.drop("unrivalled")) == to_multiset(
        brute_force_matches(lookup_keys, listed_keys)
    )


def test_matches_and_repairs_orphan_locations_in_snapshot(spark, snapshot_dir):
    conn = connect_duckdb(snapshot_dir)
    reading_keys, listed_keys = (
        {pair for pair in conn.sql(query).fetchall() if None not in pair}
        for query in (
            "SELECT DISTINCT property_code, location_name FROM stored_readings",
            "SELECT DISTINCT property_code, location_name FROM stored_properties",
        )
    )
    expected = brute_force_matches(reading_keys - listed_keys, listed_keys)
    assert any(distance is not None for *_, distance in expected)
    assert to_multiset(match_orphan_locations(spark, snapshot_dir)) == to_multiset(
        expected
    )

    def is_safe_rename(code, name, nearest, distance) -> bool:
        best_matches = [
            listed_name
            for listed_code, listed_name in listed_keys
            if listed_code == code and edit_distance(name, listed_name) == distance
        ]
        return best_matches == [nearest] and re.findall(r"\d", name) == re.findall(
            r"\d", nearest
        )

    renames = {match[:2]: match[2] for match in expected if is_safe_rename(*match)}
    assert renames
    stored_rows = conn.sql(f"SELECT * FROM {STORED_READINGS}").fetchall()
    repaired_rows = [
        (code, renames.get((code, name), name), *rest)
        for code, name, *rest in stored_rows
    ]
    assert to_multiset(repair_orphan_locations(spark, snapshot_dir)) == to_multiset(
        repaired_rows
    )


def test_search_keys_are_not_broadcast_and_only_generated_for_codes_with_many_names(
    spark,
):
    listed_keys = {("many", f"{n * 7919} Hall") for n in range(60)} | {
        (f"few{n}", "1 Depot") for n in range(40)
    }
    lookup_keys = {("many", "7919 Hal")} | {(f"few{n}", "1 Dept") for n in range(40)}
    input_dfs = (
        create_properties_df(spark, [(*p, None) for p in pairs]).select(PROPERTY_KEY)
        for pairs in (lookup_keys, listed_keys)
    )
    matches_df = find_nearest_locations(*input_dfs)
    search_key_counts = sorted(
        node.rows
        for node in collect_plan_metrics(matches_df)
        if "search_key" in node.columns
    )
    assert search_key_counts == [858, 60 * 66]
    assert not re.search(
        "BroadcastExchange.*bigint",
        matches_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert to_multiset(matches_df.drop("unrivalled")) == to_multiset(
        brute_force_matches(lookup_keys, listed_keys)
    )


def test_repair_repartitions_single_file_across_tasks(spark, tmp_path):
    def create_readings_df(location: str):
        return spark.range(30_000, numPartitions=1).selectExpr(
            "'A' AS property_code",
            f"'{location}' AS location_name",
            "date_add(DATE '2024-03-01', int(id % 30)) AS recorded_date",
            "'Heat' AS energy_type",
            "sqrt(id) AS reading_value",
        )

    table = reading_table(spark, str(tmp_path))
    table.overwrite(create_readings_df("1 Hal"))
    repair_locations(table, create_properties_df(spark, [("A", "1 Hall", None)]))
    assert to_multiset(table.read()) == to_multiset(create_readings_df("1 Hall"))
    assert [spark.read.parquet(file).count() for file in table.read().inputFiles()] == [
        10_000
    ] * 3
