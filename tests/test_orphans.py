from meterledger.operators.integrity import find_orphan_readings
from tests.helpers import (
    to_multiset,
    day,
    create_properties_df,
    readings_of,
    settings,
    collect_plan_metrics,
)


def test_readings_are_aggregated_before_joining_properties(spark):
    rows = [
        (code, "L", day(n % 20 + 1), "Heat", 1.0)
        for code in ("A", "B", "C", None)
        for n in range(2_000)
    ]
    properties_df = create_properties_df(
        spark,
        [
            ("A", "L", "Hall"),
            ("A", "L", "Old hall"),
            ("B", "M", None),
            (None, "L", None),
        ],
    )
    orphans_df = find_orphan_readings(
        readings_of(spark, rows).coalesce(2), properties_df
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        orphans_df._jdf.queryExecution().optimizedPlan()
    # Simulate a properties table that fit the broadcast threshold during optimization but not at execution.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            max(
                node.rows
                for node in collect_plan_metrics(orphans_df)
                if node.name == "shuffle"
            )
            <= 8
        )
    reasons = {"B": "unknown_location", "C": "unknown_code", None: "null_key"}
    assert to_multiset(orphans_df) == to_multiset(
        [
            (code, "L", reason, 2_000, day(1), day(20))
            for code, reason in reasons.items()
        ]
    )
