"""SparkSession setup for running the library's jobs from the command line or from tests."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column costs more than building small plans does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily job alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use a shuffled hash join when every property-side partition is small, to avoid sorting readings.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit, which sets it and the cluster sizing."""
    builder = SparkSession.builder.appName("meterledger")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a new session that inherits the current config, overridden by ``settings``.

    The overrides apply to every DataFrame derived from the result. The caller's session and its other
    jobs are unaffected.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    new_session = spark.newSession()
    for key, value in (inherited_conf | dict(settings)).items():
        new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
