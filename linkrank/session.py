"""Helpers for creating a Spark session and temporarily overriding its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Two-level aggregation probes a small hash map before the main one. This speeds up id keys, but hashes
# string keys byte by byte.
TWO_LEVEL_HASH_MAP_KEY = "spark.sql.codegen.aggregate.map.twolevel.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    TWO_LEVEL_HASH_MAP_KEY: "false",
    # Iterative jobs build many small plans, so enlarge the codegen cache and skip recording Python call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one whose master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to queries started inside the block, then restore the previous values.

    Settings are session-scoped, so jobs that run in parallel threads each need ``spark.newSession()``.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
