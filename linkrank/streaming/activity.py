"""Event-time views of the change feed: hourly counts, bursts, editing sessions and reverted links.

Each ``start_`` function takes the stream from ``feed.read_changes`` and an output folder. The corresponding
``read_`` function reads its output table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.clock import to_interval_string, to_micros
from linkrank.functions.text import extract_site
from linkrank.sources.keyed_table import KeyedTable
from linkrank.streaming.feed import get_rejected_changes, filter_on_time_changes
from linkrank.streaming.runtime import start_append_query, start_foreach_batch_query


def _count_by_op() -> list[Column]:
    return [
        F.expr("count_if(op = 'add') AS n_adds"),
        F.expr("count_if(op = 'remove') AS n_removes"),
    ]


def _site_hours_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "site string, window_start timestamp, n_adds bigint, n_removes bigint"
    return KeyedTable(spark, f"{folder}/site_hours", schema, ["site", "window_start"])


def start_site_hours(
    changes: DataFrame, folder: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Maintain hourly add and remove counts per site. Late and invalid changes go to ``folder/set_aside``."""
    counts_df = (
        filter_on_time_changes(changes)
        .groupBy(
            extract_site(F.col("src")).alias("site"), F.window("changed_at", "1 hour")
        )
        .agg(*_count_by_op())
        .withColumn("window_start", F.col("window.start"))
    )

    def upsert_counts(batch_df: DataFrame) -> None:
        _site_hours_table(batch_df.sparkSession, folder).upsert(
            batch_df.filter("site IS NOT NULL")
        )

    return [
        start_foreach_batch_query(
            counts_df, upsert_counts, folder, "site_hours", every
        ),
        start_append_query(get_rejected_changes(changes), folder, "set_aside", every),
    ]


def read_site_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current hourly counts, including windows that are still open."""
    return _site_hours_table(spark, folder).read()


def start_burst_alerts(
    changes: DataFrame,
    folder: str,
    every: timedelta | None = None,
    min_sources: int = 10,
) -> list[StreamingQuery]:
    """Append an alert when at least ``min_sources`` pages add a link to the same target within a window.

    Windows are one hour long and slide every 15 minutes. An alert is emitted once the watermark passes its
    window, so its count is final. Sources are first deduplicated by window, target and source, which spreads
    the state of a hot target across all tasks.
    """
    adds_df = filter_on_time_changes(changes, "add", keep_copies=True)
    sources_df = adds_df.groupBy(
        F.window("changed_at", "1 hour", "15 minutes"), "dst", "src"
    ).count()
    alerts_df = (
        sources_df.groupBy("window", "dst")
        .agg(F.count("*").alias("n_sources"))
        .filter(F.col("n_sources") >= min_sources)
        .selectExpr("dst", "window.start AS window_start", "n_sources")
    )
    return [start_append_query(alerts_df, folder, "alerts", every, on_watermark=True)]


def read_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts for all closed windows."""
    return spark.read.schema(
        "dst string, window_start timestamp, n_sources bigint"
    ).parquet(f"{folder}/alerts")


def start_sessions(
    changes: DataFrame,
    folder: str,
    every: timedelta | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> list[StreamingQuery]:
    """Append each page's editing sessions as they close. Inactivity longer than ``gap`` closes a session."""
    sessions_df = (
        filter_on_time_changes(changes)
        .groupBy("src", F.session_window("changed_at", to_interval_string(gap)))
        .agg(
            F.min("changed_at").alias("first_change"),
            F.max("changed_at").alias("last_change"),
            *_count_by_op(),
        )
    )
    return [
        start_append_query(
            sessions_df.drop("session_window"),
            folder,
            "sessions",
            every,
            on_watermark=True,
        )
    ]


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the closed sessions."""
    schema = "src string, first_change timestamp, last_change timestamp, n_adds bigint, n_removes bigint"
    return spark.read.schema(schema).parquet(f"{folder}/sessions")


def start_reverts(
    changes: DataFrame,
    folder: str,
    every: timedelta | None = None,
    within: timedelta = timedelta(hours=1),
) -> list[StreamingQuery]:
    """Join each add to every remove of the same link up to ``within`` later, and append the pairs.

    The join key includes a time bucket of that length, so a frequently changed link is spread across tasks
    and each change is compared only with those close to it in time.
    """
    time_bucket = f"unix_micros(changed_at) div {to_micros(within)}"
    adds_df = filter_on_time_changes(changes, "add").selectExpr(
        "change_id AS add_id",
        "src",
        "dst",
        "changed_at AS added_at",
        f"explode(array({time_bucket}, {time_bucket} + 1)) AS slot",
    )
    removes_df = filter_on_time_changes(changes, "remove").selectExpr(
        "change_id AS remove_id",
        "src AS of_src",
        "dst AS of_dst",
        "changed_at AS removed_at",
        f"{time_bucket} AS in_slot",
    )
    join_condition = F.expr(
        "src = of_src AND dst = of_dst AND slot = in_slot"
        f" AND removed_at >= added_at AND removed_at <= added_at + INTERVAL {to_interval_string(within)}"
        " AND (removed_at > added_at OR remove_id > add_id)"
    )
    reverts_df = adds_df.join(removes_df, join_condition).select(
        "add_id", "remove_id", "src", "dst", "added_at", "removed_at"
    )
    return [start_append_query(reverts_df, folder, "reverts", every)]


def read_reverts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the add/remove pairs matched so far."""
    schema = "add_id bigint, remove_id bigint, src string, dst string, added_at timestamp, removed_at timestamp"
    return spark.read.schema(schema).parquet(f"{folder}/reverts")
