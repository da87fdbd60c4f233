"""Streaming source for the link change feed, a folder of Parquet files that arrive in ``received_at`` order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.clock import to_interval_string, to_micros
from linkrank.operators.changes import is_valid
from linkrank.plans.skew import deduplicate_within_batches
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming.runtime import build_file_stream_reader

# A change is late if received_at exceeds changed_at by more than this.
MAX_LATENESS = timedelta(hours=24)

# How far a file's received_at values may lag behind those of earlier files.
MAX_OUT_OF_ORDERNESS = timedelta(hours=6)

_END_OF_FEED = "end-of-feed"
_END_OF_FEED_MICROS = 2**62


def read_changes(spark: SparkSession, feed: str) -> DataFrame:
    """Stream a feed folder. Each micro-batch reads all available files, so the watermark never passes unread ones."""
    return spark.readStream.schema(SCHEMAS["link_changes"]).parquet(feed)


def read_changes_in_any_order(
    spark: SparkSession, feed: str, max_files: int | None = None
) -> DataFrame:
    """Stream a feed folder in micro-batches of bounded size, for jobs without a watermark."""
    return (
        build_file_stream_reader(spark, max_files)
        .schema(SCHEMAS["link_changes"])
        .parquet(feed)
    )


def close_feed(spark: SparkSession, feed: str) -> None:
    """Append an end-of-feed marker that advances the watermark, so jobs flush their open windows and sessions."""
    end_timestamp = f"timestamp_micros({_END_OF_FEED_MICROS})"
    marker_df = spark.range(1, numPartitions=1).selectExpr(
        "-1L AS change_id",
        "'' AS src",
        "'' AS dst",
        f"'{_END_OF_FEED}' AS op",
        f"{end_timestamp} AS changed_at",
        f"{end_timestamp} AS received_at",
    )
    marker_df.write.parquet(feed, mode="append")


def _is_end_marker() -> Column:
    return F.unix_micros("received_at") == _END_OF_FEED_MICROS


def _is_on_time() -> Column:
    return is_valid() & (
        F.unix_micros("received_at") - F.unix_micros("changed_at")
        <= to_micros(MAX_LATENESS)
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that ``filter_on_time_changes`` rejects, with a ``reason`` of 'late' or 'invalid'."""
    reason = F.when(is_valid(), "late").otherwise("invalid")
    return changes.filter(~_is_on_time() & ~_is_end_marker()).withColumn(
        "reason", reason
    )


def filter_on_time_changes(
    changes: DataFrame, op: str | None = None, *, keep_copies: bool = False
) -> DataFrame:
    """Return the valid, on-time changes, optionally filtered by ``op``, with a watermark on ``changed_at``.

    Changes are deduplicated unless ``keep_copies`` is set. The watermark bounds the deduplication state.

    ``changed_at`` comes from the editor's clock. A single far-future value would advance a plain watermark
    past all valid changes, which Spark would then drop. To prevent this, a second branch that emits no rows
    tracks a watermark on ``received_at``, and the query uses the minimum of the two.
    """
    watermark_delay = to_interval_string(MAX_LATENESS + MAX_OUT_OF_ORDERNESS)
    condition = _is_on_time() if op is None else _is_on_time() & (F.col("op") == op)
    filtered_df = changes.filter(condition | _is_end_marker())
    events_df = (
        filtered_df if keep_copies else deduplicate_within_batches(filtered_df)
    ).withWatermark("changed_at", watermark_delay)
    arrivals_df = changes.withColumn("changed_at", F.col("received_at")).withWatermark(
        "changed_at", watermark_delay
    )
    # Only filters on the event-time column are not pushed down below the watermark.
    event_micros = F.unix_micros("changed_at")
    union_df = events_df.filter(event_micros < _END_OF_FEED_MICROS).unionByName(
        arrivals_df.filter(event_micros > _END_OF_FEED_MICROS)
    )
    result_df = union_df.drop("received_at")
    return (
        result_df
        if keep_copies
        else result_df.dropDuplicates(["change_id", "changed_at"])
    )
