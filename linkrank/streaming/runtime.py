"""Helpers for starting streaming queries and awaiting their termination.

Every job stores its checkpoint next to its output, so restarting it on the same folder resumes where it
stopped. With ``every=None`` a job processes the available data and terminates; with an interval it keeps running.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linkrank.functions.clock import to_interval_string
from linkrank.session import session_settings

MAX_BYTES_PER_BATCH = 64 * 2**30

# Applied unless the session already sets them. RocksDB lets state exceed the executor heap, and merging
# session windows before the shuffle prevents a frequently edited page from skewing a single task.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_POLL_SECONDS = 1


class DroppedRowsError(RuntimeError):
    """Raised when a query drops late rows that arrived behind its watermark."""


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a file stream reader whose micro-batches are limited by size or by ``max_files``.

    Spark splits a backlog by file modification time, which is unrelated to the event time of the rows. Use this
    only for jobs whose result does not depend on arrival order, never for jobs with a watermark.
    """
    if max_files is None:
        return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", max_files)


def _start_query(
    df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: timedelta | None,
    on_watermark: bool,
) -> StreamingQuery:
    spark = df.sparkSession
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    settings = {
        key: value
        for key, value in _DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    settings["spark.sql.streaming.multipleWatermarkPolicy"] = "min"
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        on_watermark
    ).lower()
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_append_query(
    df: DataFrame,
    folder: str,
    name: str,
    every: timedelta | None,
    on_watermark: bool = False,
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``folder/name``.

    Set ``on_watermark`` if rows are emitted when the watermark advances. This enables no-data micro-batches, so
    the output does not have to wait for more input.
    """
    writer = df.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return _start_query(df, writer, f"{folder}/progress/{name}", every, on_watermark)


def start_foreach_batch_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    name: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``. A batch is replayed after a failure."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return _start_query(
        df, writer, f"{folder}/progress/{name}", every, on_watermark=False
    )


def _check_no_dropped_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise DroppedRowsError(
                f"batch {progress.batchId} passed over {n_dropped} rows that arrived out of order, so the output is"
                " incomplete; run the job again into a new folder"
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries of a job to terminate. If one fails or drops late rows, stop them all and raise an error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for query in queries:
                _check_no_dropped_rows(query)
    finally:
        for query in queries:
            query.stop()
