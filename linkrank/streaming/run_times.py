"""Streaming run-time statistics, updated as files land in a result store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.run_times import (
    CONFIG_KEY,
    extract_timer_readings,
    filter_valid_readings,
)
from linkrank.sources.keyed_table import KeyedTable
from linkrank.sources.run_store import RUN_KEY
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming.runtime import (
    start_foreach_batch_query,
    build_file_stream_reader,
)

_READINGS_SCHEMA = "job string, execution string, partitioning string, workers int, chosen_path string, elapsed_seconds double"
_SUMMARY_SCHEMA = (
    "job string, partitioning string, workers int, n_runs bigint,"
    " mean_seconds double, min_seconds double, max_seconds double"
)


def read_landing_files(
    spark: SparkSession, feed: str, max_files: int | None = None
) -> DataFrame:
    """Stream new-object notifications (``file_path``, ``file_text``, ``modified_at``) from Parquet files."""
    return (
        build_file_stream_reader(spark, max_files)
        .schema(SCHEMAS["run_files"])
        .parquet(feed)
    )


def start_run_summary(
    files: DataFrame, folder: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Publish the run count and the mean, min and max run time per configuration after each micro-batch.

    Each run keeps the reading from the data file whose path sorts last. A file that sorts later replaces the
    run's time, or invalidates it if the new reading is invalid. Replaying a batch is idempotent.
    """

    def update_summary(batch_df: DataFrame) -> None:
        readings_table = KeyedTable(
            batch_df.sparkSession,
            f"{folder}/readings",
            _READINGS_SCHEMA,
            RUN_KEY,
            newest=["chosen_path"],
        )
        readings_table.upsert(
            extract_timer_readings(batch_df).filter("chosen_path IS NOT NULL")
        )
        summary_df = (
            filter_valid_readings(readings_table.read())
            .groupBy(*CONFIG_KEY)
            .agg(
                F.count("*").alias("n_runs"),
                F.avg("elapsed_seconds").alias("mean_seconds"),
                F.min("elapsed_seconds").alias("min_seconds"),
                F.max("elapsed_seconds").alias("max_seconds"),
            )
        )
        KeyedTable(batch_df.sparkSession, f"{folder}/summary", _SUMMARY_SCHEMA).replace(
            summary_df
        )

    return [start_foreach_batch_query(files, update_summary, folder, "summary", every)]


def read_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary as of the last completed micro-batch."""
    return KeyedTable(spark, f"{folder}/summary", _SUMMARY_SCHEMA).read()
