"""Streaming ingestion of link files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.sources.keyed_table import KeyedTable
from linkrank.sources.link_files import extract_links, get_rejected_lines
from linkrank.streaming.runtime import (
    start_append_query,
    start_foreach_batch_query,
    build_file_stream_reader,
)


def read_arriving_lines(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Stream the text files that arrive in ``inbox`` as rows of ``line_text``."""
    return (
        build_file_stream_reader(spark, max_files)
        .text(inbox)
        .withColumnRenamed("value", "line_text")
    )


def _edges_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/edges", "src string, dst string", ["src", "dst"]
    )


def start_ingest(
    lines: DataFrame, folder: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Insert each micro-batch's new links into the edge table. Malformed lines go to ``folder/quarantine``.

    Links are deduplicated against the table itself, so the query is stateless and replaying a batch after
    a failure is idempotent. The anti join scans the table but does not shuffle it.
    """

    def insert_new_edges(batch_df: DataFrame) -> None:
        _edges_table(batch_df.sparkSession, folder).insert_new(batch_df)

    return [
        start_foreach_batch_query(
            extract_links(lines).select("src", "dst"),
            insert_new_edges,
            folder,
            "edges",
            every,
        ),
        start_append_query(get_rejected_lines(lines), folder, "quarantine", every),
    ]


def read_ingested_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct links (``src``, ``dst``) ingested so far."""
    return _edges_table(spark, folder).read()
