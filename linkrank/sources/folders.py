"""File system and Parquet I/O helpers that use the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    spark_context = spark.sparkContext
    hadoop_path = spark_context._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark_context._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_with_success_marker(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, with a success marker so that ``is_complete`` can detect the commit."""
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(folder)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"linkrank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bucketed(
    df: DataFrame, folder: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Like ``write_with_success_marker``, but bucketed and sorted by ``key_cols``, with one file per bucket."""
    writer = (
        df.repartition(num_buckets, *key_cols)
        .write.bucketBy(num_buckets, *key_cols)
        .sortBy(*key_cols)
        .options(**_SUCCESS_MARKER_OPTIONS)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=_qualify_path(df.sparkSession, folder)
        )


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: str,
    key_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of ``write_bucketed`` as a bucketed table, so joins on ``key_cols`` do not shuffle it."""
    bucket_clause = (
        f"USING parquet CLUSTERED BY ({', '.join(key_cols)}) INTO {num_buckets} BUCKETS"
    )
    location = _qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


def write_and_read_back(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to a folder that must not exist yet, and read it back."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker, meaning that its write was committed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")
