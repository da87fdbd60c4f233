"""Schemas and reader for the input tables. Explicit schemas avoid a Spark job for schema inference."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "link_lines": "dump_file string, line_text string",
    "link_edges": "src string, dst string, weight double",
    "link_changes": (
        "change_id bigint, src string, dst string, op string, changed_at timestamp, received_at timestamp"
    ),
    "page_redirects": "src string, dst string",
    "page_labels": "url string, is_spam boolean, reviewed_at timestamp",
    "topic_pages": "topic string, url string",
    "run_files": "file_path string, file_text string, modified_at timestamp",
    "saved_rank_lines": "file_path string, line_text string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_suppkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``NAME.parquet`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
