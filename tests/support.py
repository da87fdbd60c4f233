"""Helpers for comparing query results."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if TEST_DATA_DIR is not set."""
    return os.path.join(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
        scale,
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_links_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "src string, dst string", rows)


def connect_duckdb(
    folder: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each table's Parquet file in ``folder``."""
    connection = duckdb.connect()
    for name in tables:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, sql: str, folder: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that ``result`` has the same column names, types and rows as DuckDB returns for ``sql``."""
    with connect_duckdb(folder, tables) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Count the distinct shuffle exchanges in the physical plan."""
    return len(
        set(
            re.findall(
                r"Exchange \w+partitioning.*plan_id=(\d+)", get_physical_plan(df)
            )
        )
    )


def _nodes(plan, into_caches: bool) -> Iterator:
    yield plan
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif plan.nodeName() == "InMemoryTableScan" and into_caches:
        children = [plan.relation().cachedPlan()]
    for child in children:
        yield from _nodes(child, into_caches)


def get_upstream_operators(
    df: DataFrame, operator: str, into_caches: bool = False
) -> list[str]:
    """Return a string for each ``operator`` node in the physical plan, listing its upstream operators one per line."""
    plan = df._jdf.queryExecution().executedPlan()
    matches = (
        node for node in _nodes(plan, into_caches) if node.nodeName() == operator
    )
    return [
        "\n".join(
            upstream.simpleString(20) for upstream in _nodes(node.child(), into_caches)
        )
        for node in matches
    ]


@contextmanager
def traffic(spark: SparkSession, with_bytes: bool = False) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of the rows ``shuffled`` and ``written`` and optionally their ``bytes``."""
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_job_id = context.dagScheduler().nextJobId()
    yield totals
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            totals.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )
            if with_bytes:
                totals.update(bytes=stage.shuffleWriteBytes() + stage.outputBytes())


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def make_failing_df(spark: SparkSession) -> DataFrame:
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('broken')) AS id"
    )
