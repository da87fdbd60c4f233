"""Optimized equivalents of common DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them, which would re-evaluate their expressions."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def with_sort_hash(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``sort_hash``, for use as the leading sort key when ``key_cols`` are sorted only to group equal rows.

    Sorting is fast when keys differ in their first eight bytes, but URLs and paths tend to share that prefix.
    """
    return df.withColumn("sort_hash", F.xxhash64(*key_cols))


def aggregate_with_sort_hash(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run a faster ``groupBy(key_cols).agg(aggregates)`` for struct or array aggregates, which are sort-based."""
    return (
        with_sort_hash(df, key_cols)
        .groupBy("sort_hash", *key_cols)
        .agg(*aggregates)
        .drop("sort_hash")
    )
