"""Helpers for adding computed or lookup columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.sieve import BloomFilter
from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys
from linkrank.plans.tuning import with_columns_no_pushdown
from linkrank.session import get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.linkrank.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_MAX_ID = 2**63 - 1


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a measured size of ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= _get_broadcast_threshold(spark)


def row_key() -> Column:
    """Build a key that identifies a document even when ids are null or duplicated.

    Keys sort by id, nulls last. Duplicate rows share the same key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(doc_id, "text").alias("hash"),
    )


def null_safe_key(value: Column) -> Column:
    """Wrap ``value`` in a null-safe join key, so that null matches null."""
    return F.struct(value.alias("value"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return (
        df.drop(*df.schema[struct_name].dataType.names)
        .select("*", f"{struct_name}.*")
        .drop(struct_name)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, replacing any with the same names."""
    name = unique_column_name(df, "fields")
    return _flatten_struct(with_columns_no_pushdown(df, **{name: struct}), name)


def store_lookup(df: DataFrame, write: Callable[..., Stored] = store) -> Stored:
    """Materialize a lookup table with one row per ``key`` for ``join_lookup``, and record its size."""
    return write(df, n_bytes=F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))))


def join_lookup_as_struct(
    df: DataFrame, lookup: Stored, name: str, key: Column | None = None
) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding the matching row as the struct column ``name`` (null if unmatched).

    A lookup table within the broadcast threshold is broadcast. Otherwise the documents are shuffled, with hot keys
    salted. A shuffle hash join avoids sorting them if the lookup size per partition is within the threshold.

    The default key is ``row_key``. Lookup tables with that key cover a minority of the documents, so a Bloom filter
    lets the rest skip the shuffle, at the cost of a second scan of ``df``. Only exact duplicates share that key.
    Salting cannot separate them, so they are left to Spark's skew join handling, which splits by position.
    """
    spark = df.sparkSession
    n_bytes = lookup.stats["n_bytes"] or 0
    lookup_df = lookup.df.select(
        "key", F.struct(*lookup.df.drop("key").columns).alias("found")
    )
    keyed_df = df.select(
        F.struct("*").alias("row"),
        (row_key() if key is None else key).alias("key"),
        "doc_id",
    )
    strategy = (
        "shuffle_hash"
        if fits_broadcast(spark, n_bytes // get_shuffle_partitions(spark))
        else "merge"
    )
    if fits_broadcast(spark, n_bytes):
        joined_df = keyed_df.join(F.broadcast(lookup_df), "key", "left")
    elif key is None and (
        bloom_filter := BloomFilter.of(lookup, _get_broadcast_threshold(spark))
    ):
        candidate_df, unmatched_df = bloom_filter.separate(keyed_df)
        joined_df = candidate_df.join(
            lookup_df.hint(strategy), "key", "left"
        ).unionByName(unmatched_df, allowMissingColumns=True)
    elif key is not None and (hot_keys := HotKeys.measure(keyed_df, ["key"])):
        salted_df = hot_keys.scatter(keyed_df, ["key"], by=["doc_id"])
        joined_df = salted_df.join(
            hot_keys.replicate(lookup_df, ["key"]).hint(strategy),
            ["key", "part"],
            "left",
        )
    else:
        joined_df = keyed_df.join(lookup_df.hint(strategy), "key", "left")
    return joined_df.select("row.*", F.col("found").alias(name))


def join_lookup(df: DataFrame, lookup: Stored, key: Column | None = None) -> DataFrame:
    """Like ``join_lookup_as_struct``, but add the values as top-level columns, replacing any with the same names."""
    name = unique_column_name(df, "fields")
    return _flatten_struct(join_lookup_as_struct(df, lookup, name, key), name)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows. The rows of ``df`` must be distinct."""
    stored = store(df)
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(max(stored.rows, 1)))
    sample = store(
        stored.df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
    stored.discard()
    return sample.df
