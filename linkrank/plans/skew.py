"""Salting and map-side deduplication for skewed keys that have too many rows for one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.scratch import Stored, store
from linkrank.session import get_shuffle_partitions

ROWS_PER_PART_SETTING = "spark.linkrank.rowsPerKeyPart"
MIN_ROWS_PER_PART = 50_000
MAX_ROWS_PER_PART = 1_000_000

# A key is hot only if it has more than 1 / MAX_HOT_KEYS of the rows. This caps the number of hot keys,
# and therefore the size of their broadcast table, at 12 bytes per key.
MAX_HOT_KEYS = 250_000

# Hot keys are detected by sampling. This is the expected number of sampled rows for a key at the threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200


def compute_rows_per_salt(
    spark: SparkSession, n_rows: int | None, tasks: int | None = None
) -> int:
    """Return the target rows per salt bucket: a quarter of the average rows per task, clamped to the limits.

    ``tasks`` defaults to the session's number of shuffle partitions.
    """
    if configured_rows := spark.conf.get(ROWS_PER_PART_SETTING, None):
        return int(configured_rows)
    return min(
        max(
            (n_rows or 0) // (4 * (tasks or get_shuffle_partitions(spark))),
            MIN_ROWS_PER_PART,
        ),
        MAX_ROWS_PER_PART,
    )


def _quote_columns(columns: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in columns]


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(_quote_columns(columns))})"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and the number of salt buckets for each, always a power of two.

    Keys are stored as hashes, so their width does not matter. A hash collision with a hot key only causes
    the other key to be salted too. Salts are hashes of row contents, so they are deterministic across task retries.
    """

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        key: Sequence[str],
        count_col: Column,
        n_rows: int | None,
        largest: int | None,
        tasks: int | None = None,
    ) -> HotKeys:
        """Select the hot keys from the per-key counts of a table with ``n_rows`` rows.

        No Spark job runs if ``largest``, an upper bound on the counts, rules out any hot keys.
        """
        rows_per_salt = compute_rows_per_salt(counts.sparkSession, n_rows, tasks)
        if largest is not None and largest <= rows_per_salt:
            return cls()
        hot_counts = (
            counts.filter(count_col > rows_per_salt)
            .groupBy(F.xxhash64(*key).alias("_key"))
            .agg(F.max(count_col).alias("_count"))
        )
        hot = store(hot_counts, total=F.sum("_count"))
        if hot.rows > MAX_HOT_KEYS:
            hot = store(
                hot.df.filter(F.col("_count") > hot.stats["total"] / MAX_HOT_KEYS)
            )
        n_buckets = F.pow(
            F.lit(2), F.ceil(F.log2(F.col("_count") / rows_per_salt))
        ).cast("int")
        return cls(
            hot.df.select("_key", n_buckets.alias("_parts")) if hot.rows else None
        )

    @classmethod
    def measure(
        cls, df: DataFrame, key: Sequence[str], n_rows: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling ``df``. ``n_rows`` is an upper bound on its row count, if known.

        The counts are estimates. They only affect how rows are distributed across tasks, never the result.
        """
        fraction = min(
            SAMPLED_ROWS_PER_HOT_KEY / compute_rows_per_salt(df.sparkSession, n_rows),
            1.0,
        )
        counts = df.select(*key).sample(fraction=fraction, seed=0).groupBy(*key).count()
        return cls.from_counts(
            counts, key, F.col("count") / fraction, n_rows, largest=n_rows
        )

    @classmethod
    def of(cls, table: Stored, key: Sequence[str]) -> HotKeys:
        """Detect the hot keys of a scratch table."""
        return cls.measure(table.df, key, table.rows)

    def separate(
        self, df: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all other rows. Requires at least one hot key."""
        is_hot = F.expr(f"_key = {_hash_sql(key)}")
        return tuple(
            df.join(F.broadcast(self.table), is_hot, how)
            for how in ("left_semi", "left_anti")
        )

    def with_parts(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``parts``, the number of salt buckets for each row's key."""
        return self._add(df, key, "{parts} AS parts")

    def scatter(
        self, df: DataFrame, key: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Add the salt column ``part``, which distributes a hot key's rows by a hash of the ``by`` columns."""
        return self._add(df, key, f"int(pmod({_hash_sql(by)}, {{parts}})) AS part")

    def replicate(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the salt column ``part``, replicating each row of a hot key once per salt bucket."""
        return self._add(df, key, "explode(sequence(0, {parts} - 1)) AS part")

    def _add(self, df: DataFrame, key: Sequence[str], sql_template: str) -> DataFrame:
        """Add a column from a SQL template, where ``{parts}`` is the number of salt buckets for the row's key."""
        if not self:
            return df.selectExpr("*", sql_template.format(parts=1))
        joined_df = df.join(
            F.broadcast(self.table), F.expr(f"_key = {_hash_sql(key)}"), "left"
        )
        return joined_df.selectExpr(
            *_quote_columns(df.columns),
            sql_template.format(parts="coalesce(_parts, 1)"),
        )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the join keys that are skewed in ``fact_df``.

    Pass ``hot`` if the hot keys are known; otherwise they are detected with an extra scan of ``fact_df``.
    The salt is a hash of the non-key columns, so exact duplicates should be aggregated beforehand.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if hot is None:
        hot = HotKeys.measure(fact_df, on)
    if not hot:
        return fact_df.join(lookup_df, list(on), how)
    salted_df = hot.scatter(
        fact_df, on, by=[name for name in fact_df.columns if name not in on]
    )
    return salted_df.join(hot.replicate(lookup_df, on), [*on, "part"], how).drop("part")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no partial aggregation, so it would send all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
