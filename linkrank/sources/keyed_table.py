"""A versioned, merge-on-read Parquet table that supports upserts and overwrites during concurrent reads.

Each write goes to a new versioned folder and is committed by its success marker, so a job that fails
mid-write leaves the previous version readable. Nothing is renamed or deleted. Only one writer at a time
is supported.

A folder holds a snapshot (``full``), one delta (``update``), or all deltas since the last snapshot compacted
into one (``folded``). Snapshots are bucketed by key. Reads repartition the deltas to match, so the snapshot
is never shuffled. An ``added`` folder is an insert-only delta with the same bucketing; it needs no merging.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.plans.tuning import with_sort_hash
from linkrank.session import session_settings, get_shuffle_partitions
from linkrank.sources.folders import (
    list_child_names,
    is_complete,
    read_bucketed,
    get_size_in_bytes,
    write_bucketed,
    write_with_success_marker,
)

# Compact after this many deltas to keep reads fast.
COMPACT_AFTER = 16

# Compaction rewrites the snapshot only once the deltas reach this fraction of its size.
REWRITE_SHARE = 0.25

_FOLDER_NAME = re.compile(
    r"(?P<version>\d{10})-(?P<kind>full|folded|update|added)-[0-9a-f]+(_(?P<buckets>\d+)buckets)?"
)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``.

    On a key conflict, the row with the highest ``newest`` values is kept. Ties go to the latest write.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    newest: Sequence[str] = ()

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        live_folders = self._live_folders()
        return int(live_folders[0]["version"]) if live_folders else None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        return self._merged(self._live_folders(), matching)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._write(df, "full")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, writing only the incoming rows."""
        if not self.key:
            raise ValueError(f"{self.path} has no key and can only be replaced")
        self._write(df, "full" if self.version() is None else "update")
        self._compact_if_due()

    def insert_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and insert rows with new keys, shuffling them once into the table's buckets."""
        if not self.key:
            raise ValueError(f"{self.path} has no key and can only be replaced")
        live_folders = self._live_folders()
        num_buckets = int(
            (live_folders and live_folders[-1]["buckets"])
            or get_shuffle_partitions(self.spark)
        )
        folder, versioned_df = self._next_write(df, "added" if live_folders else "full")
        new_df = with_sort_hash(versioned_df, self.key).dropDuplicates(self._hashed_key)
        for live_folder in live_folders:
            new_df = new_df.join(
                self._open([live_folder], None).hint("merge"),
                self._hashed_key,
                "left_anti",
            )
        # With these settings, the deduplication shuffle also partitions the rows into the buckets.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(num_buckets),
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(df.sparkSession, shuffle_conf):
            write_bucketed(
                new_df, f"{folder}_{num_buckets}buckets", self._hashed_key, num_buckets
            )
        self._compact_if_due()

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, so that a retention policy can delete them."""
        live_names = [folder.string for folder in self._live_folders()]
        names = filter(_FOLDER_NAME.fullmatch, list_child_names(self.spark, self.path))
        return [
            f"{self.path}/{name}"
            for name in names
            if live_names and name < live_names[0] and name not in live_names
        ]

    @property
    def _hashed_key(self) -> list[str]:
        return ["sort_hash", *self.key]

    def _open(
        self, folders: Sequence[re.Match], matching: DataFrame | None
    ) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        paths = [f"{self.path}/{folder.string}" for folder in folders]
        if len(folders) == 1 and (num_buckets := folders[0]["buckets"]):
            df = read_bucketed(
                self.spark,
                paths[0],
                f"{schema}, sort_hash bigint",
                self._hashed_key,
                int(num_buckets),
            )
        else:
            df = self.spark.read.schema(schema).parquet(*paths)
            df = with_sort_hash(df, self.key) if self.key else df
        if matching is None:
            return df
        return df.join(
            with_sort_hash(matching, self.key), self._hashed_key, "left_semi"
        )

    def _merged(
        self, folders: Sequence[re.Match], matching: DataFrame | None = None
    ) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        base_df = self._open(folders[-1:], matching)
        if len(folders) <= 1:
            return base_df.select(*columns)
        if all(folder["kind"] == "added" for folder in folders[:-1]):
            return self._open(folders, matching).select(*columns)
        # Structs compare field by field, so the maximum struct is the latest row for each key.
        value_cols = [name for name in columns if name not in (*self.key, *self.newest)]
        row_struct = F.struct(*self.newest, "_version", *value_cols)
        num_buckets = int(folders[-1]["buckets"] or get_shuffle_partitions(self.spark))
        deltas_df = self._open(folders[:-1], matching).repartition(
            num_buckets, *self._hashed_key
        )
        latest_df = deltas_df.groupBy(*self._hashed_key).agg(
            F.max(row_struct).alias("_new")
        )
        joined_df = base_df.select(*self._hashed_key, row_struct.alias("_old")).join(
            latest_df, self._hashed_key, "full"
        )
        merged_df = joined_df.select(
            *self.key, F.greatest("_old", "_new").alias("_row")
        )
        return merged_df.select(*self.key, "_row.*").select(*columns)

    def _compact_if_due(self) -> None:
        if len(live_folders := self._live_folders()) <= COMPACT_AFTER:
            return
        *delta_sizes, base_size = (
            get_size_in_bytes(self.spark, f"{self.path}/{folder.string}")
            for folder in live_folders
        )
        if (
            live_folders[-1]["kind"] == "full"
            and sum(delta_sizes) < REWRITE_SHARE * base_size
        ):
            self._write(self._merged(live_folders[:-1]), "folded")
        else:
            self.replace(self._merged(live_folders))

    def _next_write(self, df: DataFrame, kind: str) -> tuple[str, DataFrame]:
        """Return the next version's folder, and ``df`` cast to the table schema with ``_version`` added."""
        current_version = self.version()
        next_version = 0 if current_version is None else current_version + 1
        typed_df = df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        folder = f"{self.path}/{next_version:010d}-{kind}-{uuid.uuid4().hex}"
        return folder, typed_df.withColumn(
            "_version", F.lit(next_version).cast("bigint")
        )

    def _write(self, df: DataFrame, kind: str) -> None:
        folder, versioned_df = self._next_write(df, kind)
        if kind == "full" and self.key:
            num_buckets = get_shuffle_partitions(self.spark)
            write_bucketed(
                with_sort_hash(versioned_df, self.key),
                f"{folder}_{num_buckets}buckets",
                self._hashed_key,
                num_buckets,
            )
        else:
            write_with_success_marker(versioned_df, folder)

    def _live_folders(self) -> list[re.Match]:
        """Return the committed folders that make up the current version, newest first."""
        live_folders = []
        for name in reversed(list_child_names(self.spark, self.path)):
            folder = _FOLDER_NAME.fullmatch(name)
            if not folder or (
                live_folders
                and live_folders[-1]["kind"] == "folded"
                and folder["kind"] != "full"
            ):
                continue
            if is_complete(self.spark, f"{self.path}/{name}"):
                live_folders.append(folder)
                if folder["kind"] == "full":
                    break
        return live_folders
