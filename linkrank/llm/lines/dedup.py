"""Line deduplication. Only line hashes are shuffled, and document counts are looked up in an array-backed index."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import chunk_udf, map_chunks, text_as_bytes
from linkrank.llm.expressions import let, text_or_empty
from linkrank.llm.frames import (
    fits_broadcast,
    join_lookup_as_struct,
    row_key,
    store_lookup,
    unique_column_name,
    with_struct_fields,
)
from linkrank.llm.lines.perfect_hash import (
    BYTES_PER_LINE,
    SHARD_FIELDS,
    LineArrays,
    build_shard,
)
from linkrank.plans.scratch import store
from linkrank.plans.skew import HotKeys
from linkrank.plans.tuning import with_columns_no_pushdown
from linkrank.session import get_shuffle_partitions

LINES_PER_SHARD = 250_000

# Sentinel for a null doc_id; sorts before every other ID.
_NULL_DOC_ID = -(2**63)


@dataclass(frozen=True)
class LineIndex:
    """Maps each repeated line key to the number of documents that contain it and their largest ``doc_id``."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_DOC_ID))


def _to_numpy_arrays(table: pa.Table, *column_names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in column_names]


def _hash_lines(texts: list[bytes], min_chars: int) -> tuple[np.ndarray, ...]:
    """Hash every line whose key has at least ``min_chars`` characters.

    Returns parallel arrays: row index, line number, first-occurrence-in-row flag, and the high and low hash halves.
    """
    line_metadata, digests = [], []
    for row_idx, text in enumerate(texts):
        seen = set()
        for line_no, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_metadata.append((row_idx, line_no, key not in seen))
                digests.append(xxhash.xxh3_128_digest(key))
                seen.add(key)
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return *np.array(line_metadata, np.int32).reshape(-1, 3).T, *hash_halves.T


def _build_line_hashes_df(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(chunk: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, *columns = _hash_lines(chunk["text"].to_pylist(), min_chars)
        columns = [
            chunk["key"].take(row_indices),
            chunk["holder"].take(row_indices),
            *columns,
        ]
        return pa.record_batch(
            columns, ["key", "holder", "line_no", "is_new", "high", "low"]
        )

    texts_df = docs.select(
        row_key().alias("key"),
        _doc_id_or_sentinel().alias("holder"),
        text_as_bytes().alias("text"),
    )
    schema = (
        texts_df.drop("text").schema.add("line_no", "integer").add("is_new", "integer")
    )
    return map_chunks(
        texts_df, hash_lines, schema.add("high", "long").add("low", "long")
    )


def build_line_index(docs: DataFrame, min_chars: int = 20) -> LineIndex:
    """Count documents per distinct line key, shard the keys, and materialize a perfect hash for each shard.

    Keys that occur in only one document are not indexed; lookups reject them by fingerprint.
    """

    def build_shard_table(
        group_key: tuple[pa.Scalar, ...], lines: pa.Table
    ) -> pa.Table:
        high, low, counts, owner_ids = _to_numpy_arrays(
            lines, "high", "low", "n_docs", "owner"
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": group_key[0].as_py(),
                    **build_shard(high, low, counts, owner_ids),
                }
            ]
        )

    repeated_lines = store(
        _build_line_hashes_df(docs, min_chars)
        .groupBy("high", "low")
        .agg(F.sum("is_new").alias("n_docs"), F.max("holder").alias("owner"))
        .filter("n_docs > 1")
    )
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(repeated_lines.rows / LINES_PER_SHARD),
    )
    by_shard = repeated_lines.df.withColumn(
        "shard", F.pmod("high", F.lit(n_shards))
    ).groupBy("shard")
    shards = store(
        by_shard.applyInArrow(build_shard_table, f"shard bigint, {SHARD_FIELDS}")
    )
    repeated_lines.discard()
    return LineIndex(shards.df, n_shards, repeated_lines.rows, min_chars)


def _is_duplicate_line(
    arrays: LineArrays, slots: np.ndarray, doc_ids: np.ndarray, min_docs: int
) -> np.ndarray:
    is_duplicate = slots >= 0
    matched_slots = slots[is_duplicate]
    is_duplicate[is_duplicate] = (arrays.counts[matched_slots] >= min_docs) & (
        arrays.owners[matched_slots] != doc_ids[is_duplicate]
    )
    return is_duplicate


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_docs: int, name: str
) -> DataFrame:
    """Find duplicate lines by broadcasting the whole index. The caller must check that it is small enough."""
    n_shards = index.n_shards
    min_chars = index.min_chars
    shards = {row.shard: row.asDict() for row in index.shards.collect()}
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(LineArrays.load([*map(shards.get, range(n_shards))]))
    )

    def probe_lines(texts: list[bytes], doc_ids: list[int]) -> list[np.ndarray]:
        arrays = LineArrays(*broadcast_index.value)
        row_indices, line_numbers, _, high, low = _hash_lines(texts, min_chars)
        is_duplicate = _is_duplicate_line(
            arrays,
            arrays.slots(high % n_shards, high, low),
            np.array(doc_ids)[row_indices],
            min_docs,
        )
        return np.split(
            line_numbers[is_duplicate],
            np.searchsorted(row_indices[is_duplicate], np.arange(1, len(texts))),
        )

    dropped_lines = chunk_udf(probe_lines, "array<int>")(
        text_as_bytes(), _doc_id_or_sentinel()
    )
    return with_columns_no_pushdown(
        docs, **{name: F.struct(dropped_lines.alias("dropped_lines"))}
    )


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, min_docs: int, name: str
) -> DataFrame:
    """Find duplicate lines by cogrouping the line hashes with their index shards.

    Hot shards, such as one containing a very common line, are replicated to handle skew. Probes are salted by a
    materialized unique ID, so even those from duplicate rows are spread across the replicas.
    """

    def probe_lines(probes: pa.Table, shard: pa.Table) -> pa.Table:
        arrays = LineArrays.load(shard.to_pylist() or [None])
        high, low, doc_ids = _to_numpy_arrays(probes, "high", "low", "holder")
        is_duplicate = _is_duplicate_line(
            arrays, arrays.slots(np.zeros_like(high), high, low), doc_ids, min_docs
        )
        return probes.select(["key", "line_no"]).filter(is_duplicate)

    lines_df = (
        _build_line_hashes_df(docs, index.min_chars)
        .drop("is_new")
        .withColumn("number", F.monotonically_increasing_id())
    )
    probes = store(lines_df.withColumn("shard", F.pmod("high", F.lit(index.n_shards))))
    hot_shards = HotKeys.of(probes, ["shard"])
    dropped_lines_lookup = store_lookup(
        hot_shards.scatter(probes.df, ["shard"], by=["number"])
        .drop("number")
        .groupBy("shard", "part")
        .cogroup(hot_shards.replicate(index.shards, ["shard"]).groupBy("shard", "part"))
        .applyInArrow(probe_lines, probes.df.select("key", "line_no").schema)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped_lines"))
    )
    probes.discard()
    return join_lookup_as_struct(docs, dropped_lines_lookup, name)


def _remove_lines(lines: Column, dropped_lines: Column) -> Column:
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_lines
    )
    return F.array_join(
        F.transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    index: LineIndex | None = None,
    report: bool = False,
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_docs`` documents, keeping them in the largest ``doc_id``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    Lines whose key is shorter than the index's ``min_chars`` are always kept. ``index`` is built from ``docs``
    if not provided. Every input row is returned with its remaining ``text``. ``report`` adds the original line
    count (``n_lines``) and the zero-based numbers of the removed lines (``dropped_lines``).

    Null or empty text counts as one line and is unchanged; text with every line removed becomes empty. Duplicate
    rows count as separate documents, rows tied for the largest ID all keep the line, and a null ID sorts first.
    Empty input returns an empty result.
    """
    if min_docs < 2:
        raise ValueError(
            f"a repeated line is in at least two documents, got {min_docs}"
        )
    index = index or build_line_index(docs)
    probe_fn = (
        _probe_broadcast_index
        if fits_broadcast(docs.sparkSession, index.n_lines * BYTES_PER_LINE)
        else _probe_sharded_index
    )
    result_col = unique_column_name(docs, "answer")
    lines = F.split(text_or_empty(), "\n")
    probed_df = probe_fn(docs, index, min_docs, result_col)
    dropped_lines = F.coalesce(F.col(result_col)["dropped_lines"], F.array())
    if report:
        n_lines = F.size(lines).cast("bigint")
        probed_df = with_struct_fields(
            probed_df,
            F.struct(n_lines.alias("n_lines"), dropped_lines.alias("dropped_lines")),
        )
    deduplicated_text = F.when(
        F.size(dropped_lines) > 0,
        let(lines, lambda line_array: _remove_lines(line_array, dropped_lines)),
    )
    return probed_df.withColumn("text", F.coalesce(deduplicated_text, "text")).drop(
        result_col
    )
