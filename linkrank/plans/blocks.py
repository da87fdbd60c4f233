"""Operations on numbered blocks of arrays, with one block per partition.

Blocks are stored in co-partitioned pair RDDs. Unlike DataFrames, these preserve their partitioning across
Python transformations, so per-block results stay local and only messages between blocks are shuffled.
"""

import pickle
import sys
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.scratch import store

CHUNK_BYTES = 32 << 20
ROWS_PER_BATCH = 10_000


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BlockRDD:
    """An RDD of ``(block, (tag, value))`` records.

    Holds one value per block, or any number of messages per block if ``is_inbox`` is set.
    """

    rdd: RDD
    tag: str
    is_inbox: bool = False

    def values(self) -> RDD:
        """Return the values of all blocks, without block IDs or tags."""
        return self.rdd.map(lambda record: record[1][1])


def serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def deserialize_tables(*payloads: bytes) -> pa.Table:
    """Deserialize one or more Arrow IPC streams and concatenate them in order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(payload, options=options).read_all() for payload in payloads
    )


def split_by_key(table: pa.Table, keys: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(key, rows)`` for each distinct key, preserving row order within each key."""
    sorted_indices = np.argsort(keys, kind="stable")
    if len(sorted_indices):
        for row_indices in np.split(
            sorted_indices, np.flatnonzero(np.diff(keys[sorted_indices])) + 1
        ):
            yield int(keys[row_indices[0]]), table.take(row_indices)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def scatter(
    df: DataFrame,
    n_blocks: int,
    combine: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> BlockRDD:
    """Shuffle rows by ``block`` into an inbox of serialized Arrow tables. ``combine`` is a map-side combiner."""
    tag = uuid.uuid4().hex

    def serialize_by_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(combine, _iter_chunks(batches)):
            for block, block_rows in split_by_key(
                chunk.drop_columns("block"), chunk["block"].to_numpy()
            ):
                yield pa.record_batch(
                    {"block": [block], "parcel": [serialize_table(block_rows)]}
                )
        pa.default_memory_pool().release_unused()

    payloads = df.mapInArrow(serialize_by_block, "block bigint, parcel binary").rdd
    return BlockRDD(
        payloads.map(lambda row: (row.block, (tag, row.parcel))).partitionBy(n_blocks),
        tag,
        is_inbox=True,
    )


def arrow_rdd_to_df(spark: SparkSession, tables: RDD, schema: str) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame."""

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                yield from deserialize_tables(payload.as_py()).to_batches()

    payloads = tables.flatMap(
        lambda table: (
            (serialize_table(batch),) for batch in table.to_batches(ROWS_PER_BATCH)
        )
    )
    return spark.createDataFrame(payloads, "parcel binary").mapInArrow(
        deserialize_batches, schema
    )


def _apply_per_block(func: Callable, inputs: tuple[BlockRDD, ...]) -> RDD:
    input_specs = [(block_rdd.tag, block_rdd.is_inbox) for block_rdd in inputs]

    def process_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        blocks = defaultdict(lambda: defaultdict(list))
        for block, (tag, value) in records:
            blocks[block][tag].append(value)
        for block, values_by_tag in blocks.items():
            yield block, func(
                *(
                    values_by_tag[tag] if is_inbox else values_by_tag[tag][0]
                    for tag, is_inbox in input_specs
                )
            )
        # Python workers are reused, so an idle worker would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    # A union of co-partitioned RDDs merges the partitions with the same index, without a shuffle.
    return reduce(RDD.union, (block_rdd.rdd for block_rdd in inputs)).mapPartitions(
        process_partition, preservesPartitioning=True
    )


def compute(func: Callable, *inputs: BlockRDD) -> BlockRDD:
    """Apply ``func`` to each block, passing one argument per input. An inbox is passed as a list."""
    tag = uuid.uuid4().hex
    return BlockRDD(
        _apply_per_block(func, inputs).mapValues(lambda value: (tag, value)), tag
    )


def send(func: Callable, *inputs: BlockRDD) -> BlockRDD:
    """Like ``compute``, but ``func`` yields ``(block, message)`` pairs, which are shuffled into an inbox."""
    tag = uuid.uuid4().hex
    messages = _apply_per_block(func, inputs).flatMap(
        lambda result: ((block, (tag, message)) for block, message in result[1])
    )
    return BlockRDD(
        messages.partitionBy(inputs[0].rdd.getNumPartitions()), tag, is_inbox=True
    )


def reshuffle_blocks(blocks: BlockRDD) -> BlockRDD:
    """Force a shuffle by block ID, ignoring any existing partitioner."""
    return replace(
        blocks, rdd=blocks.rdd.map(tuple).partitionBy(blocks.rdd.getNumPartitions())
    )


def checkpoint_blocks(spark: SparkSession, blocks: BlockRDD) -> BlockRDD:
    """Write the blocks to a scratch table and read them back to truncate their lineage."""
    pickled_df = spark.createDataFrame(
        blocks.rdd.map(lambda record: (cloudpickle.dumps(record),)), "record binary"
    )
    records = store(pickled_df).df.rdd.map(lambda row: pickle.loads(row.record))
    return replace(blocks, rdd=records.partitionBy(blocks.rdd.getNumPartitions()))
