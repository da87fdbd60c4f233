"""Block-partitioned links cached as arrays, for iterative jobs that would shuffle too much as rows.

Pages are range-partitioned by name, so most links within a site stay within a block and need no shuffle.
For cross-block links, each pair of blocks builds a shared list of message slots once, then exchanges values
without ids. A slot carries either one source page's value for all of its links into the other block, or the
pre-aggregated sum for one target page there, whichever covers more links. A hub therefore takes one slot per
block, and its links are stored with their other endpoints. Regardless of how the names are distributed, a step
shuffles at most one value per link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.adjacency import STEPS_PER_WRITE
from linkrank.plans.blocks import (
    BlockRDD,
    compute,
    serialize_table,
    reshuffle_blocks,
    scatter,
    send,
    split_by_key,
    checkpoint_blocks,
    register_pickle_by_value,
    deserialize_tables,
)
from linkrank.plans.skew import compute_rows_per_salt

register_pickle_by_value(__name__)

# Checkpointing the state at this interval bounds its lineage and the recomputation after an executor is lost.
STEPS_PER_CHECKPOINT = 2 * STEPS_PER_WRITE

SAMPLED_NAMES_PER_BLOCK = 200

# A hub's links are stored with their other endpoints, so cap the links a page counts towards its own block.
MAX_PAGE_WEIGHT = 1000


def choose_num_blocks(spark: SparkSession, n_links: int, links_per_block: int) -> int:
    """Return a block count for the fewest full task waves that fit the links, or a partial wave for small graphs."""
    cores = max(spark.sparkContext.defaultParallelism, 2)
    min_blocks = math.ceil(n_links / links_per_block)
    max_useful_blocks = math.ceil(n_links / compute_rows_per_salt(spark, None))
    return max(
        1, min_blocks, min(max_useful_blocks, math.ceil(min_blocks / cores) * cores)
    )


def compute_range_boundaries(nodes: DataFrame, n_blocks: int) -> list[str]:
    """Return boundary names that split the nodes into ranges of similar link count. They affect only the layout."""
    weight = F.least(F.expr("out_rows + in_rows"), F.lit(MAX_PAGE_WEIGHT))
    sample_interval = max(
        (nodes.select(F.sum(weight)).first()[0] or 0)
        // (n_blocks * SAMPLED_NAMES_PER_BLOCK),
        1,
    )
    sample = nodes.filter(
        F.pmod(F.xxhash64("node"), F.lit(sample_interval)) < weight
    ).select("name")
    names = sorted(row.name for row in sample.collect())
    return (
        [names[len(names) * i // n_blocks] for i in range(1, n_blocks)] if names else []
    )


def with_block(
    df: DataFrame, name_col: str, block_col: str, boundaries: list[str]
) -> DataFrame:
    """Add ``block_col``, the number of boundaries less than or equal to ``name_col``, using binary search."""
    boundary_array = F.lit(boundaries)
    df = df.withColumn(block_col, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        at_or_above = F.col(name_col) >= F.get(
            boundary_array, F.col(block_col) + (2**bit - 1)
        )
        df = df.withColumn(
            block_col, F.col(block_col) + F.when(at_or_above, 2**bit).otherwise(0)
        )
    return df


@dataclass(frozen=True)
class SparseLinks:
    """CSR-style links from indexed inputs to ``size`` outputs.

    Input ``i`` links to the next ``fan[i]`` entries of ``outputs``.
    """

    fan: np.ndarray
    outputs: np.ndarray
    size: int
    copies: np.ndarray | None

    @classmethod
    def of(
        cls,
        inputs: np.ndarray,
        n_inputs: int,
        outputs: np.ndarray,
        size: int,
        copies: np.ndarray,
    ) -> SparseLinks:
        """Build the sparse representation from links in any order."""
        order = np.argsort(inputs * size + outputs)
        fan_out = np.bincount(inputs, minlength=n_inputs)
        fan_out = fan_out.astype(np.min_scalar_type(fan_out.max(initial=0)))
        return cls(
            fan_out,
            outputs[order].astype(np.int32),
            size,
            copies[order] if (copies > 1).any() else None,
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Given one value per input, return the sum of the incoming values for each output."""
        link_values = np.repeat(values, self.fan)
        weighted = link_values if self.copies is None else link_values * self.copies
        return np.bincount(self.outputs, weighted, self.size).astype(
            np.float64, copy=False
        )

    def follow(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``inputs`` and the output index for every link of the given inputs."""
        fan_out = self.fan[inputs].astype(np.int64)
        end_offsets = np.cumsum(self.fan, dtype=np.int64)[inputs]
        positions = np.repeat(np.arange(len(inputs)), fan_out)
        return (
            positions,
            self.outputs[
                np.arange(len(positions))
                + (end_offsets - np.cumsum(fan_out))[positions]
            ],
        )


@dataclass(frozen=True)
class Block:
    """One range partition of pages. Per-page arrays are aligned with the sorted ids in ``nodes``.

    ``inner`` links its pages to each other, ``outward`` links them to outgoing slots, and ``inward`` links incoming
    slots to its pages. ``outlets`` and ``inlets`` map each peer block to its slice of outgoing and incoming slots.
    """

    number: int
    nodes: np.ndarray
    out_degree: np.ndarray
    in_degree: np.ndarray
    inner: SparseLinks
    outward: SparseLinks
    inward: SparseLinks
    outlets: dict[int, slice]
    inlets: dict[int, slice]

    def address(self, slots: np.ndarray, encode: Callable) -> Iterator[tuple]:
        """Encode the values of the outgoing ``slots`` as one message per peer block."""
        return (
            (peer, (self.number, encode(slots[slot_range])))
            for peer, slot_range in self.outlets.items()
        )

    def collect(
        self, inbox: list[tuple], decode: Callable, *value_shape: int
    ) -> np.ndarray:
        """Decode the received messages into an array of incoming slot values."""
        slots = np.zeros((len(self.inward.fan), *value_shape), order="F")
        for peer, message in inbox:
            slots[self.inlets[peer]] = decode(message)
        return slots


def _count_duplicate_edges(edges: pa.Table) -> pa.Table:
    key_cols = [name for name in edges.column_names if name != "copies"]
    counts = edges.group_by(key_cols, use_threads=False).aggregate([("copies", "sum")])
    return (
        counts.select([*key_cols, "copies_sum"])
        .rename_columns([*key_cols, "copies"])
        .combine_chunks()
    )


def _columns(tables: list[pa.Table], *names: str) -> list[np.ndarray]:
    return [
        np.concatenate(
            [np.empty(0, np.int64), *(table[name].to_numpy() for table in tables)]
        )
        for name in names
    ]


def _assign_slots(parcels: list[bytes], keep_repeats: bool) -> Iterator[tuple]:
    """Assign cross-block links to slots and yield the page-to-slot mapping for both blocks of each pair.

    Slots are ordered by node id, so the assignment is deterministic across task retries.
    """
    edges = _count_duplicate_edges(
        deserialize_tables(*parcels).filter(
            pc.field("src_block") != pc.field("dst_block")
        )
    )
    src_blocks, dst_blocks = _columns([edges], "src_block", "dst_block")
    for pair_key, pair_edges in split_by_key(edges, src_blocks << 32 | dst_blocks):
        sender, receiver = divmod(pair_key, 1 << 32)
        src, dst, copies = _columns([pair_edges], "src", "dst", "copies")
        copies = copies if keep_repeats else np.ones_like(copies)
        _, src_idx, src_counts = np.unique(src, return_inverse=True, return_counts=True)
        _, dst_idx, dst_counts = np.unique(dst, return_inverse=True, return_counts=True)
        slot = np.where(
            src_counts[src_idx] > dst_counts[dst_idx],
            src_idx,
            len(src_counts) + dst_idx,
        )
        order = np.argsort(slot)
        src = src[order]
        dst = dst[order]
        copies = copies[order]
        slot = slot[order]
        is_slot_start = np.diff(slot, prepend=-1) > 0
        slot_degree = np.bincount(slot, copies).astype(np.int64)[slot]
        for block, node, owns_slot in (
            (sender, src, slot < len(src_counts)),
            (receiver, dst, slot >= len(src_counts)),
        ):
            counts = {
                "copies": np.where(owns_slot, 1, copies),
                "degree": np.where(owns_slot, slot_degree, copies),
            }
            downcast = {
                name: count.astype(np.min_scalar_type(-count.max() - 1))
                for name, count in counts.items()
            }
            endpoints = pa.table(
                {"node": node, "opens": is_slot_start, **downcast}
            ).filter(is_slot_start | ~owns_slot)
            yield block, (block, sender, receiver, serialize_table(endpoints))


def _unpack_slot_messages(parcels: dict[int, bytes]) -> tuple:
    """Return each peer's slot range, the total slot count, and the node, slot, copies and degree of each link."""
    slot_ranges, tables, n_slots = {}, [], 0
    for peer in sorted(parcels):
        tables.append(deserialize_tables(parcels[peer]))
        slot_ranges[peer] = slice(
            n_slots, n_slots + pc.sum(tables[-1]["opens"]).as_py()
        )
        n_slots = slot_ranges[peer].stop
    node, is_slot_start, copies, degree = _columns(
        tables, "node", "opens", "copies", "degree"
    )
    return slot_ranges, n_slots, node, np.cumsum(is_slot_start) - 1, copies, degree


def _build_block(
    parcels: list[bytes], slots: list[tuple], keep_repeats: bool, self_links: bool
) -> Block | None:
    local_edges = (
        [
            _count_duplicate_edges(
                deserialize_tables(*parcels).filter(
                    pc.field("src_block") == pc.field("dst_block")
                )
            )
        ]
        if parcels
        else []
    )
    src, dst, copies, block_ids = _columns(
        local_edges, "src", "dst", "copies", "src_block"
    )
    if not (slots or len(block_ids)):
        return None
    block_id = slots[0][0] if slots else int(block_ids[0])
    outgoing = {
        receiver: payload
        for _, sender, receiver, payload in slots
        if sender == block_id
    }
    incoming = {
        sender: payload
        for _, sender, receiver, payload in slots
        if receiver == block_id
    }
    out_ranges, n_out, senders, out_slot, out_copies, out_links = _unpack_slot_messages(
        outgoing
    )
    in_ranges, n_in, receivers, in_slot, in_copies, in_links = _unpack_slot_messages(
        incoming
    )
    nodes, positions = np.unique(
        np.concatenate([src, dst, senders, receivers]), return_inverse=True
    )
    src, dst, senders, receivers = np.split(
        positions, np.cumsum([len(src), len(dst), len(senders)])
    )
    mask, size = (src != dst) | self_links, len(nodes)
    src = src[mask]
    dst = dst[mask]
    copies = (copies if keep_repeats else np.ones_like(copies))[mask]
    return Block(
        block_id,
        nodes,
        out_degree=np.bincount(src, copies, size)
        + np.bincount(senders, out_links, size),
        in_degree=np.bincount(dst, copies, size)
        + np.bincount(receivers, in_links, size),
        inner=SparseLinks.of(src, size, dst, size, copies),
        outward=SparseLinks.of(senders, size, out_slot, n_out, out_copies),
        inward=SparseLinks.of(in_slot, n_in, receivers, size, in_copies),
        outlets=out_ranges,
        inlets=in_ranges,
    )


class LinkBlocks:
    """The links of a graph as one ``Block`` per partition, cached for the duration of a ``with`` block.

    ``edges`` has the ids ``src`` and ``dst`` with their ``src_block`` and ``dst_block``; ``nodes`` has each
    endpoint as ``node`` with its ``block``. Edges are deduplicated unless ``keep_repeats`` is set.

    With ``by_node=False`` the cache's partitioning is not relied on. As in ``Adjacency``, the links are then
    reshuffled to co-locate them with the state once every ``STEPS_PER_WRITE`` steps.
    """

    def __init__(
        self,
        edges: DataFrame,
        nodes: DataFrame,
        n_blocks: int,
        *,
        by_node: bool = True,
        keep_repeats: bool = False,
        self_links: bool = True,
    ):
        self.spark = edges.sparkSession
        self.n_blocks = n_blocks
        self._nodes = nodes
        self._by_node = by_node
        self._steps = 0
        # Partition cross-block links by both block ids to spread a hub's links across partitions.
        partition_expr = f"if(src_block = dst_block, src_block, (src_block + dst_block) % {n_blocks}) AS block"
        keyed_edges = edges.selectExpr(
            partition_expr, "src_block", "dst_block", "src", "dst", "1L AS copies"
        )
        edge_batches = scatter(keyed_edges, n_blocks, _count_duplicate_edges)
        slots = send(partial(_assign_slots, keep_repeats=keep_repeats), edge_batches)
        blocks = compute(
            partial(_build_block, keep_repeats=keep_repeats, self_links=self_links),
            edge_batches,
            slots,
        )
        self._cached = self._blocks = BlockRDD(
            blocks.rdd.filter(lambda record: record[1][1] is not None), blocks.tag
        )
        self._held: list[BlockRDD] = []

    def __enter__(self) -> LinkBlocks:
        self.hold(self._cached)
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._held)

    def hold(self, state: BlockRDD) -> BlockRDD:
        """Materialize a state and persist it until it is released."""
        self._held.append(state)
        state.rdd.persist(StorageLevel.MEMORY_AND_DISK).count()
        return state

    def release(self, *states: BlockRDD) -> None:
        """Unpersist the given states."""
        for state in states:
            self._held.remove(state)
            state.rdd.unpersist()

    def pages(self, *columns: str | Column) -> BlockRDD:
        """Return the given node columns as one Arrow table per block, aligned with the block's ``nodes``."""
        node_batches = scatter(
            self._nodes.select("block", "node", *columns), self.n_blocks
        )
        return compute(
            lambda batches: deserialize_tables(*batches).sort_by("node"), node_batches
        )

    def compute(self, func: Callable, *inputs: BlockRDD) -> BlockRDD:
        """Apply ``func`` to each ``Block`` and the corresponding value of each input."""
        return compute(func, self._blocks, *inputs)

    def send(self, func: Callable, *inputs: BlockRDD) -> BlockRDD:
        """Like ``compute``, but ``func`` yields (block, message) pairs, which are shuffled into per-block inboxes."""
        return send(func, self._blocks, *inputs)

    def iterate(
        self,
        state: BlockRDD,
        message_fn: Callable,
        update_fn: Callable,
        iterations: int,
    ) -> BlockRDD:
        """Run the message-passing iterations and return the final state, persisted.

        Each iteration shuffles the output of ``message_fn(block, state)``, then applies
        ``update_fn(block, state, inbox)``.
        """
        if iterations < 0:
            raise ValueError(
                f"the number of iterations must not be negative, got {iterations}"
            )
        self.hold(state)
        for _ in range(iterations):
            previous = state
            if self._steps and self._steps % STEPS_PER_CHECKPOINT == 0:
                state = checkpoint_blocks(self.spark, state)
            if not self._by_node and self._steps % STEPS_PER_WRITE == 0:
                self._blocks = reshuffle_blocks(self._cached)
            state = self.hold(
                self.compute(update_fn, state, self.send(message_fn, state))
            )
            self.release(previous)
            self._steps += 1
        return state
