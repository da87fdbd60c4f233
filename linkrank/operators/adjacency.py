"""Cached adjacency lists and iterative message passing over them.

The lists are partitioned and sorted by node once. A step joins them with the per-node state, explodes
them, and aggregates by receiver. The aggregation combines on the map side, so high in-degree nodes cause
no skew, and it leaves the next state co-partitioned with the lists, so each step needs one shuffle and the
links are never reshuffled. The lists of hubs (hot keys) are cached separately and split into parts across
partitions. Only the hubs' own state rows are shuffled to those parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys
from linkrank.session import (
    TWO_LEVEL_HASH_MAP_KEY,
    session_settings,
    get_shuffle_partitions,
)

Step = Callable[[DataFrame], DataFrame]

# Checkpoint interval in steps. Bounds the plan size and the recomputation after an executor is lost.
STEPS_PER_WRITE = 5

# With hubs, every step reads the state twice, so the plan doubles in size with each step.
STEPS_PER_WRITE_WITH_HUBS = 3

MIN_LINKS_PER_PARTITION = 25_000
MAX_LINKS_PER_PARTITION = 4_000_000

# In an aggregation hash map, this many sums use about as much memory as their key.
SUMS_PER_KEY = 6


def partitions_for(spark: SparkSession, n_links: int) -> int:
    """Return the session's shuffle partition count, reduced for small graphs and increased for large ones."""
    preferred = min(
        get_shuffle_partitions(spark), math.ceil(n_links / MIN_LINKS_PER_PARTITION)
    )
    return max(2, preferred, math.ceil(n_links / MAX_LINKS_PER_PARTITION))


def partitions_for_sums(spark: SparkSession, n_links: int, n_sums: int = 1) -> int:
    """Return the partition count for steps that only compute ``n_sums`` sums per node.

    Uses the fewest full task waves that fit the links. Each task emits one row per receiving node, so every extra
    partition adds rows and files to every step's shuffle.
    """
    cores = max(spark.sparkContext.defaultParallelism, 2)
    waves = math.ceil(
        n_links * math.ceil(n_sums / SUMS_PER_KEY) / (MAX_LINKS_PER_PARTITION * cores)
    )
    return min(partitions_for(spark, n_links), max(waves, 1) * cores)


class Adjacency:
    """The out-links of every node, cached for the duration of a ``with`` block.

    ``edges`` has the node id columns ``src`` and ``dst``. If it has no other columns, edges are deduplicated
    unless ``keep_repeats`` is set. Other columns are link attributes and require one row per edge. Attributes whose
    name starts with ``weight`` determine each link's share, and their per-node sums are exposed as ``out_NAME``.
    Without a column named ``weight``, ``out_weight`` is the node's out-degree.

    With ``by_node=False`` the cached lists are not partitioned on the join key, so each join shuffles them.
    """

    def __init__(
        self,
        edges: DataFrame,
        hubs: HotKeys,
        partitions: int,
        *,
        by_node: bool = True,
        keep_repeats: bool = False,
    ):
        self._spark = edges.sparkSession
        self.hubs = hubs
        self._attributes = [
            name for name in edges.columns if name not in ("src", "dst")
        ]
        self._weights = [name for name in self._attributes if name.startswith("weight")]
        self._totals = [f"out_{name}" for name in sorted({"weight", *self._weights})]
        self._settings = {
            "spark.sql.shuffle.partitions": str(partitions),
            # Partitioning is fixed and hubs are already split, so AQE re-planning would only add overhead.
            "spark.sql.adaptive.enabled": "false",
            # Lets all steps reuse the same generated class.
            "spark.sql.codegen.useIdInClassName": "false",
            TWO_LEVEL_HASH_MAP_KEY: "true",
            # Shuffle files are not needed after a checkpoint, and would fill the disks during a long run.
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        }
        self._held_states: list[DataFrame] = []
        regular_edges = edges.withColumnRenamed("src", "node")
        if hubs:
            hub_edges, regular_edges = hubs.separate(regular_edges, ["node"])
            parts = self._collect_lists(
                hubs.scatter(hub_edges, ["node"], by=["dst"]),
                ["node", "part"],
                keep_repeats,
            )
            self._hub_parts = parts.sortWithinPartitions("node", "part")
        lists = self._collect_lists(regular_edges, ["node"], keep_repeats)
        if by_node:
            self._lists = lists.sortWithinPartitions("node")
        else:
            # Partition by hash: a recomputed list may be ordered differently, so round-robin would be nondeterministic.
            self._lists = lists.repartition(partitions, F.xxhash64("node"))
        self._cached = [self._lists, self._hub_parts] if hubs else [self._lists]
        self._join_side = self._lists.hint("merge")

    @classmethod
    def measured(cls, edges: DataFrame, n_edges: int) -> Adjacency:
        """Detect the hubs in ``edges`` and build the adjacency lists."""
        hubs = HotKeys.measure(edges, ["src"], n_edges)
        return cls(edges, hubs, partitions_for(edges.sparkSession, n_edges))

    def __enter__(self) -> Adjacency:
        with self.planning():
            for lists in self._cached:
                lists.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if self.hubs:
                # Materialize the totals so that their broadcast never waits for a shuffle.
                totals = *(F.sum(name).alias(name) for name in self._totals), F.expr(
                    "max(part) + 1 AS n_parts"
                )
                self._hub_totals = store(
                    self._hub_parts.groupBy("node").agg(*totals)
                ).df
        return self

    def __exit__(self, *exc_info) -> None:
        self.release_states()
        for lists in self._cached:
            lists.unpersist()

    def release_states(self) -> None:
        """Unpersist the states cached for the hub joins. ``store`` calls this automatically."""
        while self._held_states:
            self._held_states.pop().unpersist()

    def planning(self) -> AbstractContextManager:
        """Return a context manager with the settings for running steps, so shuffles match the lists' partitioning."""
        return session_settings(self._spark, self._settings)

    def load(self) -> None:
        """Populate the cache eagerly instead of during the first step."""
        with self.planning():
            self._lists.count()

    def sources(self) -> DataFrame:
        """Return one row (``node``, ``out_weight``, ...) per node with out-links."""
        regular_sources = self._lists.select("node", *self._totals)
        return (
            regular_sources.union(self._hub_totals.drop("n_parts"))
            if self.hubs
            else regular_sources
        )

    def share_of(self, value: str, weight: str = "weight") -> Column:
        """Return this link's share of the sender's ``value``, for rows produced by ``send``."""
        if weight in self._weights:
            return F.expr(f"{value} * ({weight} / out_{weight})")
        return F.expr(f"{value} / out_{weight}")

    def send(self, state: DataFrame) -> DataFrame:
        """Send each row of ``state`` (``node``, ...) along all out-links of its node.

        The result has the receiver as ``node``, the ``sender``, the sender's other columns and weight
        totals, and the link's attributes.
        """
        return self._deliver(state, "inner", "links", "links", "link AS node")

    def send_and_keep(self, state: DataFrame, only: str = "true") -> DataFrame:
        """Like ``send`` for rows matching the SQL predicate ``only``, but also send every row to its own node.

        These self-messages have ``own`` set. Aggregating them with the others updates the state without a join.
        """
        targets = f"coalesce(if({only}, links, NULL), array())"
        targets_with_self = f"concat({targets}, array(NULL))"
        return self._deliver(
            state,
            "left",
            targets_with_self,
            targets,
            "coalesce(link, node) AS node",
            "link IS NULL AS own",
        )

    def store(self, state: DataFrame, **stats: Column) -> Stored:
        """Materialize ``state`` to a scratch table."""
        with self.planning():
            table = store(state, **stats)
        self.release_states()
        return table

    def iterate(
        self, state: DataFrame, step: Step, n_steps: int, **stats: Column
    ) -> Stored:
        """Apply ``step`` a fixed number of times."""
        if n_steps < 0:
            raise ValueError(
                f"the number of iterations must not be negative, got {n_steps}"
            )
        current = self._advance(state, step, min(n_steps, STEPS_PER_WRITE), stats)
        for completed in range(STEPS_PER_WRITE, n_steps, STEPS_PER_WRITE):
            previous = current
            current = self._advance(
                previous.df, step, min(n_steps - completed, STEPS_PER_WRITE), stats
            )
            previous.discard()
        return current

    def settle(
        self, state: DataFrame, step: Step, patience: float = math.inf
    ) -> Stored:
        """Apply ``step`` until no row is ``active``, stopping after roughly ``patience`` steps at most.

        The result's ``n_active`` statistic is 0 if the state has converged.
        """
        stats = {"n_active": F.count_if("active")}
        current = self._advance(state, step, STEPS_PER_WRITE, stats)
        completed = STEPS_PER_WRITE
        while current.stats["n_active"] and completed < patience:
            previous = current
            current = self._advance(previous.df, step, STEPS_PER_WRITE, stats)
            completed = completed + STEPS_PER_WRITE
            previous.discard()
        return current

    def _advance(
        self, state: DataFrame, step: Step, n_steps: int, stats: dict[str, Column]
    ) -> Stored:
        if self.hubs and n_steps > STEPS_PER_WRITE_WITH_HUBS:
            checkpoint = self._advance(state, step, STEPS_PER_WRITE_WITH_HUBS, {})
            table = self._advance(
                checkpoint.df, step, n_steps - STEPS_PER_WRITE_WITH_HUBS, stats
            )
            checkpoint.discard()
            return table
        for _ in range(n_steps):
            state = step(state)
        return self.store(state, **stats)

    def _deliver(
        self,
        state: DataFrame,
        how: str,
        links: str,
        hub_links: str,
        receiver: str,
        *flags: str,
    ) -> DataFrame:
        columns = [
            receiver,
            "node AS sender",
            *(name for name in state.columns if name != "node"),
            *(
                f"coalesce(hub_{name}, {name}) AS {name}" if self.hubs else name
                for name in self._totals
            ),
            *(
                f"if(link IS NULL, NULL, {name}[link_no]) AS {name}"
                for name in self._attributes
            ),
            *flags,
        ]

        def explode_links(joined: DataFrame, targets: str) -> DataFrame:
            return joined.selectExpr(
                "*", f"posexplode({targets}) AS (link_no, link)"
            ).selectExpr(*columns)

        if not self.hubs:
            return explode_links(state.join(self._join_side, "node", how), links)
        # The hub and non-hub joins both read the state. Caching keeps its partitioning and avoids a second aggregation.
        with self.planning():
            self._held_states.append(state.persist())
        # Safe to broadcast: one row per hot key, so at most MAX_HOT_KEYS rows.
        totals = F.broadcast(
            self._hub_totals.toDF(
                "node", *(f"hub_{name}" for name in self._totals), "n_parts"
            )
        )
        with_totals = state.join(totals, "node", "left")
        replicated = with_totals.selectExpr(
            "*", "explode(sequence(0, n_parts - 1)) AS part"
        )
        hub_joined = replicated.join(self._hub_parts.hint("merge"), ["node", "part"])
        return explode_links(
            with_totals.join(self._join_side, "node", how), links
        ).union(explode_links(hub_joined, hub_links))

    def _collect_lists(
        self, edges: DataFrame, key: list[str], keep_repeats: bool
    ) -> DataFrame:
        if self._attributes:
            # One array per field uses at most half the memory of an array of structs.
            links = F.collect_list(F.struct("dst", *self._attributes))
            columns = {
                "links": links["dst"],
                **{name: links[name] for name in self._attributes},
            }
        else:
            columns = {
                "links": F.collect_list("dst") if keep_repeats else F.collect_set("dst")
            }
        columns["out_weight"] = F.size(columns["links"]).cast("bigint")
        columns.update({f"out_{name}": F.sum(name) for name in self._weights})
        return edges.groupBy(*key).agg(
            *(column.alias(name) for name, column in columns.items())
        )
