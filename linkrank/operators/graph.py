"""A link graph with numeric node ids, so that iterations shuffle 8-byte ids instead of URLs.

Each id is a hash of the page name, so links can be encoded without a join. The name dictionary is checked
for hash collisions, and the rare colliding names are rehashed, so ids are guaranteed to be unique.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.adjacency import Adjacency, partitions_for, partitions_for_sums
from linkrank.operators.link_blocks import (
    LinkBlocks,
    compute_range_boundaries,
    with_block,
)
from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys, salted_join
from linkrank.session import TWO_LEVEL_HASH_MAP_KEY, session_settings

# Ids are non-negative, which reserves their bitwise complements for a reversed copy of the graph.
ID_BITS = 63


def drop_incomplete_links(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``src`` or ``dst``."""
    return df.filter("src IS NOT NULL AND dst IS NOT NULL")


def distinct_links(df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``src``, ``dst``) pairs."""
    return drop_incomplete_links(df).select("src", "dst").distinct()


def fingerprint_links(links: DataFrame) -> str:
    """Return a short fingerprint of a links table that is independent of row order."""
    digest = (
        drop_incomplete_links(links)
        .selectExpr("count(1)", "sum(CAST(xxhash64(src, dst) AS decimal(38, 0)))")
        .first()
    )
    return f"{digest[0]}:{digest[1]}"


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge by swapping ``src`` and ``dst``."""
    return edges.toDF(
        *({"src": "dst", "dst": "src"}.get(name, name) for name in edges.columns)
    )


def both_ways(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, using a single scan."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_cols
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, normalised to ``src < dst`` and excluding self-loops."""
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def join_node_values(
    edges: DataFrame,
    values: DataFrame,
    hot: HotKeys,
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Inner-join per-node ``values`` onto edges as ``src_<name>`` and ``dst_<name>``, dropping unmatched edges."""
    for endpoint in ends:
        renamed = values.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in values.columns
            )
        )
        edges = salted_join(edges, renamed, [endpoint], hot=hot)
    return edges


class Graph:
    """A graph with numeric node ids, built from the rows of ``links`` with a non-null ``src`` and ``dst``.

    The ``layer`` columns split the links into independent graphs that are processed together; the same name is
    a different node in each. ``links`` is scanned more than once, so materialise it first if it is expensive.

    Attributes:
        nodes: ``node``, the layer columns, ``name``, and the link counts ``out_rows`` and ``in_rows``.
        edges: one row per link, with ids in ``src`` and ``dst`` and without the layer columns.
    """

    def __init__(self, links: DataFrame, layer: Sequence[str] = ()):
        self.spark = links.sparkSession
        self._layer = list(layer)
        self._links = links = drop_incomplete_links(links)
        with session_settings(self.spark, {TWO_LEVEL_HASH_MAP_KEY: "false"}):
            self._dictionary = self._number_names(links)
        self.nodes = self._dictionary.df.select(
            "node", *layer, "name", "out_rows", "in_rows"
        )
        self.n_nodes = self._dictionary.rows
        self.n_rows = self._dictionary.stats["n_rows"] or 0
        self.edges = self._encode(self._encode(links, "src"), "dst").drop(*layer)

    @cached_property
    def distinct_edges(self) -> Stored:
        """The distinct (``src``, ``dst``) id pairs."""
        return store(self.edges.select("src", "dst").distinct())

    @cached_property
    def neighbour_pairs(self) -> Stored:
        """The undirected edges, without duplicates or self-loops; see ``to_undirected_edges``."""
        return store(to_undirected_edges(self.edges))

    @cached_property
    def hot_sources(self) -> HotKeys:
        """The nodes with too many out-links for one task."""
        return self._hot_nodes("out_rows", self._dictionary.stats["max_out"])

    @cached_property
    def hot_targets(self) -> HotKeys:
        """The nodes with too many in-links for one task."""
        return self._hot_nodes("in_rows", self._dictionary.stats["max_in"])

    @cached_property
    def hot_ends(self) -> HotKeys:
        """The nodes with too many in-links and out-links combined for one task."""
        return self._hot_nodes("out_rows + in_rows", self._dictionary.stats["max_both"])

    def counted_edges(self, weight: str = "weight") -> DataFrame:
        """Return one row per distinct edge, weighted by its number of occurrences."""
        return self.edges.groupBy("src", "dst").agg(F.count("*").alias(weight))

    def partitions_for_sums(self, n_sums: int = 1) -> int:
        """Return the partition count for an out-link adjacency used only to aggregate ``n_sums`` sums."""
        return partitions_for_sums(self.spark, self.n_rows, n_sums)

    def out_links(
        self,
        edges: DataFrame | None = None,
        *,
        partitions: int | None = None,
        by_node: bool = True,
        in_blocks: bool = False,
    ) -> Adjacency | LinkBlocks:
        """Build the adjacency for the distinct edges, or for ``edges``, a subset with optional attributes.

        With ``in_blocks``, return all distinct edges as one block of arrays per partition; see ``blocks``.
        """
        if in_blocks:
            if edges is not None:
                raise ValueError(
                    "blocks hold all edges of the graph, without attributes"
                )
            return self.blocks(
                partitions or self.partitions_for_sums(), by_node=by_node
            )
        edges = self.edges.select("src", "dst") if edges is None else edges
        hot_keys = self._hubs(partitions)
        return Adjacency(
            edges,
            hot_keys,
            partitions or partitions_for(self.spark, self.n_rows),
            by_node=by_node,
        )

    def repeated_out_links(
        self,
        *,
        partitions: int | None = None,
        by_node: bool = True,
        in_blocks: bool = False,
    ) -> Adjacency | LinkBlocks:
        """Like ``out_links``, but count every occurrence of a duplicate edge.

        Duplicates are listed individually unless some source is a hot key. In that case they are aggregated
        into weights, because a single edge may have too many duplicates for one task.
        """
        if in_blocks:
            return self.blocks(
                partitions or self.partitions_for_sums(),
                by_node=by_node,
                keep_repeats=True,
            )
        hot_keys = self._hubs(partitions)
        edges = self.counted_edges() if hot_keys else self.edges.select("src", "dst")
        partitions = partitions or partitions_for(self.spark, self.n_rows)
        return Adjacency(
            edges, hot_keys, partitions, by_node=by_node, keep_repeats=True
        )

    def in_links(self, edges: DataFrame | None = None) -> Adjacency:
        """Like ``out_links``, but propagate values along reversed edges."""
        edges = self.edges.select("src", "dst") if edges is None else edges
        return Adjacency(
            reverse_edges(edges),
            self.hot_targets,
            partitions_for(self.spark, self.n_rows),
        )

    def neighbours(self, edges: DataFrame | None = None) -> Adjacency:
        """Like ``out_links``, but propagate values in both directions, excluding self-loops."""
        edges = (
            self.edges.select("src", "dst").filter("src != dst")
            if edges is None
            else edges
        )
        return Adjacency(
            both_ways(edges), self.hot_ends, partitions_for(self.spark, 2 * self.n_rows)
        )

    def blocks(
        self, n_blocks: int, transform: Callable | None = None, **layout_options: bool
    ) -> LinkBlocks:
        """Return the links as arrays, range-partitioned by name. ``transform`` may be ``reverse_edges`` or ``both_ways``."""
        boundaries = compute_range_boundaries(self.nodes, n_blocks)
        edges = self._links.select(*self._layer, "src", "dst")
        edges = transform(edges) if transform else edges
        for endpoint in ("src", "dst"):
            edges = self._encode(
                with_block(edges, endpoint, f"{endpoint}_block", boundaries), endpoint
            )
        return LinkBlocks(
            edges,
            with_block(self.nodes, "name", "block", boundaries),
            n_blocks,
            **layout_options,
        )

    def named(
        self, values: DataFrame, name: str = "node", all_nodes: bool = False
    ) -> DataFrame:
        """Replace the ``node`` id with the layer columns and the page name.

        With ``all_nodes``, nodes missing from ``values`` are included with nulls.
        """
        joined = self.nodes.select("node", *self._layer, "name").join(
            values, "node", "left" if all_nodes else "inner"
        )
        value_cols = [column for column in values.columns if column != "node"]
        return joined.select(*self._layer, F.col("name").alias(name), *value_cols)

    def numbered(self, values: DataFrame, name: str) -> DataFrame:
        """Replace page names with node ids (the inverse of ``named``), dropping names not in the graph."""
        ids = self.nodes.select("node", *self._layer, F.col("name").alias(name))
        return ids.join(values, [*self._layer, name]).drop(*self._layer, name)

    def _hubs(self, partitions: int | None) -> HotKeys:
        """Return the hot source nodes whose adjacency lists must be split.

        Larger partitions can hold longer lists unsplit, and splitting any list slows down every step.
        """
        if partitions is None:
            return self.hot_sources
        return self._hot_nodes(
            "out_rows", self._dictionary.stats["max_out"], partitions
        )

    def _hot_nodes(
        self, count_expr: str, largest: int | None, n_tasks: int | None = None
    ) -> HotKeys:
        return HotKeys.from_counts(
            self.nodes, ["node"], F.expr(count_expr), self.n_rows, largest or 0, n_tasks
        )

    def _hash(self, name: str, attempt: int = 0) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(attempt), *self._layer, name), 64 - ID_BITS
        )

    def _number_names(self, links: DataFrame) -> Stored:
        endpoints = links.selectExpr(
            *self._layer, "stack(2, src, 1, 0, dst, 0, 1) AS (name, is_src, is_dst)"
        )
        names = (
            endpoints.groupBy(*self._layer, "name")
            .agg(F.sum("is_src").alias("out_rows"), F.sum("is_dst").alias("in_rows"))
            .withColumns({"node": self._hash("name"), "attempt": F.lit(0)})
        )
        collision_window = Window.partitionBy("node").orderBy(
            "attempt", *self._layer, "name"
        )
        attempt = 0
        while True:
            dictionary = store(
                names.withColumn("clashes", F.row_number().over(collision_window) > 1),
                n_clashes=F.expr("count_if(clashes)"),
                n_rehashed=F.expr("count_if(attempt > 0)"),
                n_rows=F.expr("sum(out_rows)"),
                max_out=F.expr("max(out_rows)"),
                max_in=F.expr("max(in_rows)"),
                max_both=F.expr("max(out_rows + in_rows)"),
            )
            if not dictionary.stats["n_clashes"]:
                return dictionary
            attempt += 1
            rehash_cols = {
                "node": self._hash("name", attempt),
                "attempt": F.lit(attempt),
            }
            names = dictionary.df.withColumns(
                {
                    name: F.when(F.col("clashes"), new_value).otherwise(F.col(name))
                    for name, new_value in rehash_cols.items()
                }
            )

    def _encode(self, links: DataFrame, endpoint: str) -> DataFrame:
        if not self._dictionary.stats["n_rehashed"]:
            return links.withColumn(endpoint, self._hash(endpoint))
        # About n^2 / 2^64 of n names collide, or roughly 500 in 100 billion. Materialising them separately
        # gives Spark an accurate size estimate, so it chooses a broadcast join.
        rehashed = self._dictionary.df.filter("attempt > 0").selectExpr(
            *self._layer, f"name AS {endpoint}", "node AS _id"
        )
        joined = links.join(store(rehashed).df, [*self._layer, endpoint], "left")
        return joined.withColumn(
            endpoint, F.coalesce("_id", self._hash(endpoint))
        ).select(*links.columns)
