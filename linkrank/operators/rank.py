"""PageRank-style link ranking over a fixed number of iterations.

Every source starts at 1.0. In each iteration, every ranked source distributes its rank over its out-links, and
each page that receives contributions gets ``factor * sum(contributions) + teleport``. A page with no contributions
is dropped from the ranks, and a dangling page contributes nothing. For ranks that keep every page see
``linkrank.operators.scores``.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import is_finite
from linkrank.operators.adjacency import Adjacency, Step
from linkrank.operators.graph import Graph, join_node_values
from linkrank.operators.link_blocks import Block, LinkBlocks
from linkrank.plans.blocks import (
    BlockRDD,
    compute,
    arrow_rdd_to_df,
    register_pickle_by_value,
)
from linkrank.plans.scratch import store

register_pickle_by_value(__name__)

ITERATIONS = 10


@dataclass(frozen=True)
class Damping:
    """Parameters of the rank formula. Both are explicit, since ``1 - 0.85`` is not 0.15 in floating point."""

    factor: float = 0.85
    teleport: float = 0.15

    def apply(self, contribution_sum: Column) -> Column:
        """Compute a page's rank from the sum of its incoming contributions."""
        return contribution_sum * self.factor + self.teleport


STANDARD_DAMPING = Damping()


@dataclass(frozen=True)
class RankVariant:
    """A ranking configuration. ``weight`` names a link attribute; links where it is null are ignored."""

    weight: str = "weight"
    damping: Damping = STANDARD_DAMPING


def initial_ranks(adjacency: Adjacency, rank_col: str = "rank") -> DataFrame:
    """Initialize the rank of every source to 1.0."""
    return adjacency.sources().selectExpr("node", f"1D AS {rank_col}")


def rank_step(adjacency: Adjacency, damping: Damping = STANDARD_DAMPING) -> Step:
    """Return a step function that advances the ranks (``node``, ``rank``) by one iteration."""
    return _aggregating_step(
        adjacency, {"rank": damping.apply(F.sum(adjacency.share_of("rank")))}
    )


def _aggregating_step(adjacency: Adjacency, columns: Mapping[str, Column]) -> Step:
    aggregates = [column.alias(name) for name, column in columns.items()]
    return lambda ranks: adjacency.send(ranks).groupBy("node").agg(*aggregates)


def rank_nodes(
    adjacency: Adjacency,
    iterations: int = ITERATIONS,
    damping: Damping = STANDARD_DAMPING,
) -> DataFrame:
    """Eagerly compute the ranks (``node``, ``rank``) after all iterations."""
    return adjacency.iterate(
        initial_ranks(adjacency), rank_step(adjacency, damping), iterations
    ).df


def rank_blocks(blocks: LinkBlocks, iterations: int = ITERATIONS) -> BlockRDD:
    """Eagerly compute each block's ranks with the standard damping; 0 marks an unranked page."""

    def compute_contributions(block: Block, ranks: np.ndarray) -> np.ndarray:
        return ranks / np.maximum(block.out_degree, 1)

    def build_messages(block: Block, ranks: np.ndarray) -> Iterator[tuple]:
        return block.address(
            block.outward.sums(compute_contributions(block, ranks)), np.ndarray.tobytes
        )

    def update_ranks(block: Block, ranks: np.ndarray, inbox: list[tuple]) -> np.ndarray:
        received = block.inner.sums(
            compute_contributions(block, ranks)
        ) + block.inward.sums(block.collect(inbox, np.frombuffer))
        return np.where(
            received > 0,
            received * STANDARD_DAMPING.factor + STANDARD_DAMPING.teleport,
            0.0,
        )

    initial_state = blocks.compute(
        lambda block: np.where(block.out_degree > 0, 1.0, 0.0)
    )
    return blocks.iterate(initial_state, build_messages, update_ranks, iterations)


def blocks_to_ranks_df(blocks: LinkBlocks, ranks: BlockRDD) -> DataFrame:
    """Convert the result of ``rank_blocks`` to a DataFrame (``src``, ``rank``). Save it while the blocks are cached."""

    def to_rank_table(pages: pa.Table, values: np.ndarray) -> pa.Table:
        return pa.table({"src": pages["name"], "rank": values}).filter(values > 0)

    return arrow_rdd_to_df(
        blocks.spark,
        compute(to_rank_table, blocks.pages("name"), ranks).values(),
        "src string, rank double",
    )


def rank_links(
    links: DataFrame,
    iterations: int = ITERATIONS,
    *,
    count_repeats: bool = False,
    damping: Damping = STANDARD_DAMPING,
    layer: Sequence[str] = (),
) -> DataFrame:
    """Rank the pages of ``links`` (``src``, ``dst``), returning the layer columns, ``src`` and ``rank``.

    Links are deduplicated unless ``count_repeats`` is set. Each combination of values in the ``layer``
    columns forms an independent graph, and all of them are ranked in the same pass.
    """
    graph = Graph(links.select(*layer, "src", "dst"), layer)
    out_links = graph.repeated_out_links if count_repeats else graph.out_links
    with out_links(partitions=graph.partitions_for_sums()) as adjacency:
        return graph.named(rank_nodes(adjacency, iterations, damping), "src")


def rank_undirected_pairs(pairs: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ranks (``src``, ``rank``), treating ``pairs`` (``src``, ``dst``) as undirected edges."""
    graph = Graph(pairs.select("src", "dst"))
    with graph.neighbours(graph.edges) as adjacency:
        return graph.named(rank_nodes(adjacency, iterations), "src")


def _normalize_weights_by_source(graph: Graph) -> DataFrame:
    """Divide each edge weight by its source's maximum weight, so the weights can be summed without overflow."""
    max_weights = graph.edges.groupBy(F.col("src").alias("node")).agg(
        F.max("weight").alias("heaviest")
    )
    edge_counts = graph.edges.groupBy("src", "dst", "weight").count()
    joined = join_node_values(edge_counts, max_weights, graph.hot_sources, ends=["src"])
    return joined.selectExpr("src", "dst", "weight / src_heaviest * count AS weight")


def rank_weighted_links(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ranks (``src``, ``rank``), distributing each source's rank in proportion to the links' ``weight``.

    Rows without a finite positive weight are dropped; the weights of duplicate links are summed.
    """
    weight = F.col("weight")
    valid_links = links.filter((weight > 0) & is_finite(weight)).select(
        "src", "dst", "weight"
    )
    graph = Graph(valid_links)
    # The factor of 2 leaves headroom for floating-point sums evaluated in a different order.
    is_sum_finite = math.isfinite(
        2 * (valid_links.select(F.sum(weight)).first()[0] or 0)
    )
    edges = graph.edges if is_sum_finite else _normalize_weights_by_source(graph)
    weighted_edges = edges.groupBy("src", "dst").agg(F.sum(weight).alias("weight"))
    with graph.out_links(
        weighted_edges, partitions=graph.partitions_for_sums()
    ) as adjacency:
        return graph.named(rank_nodes(adjacency, iterations), "src")


def rank_variants(
    graph: Graph,
    edges: DataFrame,
    variants: Mapping[str, RankVariant],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``src`` and one rank column per variant, null where that variant leaves the page unranked.

    All variants share one cached copy of the graph's ``edges``, and every shuffle.
    """
    with graph.out_links(
        edges, partitions=graph.partitions_for_sums(len(variants) + len(edges.columns))
    ) as adjacency:
        initial_exprs, aggregates = [], {}
        for name, variant in variants.items():
            initial_exprs.append(
                f"if(out_{variant.weight} IS NULL, NULL, 1D) AS {name}"
            )
            aggregates[name] = variant.damping.apply(
                F.sum(adjacency.share_of(name, variant.weight))
            )
        initial_state = adjacency.sources().selectExpr("node", *initial_exprs)
        ranks = adjacency.iterate(
            initial_state, _aggregating_step(adjacency, aggregates), iterations
        ).df
    return graph.named(ranks.dropna(how="all", subset=list(variants)), "src")


def rank_with_damping_factors(
    links: DataFrame, dampings: Mapping[str, Damping], iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``src`` and one rank column per entry of ``dampings``."""
    graph = Graph(links.select("src", "dst"))
    variants = {
        name: RankVariant(damping=damping) for name, damping in dampings.items()
    }
    return rank_variants(graph, graph.edges, variants, iterations)


def compute_duplicate_link_inflation(
    links: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each page's rank with and without duplicate links, and the ratio of the two."""
    graph = Graph(links.select("src", "dst"))
    variants = {
        "multi_rank": RankVariant("weight_of_copies"),
        "distinct_rank": RankVariant(),
    }
    ranks = rank_variants(
        graph, graph.counted_edges("weight_of_copies"), variants, iterations
    )
    return ranks.withColumn("inflation", F.expr("multi_rank / distinct_rank"))


def rank_excluding_sources(
    links: DataFrame, excluded_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each page's ``rank``, and its ``clean_rank`` ignoring the out-links of ``excluded_pages`` (``url``).

    ``clean_rank`` is null for a page that becomes unranked. ``lost_share`` is the fraction of its rank that a
    page loses, 1 in that case.
    """
    graph = Graph(links.select("src", "dst"))
    excluded_nodes = store(
        graph.numbered(
            excluded_pages.selectExpr("url", "true AS muted").distinct(), "url"
        )
    ).df.hint("merge")

    # Exclusion applies to all of a page's out-links, so nulling its rank is enough; the links need no extra column.
    def mask_excluded(state: DataFrame) -> DataFrame:
        return state.join(excluded_nodes, "node", "left").selectExpr(
            "node", "rank", "if(muted, NULL, clean_rank) AS clean_rank"
        )

    with graph.out_links(partitions=graph.partitions_for_sums(2)) as adjacency:
        contributions = {
            "rank": adjacency.share_of("rank"),
            "clean_rank": F.expr("clean_rank * (1 / out_weight)"),
        }
        aggregates = {
            name: STANDARD_DAMPING.apply(F.sum(contribution))
            for name, contribution in contributions.items()
        }
        step = _aggregating_step(adjacency, aggregates)
        initial_state = initial_ranks(adjacency).withColumn("clean_rank", F.col("rank"))
        ranks = graph.named(
            adjacency.iterate(
                initial_state, lambda state: step(mask_excluded(state)), iterations
            ).df,
            "src",
        )
    return ranks.withColumn("lost_share", F.expr("1 - coalesce(clean_rank, 0) / rank"))


def warm_start_ranks(
    links: DataFrame, previous_ranks: DataFrame, iterations: int
) -> DataFrame:
    """Rank ``links`` starting from ``previous_ranks`` (``src``, ``rank``); new sources start at 1.0.

    Returns ``src``, ``rank`` and ``previous_rank``, which is null for previously unranked pages.
    """
    graph = Graph(links.select("src", "dst"))
    previous_by_node = graph.numbered(
        previous_ranks.selectExpr("src", "rank AS previous_rank"), "src"
    )
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        initial_state = (
            adjacency.sources()
            .join(previous_by_node, "node", "left")
            .selectExpr("node", "coalesce(previous_rank, 1D) AS rank")
        )
        ranks = adjacency.iterate(initial_state, rank_step(adjacency), iterations).df
    return graph.named(ranks.join(previous_by_node, "node", "left"), "src")
