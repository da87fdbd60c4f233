"""Approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import extract_site
from linkrank.operators.graph import Graph, drop_incomplete_links
from linkrank.plans.tuning import with_columns_no_pushdown

# HyperLogLog sketches have 2^bits registers and a standard error of 1.04 / sqrt(2^bits).
SITE_SKETCH_BITS = 13
REACH_SKETCH_BITS = 8

# Number of intermediate groups that per-partition frequency sketches are merged into before the final merge.
MERGE_FAN_IN = 256

# The count error of a frequency sketch that tracks k items is less than this factor times n / k.
_FREQUENCY_ERROR = 3.5


def estimate_site_referrers(links: DataFrame) -> DataFrame:
    """Return each site's exact external in-link count (``n_links``) and approximate distinct referrer count."""
    links_with_sites = with_columns_no_pushdown(
        drop_incomplete_links(links),
        src_site=extract_site(F.col("src")),
        site=extract_site(F.col("dst")),
    )
    # Hash page names first because the sketch ignores empty strings.
    est_referrers = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("src"), SITE_SKETCH_BITS)
    )
    return (
        links_with_sites.filter("site IS NOT NULL AND src_site IS DISTINCT FROM site")
        .groupBy("site")
        .agg(F.count("*").alias("n_links"), est_referrers.alias("est_referrers"))
    )


def find_heavy_hitter_targets(links: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the targets that receive at least ``min_share`` of all links, in a single pass.

    The estimation error is below ``min_share / 4``, so the cutoff is set to ``0.75 * min_share``.
    Targets below ``min_share / 2`` are never returned.
    """
    max_items_tracked = int(4 * _FREQUENCY_ERROR / min_share) + 1
    top_k = int(2 / min_share) + 1
    merged_sketch = (
        links.groupBy(F.spark_partition_id() % MERGE_FAN_IN)
        .agg(
            F.expr(f"approx_top_k_accumulate(dst, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n_links"),
        )
        # Group by a constant: in a global aggregate, a task with no input must emit an empty merged sketch,
        # which Spark does not support.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n_links").alias("total_edges"),
        )
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (dst, est_edges)",
        "total_edges",
    ).filter(F.col("est_edges") >= F.col("total_edges") * min_share * 0.75)


def estimate_supporters(links: DataFrame, hops: int = 3) -> DataFrame:
    """Estimate how many pages can reach each page within ``hops`` links, including the page itself.

    Each page starts with a sketch containing only itself and merges its referrers' sketches once per hop (Boldi
    et al., "HyperANF", 2011). Each hop sends one small sketch per link, regardless of the sketch's cardinality.
    """
    graph = Graph(links.select("src", "dst"))
    initial_state = graph.nodes.groupBy("node").agg(
        F.hll_sketch_agg("node", REACH_SKETCH_BITS).alias("sketch")
    )
    with graph.out_links() as adjacency:

        def propagate_sketches(state: DataFrame) -> DataFrame:
            return (
                adjacency.send_and_keep(state)
                .groupBy("node")
                .agg(F.hll_union_agg("sketch").alias("sketch"))
            )

        sketches = adjacency.iterate(initial_state, propagate_sketches, hops).df
    return graph.named(
        sketches.select("node", F.hll_sketch_estimate("sketch").alias("est_supporters"))
    )
