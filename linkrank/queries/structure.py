"""Queries on link graph structure: paths, connected components, dense subgraphs and page similarity."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import (
    cohesion,
    communities,
    components,
    paths,
    placement,
    redirects,
    related,
    similarity,
    sketches,
)
from linkrank.sources.tables import read_table


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging those that end in a loop."""
    return redirects.resolve_redirects(read_table(spark, data_dir, "page_redirects"))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, between which no rank flows."""
    return components.weakly_connected_components(
        read_table(spark, data_dir, "link_edges")
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strongly_connected_components(
        read_table(spark, data_dir, "link_edges")
    )


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page a bow-tie region, relative to the core containing the page with the highest in-degree."""
    return components.bow_tie_decomposition(read_table(spark, data_dir, "link_edges"))


def topic_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance in hops from the nearest entry page to each page."""
    return paths.entry_distances(
        read_table(spark, data_dir, "link_edges"),
        read_table(spark, data_dir, "topic_pages"),
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number, the largest k for which it belongs to the k-core."""
    return cohesion.core_decomposition(read_table(spark, data_dir, "link_edges"))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and clustering coefficient."""
    return cohesion.count_triangles(read_table(spark, data_dir, "link_edges"))


def cocited_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with at least three shared referrers and a referrer Jaccard similarity of at least 0.5."""
    return similarity.find_similar_by_referrers(
        read_table(spark, data_dir, "link_edges")
    )


def link_farm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with at least five link targets each and a target Jaccard similarity of at least 0.8."""
    return similarity.find_similar_by_targets(
        read_table(spark, data_dir, "link_edges")
    ).drop("n_shared")


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that link mostly to each other."""
    return communities.find_communities(read_table(spark, data_dir, "link_edges"))


def locality_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition pages across four workers, balancing load and keeping the edge cut small."""
    return placement.partition_pages(read_table(spark, data_dir, "link_edges"))


def approx_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, find the other pages where random walks starting from it most often end."""
    return related.related_pages(read_table(spark, data_dir, "link_edges"))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages that can reach each page within three hops."""
    return sketches.estimate_supporters(read_table(spark, data_dir, "link_edges"))
