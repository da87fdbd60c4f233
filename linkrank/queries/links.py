"""Extraction, validation and profiling queries for the link dump and the crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import profile, sketches
from linkrank.sources import link_files
from linkrank.sources.tables import read_table


def edge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source, predicate and target from each dump line that parses as a link."""
    return link_files.extract_links(read_table(spark, data_dir, "link_lines"))


def edge_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that cannot be parsed as links, with their source file."""
    return link_files.get_rejected_lines(read_table(spark, data_dir, "link_lines"))


def link_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per link file, and report whether the file passes strict validation."""
    return link_files.validate_files(read_table(spark, data_dir, "link_lines"))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's sorted out-links and its out-degree with and without duplicates."""
    return profile.out_link_lists(read_table(spark, data_dir, "link_edges"))


def adjacency_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's out-links in chunks of at most 50, so consumers can paginate over high-degree pages."""
    return profile.out_link_parts(read_table(spark, data_dir, "link_edges"), length=50)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree, out-degree and mutual link count of each page."""
    return profile.page_degrees(read_table(spark, data_dir, "link_edges"))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree distributions."""
    return profile.degree_distribution(read_table(spark, data_dir, "link_edges"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of size and data quality metrics for the crawl."""
    return profile.summarize_links(read_table(spark, data_dir, "link_edges"))


def site_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links between each pair of sites, in both directions."""
    return profile.site_matrix(read_table(spark, data_dir, "link_edges"))


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed in the dump relative to the older crawl."""
    return profile.diff_links(
        read_table(spark, data_dir, "link_edges"), edge_extract(spark, data_dir)
    )


def partition_cut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and cut edges per shard when pages are hash-partitioned by URL or site across 2 or 4 workers."""
    return profile.hash_partition_cuts(read_table(spark, data_dir, "link_edges"))


def approx_site_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external pages that link to each site."""
    return sketches.estimate_site_referrers(read_table(spark, data_dir, "link_edges"))


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter targets that receive a large share of the dump's links."""
    return sketches.find_heavy_hitter_targets(edge_extract(spark, data_dir))
