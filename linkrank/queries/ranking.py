"""PageRank queries for pages and sites, and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import rank, rank_diagnostics, rank_reports, scores
from linkrank.operators.profile import cross_site_links
from linkrank.operators.redirects import merge_aliases
from linkrank.plans.scratch import store
from linkrank.plans.skew import HotKeys, salted_join
from linkrank.sources.link_files import extract_links
from linkrank.sources.tables import read_table

DAMPING_SWEEP = {
    "rank_50": rank.Damping(0.5, 0.5),
    "rank_70": rank.Damping(0.7, 0.3),
    "rank_85": rank.Damping(0.85, 0.15),
    "rank_95": rank.Damping(0.95, 0.05),
}


def _read_crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_edges")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_labels")


def _load_dump_links(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return store(
        extract_links(read_table(spark, data_dir, "link_lines")).select(*columns)
    ).df


def rank_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations on the deduplicated crawl links."""
    return rank.rank_links(_read_crawl_links(spark, data_dir))


def rank_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial ranks, with every source page set to 1.0."""
    return rank.rank_links(_read_crawl_links(spark, data_dir), iterations=0)


def rank_first_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration without deduplicating links, as a cheap first estimate."""
    return rank.rank_links(
        _read_crawl_links(spark, data_dir), iterations=1, count_repeats=True
    )


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages in the raw dump by rank, with their position and in-degree."""
    links = _load_dump_links(spark, data_dir, "src", "dst")
    return rank_reports.get_top_pages(rank.rank_links(links), links)


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-ranked pages of each site."""
    return rank_reports.get_top_pages_by_site(rank_crawl(spark, data_dir))


def site_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page ranks by site."""
    return rank_reports.compute_site_totals(rank_crawl(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of rank within each site."""
    return rank_reports.estimate_site_quantiles(rank_crawl(spark, data_dir))


def rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank range and cumulative rank share for each percentile band of pages."""
    return rank_reports.compute_concentration_bands(rank_crawl(spark, data_dir))


def rank_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank with and without link deduplication."""
    return rank.compute_duplicate_link_inflation(_read_crawl_links(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's contribution to the final rank of its target page."""
    return rank_diagnostics.compute_final_contributions(
        _read_crawl_links(spark, data_dir)
    )


def site_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank flow between sites in the last iteration, to show which sites each one depends on."""
    return rank_diagnostics.compute_site_flows(_read_crawl_links(spark, data_dir))


def rank_iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked page count, total rank, dangling-node rank and total rank change per iteration."""
    return rank_diagnostics.trace_iterations(_read_crawl_links(spark, data_dir))


def rank_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that drop out of the ranking, with the last iteration in which they had a rank."""
    return rank_diagnostics.find_dropped_pages(_read_crawl_links(spark, data_dir))


def rank_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank separately for each link predicate in the raw dump."""
    return rank.rank_links(
        _load_dump_links(spark, data_dir, "predicate", "src", "dst"),
        layer=["predicate"],
    )


def site_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from cross-site links."""
    site_links = cross_site_links(_read_crawl_links(spark, data_dir))
    return rank.rank_weighted_links(store(site_links).df).withColumnRenamed(
        "src", "site"
    )


def rank_trade_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the undirected trade graph of customers ('c:KEY') and suppliers ('s:KEY')."""
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .filter("l_suppkey IS NOT NULL")
        .toDF("o_orderkey", "l_suppkey")
    )
    orders = read_table(spark, data_dir, "orders").filter("o_custkey IS NOT NULL")
    hot_keys = HotKeys.measure(line_items, ["o_orderkey"])
    trades = salted_join(
        line_items.distinct() if hot_keys else line_items,
        orders,
        ["o_orderkey"],
        hot=hot_keys,
    )
    trade_pairs = store(trades.select("o_custkey", "l_suppkey").distinct()).df
    return rank.rank_undirected_pairs(
        trade_pairs.selectExpr("'c:' || o_custkey AS src", "'s:' || l_suppkey AS dst")
    )


def rank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank, distributing rank in proportion to link weight."""
    return rank.rank_weighted_links(_read_crawl_links(spark, data_dir))


def rank_damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank under four damping factors."""
    return rank.rank_with_damping_factors(
        _read_crawl_links(spark, data_dir), DAMPING_SWEEP
    )


def rank_after_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank after merging each alias into its redirect target."""
    resolved_links = merge_aliases(
        _read_crawl_links(spark, data_dir),
        read_table(spark, data_dir, "page_redirects"),
    )
    return rank.rank_links(store(resolved_links).df)


def rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate PageRank until every page's rank is within 0.1 percent of its limit."""
    return scores.settled_ranks(_read_crawl_links(spark, data_dir))


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank normalized to a probability distribution over all pages."""
    return scores.compute_normalized_ranks(_read_crawl_links(spark, data_dir))


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each topic, seeded from its entry pages."""
    return scores.compute_topic_ranks(
        _read_crawl_links(spark, data_dir), read_table(spark, data_dir, "topic_pages")
    )


def rank_trusted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each page's rank that originates from pages labelled non-spam."""
    return scores.compute_trusted_share(
        _read_crawl_links(spark, data_dir),
        _labels(spark, data_dir).filter("NOT is_spam"),
    )


def rank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank with and without the links from pages labelled spam."""
    return rank.rank_excluding_sources(
        _read_crawl_links(spark, data_dir), _labels(spark, data_dir).filter("is_spam")
    )


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return scores.compute_hits_scores(_read_crawl_links(spark, data_dir))
