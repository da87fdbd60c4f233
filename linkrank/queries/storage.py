"""Queries that write a table and return the data read back from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import edge_tables, rank_tables
from linkrank.jobs.resume import resumable_rank
from linkrank.operators.changes import apply_changes
from linkrank.operators.rank import ITERATIONS, rank_links
from linkrank.plans.scratch import new_scratch_path, store
from linkrank.sources.link_files import extract_links
from linkrank.sources.tables import read_table

MERGE_BATCHES = 3


def rank_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the crawl, stopping halfway and then resuming from the checkpoint."""
    links = read_table(spark, data_dir, "link_edges")
    checkpoint_dir = new_scratch_path(spark, "resumable-rank")
    resumable_rank(links, checkpoint_dir, stop_after=ITERATIONS // 2)
    result = resumable_rank(links, checkpoint_dir)
    return result.ranks.withColumn("resumed_after", F.lit(result.resumed_after))


def saved_rank_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV and tuple outputs of earlier runs into one typed table."""
    lines = read_table(spark, data_dir, "saved_rank_lines")
    return rank_tables.import_saved_ranks(lines, new_scratch_path(spark, "saved-ranks"))


def edge_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored crawl edges in batches and return the current edges."""
    edge_table = edge_tables.LiveEdges(spark, new_scratch_path(spark, "live-edges"))
    edge_table.start_from(read_table(spark, data_dir, "link_edges"))
    edge_table.merge_backlog(read_table(spark, data_dir, "link_changes"), MERGE_BATCHES)
    return edge_table.current()


def rank_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the crawl's ranks, upsert the ranks of the newer dump and return the resulting table."""
    table_dir = new_scratch_path(spark, "published-ranks")
    rank_tables.publish_ranks(
        read_table(spark, data_dir, "link_edges"), table_dir, name="crawl"
    )
    dump_links = store(
        extract_links(read_table(spark, data_dir, "link_lines")).select("src", "dst")
    ).df
    return rank_tables.publish_ranks(dump_links, table_dir, name="dump")


def rank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three PageRank iterations on the updated graph, warm-started from the crawl's saved ranks."""
    links = read_table(spark, data_dir, "link_edges")
    rank_table = rank_tables.get_rank_table(spark, new_scratch_path(spark, "ranks"))
    rank_table.replace(rank_links(links))
    updated_links = store(
        apply_changes(links, read_table(spark, data_dir, "link_changes"))
    ).df
    return rank_tables.refresh_ranks(rank_table, updated_links)


def rank_weekly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an end-of-week rank snapshot for every week in which a link changed."""
    links = read_table(spark, data_dir, "link_edges")
    changes = read_table(spark, data_dir, "link_changes")
    return rank_tables.backfill_weeks(
        links, changes, new_scratch_path(spark, "weekly-ranks")
    )


def url_partitioned_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl in four shards and return the shard and link count of each source page."""
    sharded = edge_tables.write_shards(
        read_table(spark, data_dir, "link_edges"), new_scratch_path(spark, "shards")
    )
    return sharded.groupBy("src", "shard").agg(F.count("*").alias("n_edges"))


def node_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's dense id and its out-degree in the stored, dictionary-encoded edge table."""
    links = read_table(spark, data_dir, "link_edges")
    node_ids, edges = edge_tables.write_numbered_graph(
        links, new_scratch_path(spark, "numbered-graph")
    )
    out_degrees = edges.groupBy(F.col("src_id").alias("node_id")).count()
    return node_ids.join(out_degrees, "node_id", "left").selectExpr(
        "node", "node_id", "coalesce(count, 0) AS out_degree"
    )


def rank_stored_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank from the crawl's stored edge table, using node ids instead of URLs as later runs do."""
    graph_dir = new_scratch_path(spark, "numbered-graph")
    edge_tables.write_numbered_graph(
        read_table(spark, data_dir, "link_edges"), graph_dir
    )
    return rank_tables.rank_numbered_graph(spark, graph_dir)


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity intervals of each link (SCD Type 2)."""
    links = read_table(spark, data_dir, "link_edges")
    changes = read_table(spark, data_dir, "link_changes")
    return edge_tables.write_history(
        links, changes, new_scratch_path(spark, "link-history")
    )
