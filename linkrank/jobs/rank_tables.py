"""Jobs that maintain rank tables: publishing, refreshing, backfilling and importing saved outputs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.edge_tables import read_numbered_graph
from linkrank.operators.adjacency import Adjacency
from linkrank.operators.changes import change_weeks
from linkrank.operators.graph import fingerprint_links
from linkrank.operators.rank import ITERATIONS, warm_start_ranks, rank_links, rank_nodes
from linkrank.operators.rank_history import compute_weekly_ranks
from linkrank.plans.scratch import scratch_scope, store
from linkrank.sources.folders import write_and_read_back
from linkrank.sources.keyed_table import KeyedTable
from linkrank.sources.rank_files import split_saved_lines

REFRESH_ITERATIONS = 3

# Number of weeks that a backfill ranks in one pass. Each week adds one value to every shuffled row.
WEEKS_PER_BATCH = 12


def publish_ranks(links: DataFrame, folder: str, name: str = "") -> DataFrame:
    """Rank a dump, merge the ranks into the table in ``folder``, and return the table.

    The columns are ``src``, ``previous_rank``, ``rank`` and ``merge_action``. A page that is no longer ranked
    is kept as 'retired', with its last rank in ``previous_rank``. Republishing the current dump is a no-op;
    the same links under a different ``name`` count as a new publication.
    """
    schema = "src string, previous_rank double, rank double, merge_action string, dump string"
    table = KeyedTable(links.sparkSession, folder, schema)
    dump_id = f"{name} {fingerprint_links(links)}".lstrip()
    published_df = table.read()
    if published_df.filter(F.col("dump") == dump_id).isEmpty():
        previous_df = published_df.selectExpr(
            "src", "rank AS old_rank", "coalesce(rank, previous_rank) AS last_rank"
        )
        merged_df = previous_df.join(rank_links(links), "src", "full").selectExpr(
            "src",
            "if(rank IS NULL, last_rank, old_rank) AS previous_rank",
            "rank",
            "CASE WHEN rank IS NULL THEN 'retired' WHEN old_rank IS NULL THEN 'inserted' ELSE 'updated' END"
            " AS merge_action",
        )
        table.replace(merged_df.withColumn("dump", F.lit(dump_id)))
    return table.read().drop("dump")


def get_rank_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a rank table (``src``, ``rank``) that is fully overwritten on each update."""
    return KeyedTable(spark, folder, "src string, rank double")


def refresh_ranks(
    table: KeyedTable, links: DataFrame, iterations: int = REFRESH_ITERATIONS
) -> DataFrame:
    """Refresh a table from ``get_rank_table`` for changed ``links``, warm-starting from its saved ranks.

    Returns the new ranks with each page's ``previous_rank``.
    """
    refreshed_df = store(warm_start_ranks(links, table.read(), iterations)).df
    table.replace(refreshed_df)
    return refreshed_df


def rank_numbered_graph(
    spark: SparkSession, folder: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute ranks (``src``, ``rank``) for a graph from ``write_numbered_graph``, joining names only at the end."""
    dictionary, edges = read_numbered_graph(spark, folder)
    with Adjacency.measured(edges.toDF("src", "dst"), edges.count()) as adjacency:
        ranks = rank_nodes(adjacency, iterations)
    return dictionary.toDF("src", "node").join(ranks, "node").select("src", "rank")


def backfill_weeks(
    links: DataFrame,
    changes: DataFrame,
    folder: str,
    weeks: Sequence[date] | None = None,
) -> DataFrame:
    """Rank the graph as of the end of each week, write the ranks and read them back.

    ``weeks`` must be Mondays and defaults to all weeks with a change. Each week overwrites only its own
    ``week_start=DATE`` partition, even if it has no ranked pages.
    """
    weeks = change_weeks(changes) if weeks is None else sorted(set(weeks))
    if any(week.weekday() for week in weeks):
        raise ValueError("weeks are named by their Monday")
    paths = {week: f"{folder}/week_start={week.isoformat()}" for week in weeks}
    for offset in range(0, len(weeks), WEEKS_PER_BATCH):
        week_by_column = {
            f"rank_{i}": week
            for i, week in enumerate(weeks[offset : offset + WEEKS_PER_BATCH])
        }
        with scratch_scope():
            ranks = store(compute_weekly_ranks(links, changes, week_by_column)).df
            for column, week in week_by_column.items():
                ranks.select("src", F.col(column).alias("rank")).dropna().write.parquet(
                    paths[week], "overwrite"
                )
    reader = links.sparkSession.read.schema("src string, rank double, week_start date")
    backfilled_df = (
        reader.option("basePath", folder).parquet(*paths.values())
        if weeks
        else reader.parquet()
    )
    return backfilled_df.select("week_start", "src", "rank")


def import_saved_ranks(lines: DataFrame, folder: str) -> DataFrame:
    """Parse saved output lines into a typed table in ``folder/ranks``; invalid lines go to ``folder/quarantine``."""
    ranks, rejected = split_saved_lines(lines)
    rejected.write.parquet(f"{folder}/quarantine")
    return write_and_read_back(ranks, f"{folder}/ranks")
