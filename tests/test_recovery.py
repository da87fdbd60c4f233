"""Check that results are unaffected by task failures and by the loss of executor shuffle files and cached blocks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.rank import initial_ranks, rank_step
from linkrank.plans.scratch import store
from tests import brute_force
from tests.odd_tables import make_web_graph
from tests.support import assert_rows_equal, make_links_df


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure of a first attempt")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle outputs and drop all cached blocks to simulate losing every executor."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_ids = tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        tracker.unregisterAllMapAndMergeOutput(shuffle_ids.next())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_statistics_exclude_failed_task_attempts(spark):
    table = store(
        fail_first_attempt(spark.range(1000, numPartitions=2)), total=F.sum("id")
    )
    assert (table.rows, table.stats["total"], table.df.count()) == (1000, 499_500, 1000)


@pytest.mark.parametrize("by_node", [True, False])
def test_ranking_recovers_from_executor_loss(spark, as_if_large, by_node):
    links = make_web_graph(9)
    graph = Graph(make_links_df(spark, links))
    with graph.repeated_out_links(by_node=by_node) as adjacency:
        step = rank_step(adjacency)
        intermediate_ranks = adjacency.iterate(initial_ranks(adjacency), step, 2)
        simulate_executor_loss(spark)
        ranks = adjacency.iterate(intermediate_ranks.df, step, 2)
    assert_rows_equal(graph.named(ranks.df), brute_force.ranks(links, 4).items())
