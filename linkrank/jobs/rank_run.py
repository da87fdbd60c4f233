"""Timed rank runs that read link files and write to a result store, individually or as a parameter sweep."""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.adjacency import MAX_LINKS_PER_PARTITION
from linkrank.operators.graph import Graph
from linkrank.operators.rank import ITERATIONS, blocks_to_ranks_df, rank_blocks
from linkrank.sources.folders import exists
from linkrank.sources.link_files import ParsedLinkDump, read_dump
from linkrank.sources.rank_files import read_ranks, write_csv, write_tuples
from linkrank.sources.run_store import (
    URL_PARTITIONING,
    DISTINCT_JOB,
    JOBS,
    MULTI_JOB,
    PARTITIONINGS,
    RunLocation,
    read_timer,
)

log = logging.getLogger(__name__)

MIN_PARTITIONS_PER_WORKER = 2


@dataclass(frozen=True)
class FinishedRun:
    """A completed run whose ranks and elapsed time are saved at ``location``."""

    location: RunLocation
    workers: int
    elapsed_seconds: float


def _validate_run_args(
    spark: SparkSession, location: RunLocation, iterations: int, workers: int
) -> None:
    """Fail fast on invalid arguments, before anything is computed or written."""
    if location.job not in JOBS:
        raise ValueError(f"the job is one of {JOBS}, not {location.job!r}")
    if iterations < 0 or workers < 1:
        raise ValueError(f"cannot run {iterations} iterations on {workers} workers")
    if location.job == DISTINCT_JOB:
        for folder in (location.output, location.timer):
            if exists(spark, folder):
                raise FileExistsError(
                    f"{folder} exists, and {DISTINCT_JOB} never overwrites"
                )


def _get_num_partitions(graph: Graph, workers: int) -> int:
    """Return the single-worker partition count times ``workers``, so it scales linearly at any graph size."""
    return workers * max(
        MIN_PARTITIONS_PER_WORKER, math.ceil(graph.n_rows / MAX_LINKS_PER_PARTITION)
    )


def _rank_and_save(
    dump: ParsedLinkDump,
    graph: Graph,
    location: RunLocation,
    iterations: int,
    workers: int,
    single_file: bool = False,
) -> float:
    build_adjacency = (
        graph.repeated_out_links if location.job == MULTI_JOB else graph.out_links
    )
    by_url = location.partitioning.lower() == URL_PARTITIONING
    with build_adjacency(
        partitions=_get_num_partitions(graph, workers), by_node=by_url, in_blocks=True
    ) as blocks:
        start_time = time.perf_counter()
        ranks = rank_blocks(blocks, iterations)
        elapsed = time.perf_counter() - start_time
        _save_results(
            dump, blocks_to_ranks_df(blocks, ranks), elapsed, location, single_file
        )
    log.info(
        "%s: %d iterations took %.3f s; %d lines set aside",
        location.output,
        iterations,
        elapsed,
        dump.n_rejected,
    )
    return elapsed


def _save_results(
    dump: ParsedLinkDump,
    ranks: DataFrame,
    elapsed: float,
    location: RunLocation,
    single_file: bool,
) -> None:
    if single_file:
        # Unlike coalesce, repartition keeps the upstream id-to-name lookup parallel.
        ranks = ranks.repartition(1)
    timer_df = ranks.sparkSession.range(1, numPartitions=1).select(F.lit(repr(elapsed)))
    if dump.n_rejected:
        dump.rejected.write.text(f"{location.quarantine}/{time.time_ns()}")
    # Write the timer last, so its presence means that the run's output is complete.
    if location.job == MULTI_JOB:
        write_csv(ranks, location.output, "overwrite")
        timer_df.write.csv(location.timer, mode="overwrite")
    else:
        write_tuples(ranks, location.output, "errorifexists")
        timer_df.write.text(location.timer)


def run_rank_job(
    spark: SparkSession,
    link_files: str,
    location: RunLocation,
    workers: int,
    iterations: int = ITERATIONS,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> FinishedRun:
    """Rank the pages in ``link_files`` and save the ranks and the elapsed seconds of the iterations.

    Behavior depends on ``location.job``. ``rank_multi`` counts duplicate links, writes CSV and overwrites
    a previous run; ``rank_distinct`` deduplicates links, writes tuple lines and never overwrites.
    Unparseable lines go to the run's quarantine folder, or fail the job if ``strict`` is set.
    """
    _validate_run_args(spark, location, iterations, workers)
    dump = read_dump(spark, link_files, strict)
    graph = Graph(dump.links)
    return FinishedRun(
        location,
        workers,
        _rank_and_save(dump, graph, location, iterations, workers, single_file),
    )


def run_sweep(
    spark: SparkSession,
    link_files: str,
    root: str,
    *,
    job: str = DISTINCT_JOB,
    worker_counts: Sequence[int] = (1, 2, 4),
    executions: int = 1,
    iterations: int = ITERATIONS,
) -> list[FinishedRun]:
    """Run a job ``executions`` times for every combination of partitioning and worker count.

    Runs execute sequentially on the current cluster, with a partition count proportional to their worker
    count. The input is parsed once; each run builds its own adjacency layout and computes all iterations.
    """
    planned_runs = [
        (
            RunLocation.standard(root, job, execution_number, partitioning, workers),
            workers,
        )
        for execution_number in range(1, executions + 1)
        for partitioning in PARTITIONINGS
        for workers in worker_counts
    ]
    if not planned_runs:
        raise ValueError("a sweep needs at least one execution and one worker count")
    for location, workers in planned_runs:
        _validate_run_args(spark, location, iterations, workers)
    dump = read_dump(spark, link_files)
    graph = Graph(dump.links)
    return [
        FinishedRun(
            location,
            workers,
            _rank_and_save(dump, graph, location, iterations, workers),
        )
        for location, workers in planned_runs
    ]


def describe_runs(spark: SparkSession, runs: Sequence[FinishedRun]) -> DataFrame:
    """Return each run's ranked page count, rank sum and elapsed time, read from its saved output."""
    run_dfs = (
        read_ranks(spark, run.location.output)
        .unionByName(read_timer(spark, run.location.timer), allowMissingColumns=True)
        .withColumns(
            {
                "execution": F.lit(run.location.execution),
                "partitioning": F.lit(run.location.partitioning),
                "workers": F.lit(run.workers),
            }
        )
        for run in runs
    )
    return (
        reduce(DataFrame.unionByName, run_dfs)
        .groupBy("execution", "partitioning", "workers")
        .agg(
            F.expr("count(rank) AS n_nodes"),
            F.expr("coalesce(sum(rank), 0D) AS rank_sum"),
            F.expr("max(elapsed_seconds) AS elapsed_seconds"),
        )
    )
