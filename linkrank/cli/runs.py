"""CLI commands for writing timed rank runs to a result store and summarizing them."""

from argparse import Namespace

from pyspark.sql import SparkSession

from linkrank.cli.arguments import add_command, add_paths
from linkrank.jobs.rank_run import describe_runs, run_rank_job, run_sweep
from linkrank.jobs.run_summary import save_summary, summarize_folder
from linkrank.operators.rank import ITERATIONS
from linkrank.operators.run_times import CONFIG_KEY, DEFAULT_GRID, ConfigGrid
from linkrank.sources.run_store import (
    URL_PARTITIONING,
    DISTINCT_JOB,
    JOBS,
    MULTI_JOB,
    RunLocation,
)

_RANK_JOBS = {
    MULTI_JOB: "rank link files, counting repeats; writes CSV and replaces an earlier run",
    DISTINCT_JOB: "rank link files, each link once; writes tuple lines and never overwrites",
}


def _rank(spark: SparkSession, args: Namespace) -> None:
    location = RunLocation(
        args.root,
        args.command,
        args.execution,
        args.partitioning,
        args.output,
        args.timer,
    )
    run = run_rank_job(
        spark,
        args.input,
        location,
        args.workers,
        args.iterations,
        strict=args.strict,
        single_file=args.single_file,
    )
    print(f"{run.elapsed_seconds} seconds; ranks are in {location.output}")


def _sweep(spark: SparkSession, args: Namespace) -> None:
    runs = run_sweep(
        spark,
        args.input,
        args.root,
        job=args.job,
        worker_counts=args.workers,
        executions=args.executions,
        iterations=args.iterations,
    )
    describe_runs(spark, runs).orderBy("execution", "partitioning", "workers").show(
        len(runs), truncate=False
    )


def _summarize_run_times(spark: SparkSession, args: Namespace) -> None:
    grid = ConfigGrid(args.jobs, args.max_workers)
    if args.output:
        summary = save_summary(spark, args.root, args.output, grid, args.timers_only)
    else:
        summary = summarize_folder(spark, args.root, grid)
    summary.means.orderBy(*CONFIG_KEY).show(grid.size, truncate=False)
    if args.problems:
        summary.problems.write.csv(args.problems, header=True)
    else:
        for problem in (
            summary.problems.select("folder", "status")
            .orderBy("folder")
            .toLocalIterator()
        ):
            print(f"{problem.folder}: {problem.status.replace('_', ' ')}")


def add_commands(subparsers) -> None:
    """Register the two rank job commands, ``sweep`` and ``run_times``."""
    for job, description in _RANK_JOBS.items():
        rank = add_command(subparsers, job, description, _rank, "input")
        rank.add_argument("iterations", type=int)
        add_paths(rank, "root")
        rank.add_argument(
            "output", help="name of the rank folder, such as output-2workers"
        )
        rank.add_argument(
            "timer", help="name of the timer folder, such as timer-2workers"
        )
        rank.add_argument(
            "execution", help="name of the execution, such as execution-1"
        )
        rank.add_argument("workers", type=int, help="sets the run's parallelism")
        rank.add_argument(
            "partitioning",
            help=f"'{URL_PARTITIONING}', in any case, keeps links partitioned by URL",
        )
        rank.add_argument(
            "--strict", action="store_true", help="fail on a line that gives no link"
        )
        rank.add_argument(
            "--single-file", action="store_true", help="write all ranks to one file"
        )

    description = "time a rank job under every partitioning and worker count"
    sweep = add_command(subparsers, "sweep", description, _sweep, "input", "root")
    sweep.add_argument("--job", choices=JOBS, default=DISTINCT_JOB)
    sweep.add_argument("--workers", type=int, nargs="+", default=[1, 2, 4])
    sweep.add_argument("--executions", type=int, default=1)
    sweep.add_argument("--iterations", type=int, default=ITERATIONS)

    run_times = add_command(
        subparsers,
        "run_times",
        "average the times in a result store",
        _summarize_run_times,
        "root",
    )
    run_times.add_argument(
        "--jobs", nargs="+", default=DEFAULT_GRID.jobs, help="names of the job folders"
    )
    run_times.add_argument("--max-workers", type=int, default=DEFAULT_GRID.max_workers)
    run_times.add_argument(
        "--problems",
        help="list timer folders without a time as CSV in this new folder, not here",
    )
    run_times.add_argument(
        "--output",
        help="new folder for the inventory, means, series and problems, as Parquet",
    )
    run_times.add_argument(
        "--timers-only",
        action="store_true",
        help="leave other files' text out of the inventory",
    )
