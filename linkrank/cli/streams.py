"""CLI commands for streaming jobs that read from a file source."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.cli.arguments import add_command
from linkrank.jobs.edge_tables import open_links
from linkrank.streaming import activity, ingest, live_graph, run_times
from linkrank.streaming.feed import close_feed, read_changes, read_changes_in_any_order
from linkrank.streaming.runtime import await_all


class _Job(NamedTuple):
    purpose: str
    start: Callable[..., list[StreamingQuery]]
    # None for event-time jobs: limiting files per micro-batch would let the watermark advance past unread files.
    read_bounded: Callable[[SparkSession, str, int | None], DataFrame] | None = None
    starts_from_links: bool = False


_JOBS = {
    "ingest": _Job(
        "add the new links of arriving link files",
        ingest.start_ingest,
        ingest.read_arriving_lines,
    ),
    "in_degrees": _Job(
        "keep in-degrees current",
        live_graph.start_in_degrees,
        read_changes_in_any_order,
        starts_from_links=True,
    ),
    "ranks": _Job(
        "publish fresh ranks after each batch",
        live_graph.start_rank_refresh,
        read_changes_in_any_order,
        starts_from_links=True,
    ),
    "site_hours": _Job(
        "count added and removed links per site and hour", activity.start_site_hours
    ),
    "bursts": _Job(
        "alert when many pages start linking to one target", activity.start_burst_alerts
    ),
    "sessions": _Job(
        "group each page's changes into editing sessions", activity.start_sessions
    ),
    "reverts": _Job(
        "match added links with removals within an hour", activity.start_reverts
    ),
    "run_times": _Job(
        "keep run-time averages current",
        run_times.start_run_summary,
        run_times.read_landing_files,
    ),
}


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job = _JOBS[args.job]
    if job.read_bounded:
        inputs = [job.read_bounded(spark, args.feed, args.max_files)]
    else:
        inputs = [read_changes(spark, args.feed)]
    if job.starts_from_links:
        inputs.append(open_links(spark, args.links))
    await_all(
        job.start(
            *inputs,
            args.folder,
            None if args.every is None else timedelta(seconds=args.every)
        )
    )


def _close_feed(spark: SparkSession, args: Namespace) -> None:
    close_feed(spark, args.feed)


def add_commands(subparsers) -> None:
    """Register ``stream``, with one subcommand per job, and ``close_feed``."""
    stream = add_command(
        subparsers,
        "stream",
        "run a streaming job; a restart goes on where it stopped",
        _run_stream,
    )
    job_subparsers = stream.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _JOBS.items():
        path_args = (
            ["feed", "links", "folder"] if job.starts_from_links else ["feed", "folder"]
        )
        parser = add_command(job_subparsers, name, job.purpose, _run_stream, *path_args)
        parser.add_argument(
            "--every",
            type=float,
            help="seconds between batches; without it, catch up and end",
        )
        if job.read_bounded:
            parser.add_argument(
                "--max-files", type=int, help="the most files to take in one batch"
            )

    description = (
        "end a change feed for good, so that jobs emit their open windows and sessions"
    )
    add_command(subparsers, "close_feed", description, _close_feed, "feed")
