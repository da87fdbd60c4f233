"""CLI commands for maintaining link and rank tables."""

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from linkrank.cli.arguments import add_command
from linkrank.jobs import edge_tables, rank_tables
from linkrank.jobs.edge_tables import open_links
from linkrank.jobs.resume import resumable_rank
from linkrank.operators.changes import links_at
from linkrank.operators.rank import ITERATIONS, rank_links
from linkrank.sources.tables import SCHEMAS


def _read_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["link_changes"]).parquet(args.changes)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _load_edges(spark: SparkSession, args: Namespace) -> None:
    loaded = edge_tables.load_dump(spark, args.input, args.folder)
    print(
        f"{loaded.edges.count()} links stored, {loaded.quarantined.count()} lines set aside"
    )


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    edges = edge_tables.LiveEdges(spark, args.folder)
    edges.start_from(open_links(spark, args.links))
    edges.merge_backlog(_read_changes(spark, args), args.batches)


def _shard_links(spark: SparkSession, args: Namespace) -> None:
    edge_tables.write_shards(open_links(spark, args.links), args.output, args.shards)


def _number_graph(spark: SparkSession, args: Namespace) -> None:
    edge_tables.write_numbered_graph(open_links(spark, args.links), args.folder)


def _write_link_history(spark: SparkSession, args: Namespace) -> None:
    edge_tables.write_history(
        open_links(spark, args.links), _read_changes(spark, args), args.folder
    )


def _rank_numbered(spark: SparkSession, args: Namespace) -> None:
    rank_tables.rank_numbered_graph(spark, args.folder, args.iterations).write.parquet(
        args.output
    )


def _rank_at(spark: SparkSession, args: Namespace) -> None:
    rank_links(
        links_at(spark.read.parquet(args.folder), args.moment), args.iterations
    ).write.parquet(args.output)


def _rank_resumable(spark: SparkSession, args: Namespace) -> None:
    progress = resumable_rank(
        open_links(spark, args.links),
        args.folder,
        args.iterations,
        stop_after=args.stop_after,
    )
    print(f"iteration {progress.reached} of {args.iterations} is saved")
    if progress.reached == args.iterations:
        progress.ranks.write.parquet(args.output)


def _publish_ranks(spark: SparkSession, args: Namespace) -> None:
    published_df = rank_tables.publish_ranks(
        open_links(spark, args.links), args.folder, args.name
    )
    published_df.groupBy("merge_action").count().show()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    rank_tables.backfill_weeks(
        open_links(spark, args.links),
        _read_changes(spark, args),
        args.folder,
        args.weeks,
    )


def _add_link_commands(subparsers) -> None:
    add_command(
        subparsers,
        "load_edges",
        "store the distinct links of a dump",
        _load_edges,
        "input",
        "folder",
    )

    description = "merge link changes into a stored graph, which starts from the links"
    merge = add_command(
        subparsers,
        "merge_changes",
        description,
        _merge_changes,
        "links",
        "changes",
        "folder",
    )
    merge.add_argument(
        "--batches", type=int, default=1, help="commit the changes in this many steps"
    )

    shard = add_command(
        subparsers,
        "shard_links",
        "store links in shards by source",
        _shard_links,
        "links",
        "output",
    )
    shard.add_argument("--shards", type=int, default=edge_tables.SHARDS)

    add_command(
        subparsers,
        "number_graph",
        "store the graph with dense integer ids",
        _number_graph,
        "links",
        "folder",
    )
    add_command(
        subparsers,
        "link_history",
        "store when each link existed",
        _write_link_history,
        "links",
        "changes",
        "folder",
    )


def _add_rank_commands(subparsers) -> None:
    description = "rank the graph that number_graph stored"
    numbered = add_command(
        subparsers, "rank_numbered", description, _rank_numbered, "folder", "output"
    )

    description = "rank the graph of any moment from the table that link_history stored"
    rank_at = add_command(
        subparsers, "rank_at", description, _rank_at, "folder", "output"
    )
    rank_at.add_argument(
        "moment",
        type=_parse_timestamp,
        help="such as 2025-03-10T12:00; UTC unless an offset is given",
    )

    description = "rank links, saving every iteration so that a stopped run can go on"
    resumable = add_command(
        subparsers,
        "rank_resumable",
        description,
        _rank_resumable,
        "links",
        "folder",
        "output",
    )
    resumable.add_argument(
        "--stop-after", type=int, help="end this start once that iteration is saved"
    )

    for parser in (numbered, rank_at, resumable):
        parser.add_argument("--iterations", type=int, default=ITERATIONS)

    description = "rank links and merge the result into a rank table"
    publish = add_command(
        subparsers, "publish_ranks", description, _publish_ranks, "links", "folder"
    )
    publish.add_argument(
        "--name",
        default="",
        help="tells this publication from an earlier one of the same links",
    )

    description = "store the ranks at the end of each week"
    backfill = add_command(
        subparsers, "backfill", description, _backfill, "links", "changes", "folder"
    )
    backfill.add_argument(
        "--weeks",
        type=date.fromisoformat,
        nargs="+",
        help="Mondays; by default all with a change",
    )


def add_commands(subparsers) -> None:
    """Register the link table and rank table commands."""
    _add_link_commands(subparsers)
    _add_rank_commands(subparsers)
