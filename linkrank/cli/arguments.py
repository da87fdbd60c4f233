"""Shared argparse helpers for the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

Action = Callable[[SparkSession, Namespace], None]

_PATHS = {
    "input": "link file, folder or glob",
    "links": "Parquet table with src and dst, or a folder kept by load_edges or merge_changes",
    "changes": "Parquet table of link changes",
    "feed": "folder in which the input files arrive",
    "folder": "folder in which the job keeps its tables",
    "root": "root of the result store",
    "output": "new folder for the result, as Parquet",
}


def add_paths(parser: ArgumentParser, *names: str) -> None:
    """Add positional arguments for file or directory paths."""
    for name in names:
        parser.add_argument(name, help=_PATHS[name])


def add_command(
    subparsers, name: str, description: str, handler: Action, *path_args: str
) -> ArgumentParser:
    """Register a subcommand on ``subparsers``, with ``path_args`` as its first positional arguments."""
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(run=handler)
    add_paths(parser, *path_args)
    return parser
