"""CLI command for running a predefined query."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.cli.arguments import add_command
from linkrank.queries import links, ranking, runs, storage, structure


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (links, ranking, runs, storage, structure)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


def add_commands(subparsers) -> None:
    """Register the ``query`` command and list the available queries in its help text."""
    queries = discover_queries()
    parser = add_command(
        subparsers,
        "query",
        "run a ready-made query on a folder of Parquet tables",
        _query,
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:<24}{function.__doc__}" for name, function in sorted(queries.items())
    )
    parser.add_argument(
        "name", choices=sorted(queries), metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="folder with the input tables, each as NAME.parquet"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; otherwise its first rows are shown",
    )
