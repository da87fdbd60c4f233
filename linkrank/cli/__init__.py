"""Command-line interface: ``python -m linkrank COMMAND ...``."""

import argparse
import logging
from collections.abc import Sequence

from linkrank.cli import queries, runs, streams, tables
from linkrank.plans.scratch import scratch_scope
from linkrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        prog="linkrank", description="Rank and analyse link graphs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (runs, tables, streams, queries):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    spark = build_session(f"linkrank {args.command}")
    with scratch_scope():
        args.run(spark, args)
