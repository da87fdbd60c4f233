"""A rank job that checkpoints every iteration and can resume after an interruption."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, fingerprint_links
from linkrank.operators.rank import (
    ITERATIONS,
    STANDARD_DAMPING,
    Damping,
    initial_ranks,
    rank_step,
)
from linkrank.sources.keyed_table import KeyedTable


class CheckpointMismatchError(ValueError):
    """The checkpoint folder belongs to a run with different input or parameters."""


@dataclass(frozen=True)
class Progress:
    """``ranks`` (``src``, ``rank``) after iteration ``reached``; ``resumed_after`` is None for a fresh run."""

    ranks: DataFrame
    reached: int
    resumed_after: int | None


def _init_or_validate_manifest(manifest: KeyedTable, config_json: str) -> None:
    if manifest.version() is None:
        manifest.replace(
            manifest.spark.range(1, numPartitions=1).select(
                F.lit(config_json).alias("description")
            )
        )
    elif (saved_json := manifest.read().first().description) != config_json:
        raise CheckpointMismatchError(
            f"{manifest.path} belongs to the run {saved_json}, not to {config_json}"
        )


def resumable_rank(
    links: DataFrame,
    folder: str,
    iterations: int = ITERATIONS,
    damping: Damping = STANDARD_DAMPING,
    stop_after: int | None = None,
) -> Progress:
    """Rank distinct links, resuming from the last completed iteration in ``folder``.

    ``stop_after`` stops this invocation after the given iteration, for example to fit a maintenance window.
    """
    spark = links.sparkSession
    run_config = {
        "links": fingerprint_links(links),
        "iterations": iterations,
        **asdict(damping),
    }
    _init_or_validate_manifest(
        KeyedTable(spark, f"{folder}/manifest", "description string", ["description"]),
        json.dumps(run_config),
    )
    # Version n of this table is the state after iteration n. Node ids are deterministic for the same links.
    checkpoint_table = KeyedTable(
        spark, f"{folder}/iterations", "node bigint, rank double", ["node"]
    )
    resumed_after = checkpoint_table.version()
    last_iteration = iterations if stop_after is None else min(iterations, stop_after)
    graph = Graph(links.select("src", "dst"))
    with graph.out_links(
        partitions=graph.partitions_for_sums()
    ) as adjacency, adjacency.planning():
        if resumed_after is None:
            checkpoint_table.replace(initial_ranks(adjacency))
        step = rank_step(adjacency, damping)
        for _ in range(resumed_after or 0, last_iteration):
            checkpoint_table.replace(step(checkpoint_table.read()))
    return Progress(
        graph.named(checkpoint_table.read(), "src"),
        checkpoint_table.version(),
        resumed_after,
    )
