"""Link graph tables maintained from the change stream. They use no watermark, so late changes are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.jobs.edge_tables import LiveEdges
from linkrank.jobs.rank_tables import get_rank_table
from linkrank.operators.changes import as_link_states, last_states
from linkrank.operators.rank import rank_links
from linkrank.plans.scratch import scratch_scope, store
from linkrank.sources.keyed_table import KeyedTable
from linkrank.streaming.runtime import start_foreach_batch_query


def _edges_table(spark: SparkSession, folder: str) -> LiveEdges:
    return LiveEdges(spark, f"{folder}/edges")


def _in_degrees_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "dst string, start_in_degree bigint, in_degree bigint, edges_version bigint"
    )
    return KeyedTable(spark, f"{folder}/in_degrees", schema, ["dst"])


def _compute_in_degree_deltas(edges_table: LiveEdges, changes: DataFrame) -> DataFrame:
    """Return the net in-degree delta (``gain``) that merging would cause for each ``dst`` with a valid change."""
    incoming_df = store(last_states(as_link_states(changes))).df
    before_df = store(
        edges_table.states.read(matching=incoming_df.select("src", "dst"))
    ).df
    after_df = last_states(before_df.unionByName(incoming_df))
    deltas_df = after_df.selectExpr("dst", "int(present) AS gain").union(
        before_df.selectExpr("dst", "-int(present) AS gain")
    )
    return store(deltas_df.groupBy("dst").agg(F.sum("gain").alias("gain"))).df


def update_in_degrees(changes: DataFrame, folder: str) -> None:
    """Apply one micro-batch idempotently, counting only the links that it actually adds or removes.

    Degrees are written first, each tagged with the edge table version that its delta was computed against. If
    the job fails before the edges are merged, the replayed batch sees the same version and skips those
    degrees. If it fails after the merge, the replay changes no links.
    """
    edges_table = _edges_table(changes.sparkSession, folder)
    degrees_table = _in_degrees_table(changes.sparkSession, folder)
    edges_version = F.lit(edges_table.states.version())
    with scratch_scope():
        deltas_df = _compute_in_degree_deltas(edges_table, changes)
        joined_df = deltas_df.join(
            degrees_table.read(matching=deltas_df.select("dst")), "dst", "left"
        )
        degrees_table.upsert(
            joined_df.filter(~F.col("edges_version").eqNullSafe(edges_version))
            .fillna(0, ["start_in_degree", "in_degree"])
            .withColumns(
                {
                    "in_degree": F.col("in_degree") + F.col("gain"),
                    "edges_version": edges_version,
                }
            )
        )
    edges_table.merge(changes)


def start_in_degrees(
    changes: DataFrame, links: DataFrame, folder: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Incrementally maintain each page's in-degree, using ``links`` as the initial graph."""
    edges_table = _edges_table(links.sparkSession, folder)
    degrees_table = _in_degrees_table(links.sparkSession, folder)
    edges_table.start_from(links)
    if degrees_table.version() is None:
        counts_df = (
            edges_table.current().groupBy("dst").agg(F.count("*").alias("in_degree"))
        )
        degrees_table.replace(
            counts_df.selectExpr(
                "*", "in_degree AS start_in_degree", "NULL AS edges_version"
            )
        )
    return [
        start_foreach_batch_query(
            changes,
            lambda batch_df: update_in_degrees(batch_df, folder),
            folder,
            "in_degrees",
            every,
        )
    ]


def read_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``dst``, ``start_in_degree``, ``in_degree`` and ``changed`` (whether a valid change targeted the page)."""
    degrees_df = _in_degrees_table(spark, folder).read()
    return degrees_df.selectExpr(
        "dst", "start_in_degree", "in_degree", "edges_version IS NOT NULL AS changed"
    )


def start_rank_refresh(
    changes: DataFrame, links: DataFrame, folder: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """After each micro-batch, recompute ranks for the current graph and atomically replace the rank table."""
    _edges_table(links.sparkSession, folder).start_from(links)

    def refresh_ranks(batch_df: DataFrame) -> None:
        edges_table = _edges_table(batch_df.sparkSession, folder)
        edges_table.merge(batch_df)
        with scratch_scope():
            edges_df = store(edges_table.current().select("src", "dst")).df
            get_rank_table(batch_df.sparkSession, f"{folder}/ranks").replace(
                rank_links(edges_df)
            )

    return [start_foreach_batch_query(changes, refresh_ranks, folder, "ranks", every)]


def read_published_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ranks (``src``, ``rank``) as of the last completed micro-batch."""
    return get_rank_table(spark, f"{folder}/ranks").read()
