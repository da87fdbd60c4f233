"""Jobs that persist the link graph: bulk loads, incremental merges, sharding, id encoding and history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.changes import (
    CHANGE_ORDER,
    as_link_states,
    in_time_order,
    is_valid,
    last_states,
    link_periods,
    starting_states,
)
from linkrank.operators.graph import Graph, join_node_values, drop_incomplete_links
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import store
from linkrank.sources.folders import write_and_read_back
from linkrank.sources.keyed_table import KeyedTable
from linkrank.sources.link_files import read_dump
from linkrank.sources.tables import SCHEMAS

SHARDS = 4


@dataclass(frozen=True)
class LoadedDump:
    """Result of a load: ``edges`` (``src``, ``dst``, ``n_lines``) and ``quarantined`` lines (``line_text``)."""

    edges: DataFrame
    quarantined: DataFrame


def _get_edges_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/edges", "src string, dst string, n_lines bigint"
    )


def load_dump(spark: SparkSession, input_path: str, folder: str) -> LoadedDump:
    """Write a dump's deduplicated links with their counts, and quarantine the lines that cannot be parsed.

    Reloading into the same folder overwrites each table atomically, so readers never see a partial table.
    """
    dump = read_dump(spark, input_path)
    quarantine_table = KeyedTable(spark, f"{folder}/quarantine", "line_text string")
    quarantine_table.replace(dump.rejected)
    edges_table = _get_edges_table(spark, folder)
    edges_table.replace(
        dump.links.groupBy("src", "dst").agg(F.count("*").alias("n_lines"))
    )
    return LoadedDump(edges_table.read(), quarantine_table.read())


class LiveEdges:
    """A persistent edge table that merges link changes idempotently and in any order.

    Each link stores the timestamp and id of its latest change, and a removed link is kept as a tombstone
    with ``present`` set to false. A late-arriving older change is therefore ignored, even after a removal.
    A merge writes only the links in its batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "src string, dst string, changed_at timestamp, change_id bigint, present boolean"
        self.states = KeyedTable(
            spark, f"{folder}/states", schema, ["src", "dst"], newest=CHANGE_ORDER
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["link_changes"], ["change_id"]
        )

    def start_from(self, links: DataFrame) -> None:
        """Initialize the table from ``links``, unless it is already initialized."""
        if self.states.version() is None:
            self.states.insert_new(starting_states(links))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes and quarantine the invalid ones."""
        self.quarantine.upsert(changes.filter(~is_valid()).distinct())
        self.states.upsert(last_states(as_link_states(changes)))

    def merge_backlog(self, changes: DataFrame, num_batches: int) -> None:
        """Merge a change log in batches ordered by ``received_at``, so an interruption loses at most one batch."""
        for batch in in_time_order(changes, "received_at", num_batches):
            self.merge(batch)

    def current(self) -> DataFrame:
        """Return the active links: ``src``, ``dst`` and ``last_change_id`` (null if never changed)."""
        return (
            self.states.read()
            .filter("present")
            .selectExpr("src", "dst", "change_id AS last_change_id")
        )


def open_links(spark: SparkSession, path: str) -> DataFrame:
    """Read links (``src``, ``dst``) from a ``LiveEdges`` folder, a ``load_dump`` folder or a Parquet table."""
    live_edges = LiveEdges(spark, path)
    edges_table = _get_edges_table(spark, path)
    if live_edges.states.version() is not None:
        # Materialize once: jobs scan their links repeatedly, and each scan would merge the table's updates again.
        return store(live_edges.current().select("src", "dst")).df
    links = (
        spark.read.parquet(path)
        if edges_table.version() is None
        else edges_table.read()
    )
    return links.select("src", "dst")


def get_shard_id(page: Column, num_shards: int) -> Column:
    """Return the zero-based shard that holds a page's out-links. Filter on it for partition pruning."""
    return F.pmod(F.xxhash64(page), F.lit(num_shards)).cast("int")


def write_shards(links: DataFrame, folder: str, num_shards: int = SHARDS) -> DataFrame:
    """Write links to a new folder, partitioned by the source's ``shard`` and sorted by source, and read them back.

    Multiple tasks write each shard, so the links of a high-degree page may span several files in its shard.
    """
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, got {num_shards}")
    sharded = drop_incomplete_links(links).select(
        "src", "dst", get_shard_id(F.col("src"), num_shards).alias("shard")
    )
    return write_and_read_back(
        sharded.hint("rebalance", "src").sortWithinPartitions("shard", "src"),
        folder,
        ["shard"],
    )


def write_numbered_graph(links: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write and read back a dictionary (``node``, ``node_id``) and the distinct edges (``src_id``, ``dst_id``).

    Ids are assigned sequentially from 0 in name order.
    """
    graph = Graph(links.select("src", "dst"))
    numbered_nodes = SlicedOrder([], ["name"]).number(
        graph.nodes.select("node", "name"), "position"
    )
    node_ids = store(numbered_nodes.selectExpr("node", "name", "position - 1 AS id")).df
    edges = join_node_values(
        graph.distinct_edges.df, node_ids.select("node", "id"), graph.hot_ends
    )
    node_ids.selectExpr("name AS node", "id AS node_id").write.parquet(
        f"{folder}/dictionary"
    )
    edges.select("src_id", "dst_id").write.parquet(f"{folder}/edges")
    return read_numbered_graph(links.sparkSession, folder)


def read_numbered_graph(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dictionary and edges written by ``write_numbered_graph``."""
    return (
        spark.read.schema("node string, node_id bigint").parquet(
            f"{folder}/dictionary"
        ),
        spark.read.schema("src_id bigint, dst_id bigint").parquet(f"{folder}/edges"),
    )


def write_history(links: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Write each link's validity intervals to a new folder and read them back."""
    return write_and_read_back(link_periods(links, changes), folder)
