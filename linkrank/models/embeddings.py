"""Page embeddings that place closely linked pages near each other.

Every page is initialized with a random sign vector and repeatedly averaged with its neighbours. The result
is a random projection of the page's short random-walk distribution (Chen et al., "Fast and accurate network
embeddings via very sparse random projection", 2019). There is no shared model to broadcast: the vectors
are the iteration state, and stay co-located with their block of pages.

Vectors are stored and summed as doubles. Messages between blocks are quantized to 32-bit integers with one exponent
per vector, which gives 128 times the resolution that the vector's largest component would have in the float32 output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, both_ways
from linkrank.operators.link_blocks import Block, SparseLinks, choose_num_blocks
from linkrank.plans.blocks import (
    compute,
    arrow_rdd_to_df,
    serialize_table,
    register_pickle_by_value,
    deserialize_tables,
)
from linkrank.plans.scratch import store

register_pickle_by_value(__name__)

# Target block size, measured as links times dimensions.
VALUES_PER_BLOCK = 64_000_000


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _weighted_neighbour_sums(
    links: SparseLinks, vectors: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    sums = np.empty((links.size, vectors.shape[1]), order="F")
    for dim in range(vectors.shape[1]):
        sums[:, dim] = links.sums(vectors[:, dim] * weights)
    return sums


def _degree_weights(block: Block) -> np.ndarray:
    """Downweight hubs, which carry little signal per neighbour and would otherwise collapse all embeddings."""
    return (1.0 + block.out_degree) ** -0.5


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return (
        list_array.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def _encode(vectors: np.ndarray) -> bytes:
    _, exponent = np.frexp(np.abs(vectors).max(axis=1))
    mantissas = np.minimum(
        np.rint(np.ldexp(vectors, 31 - exponent[:, None])), 2**31 - 1
    )
    return serialize_table(
        pa.table(
            {
                "exponent": exponent.astype(np.int16),
                "digits": _to_list_array(mantissas.astype(np.int32)),
            }
        )
    )


def _decode_message(parcel: bytes) -> np.ndarray:
    table = deserialize_tables(parcel)
    return (
        _to_matrix(table["digits"])
        * np.ldexp(1.0, table["exponent"].to_numpy().astype(np.int32) - 31)[:, None]
    )


def _build_messages(block: Block, vectors: np.ndarray) -> Iterator[tuple]:
    return block.address(
        _weighted_neighbour_sums(block.outward, vectors, _degree_weights(block)),
        _encode,
    )


def _aggregate_neighbours(
    block: Block, vectors: np.ndarray, inbox: list[tuple]
) -> np.ndarray:
    remote_sums = _weighted_neighbour_sums(
        block.inward, block.collect(inbox, _decode_message, vectors.shape[1])
    )
    return _l2_normalize(
        vectors
        + _weighted_neighbour_sums(block.inner, vectors, _degree_weights(block))
        + remote_sums
    )


def _init_embeddings(pages: pa.Table) -> np.ndarray:
    return _l2_normalize(
        np.asfortranarray(np.where(_to_matrix(pages["negative"]), -1.0, 1.0))
    )


def _to_embedding_table(pages: pa.Table, vectors: np.ndarray) -> pa.Table:
    embedding = _to_list_array(vectors.astype(np.float32)).cast(pa.list_(pa.float32()))
    return pa.table({"node": pages["name"], "embedding": embedding})


def embed_pages(
    links: DataFrame, dimensions: int = 32, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each page. Use the dot product to measure similarity."""
    if dimensions < 1:
        raise ValueError(f"at least one dimension is needed, got {dimensions}")
    graph = Graph(links.select("src", "dst"))
    n_blocks = choose_num_blocks(
        graph.spark, 2 * graph.n_rows, max(VALUES_PER_BLOCK // max(dimensions, 16), 1)
    )
    is_negative = F.array(
        *(F.expr(f"xxhash64(node, {seed}, {index}) < 0") for index in range(dimensions))
    )
    with graph.blocks(n_blocks, both_ways, self_links=False) as blocks:
        pages = blocks.pages("name", is_negative.alias("negative"))
        vectors = blocks.iterate(
            compute(_init_embeddings, pages),
            _build_messages,
            _aggregate_neighbours,
            iterations,
        )
        embedding_tables = compute(_to_embedding_table, pages, vectors).values()
        return store(
            arrow_rdd_to_df(
                graph.spark, embedding_tables, "node string, embedding array<float>"
            )
        ).df
