"""Group near-duplicate documents with MinHash LSH.

1. A single pass computes each text's shingle set digest and LSH buckets. Identical sets are deduplicated to one node.
2. Nodes connected through shared buckets form a neighbourhood. Only their texts are fetched. A task verifies each
   neighbourhood on the full shingle sets and returns a spanning forest, so candidate pairs are never materialized.
3. A neighbourhood too large for one task is first split by prefix filtering on rare shingles, which removes false
   positives caused by boilerplate. If still too large, it is verified in partitions, and nodes that share a bucket
   but remain in different components are then compared block by block. Neither split loses any connections.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import chunk_udf, text_as_bytes
from linkrank.llm.frames import (
    join_lookup,
    join_lookup_as_struct,
    row_key,
    store_lookup,
    unique_column_name,
)
from linkrank.llm.minhash.cells import (
    assign_bucket_cells,
    join_groups,
    assign_neighbourhood_cells,
    prefix_filter_links,
    find_bucket_collisions,
    add_neighbourhood_cell_counts,
    store_groups,
)
from linkrank.llm.minhash.signatures import (
    CirculantMinHash,
    required_num_bands,
    generate_permutations,
    shingle_set,
)
from linkrank.llm.minhash.verification import merge_similar
from linkrank.operators.components import connected_component_labels
from linkrank.plans.scratch import Stored, scratch_scope, store

# Fixed overhead added to each cell member's text size. This also bounds the number of members per cell.
_BYTES_PER_MEMBER = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and candidate generation settings for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity for linking two shingle sets, to six decimal places.
        n_words: number of words per shingle.
        band_rows: signature values per band. Higher values give fewer false positives but need more bands.
        miss_rate: probability that a pair exactly at the threshold shares no band; determines the number of bands.
        cell_bytes: approximate amount of text that one task verifies at a time.
    """

    threshold: float = 0.8
    n_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    cell_bytes: int = 32 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {self.threshold}"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    permutations = docs.sparkSession.sparkContext.broadcast(
        generate_permutations(settings.seed)
    )
    n_bands = required_num_bands(
        settings.threshold, settings.band_rows, settings.miss_rate
    )

    def sketch_texts(texts: list[bytes]) -> Iterator[tuple]:
        minhash = CirculantMinHash(*permutations.value, n_bands, settings.band_rows)
        for text in texts:
            shingles = shingle_set(text, settings.n_words)
            if len(shingles):
                yield len(shingles), xxhash.xxh3_128_digest(shingles), minhash.buckets(
                    shingles
                )
            else:
                yield 0, None, None

    sketch = chunk_udf(
        sketch_texts, "n_shingles bigint, digest binary, buckets array<bigint>"
    )(text_as_bytes())
    load_bytes = F.octet_length("text").cast("bigint") + _BYTES_PER_MEMBER
    sketches_df = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        load_bytes.alias("load"),
        sketch.alias("sketch"),
    )
    return sketches_df.select("doc_id", "row_key", "load", "sketch.*")


@dataclass(frozen=True)
class _NodeTexts:
    """Looks up each ``node``'s text in the documents (``doc_id``, ``text``) by its row ``key``."""

    docs: DataFrame
    keys: DataFrame
    rows_repeat: bool

    def of(self, nodes_df: DataFrame) -> DataFrame:
        """Join each ``node`` to the ``text`` of one representative document."""
        texts_df = join_lookup(
            self.docs, store_lookup(nodes_df.join(self.keys, "node"))
        ).filter("node IS NOT NULL")
        return texts_df.dropDuplicates(["node"]) if self.rows_repeat else texts_df

    def narrowed_to(self, nodes_df: DataFrame) -> "_NodeTexts":
        """Materialize the texts of the given nodes, so that repeated lookups scan the corpus only once."""
        return replace(
            self,
            docs=store(self.of(nodes_df.select("node")).drop("node")).df,
            rows_repeat=False,
        )


class NearDuplicates:
    """Connected components of documents with similar shingle sets, computed eagerly on construction.

    Documents with no words, including null texts, are never linked. A document with fewer than ``n_words`` words
    is treated as a single shingle. Duplicate rows belong to the same group. Empty input returns empty results.
    """

    def __init__(self, docs: DataFrame, settings: MinHashSettings = MinHashSettings()):
        self._docs, self._settings = docs, settings
        self._sketches = store(_compute_sketches(docs, settings)).df
        non_empty_df = self._sketches.filter("n_shingles > 0")
        self._rows_repeat = (
            not non_empty_df.groupBy("row_key").count().filter("count > 1").isEmpty()
        )
        distinct_sets_df = non_empty_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("row_key").alias("row_key"),
            F.count("*").alias("n_rows"),
            F.max("load").alias("load"),
            F.first("buckets").alias("buckets"),
        )
        with scratch_scope() as keep:
            nodes_df = store(
                distinct_sets_df.withColumn("node", F.monotonically_increasing_id())
            ).df
            self._groups = store_lookup(
                self._describe(nodes_df, self._labels(nodes_df)), keep
            )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``component_size`` for each row.

        ``component_id`` is the group's minimum ID, and is null only if all its IDs are. ``kept`` flags the row with
        that ID. Ties between different texts are broken by hash, and exact duplicates of that row are all flagged.
        """
        return self._with_groups().select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.expr("coalesce(row_key = keeper, true) AS kept"),
            F.expr("coalesce(component_size, 1) AS component_size"),
        )

    def survivors(self) -> DataFrame:
        """Return the documents deduplicated to exactly one row per group, with all columns preserved."""
        grouped_df = self._with_groups().filter("keeper IS NOT NULL")
        keep_flags_df = grouped_df.selectExpr(
            "row_key AS key", "row_key = keeper AS stays"
        )
        lookup_df = (
            keep_flags_df.distinct()
            if self._rows_repeat
            else keep_flags_df.filter("NOT stays")
        )
        flag_col = unique_column_name(self._docs, "fate")
        flagged_df = join_lookup_as_struct(
            self._docs, store_lookup(lookup_df), flag_col
        )
        unmatched_df = flagged_df.filter(F.col(flag_col).isNull()).drop(flag_col)
        if not self._rows_repeat:
            return unmatched_df
        representatives_df = (
            flagged_df.filter(F.col(flag_col)["stays"])
            .withColumn(flag_col, row_key())
            .dropDuplicates([flag_col])
        )
        return unmatched_df.union(representatives_df.drop(flag_col))

    def _with_groups(self) -> DataFrame:
        return join_lookup(
            self._sketches.drop("buckets", "load"), self._groups, F.col("digest")
        )

    def _labels(self, nodes_df: DataFrame) -> DataFrame:
        """Map each ``node`` to its component's minimum node (``label``). The minimum node itself may be omitted."""
        collisions_df = store(
            find_bucket_collisions(
                nodes_df.select("node", F.explode("buckets").alias("bucket"))
            )
        ).df
        star_edges_df = (
            collisions_df.filter("node != pivot")
            .selectExpr("pivot AS src", "node AS dst")
            .distinct()
        )
        neighbourhoods = self._neighbourhoods(star_edges_df, nodes_df)
        candidates_df = neighbourhoods.df
        keys_df = nodes_df.selectExpr("node", "row_key AS key")
        node_texts = _NodeTexts(
            self._docs.select("doc_id", "text"), keys_df, self._rows_repeat
        )
        if neighbourhoods.stats["n_crowded"]:
            node_texts = node_texts.narrowed_to(candidates_df)
            neighbourhoods = self._neighbourhoods(
                self._links_by_rare_shingles(
                    candidates_df.filter("n_cells > 1"), node_texts
                ),
                nodes_df,
            )
            candidates_df = candidates_df.filter("n_cells = 1").unionByName(
                neighbourhoods.df
            )
        edges = self._verify(assign_neighbourhood_cells(candidates_df), node_texts)
        if not neighbourhoods.stats["n_crowded"]:
            return edges.df.selectExpr("dst AS node", "src AS label")
        oversized_df = neighbourhoods.df.filter("n_cells > 1").join(
            connected_component_labels(edges), "node", "left"
        )
        labelled_df = collisions_df.join(oversized_df, "node").selectExpr(
            "xxhash64(bucket, neighbourhood) AS bucket",
            "node",
            "coalesce(label, node) AS label",
            "load",
        )
        cross_cell_edges = self._verify(
            assign_bucket_cells(store(labelled_df).df, self._settings.cell_bytes),
            node_texts,
        )
        return connected_component_labels(store(edges.df.union(cross_cell_edges.df)))

    def _neighbourhoods(self, edges_df: DataFrame, nodes_df: DataFrame) -> Stored:
        components_df = connected_component_labels(store(edges_df)).toDF(
            "node", "neighbourhood"
        )
        return add_neighbourhood_cell_counts(
            components_df.join(nodes_df.select("node", "load"), "node"),
            self._settings.cell_bytes,
        )

    def _links_by_rare_shingles(
        self, oversized_df: DataFrame, node_texts: _NodeTexts
    ) -> DataFrame:
        n_words = self._settings.n_words

        def shingle_texts(texts: list[bytes]) -> list[np.ndarray]:
            return [shingle_set(text, n_words).view(np.int64) for text in texts]

        shingles = chunk_udf(shingle_texts, "array<bigint>")(text_as_bytes())
        sets_df = store(
            node_texts.of(oversized_df.select("node")).select(
                "node", shingles.alias("shingles")
            )
        ).df
        entries_df = sets_df.selectExpr(
            "node", "bigint(size(shingles)) AS n_shingles", "shingles"
        )
        exploded_df = entries_df.withColumn("shingle", F.explode("shingles")).drop(
            "shingles"
        )
        return prefix_filter_links(exploded_df, self._settings.exact_threshold)

    def _verify(self, assignments_df: DataFrame, node_texts: _NodeTexts) -> Stored:
        """Group nodes by assigned cell and return edges between the labels merged by exact Jaccard verification."""
        n_words = self._settings.n_words
        threshold = self._settings.exact_threshold

        def verify_cell(cell: pa.Table) -> pa.Table:
            old_labels = cell["label"].to_numpy()
            new_labels = merge_similar(
                [shingle_set(text, n_words) for text in cell["text"].to_pylist()],
                old_labels,
                threshold,
            )
            _, first_indices = np.unique(old_labels, return_index=True)
            changed_indices = first_indices[
                old_labels[first_indices] != new_labels[first_indices]
            ]
            return pa.table(
                {"src": new_labels[changed_indices], "dst": old_labels[changed_indices]}
            )

        cells_df = node_texts.of(assignments_df).select(
            F.explode("cells").alias("cell"), "label", text_as_bytes().alias("text")
        )
        return store(
            cells_df.groupBy("cell").applyInArrow(verify_cell, "src bigint, dst bigint")
        )

    @staticmethod
    def _describe(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Return the group metadata for each shingle set digest (``key``), excluding single-document groups."""
        labelled_df = (
            nodes_df.drop("buckets")
            .join(labels_df, "node", "left")
            .withColumn("label", F.coalesce("label", "node"))
        )
        members = store(labelled_df)
        groups_df = members.df.groupBy("label").agg(
            F.count("*").alias("n_members"),
            F.min("doc_id").alias("component_id"),
            F.min("row_key").alias("keeper"),
            F.sum("n_rows").alias("component_size"),
        )
        digests_df = members.df.selectExpr("digest AS key", "label")
        return join_groups(
            digests_df, store_groups(groups_df.filter("component_size > 1")), "label"
        ).drop("label")
