"""Benchmark decontamination. The benchmark goes to the documents, a bounded block at a time.

The last block, for most benchmarks the only one, is searched for as the documents pass, without a join.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import chunk_udf, text_as_valid_utf8
from linkrank.llm.expressions import sorted_distinct
from linkrank.llm.frames import (
    join_lookup_as_struct,
    row_key,
    store_lookup,
    unique_column_name,
    with_struct_fields,
)
from linkrank.llm.leaks.qgrams import LeakSettings, PassageIndex, normalize_texts
from linkrank.plans.scratch import Stored, store
from linkrank.plans.tuning import with_columns_no_pushdown

# The index of a block takes about 32 bytes per character.
BLOCK_CHARS = 8_000_000

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, start: int, end: int, share: double, edits: int>>"
)


def _find_leaks(
    texts: list[str], index: PassageIndex, item_ids: list[int], settings: LeakSettings
) -> list[list[tuple]]:
    folded = normalize_texts(texts, border=settings.band_width)
    text_starts = folded.starts.tolist()
    occurrences = defaultdict(list)
    for passage, end, edits in index.search(folded.codes, settings):
        start = end - (index.ends[passage] - index.starts[passage])
        row = bisect_right(text_starts, (start + end) // 2) - 1
        occurrences[row, index.items[passage]].append((edits, passage, start, end))
    leaks = [[] for _ in texts]
    for (row, item), found in occurrences.items():
        best = {
            passage: (edits, start, end)
            for edits, passage, start, end in sorted(found, reverse=True)
        }
        edits, starts, ends = zip(*best.values())
        inside = np.clip(
            [min(starts), max(ends) - 1], folded.starts[row], folded.ends[row] - 1
        )
        first, last = folded.origins[inside] - folded.offsets[row]
        n_passages = np.searchsorted(index.items, item, "right") - np.searchsorted(
            index.items, item
        )
        leaks[row].append(
            (item_ids[item], first, last + 1, len(best) / n_passages, min(edits))
        )
    return leaks


def _broadcast_block_index(items: DataFrame, settings: LeakSettings) -> Broadcast:
    rows = items.collect()
    index = PassageIndex.build([row.text for row in rows], settings)
    return items.sparkSession.sparkContext.broadcast(
        (tuple(index), [row.item_id for row in rows])
    )


def _search_block(block: Broadcast, settings: LeakSettings) -> Column:
    def search_passages(texts: list[str]) -> list[list[tuple]]:
        arrays, item_ids = block.value
        return _find_leaks(texts, PassageIndex(*arrays), item_ids, settings)

    return chunk_udf(search_passages, _LEAKS_SCHEMA)(text_as_valid_utf8())


def _store_block_matches(
    docs: DataFrame, items: DataFrame, settings: LeakSettings
) -> Stored:
    block = _broadcast_block_index(items, settings)
    searched = docs.select(
        row_key().alias("key"), _search_block(block, settings).alias("leaks")
    )
    # An inner explode would bring a filter with it that runs the search a second time.
    found = store(
        searched.select("key", F.explode_outer("leaks").alias("leak")).filter(
            "leak IS NOT NULL"
        )
    )
    block.unpersist()
    return found


def _collect_leaks_by_row(
    docs: DataFrame, blocks: list[DataFrame], settings: LeakSettings
) -> Stored:
    found = [_store_block_matches(docs, items, settings) for items in blocks]
    leaks = reduce(DataFrame.union, (table.df for table in found))
    by_row = store_lookup(
        leaks.groupBy("key").agg(F.collect_set("leak").alias("leaks"))
    )
    for table in found:
        table.discard()
    return by_row


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings,
    block_chars: int,
    name: str,
) -> DataFrame:
    """Add the sorted leaks of each document as the array ``name``."""
    distinct = benchmark.select(
        F.col("item_id").cast("bigint"), text_as_valid_utf8().alias("text")
    ).distinct()
    items = store(distinct, n_chars=F.sum(F.length("text") + 1))
    n_blocks = max(math.ceil((items.stats["n_chars"] or 0) / block_chars), 1)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    *earlier_blocks, last_block = (
        items.df.filter(block == number) for number in range(n_blocks)
    )
    earlier = unique_column_name(docs, "earlier")
    leaks = _search_block(_broadcast_block_index(last_block, settings), settings)
    if earlier_blocks:
        docs = join_lookup_as_struct(
            docs, _collect_leaks_by_row(docs, earlier_blocks, settings), earlier
        )
        leaks = F.concat(leaks, F.coalesce(F.col(earlier)["leaks"], F.array()))
    items.discard()
    return with_columns_no_pushdown(docs, **{name: sorted_distinct(leaks)}).drop(
        earlier
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add whether each document is ``contaminated`` by ``benchmark`` (``item_id``, ``text``), and its ``leaks``.

    A document leaks an item if it holds one of the item's passages within the edit budget, regardless of case,
    spacing and punctuation. Each leak has the ``item_id``, the ``share`` of its passages that were found, the
    fewest ``edits`` among them, and the code points ``start`` to ``end`` around their best occurrences, exact
    up to the edits. The documents are read once for about every ``block_chars`` characters of the benchmark.

    Null and empty texts leak nothing and are never leaked. Repeated items count once, and repeated documents
    each get the result. With an empty benchmark all documents are clean.
    """
    found = unique_column_name(docs, "found")
    verdict = F.struct(
        (F.size(found) > 0).alias("contaminated"), F.col(found).alias("leaks")
    )
    return with_struct_fields(
        _with_leaks(docs, benchmark, settings, block_chars, found), verdict
    ).drop(found)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents, unchanged, in which ``find_leaks`` finds nothing."""
    found = unique_column_name(docs, "found")
    return (
        _with_leaks(docs, benchmark, settings, block_chars, found)
        .filter(F.size(found) == 0)
        .drop(found)
    )
