import random
from collections import defaultdict

import numpy as np

from linkrank.llm.lines.dedup import build_line_index, drop_repeated_lines
from linkrank.llm.lines.perfect_hash import LineArrays, build_shard
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

FOOTER = "Subscribe to our newsletter today"


def reference_line_dedup(rows, min_docs=3):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, result = defaultdict(list), []
    for doc_id, text in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    owners = {
        line_key: max(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(doc_ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = [
            i
            for i, line in enumerate(lines)
            if owners.get(normalize(line), doc_id) != doc_id
        ]
        deduped_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in dropped)
            if dropped
            else text
        )
        result.append((doc_id, deduped_text, len(lines), dropped))
    return result


def test_perfect_hash_is_minimal_and_compact_and_rejects_unknown_keys():
    high, low = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 60_000))
    high[:50] = high[0]
    shard = high % 4
    is_member = (np.arange(len(high)) < 30_000) & (high % 4 != 2)
    values = np.arange(len(high))
    shard_masks = [is_member & (shard == shard_id) for shard_id in range(4)]
    arrays = LineArrays.load(
        [
            build_shard(high[m], low[m], values[m], -values[m]) if m.any() else None
            for m in shard_masks
        ]
    )
    slots = arrays.slots(shard, high, low)
    assert sorted(slots[is_member]) == list(range(is_member.sum())) and set(
        slots[~is_member]
    ) == {-1}
    assert (arrays.counts[slots[is_member]] == values[is_member]).all()
    assert (arrays.owners[slots[is_member]] == -values[is_member]).all()
    assert 64 * len(arrays.words) < 3.6 * is_member.sum()


def test_matches_reference_with_edge_case_rows_and_skewed_line(spark, either_size):
    rng = random.Random(3)
    variants = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f"\u00a0{FOOTER}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "short",
        "",
    ]
    line_pool = variants + [generate_text(i, 6) for i in range(150)]
    rows = [
        (i, "\n".join([FOOTER] * (i % 3) + rng.choices(line_pool, k=5)))
        for i in range(-20, 80)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, LONG_TEXT),
        (201, LONG_TEXT),
        (None, FOOTER),
        (300, FOOTER),
        (300, FOOTER),
    ]
    rows += [(None, "only rows without an id have this")] * 3
    result_df = drop_repeated_lines(
        with_clashing_columns(documents(spark, rows)), report=True
    )
    expected = [(*row, "mine") for row in reference_line_dedup(rows)]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "dropped_lines", "key"), expected
    )


def test_index_is_reusable_across_thresholds_without_join(spark):
    rows = [(1, "abcde\nx"), (2, "ABCDE\nabcde")]
    docs_df = documents(spark, rows)
    index = build_line_index(docs_df, min_chars=5)
    assert_rows_equal(
        drop_repeated_lines(docs_df, 3, index).select("doc_id", "text"), rows
    )
    assert_rows_equal(
        deduped_df := drop_repeated_lines(docs_df, 2, index).select("doc_id", "text"),
        [(1, "x"), rows[1]],
    )
    assert "Join" not in get_physical_plan(
        deduped_df
    ) and "Exchange" not in get_physical_plan(deduped_df)
    assert (
        get_physical_plan(drop_repeated_lines(docs_df, 2, index, report=True)).count(
            "probe_lines("
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark, either_size):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
