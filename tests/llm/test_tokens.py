import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm.tokens import ALLOCATION_RULES, count_tokens, concat_fields
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, count_shuffles

SPANS_SCHEMA = "doc_id bigint, text string, spans array<struct<name: string, start: int, end: int>>"


@pytest.fixture(autouse=True)
def folder() -> Path:
    return Path(
        os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    )


@pytest.fixture
def second_opinion(folder) -> Tokenizer:
    """Load the default vocabulary with Hugging Face Tokenizers as an independent reference."""
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return tokenizer


def reference_token_allocation(offsets, sections, rule):
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in offsets:
        overlaps = {
            n: min(end, span_end) - max(start, span_start)
            for n, (_, span_start, span_end) in enumerate(sections)
        }
        candidates = {n: overlap for n, overlap in overlaps.items() if overlap > 0}
        n_crossing = n_crossing + (len(candidates) > 1)
        n_outside = n_outside + (not candidates)
        for n, overlap in candidates.items():
            section_by_rule = {
                "first": min(candidates),
                "last": max(candidates),
                "largest_overlap": max(candidates, key=candidates.get),
            }
            counts[n] += (
                overlap / sum(candidates.values())
                if rule == "proportional"
                else n == section_by_rule[rule]
            )
    return len(offsets), n_crossing, n_outside, counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_counts_match_reference_with_gaps_and_overlaps(
    spark, second_opinion, rule
):
    rng, rows = random.Random(1), []
    for doc_id in range(40):
        text = f"{generate_text(doc_id, 20)} \U0001f332\U0001f332 <|endoftext|>\n\n  漢字 {generate_text(-doc_id, 9)}"
        starts = rng.choices(range(len(text)), k=doc_id % 7)
        rows.append(
            (
                doc_id,
                text,
                [("part", start, start + rng.randrange(-3, 70)) for start in starts],
            )
        )
    counts_df = count_tokens(make_df(spark, SPANS_SCHEMA, rows), F.col("spans"), rule)
    expected = [
        (
            n,
            *reference_token_allocation(
                second_opinion.encode(text).offsets, spans, rule
            ),
        )
        for n, text, spans in rows
    ]
    assert_rows_equal(
        counts_df.select(
            "doc_id", "n_tokens", "n_crossing", "n_outside", "sections.n_tokens"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_spanning_two_fields_is_counted_once(spark, folder, vocabulary):
    fields_df = make_df(
        spark, "title string, note string, body string", [("inter", None, "national")]
    )
    concatenated_df = concat_fields(fields_df, ["title", "note", "body"], separator="")
    (row,) = count_tokens(
        concatenated_df, F.col("spans"), "proportional", str(folder / vocabulary)
    ).collect()
    assert (row.n_tokens, row.n_crossing) == (1, 1)
    assert row.sections == [
        ("title", 0, 5, 5 / 13),
        ("note", 5, 5, 0),
        ("body", 5, 13, 8 / 13),
    ]


def test_counts_edge_case_rows_without_truncation_or_shuffles(spark, second_opinion):
    rows = [*EDGE_CASE_ROWS, (100, " " * 1_100_000 + "x"), (101, "One. Two.\n\nThree")]
    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)))
    actual = counts_df.collect()
    assert [row.n_tokens for row in actual] == [
        len(second_opinion.encode(text or "")) for _, text in rows
    ]
    assert all(
        row.n_tokens == sum(section.n_tokens for section in row.sections)
        for row in actual
    )
    expected = [("lead", 0, 5), ("paragraph", 5, 11), ("paragraph", 11, 16)]
    assert [section[:3] for section in actual[-1].sections] == expected
    assert {row.key for row in actual} == {"mine"} and count_shuffles(counts_df) == 0


def test_sentencepiece_counts_match_and_byte_fallback_tokens_stay_in_their_section(
    spark, folder
):
    path = str(folder / "piece_bpe_32k.model")
    rows = [*EDGE_CASE_ROWS, (100, "a\n\U0001f332")]
    tokenizer = SentencePieceProcessor(model_file=path)
    actual = count_tokens(documents(spark, rows), vocabulary=path).collect()
    assert [row.n_tokens for row in actual] == [
        len(tokenizer.encode(text or "")) for _, text in rows
    ]
    assert all(
        row.n_tokens == sum(section.n_tokens for section in row.sections)
        for row in actual
    )
    assert actual[-1].sections == [("paragraph", 0, 2, 2), ("paragraph", 2, 3, 4)]


def test_handles_null_sections_and_empty_table(spark):
    rows = [(1, "a b", None), (2, "a b", [None, ("open", 0, None), (None, 0, 1)])]
    counts_df = count_tokens(make_df(spark, SPANS_SCHEMA, rows), F.col("spans"))
    assert counts_df.select("n_outside", "sections").collect() == [
        (2, []),
        (1, [(None, 0, 1, 1.0)]),
    ]
    assert count_tokens(documents(spark, [])).collect() == []
