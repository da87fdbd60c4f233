"""Token counts per field or section of a document.

Encoding sections separately gives incorrect counts because tokens merge across section boundaries. Instead, each
document is encoded once, as a model would see it. Token character spans are matched to section spans within the
row, without a shuffle, and a configurable rule allocates tokens that overlap more than one section.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm.batches import chunk_udf, expand_ranges, text_as_valid_utf8
from linkrank.llm.frames import with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# How to allocate a token that overlaps several sections: to the first or last section listed, to the section with
# the largest character overlap (ties go to the first), or to each in proportion to its overlap.
ALLOCATION_RULES = ("first", "last", "largest_overlap", "proportional")

# Above this length, a run of whitespace can overflow the stack in the tokenizer's regex engine.
_SAFE_CHARS = 500_000

_LEAD_SENTENCE = re.compile(r"[^\n]*?[.!?] +")
_PARAGRAPH = re.compile(r"\n*[^\n]+\n*|\n+")

_TOKEN_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint,"
    " sections array<struct<name: string, start: int, end: int, n_tokens: double>>"
)

Section = tuple[str | None, int, int]
Spans = tuple[np.ndarray, np.ndarray]


def lead_and_paragraphs(text: str) -> list[Section]:
    """Split text into contiguous sections: the first sentence, if its line continues, and then each paragraph."""
    lead = [("lead", *match.span())] if (match := _LEAD_SENTENCE.match(text)) else []
    return lead + [
        ("paragraph", *paragraph.span())
        for paragraph in _PARAGRAPH.finditer(text, match.end() if match else 0)
    ]


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, treating nulls as empty, and add ``spans`` with one section per field."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values):
        spans.append(
            F.struct(
                F.lit(name).alias("name"),
                start.alias("start"),
                (start + F.length(value)).alias("end"),
            )
        )
        start = start + F.length(value) + len(separator)
    return with_struct_fields(
        df,
        F.struct(
            F.concat_ws(separator, *values).alias("text"),
            F.array(*spans).alias("spans"),
        ),
    )


def _byte_token_spans(
    tokenizer: tuple[tiktoken.Encoding, dict[bytes, int], np.ndarray], text: str
) -> Spans:
    """Return token character spans. A token covering part of a multi-byte character spans the whole character."""
    encoding, ranks, token_byte_lengths = tokenizer
    if len(text) <= _SAFE_CHARS:
        lengths = token_byte_lengths[
            encoding.encode_to_numpy(text, disallowed_special=())
        ]
    else:
        unsplit_encoding = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        pieces = (
            unsplit_encoding.encode_ordinary(piece[0])
            for piece in regex.finditer(SPLIT_PATTERN, text)
        )
        lengths = token_byte_lengths[
            np.fromiter((token for piece in pieces for token in piece), np.int32)
        ]
    ends = np.cumsum(lengths)
    if text.isascii():
        return ends - lengths, ends
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]


def _offset_token_spans(tokenizer: Tokenizer, text: str) -> Spans:
    """Return token character spans. A token with offsets trimmed to zero width spans the preceding character."""
    tokenizer.encode_special_tokens = True
    starts, ends = (
        np.array(tokenizer.encode(text, add_special_tokens=False).offsets, np.int64)
        .reshape(-1, 2)
        .T
    )
    ends = np.maximum(ends, 1)
    return np.minimum(starts, ends - 1), ends


def _sentencepiece_token_spans(tokenizer: SentencePieceProcessor, text: str) -> Spans:
    """Return token character spans. The dummy prefix space and leading-byte tokens span the character they begin."""
    starts, ends = (
        np.array(tokenizer.encode(text, out_type="offset_mapping")["offsets"], np.int64)
        .reshape(-1, 2)
        .T
    )
    starts = np.minimum(starts, len(text) - 1)
    return starts, np.maximum(ends, starts + 1)


def _load_tokenizer(path: Path) -> tuple[object, Callable[..., Spans]]:
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)), _sentencepiece_token_spans
    if path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, _offset_token_spans
    if path.suffix != ".tiktoken":
        raise ValueError(
            f"a vocabulary is a .tiktoken, .json or .model file, not {path.name}"
        )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (encoding, ranks, token_byte_lengths), _byte_token_spans


def _allocate_tokens(token_spans: Spans, sections: list[Section], rule: str) -> tuple:
    token_starts, token_ends = token_spans
    section_starts, section_ends = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    stop_indices = np.where(
        section_starts < section_ends, np.searchsorted(token_starts, section_ends), 0
    )
    section_indices, token_indices = expand_ranges(
        np.searchsorted(token_ends, section_starts, "right"), stop_indices
    )
    sections_per_token = np.bincount(token_indices, minlength=len(token_starts))
    weights = np.ones(len(token_indices))
    crossing_pairs = np.flatnonzero(sections_per_token[token_indices] > 1)
    if len(crossing_pairs):
        section = section_indices[crossing_pairs]
        token = token_indices[crossing_pairs]
        overlap = np.minimum(token_ends[token], section_ends[section]) - np.maximum(
            token_starts[token], section_starts[section]
        )
        if rule == "proportional":
            weights[crossing_pairs] = overlap / np.bincount(token, overlap)[token]
        else:
            precedence = {
                "first": section,
                "last": -section,
                "largest_overlap": -overlap,
            }[rule]
            order = np.lexsort((section, precedence, token))
            weights[crossing_pairs[order]] = np.diff(token[order], prepend=-1) > 0
    counts = np.bincount(section_indices, weights, len(sections)).tolist()
    section_counts = [(*section, count) for section, count in zip(sections, counts)]
    return (
        len(token_starts),
        np.count_nonzero(sections_per_token > 1),
        np.count_nonzero(sections_per_token == 0),
        section_counts,
    )


def count_tokens(
    docs: DataFrame,
    sections: Column | Callable[[str], list[Section]] = lead_and_paragraphs,
    rule: str = "largest_overlap",
    vocabulary: str | None = None,
) -> DataFrame:
    """Add ``n_tokens`` for each full text, and ``sections`` with each section's ``name``, span and ``n_tokens``.

    ``sections`` is either a function that splits a text, or an array column of (``name``, ``start``, ``end``) in
    zero-based code points, as produced by ``concat_fields``. Sections may overlap or leave gaps. ``n_crossing``
    counts tokens in multiple sections, which are allocated by ``rule``, one of ``ALLOCATION_RULES``. ``n_outside``
    counts tokens in no section. ``n_outside`` and the per-section counts sum to ``n_tokens``.

    ``vocabulary`` is a .tiktoken rank file, a tokenizers .json file or a SentencePiece .model file. It defaults to
    ``DEFAULT_VOCABULARY`` in the directory given by the TOKENIZER_DIR environment variable, and is loaded once and
    broadcast to the executors. Special token strings are encoded as ordinary text.

    Each row is processed independently. Null and empty texts have no tokens. Null sections and sections missing a
    start or end are skipped; empty sections have a count of 0.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule is one of {ALLOCATION_RULES}, not {rule!r}")
    tokenizer, get_token_spans = _load_tokenizer(
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    split_fn, section_cols = (
        (None, [sections]) if isinstance(sections, Column) else (sections, [])
    )

    def parse_sections(raw_spans: list[dict] | None) -> list[Section]:
        valid_spans = (
            span
            for span in raw_spans or []
            if span and None not in (span["start"], span["end"])
        )
        return [(span["name"], span["start"], span["end"]) for span in valid_spans]

    def attribute_tokens(
        texts: list[str], span_lists: Sequence[list[dict]] = ()
    ) -> Iterator[tuple]:
        for text, spans in zip(
            texts, map(split_fn, texts) if split_fn else map(parse_sections, span_lists)
        ):
            yield _allocate_tokens(
                get_token_spans(broadcast_tokenizer.value, text), spans, rule
            )

    return with_struct_fields(
        docs,
        chunk_udf(attribute_tokens, _TOKEN_COUNTS_SCHEMA)(
            text_as_valid_utf8(), *section_cols
        ),
    )
