"""Round-trip validation of formatted conversations, to verify that no turn was lost and the loss mask is correct."""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.llm.chat import TAG_ESCAPING, Escaping, Message, parse_tagged

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,"
    " rewrites_history boolean"
)
_ROWS_PER_BATCH = 5_000


def _compute_digest(
    segments: Iterable[dict], parse: Callable[[str], list[Message]], escaping: Escaping
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for segment in segments:
        formatted = segment["formatted"]
        messages = parse(formatted)
        loss_parts = (
            formatted[turn["text_start"] : turn["text_end"]]
            for turn in segment["turns"]
            if turn["in_loss"]
        )
        loss_text = "".join(map(escaping.unescape, loss_parts))
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(messages)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= segment["first_rewrite"] is not None
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def read_back(
    formatted_df: DataFrame,
    parse: Callable[[str], list[Message]] = parse_tagged,
    escaping: Escaping = TAG_ESCAPING,
) -> DataFrame:
    """Compute one row of counts and digests per ``conv_id``, using only the output of ``format_conversations``.

    ``turns_sha256`` hashes the newline-terminated role and text of the ``n_turns`` turns returned by ``parse``.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters selected by the loss mask. Partial digests cannot
    be merged, so the segments of a split conversation are streamed in order, with one in memory at a time.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(segments, key=lambda segment: segment["conv_id"])
        rows = (
            {"conv_id": conv_id, **_compute_digest(group, parse, escaping)}
            for conv_id, group in conversations
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    unsplit_df = formatted_df.where("NOT is_cut")
    split_df = (
        formatted_df.where("is_cut")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return unsplit_df.mapInArrow(digest_conversations, schema).union(
        split_df.mapInArrow(digest_conversations, schema)
    )
