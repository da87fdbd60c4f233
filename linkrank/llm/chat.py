"""Format conversations for training, treating the chat template as a black box.

A template only needs to render a list of messages as a string. It is applied to successively longer prefixes of a
conversation, and the suffix appended by each render is the span of the new turn. Rendering with two different
placeholders for a turn's text locates the text within that span. If an output does not start with the previous
output, the template rewrites history, and the turns are located using only the final output.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkrank.llm.batches import text_as_valid_utf8
from linkrank.llm.frames import (
    fits_broadcast,
    null_safe_key,
    store_lookup,
    with_struct_fields,
)
from linkrank.plans.ordering import SlicedOrder

Message = tuple[str, str]
Template = Callable[[Sequence[Message]], str]

_FORMATTED_SCHEMA = (
    "formatted string, first_rewrite int, turns array<struct<"
    "role: string, start: int, end: int, text_start: int, text_end: int, in_loss: boolean>>"
)


class Escaping:
    """Reversible escaping of ``control_tokens``: backslashes are doubled, and token number n becomes ``\\n;``."""

    def __init__(self, control_tokens: Sequence[str]):
        self._codes = {"\\": "\\\\"} | {
            token: f"\\{index};" for index, token in enumerate(control_tokens)
        }
        self._controls = {code: token for token, code in self._codes.items()}
        self._raw = re.compile(
            "|".join(map(re.escape, sorted(self._codes, key=len, reverse=True)))
        )
        self._escaped = re.compile("|".join(map(re.escape, self._controls)))

    def escape(self, text: str) -> str:
        """Replace control tokens and backslashes with their escape sequences."""
        return self._raw.sub(lambda match: self._codes[match[0]], text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(lambda match: self._controls[match[0]], text)


TAG_ESCAPING = Escaping(["<turn>", "<text>", "</turn>"])

_TAGGED_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def tagged_template(messages: Sequence[Message]) -> str:
    """Render each turn as ``<turn>ROLE<text>TEXT</turn>`` plus a newline. This is the default template."""
    return "".join([f"<turn>{role}<text>{text}</turn>\n" for role, text in messages])


def parse_tagged(formatted: str) -> list[Message]:
    """Parse the original messages from a conversation formatted with the default template and escaping."""
    return [
        tuple(map(TAG_ESCAPING.unescape, turn))
        for turn in _TAGGED_TURN.findall(formatted)
    ]


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(1, min(len(left), len(right)) + 1),
        True,
        key=lambda n: not left.startswith(right[:n]),
    )


def _find_text_span(
    template: Template, messages: list[Message], turn: int, output: str, start: int
) -> tuple[int, int]:
    """Find a turn's text span in ``output`` at or after ``start``. Omitted text gets an empty span at ``start``."""
    probe_a, probe_b = (
        template(
            [*messages[:turn], (messages[turn][0], placeholder), *messages[turn + 1 :]]
        )[start:]
        for placeholder in "ab"
    )
    if probe_a == probe_b:
        return start, start
    text_start = start + min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, output[start:]),
    )
    return text_start, max(
        text_start, len(output) - _common_prefix_length(probe_a[::-1], probe_b[::-1])
    )


def locate_turns(
    template: Template, messages: list[Message]
) -> tuple[str, int | None, list[tuple[int, ...]]]:
    """Return the rendered output, the first turn that rewrote history (or None), and the span of each turn.

    Each span is a tuple (start, end, text_start, text_end).
    """
    previous_output, spans = "", []
    for turn in range(len(messages)):
        output = template(messages[: turn + 1])
        if not output.startswith(previous_output):
            output, end, spans = template(messages), 0, []
            for i in range(len(messages)):
                text_start, text_end = _find_text_span(
                    template, messages, i, output, end
                )
                spans.append(
                    (
                        end,
                        text_end if i + 1 < len(messages) else len(output),
                        text_start,
                        text_end,
                    )
                )
                end = text_end
            return output, turn, spans
        text_span = _find_text_span(
            template, messages[: turn + 1], turn, output, len(previous_output)
        )
        spans.append((len(previous_output), len(output), *text_span))
        previous_output = output
    return previous_output, None, spans


def _add_segments(turns: DataFrame, max_turns: int | None) -> DataFrame:
    """Add ``segment`` and ``is_cut``. Row numbering for long conversations is distributed across tasks."""
    unsplit_columns = {"segment": F.expr("0L"), "is_cut": F.lit(False)}
    if max_turns is None:
        return turns.withColumns(unsplit_columns)
    oversized = store_lookup(
        turns.groupBy("key").count().where(F.col("count") > max_turns).select("key")
    )
    if not oversized.rows:
        return turns.withColumns(unsplit_columns)
    keys = (
        F.broadcast(oversized.df)
        if fits_broadcast(turns.sparkSession, oversized.stats["n_bytes"])
        else oversized.df
    )
    order = SlicedOrder(["key"], ["unnumbered", "turn", "role", "text"])
    numbered_df = order.number(turns.join(keys, "key", "left_semi"), "place")
    split_df = numbered_df.withColumns(
        {"segment": F.expr(f"(place - 1) div {max_turns}"), "is_cut": F.lit(True)}
    )
    return (
        turns.join(keys, "key", "left_anti")
        .withColumns(unsplit_columns)
        .unionByName(split_df.drop("place"))
    )


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    escaping: Escaping = TAG_ESCAPING,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
    independent_turns: bool = False,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into one row per conversation.

    Each row has ``conv_id``, the ``formatted`` text and a ``turns`` array. Each turn has its ``role``, its span
    (``start``, ``end``), the span of its escaped text (``text_start``, ``text_end``), and ``in_loss``, which marks
    text included in the loss mask. Offsets are zero-based code points. ``first_rewrite`` is the zero-based index of
    the first turn that changed previously rendered output, or null.

    Segments concatenate to the full conversation only if the template renders each turn independently. The default
    template does; set ``independent_turns`` to declare that a custom one does too. Conversations longer than
    ``max_turns`` are then split into consecutive ``segment`` rows of up to that many turns and flagged ``is_cut``.
    With any other template, each conversation is rendered in a single task, in time quadratic in its turn count.

    A null text or role is treated as empty. Turns are ordered by ``turn`` (nulls last), with ties broken by role
    and text. Duplicate rows are kept as separate turns. All rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    spark_type = DataType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def format_conversation(rows: list[dict]) -> tuple:
        messages = [
            (escaping.escape(row["role"]), escaping.escape(row["text"])) for row in rows
        ]
        output, first_rewrite, spans = locate_turns(template, messages)
        turn_records = [
            (row["role"], *span, row["role"] in loss_roles)
            for row, span in zip(rows, spans)
        ]
        return output, first_rewrite, turn_records

    def render_prefixes(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [
                format_conversation(conversation.as_py())
                for conversation in conversations
            ],
            arrow_type,
        )

    cleaned_df = turns.select(
        null_safe_key(F.col("conv_id")).alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        text_as_valid_utf8().alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "role", "text"))
    )
    segmented_df = _add_segments(
        cleaned_df,
        max_turns if independent_turns or template is tagged_template else None,
    )
    segments = segmented_df.groupBy(
        F.col("key.value").alias("conv_id"), "segment", "is_cut"
    )
    rendered = F.arrow_udf(render_prefixes, spark_type)("messages")
    return with_struct_fields(
        segments.agg(sorted_turns.alias("messages")), rendered
    ).drop("messages")
