import random
from collections import defaultdict
from hashlib import sha256

import pytest

from linkrank.llm.chat import (
    TAG_ESCAPING,
    Escaping,
    format_conversations,
    locate_turns,
    parse_tagged,
)
from linkrank.llm.chat_audit import read_back
from linkrank.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows_equal, make_df, count_shuffles

# All turns in this file are synthetic test data.
MESSAGES = [
    ("system", "Hi."),
    ("user", "a"),
    ("assistant", "Hm.|assistant"),
    ("user", ""),
    ("assistant", "So.|b"),
]
FRAGMENTS = [
    "\\",
    "\\0;",
    "0;",
    "<turn>",
    "<text>",
    "</turn>",
    "</",
    "turn>",
    "\n",
    "### Assistant: ",
    "\U0001f332",
]


def with_preamble(messages):
    return "<s>" + "".join(
        f"[{i}. {role}] {text} [end]" for i, (role, text) in enumerate(messages)
    )


def with_final_marker(messages):
    return with_preamble(messages) + "</s>"


def forgetting_thoughts(messages):
    """Render the messages, stripping the reasoning prefix (up to '|') from every turn except the last."""
    return with_preamble(
        [(role, text.split("|")[-1]) for role, text in messages[:-1]] + messages[-1:]
    )


def without_system(messages):
    return with_preamble([message for message in messages if message[0] != "system"])


@pytest.mark.parametrize(
    ("template", "first_rewrite", "changed"),
    [
        (with_preamble, None, {}),
        (without_system, None, {0: ""}),
        (with_final_marker, 1, {}),
        (forgetting_thoughts, 3, {2: "assistant"}),
    ],
)
def test_locates_turns_in_custom_templates(template, first_rewrite, changed):
    output, rewritten_at, spans = locate_turns(template, MESSAGES)
    assert (output, rewritten_at) == (template(MESSAGES), first_rewrite)
    assert [output[start:end] for *_, start, end in spans] == [
        changed.get(i, m[1]) for i, m in enumerate(MESSAGES)
    ]
    assert "".join(output[start:end] for start, end, *_ in spans) == output


def test_escaping_removes_control_strings_and_round_trips():
    rng = random.Random(10)
    for _ in range(3000):
        text = "".join(rng.choices(FRAGMENTS, k=8))
        escaped = TAG_ESCAPING.escape(text)
        assert TAG_ESCAPING.unescape(escaped) == text
        assert not any(tag in escaped for tag in ("<turn>", "<text>", "</turn>"))


def test_edge_case_turns_and_long_conversations_round_trip(spark, either_size):
    rng = random.Random(11)
    roles = ["user", "assistant", "assistant", None, "a<text>b"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(n_turns)]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=3)),
        )
        for conv_id, n_turns in {1: 1, 2: 8, 3: 9, None: 20, 5: 300}.items()
        for _ in range(n_turns)
    ]
    rows += rows[-5:] + [
        (6, 10**12 * turn, "assistant", text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append(
            (conv_id, len(turns), digests[0], len(loss_text), digests[1], False)
        )
    formatted_df = format_conversations(
        with_clashing_columns(make_df(spark, SCHEMAS["conversations"], rows)),
        max_turns=8,
    )
    assert_rows_equal(read_back(formatted_df).drop("formatted_chars"), expected)
    segments = formatted_df.collect()
    assert max(len(parse_tagged(row.formatted)) for row in segments) == 8
    assert {row.conv_id for row in segments if row.is_cut} == {3, None, 5}


def test_reports_template_rewrite_and_computes_loss_mask_with_one_shuffle(spark):
    turns_df = make_df(
        spark,
        SCHEMAS["conversations"],
        [(1, turn, *message) for turn, message in enumerate(MESSAGES)],
    )
    formatted_df = format_conversations(
        turns_df,
        lambda turns: "|".join(text for _, text in turns) + "$",
        Escaping(["|"]),
    )
    (row,) = formatted_df.collect()
    loss_texts = [
        row.formatted[turn.text_start : turn.text_end]
        for turn in row.turns
        if turn.in_loss
    ]
    assert (row.first_rewrite, loss_texts) == (1, ["Hm.\\0;assistant", "So.\\0;b"])
    assert count_shuffles(format_conversations(turns_df)) == 1


def forgetting_old_turns(messages):
    return with_preamble(messages[-515:])


@pytest.mark.parametrize(
    ("template", "first_rewrite"),
    [(with_preamble, None), (with_final_marker, 1), (forgetting_old_turns, 515)],
)
def test_long_conversation_is_not_split_for_context_dependent_template(
    spark, template, first_rewrite
):
    messages = [
        ("assistant" if turn % 2 else "user", f"t{turn}") for turn in range(520)
    ]
    turns_df = make_df(
        spark,
        SCHEMAS["conversations"],
        [(1, turn, *message) for turn, message in enumerate(messages)],
    )
    rows = format_conversations(turns_df, template).collect()
    assert [(row.formatted, row.first_rewrite) for row in rows] == [
        (template(messages), first_rewrite)
    ]
    assert [turn[1:5] for turn in rows[0].turns] == locate_turns(template, messages)[2]


def test_segments_concatenate_to_full_output_when_turns_are_independent(spark):
    def render_lines(messages):
        return "".join(f"{role}: {text}\n" for role, text in messages)

    turns_df = make_df(
        spark,
        SCHEMAS["conversations"],
        [(1, turn, *message) for turn, message in enumerate(MESSAGES)],
    )
    rows = (
        format_conversations(
            turns_df, render_lines, max_turns=2, independent_turns=True
        )
        .sort("segment")
        .collect()
    )
    assert len(rows) == 3 and "".join(row.formatted for row in rows) == render_lines(
        MESSAGES
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        read_back(
            format_conversations(make_df(spark, SCHEMAS["conversations"], []))
        ).collect()
        == []
    )
