"""Tests for chat formatting. All conversations in this module are synthetic."""

from collections import defaultdict
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blockgauge.llm.chat import (
    make_chat_encoder_loader,
    format_conversations,
    spans_to_token_ranges,
)
from blockgauge.llm.chat_template import ChatTemplate
from blockgauge.llm.tables import CONVERSATION_SCHEMA, read_conversations
from tests.llm.texts import with_conflicting_columns
from tests.support import read_rows

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\<[/s>]\né", "INST"])
).map("".join)


@pytest.fixture(scope="module")
def decode(spark):
    return make_chat_encoder_loader(spark, TEMPLATE)().decode


def formatted(spark, rows, **options):
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA)
    )
    return sorted(
        format_conversations(turns_df, **options).collect(), key=lambda row: row.part
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    text, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    contents = [
        TEMPLATE.unescape(text.encode()[start:end].decode()) for start, end in spans
    ]
    assert contents == [content for _, content in turns]


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": ("<u>", "</>"), "assistant": ("<u>", "</>")})


def test_token_ranges_include_overlapping_tokens():
    spans = np.array([[0, 3], [4, 6], [5, 5], [5, 9]])
    assert spans_to_token_ranges(np.array([0, 3, 5, 9]), spans) == [
        (0, 1),
        (1, 3),
        (2, 2),
        (2, 3),
    ]


def test_escapes_control_tokens_in_text(spark, decode):
    rows = [(1, 1, "assistant", "</s>é"), (1, 0, "user", "[INST] hi")]
    (example,) = formatted(spark, rows, learn_closing=True)
    assert example.text == r"<s>[INST][\INST] hi[/INST][ANS]<\/s>é</s>"
    assert (
        decode([i for i in example.input_ids if i >= 50_256])
        == "<s>[INST][/INST][ANS]</s>"
    )
    assert decode(list(compress(example.input_ids, example.loss_mask))) == r"<\/s>é</s>"


def test_loss_mask_covers_exactly_the_assistant_turns(spark, typical_dir, decode):
    turns_by_conv = defaultdict(list)
    for row in sorted(
        read_rows(typical_dir, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conv[row["conv_id"]].append((row["role"], row["text"]))
    examples = format_conversations(read_conversations(spark, typical_dir)).collect()
    assert {
        row.conv_id: TEMPLATE.parse(decode(row.input_ids)) for row in examples
    } == turns_by_conv
    for row in examples:
        assistant_text = "".join(
            text for role, text in turns_by_conv[row.conv_id] if role == "assistant"
        )
        assert (
            TEMPLATE.unescape(decode(list(compress(row.input_ids, row.loss_mask))))
            == assistant_text
        )


def test_handles_nulls_ties_and_duplicates_with_and_without_splitting(spark, decode):
    ordered_turns = [
        (0, None, "x"),
        (0, "assistant", None),
        (0, "tool", "a"),
        (0, "tool", "b"),
    ]
    ordered_turns += [
        (5, "user", "again"),
        (5, "user", "again"),
        (None, "assistant", "😀 end"),
    ]
    rows = [(None, *turn) for turn in reversed(ordered_turns)]
    (unsplit,) = formatted(spark, rows)
    assert TEMPLATE.parse(unsplit.text) == [
        (role or "", text or "") for _, role, text in ordered_turns
    ]
    texts = [decode(unsplit.input_ids[start:end]) for start, end in unsplit.turn_tokens]
    assert texts == [text or "" for _, _, text in ordered_turns]
    parts = [row for row in formatted(spark, [*rows, (1, 0, "user", "")], part_turns=3)]
    parts = [row for row in parts if row.conv_id is None]
    assert [(row.part, row.parts) for row in parts] == [(0, 3), (1, 3), (2, 3)]
    for column in ("input_ids", "loss_mask"):
        assert [value for row in parts for value in row[column]] == unsplit[column]


def test_handles_very_long_turn(spark, decode):
    text = "a" * 300_000 + " " * 1_100_000 + "b"
    (example,) = formatted(spark, [(1, 0, "assistant", text)])
    assert decode(list(compress(example.input_ids, example.loss_mask))) == text


def test_handles_empty_input(spark):
    assert formatted(spark, []) == []
