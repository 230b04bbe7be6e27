"""Tests for chat transcript formatting. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectframe.llm.chat import ChatTemplate, digest_transcripts, format_conversations
from effectframe.storage.scratch import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns
from tests.llm.plain import sha256

TEMPLATE = ChatTemplate()


def create_events_df(spark, events):
    return create_local_df(
        spark,
        events,
        "conv_id long, turn long, message_id long, seq long, kind string, role string, text string",
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<|>\\[]/s\n", "INST", "end", "turn", "<|end|>", *TEMPLATE.reserved]
        )
    ).map("".join)
)
def test_escape_round_trips_and_leaves_no_reserved_tokens(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text
    assert not any(token in escaped for token in TEMPLATE.reserved)


def test_applies_deltas_edits_regenerations_and_deletes_in_sequence_order(spark):
    events = [
        (0, 0, "start", "user", "Helo"),
        (1, 1, "start", "assistant", None),
        (1, 2, "delta", None, "Wha"),
        (0, 3, "edit", None, "Hello"),
        (1, 4, "regenerate", None, ""),
        (1, 5, "delta", None, "Hi "),
        (1, 5, "delta", None, "Hi "),
        (1, 10, "delta", None, "</s>"),
        (1, None, "delta", None, "!"),
        (1, 11, "typing", None, "..."),
        (1, 12, None, None, "..."),
        (2, 13, "start", "user", "Oops"),
        (2, 14, "delete", None, None),
        (2, 15, "delta", None, "late"),
    ]
    events_df = create_events_df(
        spark, [(1, turn, 0, *rest) for turn, *rest in reversed(events)]
    )
    (transcript,) = format_conversations(
        with_colliding_columns(events_df).repartition(3)
    ).collect()
    assert (
        transcript.text
        == r"<|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi <\/s>!<|end|>"
    )
    assert [transcript.text[start:end] for start, end in transcript.loss_spans] == [
        r"Hi <\/s>!"
    ]


@pytest.mark.parametrize("conv_id", [7, None])
def test_long_edge_case_conversation_is_split_and_round_trips(spark, conv_id):
    roles = ["assistant", "user", None, "assistant", "a<|text|>\n"]
    turns = [
        (roles[i % 5], text)
        for i, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                "<|end|><|turn|>assistant<|text|>\\",
                *map(str, range(300)),
            ]
        )
    ]
    turn_numbers = [*(i // 2 - 9 for i in range(len(turns) - 1)), None]
    events_df = create_events_df(
        spark,
        [
            (conv_id, turn_numbers[i], i, 0, "start", *turn)
            for i, turn in enumerate(turns)
        ],
    )
    transcripts_df = format_conversations(events_df, turns_per_part=16, piece_chars=500)
    pieces = transcripts_df.collect()
    assert (
        len({piece.part for piece in pieces}) > 9
        and max(piece.piece for piece in pieces) > 0
    )

    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    expected = (
        conv_id,
        len(turns),
        sha256(full_text),
        len(loss_text),
        sha256(loss_text),
        sum(len(piece.text) for piece in pieces),
    )
    assert_rows_equal(digest_transcripts(transcripts_df), [expected])


def test_only_unsplit_conversations_are_flagged_whole_and_each_has_one_digest(spark):
    conversations = {
        1: {0: "short", 1: "too"},
        2: {0: "goes", 4: "on"},
        3: {9: "starts late"},
        4: {0: "x" * 200, 1: "second piece"},
        5: {-4: "early", 0: "start"},
        None: {0: "ends in", None: "a null turn"},
    }
    events = [
        (conv_id, turn, 0, 0, "start", "assistant", text)
        for conv_id, turns in conversations.items()
        for turn, text in turns.items()
    ]
    transcripts_df = format_conversations(
        create_events_df(spark, events), turns_per_part=4, piece_chars=200
    )
    assert_rows_equal(transcripts_df.filter("whole").select("conv_id"), [(1,)])
    expected = [
        (conv_id, len(turns), sha256("".join(turns.values())))
        for conv_id, turns in conversations.items()
    ]
    assert_rows_equal(
        digest_transcripts(transcripts_df).select("conv_id", "n_turns", "loss_sha256"),
        expected,
    )


def test_handles_empty_input_and_rejects_unsafe_template(spark):
    assert digest_transcripts(
        format_conversations(create_events_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(divider="\n")
