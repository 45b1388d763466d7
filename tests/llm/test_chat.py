"""Test that turns are located in the output of any chat template. All conversations here are synthetic."""

import hashlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import chat_markup, jobs
from ledgerloom.llm.chat import (
    format_conversations,
    locate_turns,
    digest_formatted_conversations,
)
from tests.llm.support import assert_rows_equal
from tests.support import as_tuples, make_df

TURNS = [
    ("system", "Be brief."),
    ("user", " a "),
    ("assistant", "<think>hm</think>z"),
    ("user", ""),
    ("assistant", "user"),
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<|im_end|>\n", "<|im_start|>", "<", "|", "\\", "\n", "n", "😀"]),
    max_size=6,
).map("".join)


def conversations(spark, rows):
    df = make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return df.selectExpr(
        "*", "1 AS segment", "2 AS position", "'x' AS input", "3 AS count"
    ).repartition(3)


def compute_expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        turns = [row[2:] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest, len(
            chat_markup.render(turns)
        )


def extract_turn_texts(template):
    formatted, spans, rewrites_history = locate_turns(template, TURNS)
    assert (
        formatted
        == template(TURNS)
        == "".join(formatted[span.start : span.stop] for span in spans)
    )
    return [
        formatted[span.text_start : span.text_stop] for span in spans
    ], rewrites_history


@settings(deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    formatted, spans, rewrites_history = locate_turns(chat_markup.render, turns)
    assert (
        chat_markup.parse(formatted) == turns
        and formatted.count("<|") == 2 * len(turns)
        and not rewrites_history
    )
    assert [
        chat_markup.unescape(formatted[span.text_start : span.text_stop])
        for span in spans
    ] == [text for _, text in turns]


def test_locates_turns_when_template_adds_preamble_and_strips_whitespace():
    def template(turns):
        return "<s>" + "".join(
            f"[{role.upper()}] {text.strip()} </s>" for role, text in turns
        )

    assert extract_turn_texts(template) == ([text.strip() for _, text in TURNS], False)


def test_detects_history_rewrite_when_template_drops_earlier_reasoning():
    def template(turns):
        history = [(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, *turns[-1:]])

    assert extract_turn_texts(template) == (["Be brief.", " a ", "z", "", "user"], True)


def test_locates_turns_when_template_omits_role_and_appends_eos():
    def template(turns):
        return (
            "".join(f"{role}: {text}\n" for role, text in turns if role != "system")
            + "<eos>"
        )

    assert extract_turn_texts(template) == (
        ["", *(text for _, text in TURNS[1:])],
        True,
    )


@pytest.mark.parametrize("segment_turns", [64, 4])
def test_round_trip_with_edge_case_rows(spark, segment_turns):
    rows = [
        (
            1,
            1000 * turn - 5000,
            ("user", "assistant")[turn % 2],
            f"turn {turn} <|im_end|>\\",
        )
        for turn in range(131)
    ]
    rows += [
        (2, 0, "user", None),
        (2, 1, None, "a"),
        (2, None, "assistant", "é😀" * 200_000),
        (3, None, None, None),
    ]
    rows += [(None, 0, "assistant", "same")] * 7 + [
        (None, 0, "assistant", "other"),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
    ]
    formatted_df = format_conversations(
        conversations(spark, rows), segment_turns=segment_turns
    )
    assert_rows_equal(
        digest_formatted_conversations(formatted_df), compute_expected_digests(rows)
    )
    segments = as_tuples(
        formatted_df.filter("conv_id = 1").select("segment", "formatted")
    )
    assert len(segments) == -(-131 // segment_turns)
    assert "".join(text for _, text in sorted(segments)) == chat_markup.render(
        [row[2:] for row in rows[:131]]
    )


def test_history_rewrite_is_flagged_in_output(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "alone")]
    formatted_df = format_conversations(
        conversations(spark, rows),
        lambda turns: "/".join(text for _, text in turns) + "$",
        ["bot"],
    )
    actual_df = formatted_df.selectExpr(
        "formatted", "rewrites_history", "filter(turns, turn -> turn.loss).text_start"
    )
    assert_rows_equal(actual_df, [("hi/yes$", True, [3]), ("alone$", False, [])])


def marking_the_end(turns):
    return "".join(f"{role}: {text}\n" for role, text in turns) + "<eos>"


def dropping_earlier_reasoning(turns):
    history = [(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]]
    return "".join(f"{role}: {text}\n" for role, text in [*history, *turns[-1:]])


@pytest.mark.parametrize(
    ("template", "kept", "plain_segments"),
    [(marking_the_end, "<think>hm</think>", 1), (dropping_earlier_reasoning, "", 3)],
)
def test_long_conversation_is_not_split_when_history_is_rewritten(
    spark, template, kept, plain_segments
):
    # Synthetic turns. Only the last turn of the first segment contains reasoning.
    plain_turns = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(131)
    ]
    reasoning_turns = [
        *plain_turns[:63],
        ("assistant", "<think>hm</think>turn 63"),
        *plain_turns[64:],
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in ((None, reasoning_turns), (1, plain_turns))
        for index, turn in enumerate(turns)
    ]
    actual = (
        format_conversations(conversations(spark, rows), template, stateless=True)
        .orderBy("segment")
        .collect()
    )
    reasoning_rows, plain_rows = (
        [row for row in actual if row.conv_id == conv_id] for conv_id in (None, 1)
    )
    assert "".join(row.formatted for row in reasoning_rows) == template(reasoning_turns)
    assert [
        (row.segment, row.is_split, row.rewrites_history) for row in reasoning_rows
    ] == [(0, False, True)]
    loss_texts = [
        reasoning_rows[0].formatted[turn.text_start : turn.text_stop]
        for turn in reasoning_rows[0].turns
        if turn.loss
    ]
    assert loss_texts == [
        kept + text if text == "turn 63" else text for _, text in plain_turns[1::2]
    ]
    assert len(plain_rows) == plain_segments and "".join(
        row.formatted for row in plain_rows
    ) == template(plain_turns)


def numbering(turns):
    return "".join(
        f"[{index}] {role}: {text}\n" for index, (role, text) in enumerate(turns)
    )


def shortening_the_distant_past(turns):
    return "".join(
        f"{role}: {text[:2] if len(turns) - index > 80 else text}\n"
        for index, (role, text) in enumerate(turns)
    )


def checking_alternation(turns):
    dialogue = turns[1:] if turns[0][0] == "system" else turns
    if any(
        role != ("user", "assistant")[index % 2]
        for index, (role, _) in enumerate(dialogue)
    ):
        raise ValueError("roles must alternate")
    return "".join(f"{role}: {text}\n" for role, text in turns)


@pytest.mark.parametrize(
    "template",
    [numbering, shortening_the_distant_past, checking_alternation, marking_the_end],
)
def test_template_receives_full_history_unless_declared_stateless(spark, template):
    turns = [
        ("system", "Be brief."),
        *((("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(199)),
    ]
    turn_counts = {1: 1, 2: 64, 3: 65, None: 200}
    rows = [
        (conv_id, index, *turn)
        for conv_id, count in turn_counts.items()
        for index, turn in enumerate(turns[:count])
    ]
    actual = format_conversations(conversations(spark, rows), template).collect()
    assert len(actual) == len(turn_counts)
    for row in actual:
        conv_turns = turns[: turn_counts[row.conv_id]]
        rewrites_history = len(conv_turns) > {
            marking_the_end: 1,
            shortening_the_distant_past: 80,
        }.get(template, len(turns))
        assert (row.formatted, row.rewrites_history) == (
            template(conv_turns),
            rewrites_history,
        )
        assert [turn[2:] for turn in row.turns] == locate_turns(template, conv_turns)[1]


def test_job_round_trips_every_conversation(spark, sample_dir):
    rows = as_tuples(
        pq.read_table(
            f"{sample_dir}/conversations.parquet",
            columns=["conv_id", "turn", "role", "text"],
        )
    )
    assert_rows_equal(
        jobs.chat_round_trip(spark, sample_dir), compute_expected_digests(rows)
    )


def test_empty_table(spark):
    assert (
        digest_formatted_conversations(
            format_conversations(conversations(spark, []))
        ).count()
        == 0
    )
