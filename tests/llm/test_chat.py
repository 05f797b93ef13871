"""Tests for chat formatting, validation and parsing. All conversations are synthetic."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from monthloom.llm import chat, queries
from monthloom.llm.chat import INSTRUCT, RoleFormat
from monthloom.session import create_literal_df
from tests.llm.support import find_in_plan


def make_turns_df(spark, rows):
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "1 AS part", "2 AS segments", "3 AS place", "4 AS range"
    )


def format_and_collect(spark, rows, template=INSTRUCT, turns_per_part=256):
    merged_df = chat.merge_parts(
        chat.format_parts(make_turns_df(spark, rows), template, turns_per_part)
    )
    parsed_df = merged_df.withColumns(
        {
            "turns": chat.parse_turns(F.col("text"), template),
            "learnt": chat.extract_trainable_text(F.col("segments"), template),
        }
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_template_controls_markers_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 1, "user", "[INST] a&b"),
        (1, 0, "system", "Terse"),
    ]
    conversation = format_and_collect(spark, rows)[1]
    assert conversation.text == (
        "<s><<SYS>>\nTerse\n<</SYS>>\n[INST] &#91;INST] a&b [/INST][ANSWER] Hi &#60;/s></s>"
    )
    assert (
        conversation.learnt == "Hi </s>"
        and conversation.valid
        and conversation.complete
    )

    eos_loss_roles = {
        **INSTRUCT.roles,
        "assistant": RoleFormat("[ANSWER] ", "</s>", True, True),
    }
    segments = format_and_collect(spark, rows, replace(INSTRUCT, roles=eos_loss_roles))[
        1
    ].segments
    assert [segment.text for segment in segments if segment.loss] == [
        "Hi &#60;/s>",
        "</s>",
    ]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_state_machine_flags_invalid_role_transitions(spark, turns_per_part):
    names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "-": None,
    }
    cases = {
        "suattaua": ([], True),
        "uau": ([], False),
        "aua": ([0], True),
        "uaaus": ([2, 4], False),
        "uxa": ([1, 2], True),
        "u-ua": ([1, 2], True),
    }
    rows = [
        (n, turn, names[r], "x")
        for n, roles in enumerate(cases)
        for turn, r in enumerate(roles)
    ]
    results = format_and_collect(spark, rows, turns_per_part=turns_per_part)
    assert [(results[n].bad_turns, results[n].complete) for n in range(len(cases))] == [
        *cases.values()
    ]


def test_adversarial_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.control_strings,
        "&#",
        "&#60;",
        "&#38;",
        "&",
        "<",
        "[",
        "s>",
        " ",
        "\n",
        "é😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = [*INSTRUCT.roles, "odd [SAYS] role"]
    rows = [
        (n, turn, rng.choice(roles), make_adversarial_text())
        for n in range(150)
        for turn in range(7)
    ]
    results = format_and_collect(spark, rng.sample(rows, len(rows)), turns_per_part=3)
    for conv_id, row in results.items():
        expected_turns = [(role, text) for n, _, role, text in rows if n == conv_id]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.learnt == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
    assert len(results) == 150


def test_null_and_duplicate_turns_are_ordered_deterministically(spark, long_text):
    results = format_and_collect(
        spark,
        [
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
            (1, -300, None, None),
            (None, 0, "assistant", long_text),
            (None, 999, "assistant", None),
        ],
    )
    assert [tuple(turn) for turn in results[1].turns] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert results[None].learnt == long_text and len(results[None].turns) == 2
    assert format_and_collect(spark, []) == {}


def test_skewed_turn_numbers_are_split_into_small_parts(spark):
    rows = [
        (None, 0, "system", "first"),
        (None, 2, "assistant", "after"),
        *[(None, 1, "user", "again")] * 300,
        *((None, None, "tool", str(n)) for n in range(300)),
    ]
    parts = chat.format_parts(make_turns_df(spark, rows), turns_per_part=8).collect()
    assert max(len(part.segments) // 3 for part in parts) <= 5 * 8

    conversation = format_and_collect(spark, rows[::-1], turns_per_part=8)[None]
    assert Counter(map(tuple, conversation.turns)) == Counter(row[2:] for row in rows)
    assert (
        conversation.bad_turns == list(range(2, 301))
        and conversation.turns[301].text == "after"
    )
    sorted_parts = sorted(parts, key=lambda part: part.part)
    assert conversation.segments == [
        segment for part in sorted_parts for segment in part.segments
    ]


def test_template_rejects_forgeable_marker():
    with pytest.raises(ValueError, match="forge"):
        replace(INSTRUCT, roles={"user": RoleFormat("User: ", "\n")})


def test_sample_conversations_are_valid_and_plan_has_no_python_udfs(spark, corpus_dir):
    digests_df = queries.compute_chat_digests(
        queries.read_table(spark, corpus_dir, "conversations")
    )
    assert not find_in_plan(digests_df, "Python|Pandas|Arrow")
    assert [row.valid for row in digests_df.collect()] == [True] * 100
