"""Tests for reducing chat event logs to final messages and rendering them reversibly. All chat turns are synthetic."""

import random

import pytest

from riskmart.llm.chat_format import (
    TURN_END,
    TURN_START,
    events_from_turns,
    format_chats,
    parse_turns,
    unescape,
)
from riskmart.llm.storage import store
from riskmart.sources.workspace import create_small_df
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def trained_texts(part) -> list[str]:
    return [unescape(part.text[span.start : span.end]) for span in part.loss_spans]


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 1, "message", "user", "What is 2+3?"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Five"),
        (1, 0, 4, "edit", None, "What is 2+2?"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Fo"),
        (1, 1, 6, "delta", None, "Fo"),
        (1, 1, 7, "delta", None, "ur"),
        (1, 1, 8, "rating", None, "good"),
        (1, 2, 9, "message", "user", "Sent by mistake"),
        (1, 2, 10, "delete", None, None),
        (1, 3, 11, None, "user", "Of no kind"),
    ]
    random.Random(0).shuffle(events)

    (chat,) = format_chats(create_small_df(spark, events, EVENTS_SCHEMA)).collect()

    assert (
        chat.text == "<turn>user\nWhat is 2+2?</turn>\n<turn>assistant\nFour</turn>\n"
    )
    assert (chat.n_turns, trained_texts(chat)) == (2, ["Four"])


def test_long_adversarial_log_splits_into_parts_matching_sequential_replay(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "<",
        TURN_START,
        TURN_END,
        "<\\/turn>",
        "\n",
        "assistant\n",
        "𝔘",
        "x",
        f"{TURN_END}\n",
    ]
    roles = {
        turn: rng.choice(["user", "assistant", f"odd\n{TURN_END}\\"])
        for turn in range(-20, 60)
    }
    events, final_texts = [], {}
    for seq in range(600):
        turn, text = rng.choice(list(roles)), "".join(rng.choices(fragments, k=3))
        kind = (
            rng.choice(["delta", "delta", "edit", "regenerate"])
            if turn in final_texts
            else "message"
        )
        final_texts[turn] = (final_texts[turn] if kind == "delta" else "") + text
        events.append((7, turn, seq, kind, roles[turn], text))

    parts = (
        format_chats(create_small_df(spark, events, EVENTS_SCHEMA), turns_per_part=8)
        .orderBy("part")
        .collect()
    )

    full_text = "".join(part.text for part in parts)
    expected = [(roles[turn], final_texts[turn]) for turn in sorted(final_texts)]
    assert len(parts) > 8 and parse_turns(full_text) == expected
    assert full_text.count(TURN_START) == full_text.count(TURN_END) == len(expected)
    assert sum(map(trained_texts, parts), []) == [
        text for role, text in expected if role == "assistant"
    ]


def test_skewed_turns_split_into_sections_without_losing_events(spark, as_if_large):
    events = [(None, 2, None, "message", "user", "again")] * 25 + [
        (1, 0, 0, "message", "user", "alone")
    ]
    for n in range(60):
        message_event = (None, n // 30, 3 * n, "message", "assistant", "draft")
        events += [
            message_event,
            message_event,
            (None, n // 30, 3 * n + 1, "regenerate", None, "answer "),
        ]
        events += [(None, n // 30, 3 * n + 2, "delta", None, str(n))]
    random.Random(2).shuffle(events)

    sections_df = format_chats(
        create_small_df(spark, events, EVENTS_SCHEMA), messages_per_section=10
    )
    *skewed_sections, single_section = sections_df.orderBy(
        "conv_id", "part", "section"
    ).collect()

    answers = [f"answer {n}" for n in range(60)]
    full_text = "".join(section.text for section in skewed_sections)
    assert [section.n_turns for section in skewed_sections] == [10] * 8 + [5]
    assert (
        parse_turns(full_text)
        == [("assistant", answer) for answer in answers] + [("user", "again")] * 25
    )
    assert sum(map(trained_texts, skewed_sections), []) == answers
    assert (single_section.section, parse_turns(single_section.text)) == (
        0,
        [("user", "alone")],
    )


def test_preserves_all_edge_case_turns(spark):
    rows = [
        (None, 0, "assistant", LONG_TEXT),
        (1, None, "user", "unnumbered"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 2, None, ""),
    ]
    turns_df = with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA))

    parts = {
        part[:2]: part
        for part in format_chats(
            with_conflicting_columns(events_from_turns(turns_df))
        ).collect()
    }

    assert trained_texts(parts[None, 0]) == [LONG_TEXT]
    assert parse_turns(parts[1, 0].text) == [
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("assistant", ""),
        ("", ""),
    ]
    assert parse_turns(parts[1, None].text) == [("user", "unnumbered")]


def test_event_reduction_and_rendering_share_one_shuffle(spark, capsys):
    format_chats(
        store(
            create_small_df(spark, [(1, 0, 1, "message", "user", "hi")], EVENTS_SCHEMA)
        )
    ).explain()

    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_empty_input_and_rejects_invalid_turns_per_part(spark):
    assert format_chats(create_small_df(spark, [], EVENTS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        format_chats(create_small_df(spark, [], EVENTS_SCHEMA), turns_per_part=0)
