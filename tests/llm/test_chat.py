"""Tests for deduplicating snapshots into maximal conversations. All chat turns are synthetic."""

import random

import pytest

from fadeout.llm.chat import ChatTemplate, format_conversations
from fadeout.llm.corpus import read_dataset_table
from fadeout.llm.queries import formatted_chats
from fadeout.session import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def messages(spark, rows):
    records = (dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows)
    return create_small_df(
        spark, records, "conv_id long, turn long, role string, text string"
    )


def brute_force_deduplicate(rows, turns_per_part):
    conversations = {}
    for conv_id, _, role, text in sorted(set(rows)):
        conversations.setdefault(conv_id, []).append(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    for conv_id, turns in conversations.items():
        prefix_matches = {
            other_id: other_turns
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        }
        if conv_id == min(prefix_matches) and all(
            other_turns == turns for other_turns in prefix_matches.values()
        ):
            for part, start in enumerate(range(0, len(turns), turns_per_part)):
                part_turns = turns[start : start + turns_per_part]
                yield conv_id, part, len(part_turns), len(prefix_matches), "".join(
                    part_turns
                )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_snapshot_deduplication_matches_brute_force(spark, at_scale, turns_per_part):
    rng = random.Random(2)
    rows = [
        (
            conv_id,
            turn * (1 + conv_id % 3),
            ("user", "assistant")[turn % 2],
            rng.choice("aaab"),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 7))
    ]
    messages_df = with_conflicting_columns(messages(spark, rows + rows[::5]))
    result = format_conversations(messages_df, turns_per_part=turns_per_part).drop(
        "trained_spans"
    )
    assert collect_sorted_rows(result) == list(
        brute_force_deduplicate(rows, turns_per_part)
    )


def test_text_and_trained_spans_handle_nulls_ties_and_long_texts(spark):
    long_text = "é😀" * 200_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "a"),
        (None, 0, "user", ""),
        (2, 0, "ab", "c"),
        (3, 0, "a", "bc"),
    ]
    result = format_conversations(
        messages(spark, rows), ChatTemplate("[", "]", ";")
    ).collect()
    assert {row.conv_id: row.text for row in result} == {
        1: f"[unknown];[assistant]a;[user]b;[assistant]{long_text};",
        2: "[ab]c;",
        3: "[a]bc;",
        None: "[user];",
    }
    span_texts = [
        row.text[start:end] for row in result for start, end in row.trained_spans
    ]
    assert span_texts == ["a;", f"{long_text};"]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(messages(spark, [])).collect() == []


def test_formatted_chats_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = formatted_chats(spark, sample_dir)
    assert "LeftAnti" in get_physical_plan(result)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    rows = collect_sorted_rows(read_dataset_table(spark, sample_dir, "conversations"))
    assert collect_sorted_rows(result.drop("trained_spans")) == list(
        brute_force_deduplicate(rows, 1024)
    )
