"""Tests for text splitting and word memoization, compared against plain Python."""

import itertools
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeout.llm.batches import ArrayMemo, split_texts

WORDS = st.text("aé😀", max_size=3) | st.just("long" * 20)


def distinct(*words: str) -> pa.Array:
    return pa.array(words, pa.large_string())


@settings(deadline=None)
@given(st.lists(st.lists(WORDS, unique=True), max_size=6), st.integers(0, 20))
def test_memo_matches_wrapped_function_at_any_capacity(batches, max_entries):
    memo = ArrayMemo(list, pa.list_(pa.string()), max_entries)
    for words in batches:
        assert memo(distinct(*words)).to_pylist() == list(map(list, words))


def test_full_memo_retains_recently_used_words_and_skips_long_words():
    cache_misses, long_word = [], "x" * 41
    memo = ArrayMemo(
        lambda word: cache_misses.append(word) or len(word), pa.int64(), entries=3
    )
    for words in (
        ["the", "a", long_word],
        ["b", "the"],
        ["the", "c"],
        ["a", "the", "c", long_word],
    ):
        memo(distinct(*words))
    assert cache_misses == ["the", "a", long_word, "b", "c", "a", long_word]


@settings(deadline=None)
@given(st.lists(st.text("aé😀 \x00")))
def test_splits_at_requested_positions_and_text_boundaries(texts):
    parts, offsets = split_texts(texts, lambda code_points: code_points[1:] == ord(" "))
    actual = [
        parts[start:end].to_pylist() for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [re.findall(".[^ ]*", text) for text in texts]
