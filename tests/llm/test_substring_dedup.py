"""Tests that rolling-hash substring deduplication matches a brute-force word comparison."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from fadeout.llm.queries import repeated_passages
from fadeout.llm.queries_sql import REPEATED_PASSAGES
from fadeout.llm.substring_dedup import remove_duplicate_substrings, rolling_hashes
from fadeout.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def brute_force_deduplicate(texts: dict, window: int):
    seen = set()
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        yield doc_id, len(words), len(duplicate_positions), retained_words


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = [2**64 - 1, 5, 2**63, 7, 11]
    expected = [
        (a * 9 + b * 3 + c) % 2**64 for a, b, c in zip(values, values[1:], values[2:])
    ]
    assert rolling_hashes(np.array(values, np.uint64), 3, 3).tolist() == expected


@pytest.mark.parametrize("window, fan_out", [(1, 1000), (6, 1000), (20, 1000), (6, 7)])
def test_deduplication_matches_brute_force(spark, at_scale, window, fan_out):
    rng = random.Random(window)
    passage = generate_text(60, 0)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(60))) for _ in range(100)]
    texts += [
        generate_text(30, seed) + passage + generate_text(seed, seed + 99)
        for seed in range(1, 30)
    ]
    texts_by_id = dict(
        zip(
            rng.sample(range(-(2**61), 2**61), 200), [*texts, *EDGE_CASE_TEXTS, passage]
        )
    )
    docs = with_conflicting_columns(corpus(spark, texts_by_id.items()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        rows = (
            remove_duplicate_substrings(docs, window, 10, fan_out)
            .orderBy("doc_id")
            .collect()
        )
    assert [(*row[:3], split_words(row.text)) for row in rows] == list(
        brute_force_deduplicate(texts_by_id, window)
    )
    assert all(
        a.end < b.start for row in rows for a, b in itertools.pairwise(row.removed)
    )


def test_handles_very_long_texts(spark):
    texts = {
        1: generate_text(400_000, 1),
        2: generate_text(25, 2) + generate_text(200_000, 1),
        3: "again " * 100_000,
    }
    rows = (
        remove_duplicate_substrings(corpus(spark, texts.items()))
        .orderBy("doc_id")
        .collect()
    )
    assert [(*row[:3], split_words(row.text)) for row in rows] == list(
        brute_force_deduplicate(texts, 20)
    )


def test_preserves_whitespace_and_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, " a b c"),
        (1, " a b c"),
        (2, "x\n\ny a\tb c z"),
        (2, "p q r"),
        (None, "a b c"),
    ]
    deduplicated_df = remove_duplicate_substrings(corpus(spark, rows), window=3)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_removed") == [
        (1, " a b c", 0),
        (1, " a b c", 0),
        (2, "p q ", 1),
        (2, "x\n\ny z", 3),
        (None, "a b c", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_input_is_shorter_than_window(spark, rows):
    assert collect_sorted_rows(
        remove_duplicate_substrings(corpus(spark, rows)), "n_removed"
    ) == [(0,)] * len(rows)


def test_query_returns_digest_of_retained_words(spark, sample_dir):
    expected = [
        (*counts, hashlib.sha256(" ".join(retained_words).encode()).hexdigest())
        for *counts, retained_words in brute_force_deduplicate(
            load_sample_texts(spark, sample_dir), 20
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == expected


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        repeated_passages(spark, sample_dir), run_sql(sample_dir, REPEATED_PASSAGES)
    )


def test_digest_normalizes_whitespace(spark, tmp_path):
    corpus(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = [
        row[-1] for row in collect_sorted_rows(repeated_passages(spark, str(tmp_path)))
    ]
    normalized_texts = (
        " ".join(split_words(text)).encode() for text in EDGE_CASE_TEXTS
    )
    assert digests == [hashlib.sha256(text).hexdigest() for text in normalized_texts]
