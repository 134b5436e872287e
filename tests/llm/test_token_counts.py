"""Tests that token counts match the encoding lengths from the tokenizers library."""

from collections import Counter

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from fadeout.llm.corpus import resolve_tokenizer_file
from fadeout.llm.queries import COUNTING_TOKENIZER, document_token_counts
from fadeout.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD_BPE = resolve_tokenizer_file(COUNTING_TOKENIZER)


def expected_token_counts(rows, tokenizer_path) -> list[tuple]:
    encode = Tokenizer.from_file(str(tokenizer_path)).encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "file, common",
    [
        (WORD_BPE, 0),
        (WORD_BPE, 30),
        (resolve_tokenizer_file("byte_bpe_50k.json"), 1000),
    ],
)
def test_handles_edge_case_long_and_duplicate_rows_at_any_broadcast_size(
    spark, at_scale, file, common
):
    unicode_text = "".join(
        f"A{chr(code_point)} {chr(code_point)}!  " for code_point in range(0x3100)
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(50_000, 1), unicode_text])]
    rows += [(4, "one"), (4, "another"), (None, "x y")]
    counts = count_tokens(
        with_conflicting_columns(corpus(spark, rows)), file, common, spotting_rows=9
    )
    assert Counter(collect_sorted_rows(counts)) == Counter(
        expected_token_counts(rows, file)
    )


@pytest.mark.parametrize("text", [None, " ", "<|endoftext|>"])
def test_handles_input_without_pretokens(spark, text):
    rows = [(1, text), (2, text)]
    assert collect_sorted_rows(
        count_tokens(corpus(spark, rows), WORD_BPE)
    ) == expected_token_counts(rows, WORD_BPE)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(corpus(spark, []), WORD_BPE).collect() == []


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    tokenizer.save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(corpus(spark, []), tmp_path / "whole.json")


def test_query_matches_reference_token_counts(spark, sample_dir):
    expected = expected_token_counts(
        sorted(load_sample_texts(spark, sample_dir).items()), WORD_BPE
    )
    result = document_token_counts(spark, sample_dir)
    assert collect_sorted_rows(result) == [(*row, row[-1] > 2048) for row in expected]
