"""Tests that the prefix-table encoder and the decoder match the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fadeout.llm.corpus import resolve_tokenizer_file
from fadeout.llm.queries import SENTENCEPIECE_MODEL, piece_round_trip
from fadeout.llm.sentence_pieces import _model, decode_ids, encode_texts
from fadeout.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

MODEL_PATH = resolve_tokenizer_file(SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
PIECES = st.integers(0, REFERENCE_TOKENIZER.get_piece_size() - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)


@pytest.fixture(scope="module")
def table():
    return _model(MODEL_PATH.read_bytes())


@settings(max_examples=1500, deadline=None)
@given(st.lists(PIECES | st.text() | st.text("ab .-=\r\n", max_size=60)).map("".join))
def test_encoding_and_decoding_match_reference_tokenizer(table, text):
    ids = table.encode(pa.array([text]))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text, add_eos=True)]
    assert table.decode(ids).to_pylist() == REFERENCE_TOKENIZER.decode(ids.to_pylist())


@given(st.lists(st.text("the ré日", max_size=6), max_size=8))
def test_tokens_do_not_cross_text_boundaries_in_a_batch(table, texts):
    expected = [REFERENCE_TOKENIZER.encode(text, add_eos=True) for text in texts]
    assert table.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(400_000, 1), "ab" * 50_000]),
        (4, "one"),
        (None, "x"),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(corpus(spark, rows)), MODEL_PATH, round_trip=True
    )
    results = encoded_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "", add_eos=True)
        assert (row.decoded, row.size) == (REFERENCE_TOKENIZER.decode(row.ids), "x")


def test_decoding_random_ids_matches_reference_tokenizer(spark):
    rng = random.Random(5)
    candidate_ids = [*range(3), *range(259), 259, 264, 28705, 30575] + [
        0,
        1,
        2,
        264,
        28705,
    ] * 20
    sequences = [rng.choices(candidate_ids, k=rng.randrange(1, 9)) for _ in range(2000)]
    df = create_small_df(spark, ({"ids": ids} for ids in sequences), "ids array<int>")
    assert [
        row.decoded for row in decode_ids(df, MODEL_PATH).collect()
    ] == REFERENCE_TOKENIZER.decode(sequences)


def test_decodes_null_empty_and_out_of_vocabulary_ids(spark):
    sequences = [None, [], [264, None], [-1], [99_999]]
    df = create_small_df(spark, ({"ids": ids} for ids in sequences), "ids array<long>")
    assert [row.decoded for row in decode_ids(df, MODEL_PATH).collect()] == [
        "",
        "",
        "a",
        " ⁇ ",
        " ⁇ ",
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_texts(corpus(spark, []), MODEL_PATH).collect() == []


def test_query_matches_reference_digests_with_a_single_python_udf(spark, sample_dir):
    texts = load_sample_texts(spark, sample_dir)
    result = piece_round_trip(spark, sample_dir)
    assert get_physical_plan(result).count("in_slices(") == 1
    for doc_id, n_tokens, *digests in result.collect():
        ids = REFERENCE_TOKENIZER.encode(texts.pop(doc_id), add_eos=True)
        outputs = " ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        assert n_tokens == len(ids)
        assert digests == [
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        ]
    assert not texts
