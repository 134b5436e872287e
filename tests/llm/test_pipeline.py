"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fadeout.llm.corpus import resolve_tokenizer_file
from fadeout.llm.queries import SENTENCEPIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)


def dataset(spark, folder, rows, trusted: int):
    docs = corpus(spark, rows).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.range(trusted).selectExpr("id AS doc_id", "1 AS quality")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_tokenized_output_excludes_low_quality_docs_duplicates_and_pii(spark, tmp_path):
    texts = {doc_id: generate_text(200, doc_id) for doc_id in range(200)}
    texts[0] += "Write to kim [at] example [dot] org"
    duplicates = {
        doc_id + 1000: texts[doc_id].replace(" ", "  ") for doc_id in range(20)
    }
    low_quality = {
        doc_id: generate_text(200, doc_id).upper().replace(" ", "!! ")
        for doc_id in range(2000, 2040)
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (texts | duplicates | low_quality).items()
    ]
    dataset(spark, tmp_path, rows, trusted=120)

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(SENTENCEPIECE_MODEL))
    ).decode
    texts[0] = generate_text(200, 0) + "Write to [EMAIL]"
    assert all(decode(row.ids) == texts[row.doc_id] for row in result)
    # With mixture weights of 5:2, source a is sampled for two epochs, leaving one epoch for b.
    assert Counter(row.source for row in result) == {
        "a": 200,
        "b": pytest.approx(100, abs=1),
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, 1)]),
        (4, "one"),
        (None, "no id", "a"),
    ]
    docs = with_conflicting_columns(dataset(spark, tmp_path, rows, trusted=20))
    result = stage(spark, docs, str(tmp_path))
    assert result.collect()
    assert name == "encoding" or result.dtypes == docs.dtypes


def test_failed_run_resumes_and_new_dataset_runs_from_scratch(
    spark, tmp_path, monkeypatch
):
    calls = []

    def passthrough(spark, docs, folder):
        calls.append("keep")
        return docs

    def fail_once(spark, docs, folder):
        calls.append("fail_once")
        return docs.filter("raise_error('lost') IS NULL") if len(calls) == 2 else docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", passthrough), ("second", fail_once)]
    )
    old_dir, new_dir, output_dir = (
        str(tmp_path / name) for name in ("old", "new", "output")
    )
    dataset(spark, old_dir, [(1, "old")], trusted=0)
    dataset(spark, new_dir, [(2, "new")], trusted=0)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, old_dir, output_dir)
    assert [
        row.text for row in corpus_pipeline.run(spark, old_dir, output_dir).collect()
    ] == ["old"]
    assert calls == ["keep", "fail_once", "fail_once"]
    assert [
        row.text for row in corpus_pipeline.run(spark, new_dir, output_dir).collect()
    ] == ["new"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    dataset(spark, tmp_path, [], trusted=0)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
