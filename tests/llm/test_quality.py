"""Tests for the text quality classifier, trained on positive and unlabelled examples only."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fadeout.llm.corpus import read_dataset_table
from fadeout.llm.quality import build_quality_examples, train_quality_model
from fadeout.llm.queries import is_held_out, quality_scores
from fadeout.llm.text_signals import SIGNALS, text_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

GOOD_DOC_COUNT = 450
# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 50,
)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [generate_text(40 + i % 200, i) for i in range(600)]
    corrupted_texts = [
        TEXT_CORRUPTIONS[i % 3](text) for i, text in enumerate(texts[GOOD_DOC_COUNT:])
    ]
    return with_conflicting_columns(
        corpus(spark, enumerate(texts[:GOOD_DOC_COUNT] + corrupted_texts))
    )


@pytest.fixture(scope="module")
def examples(docs):
    return build_quality_examples(
        docs, docs.filter(f"doc_id < {GOOD_DOC_COUNT} AND doc_id % 3 = 0")
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(examples)


def test_text_signals_match_hand_computed_values(spark):
    df = corpus(spark, [(1, "go go go go STOP!! | 42 Fine.")])
    ((values,),) = df.select(text_signals(col("text"))).collect()
    signal_counts = dict(zip(SIGNALS, (round(value * 8) for value in values)))
    assert signal_counts == {
        "plain": 5,
        "shouted": 1,
        "only_marks": 1,
        "numeric": 1,
        "symbolic": 1,
        "emphatic": 1,
        "overlong": 0,
        "stuttered": 3,
        "commonest_word": 3,
        "repeated_triples": 1,
    }


def test_estimates_class_prior_and_accepts_exactly_the_good_documents(docs, model):
    assert model.prior == pytest.approx(0.75, abs=0.02)
    accepted_df = model.accepted(docs)
    assert accepted_df.schema == docs.schema
    assert sorted(accepted_df.collect()) == sorted(
        docs.filter(col("doc_id") < GOOD_DOC_COUNT).collect()
    )
    assert get_physical_plan(model.accepted(docs)).count("in_slices(") == 1


def test_weights_minimise_non_negative_pu_risk(examples, model):
    rows = examples.collect()
    signals = np.array([[*row.signals, 1] for row in rows])
    is_trusted = np.array([row.trusted for row in rows])

    def risk(weights):
        negative_loss, positive_loss = (
            np.logaddexp(0, sign * signals @ weights) for sign in (1, -1)
        )
        negative_risk = max(
            0, negative_loss.mean() - model.prior * negative_loss[is_trusted].mean()
        )
        return (
            model.prior * positive_loss[is_trusted].mean()
            + negative_risk
            + 1e-5 * weights @ weights / 2
        )

    fitted = np.array([*model.weights, model.bias])
    directions = np.random.default_rng(0).normal(size=(500, len(fitted)))
    assert (
        risk(fitted)
        < min(
            risk(fitted + direction * step)
            for direction in directions
            for step in (0.05, 1)
        )
        + 1e-4
    )


def test_scores_all_edge_case_long_and_duplicate_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(400_000, 1)]),
        (4, "one"),
        (None, "x"),
    ]
    edge_case_df = corpus(spark, rows)
    examples = build_quality_examples(edge_case_df, edge_case_df)
    scored_rows = examples.select(
        "doc_id", "trusted", model.score(col("signals"))
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= score <= 1 and is_trusted == (doc_id is not None)
        for doc_id, is_trusted, score in scored_rows
    )
    scores = {doc_id: score for doc_id, _, score in scored_rows}
    assert scores[0] == scores[1] and scores[len(EDGE_CASE_TEXTS)] > 0.5


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (2, None)]])
def test_accepts_all_documents_when_trained_without_positives(spark, rows):
    docs = corpus(spark, rows)
    model = train_quality_model(build_quality_examples(docs, corpus(spark, [])))
    assert model.accepted(docs).count() == len(rows)


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_dataset_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    holdout_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in holdout_rows if row.quality == label]
            )
            > 0.9
        )

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_dataset_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)
