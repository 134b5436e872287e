"""Tests for metrics and ROC curves against MLlib evaluators and hand-computed values."""

import random

import numpy
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from fadeout.ml import metrics
from fadeout.session import create_small_df


def make_scores_df(spark, scores):
    rows = (
        {"model": model, "score": score, "label": label}
        for model, score, label in scores
    )
    return create_small_df(spark, rows, "model string, score double, label double")


def generate_noisy_scores(model: str, digits: int, count: int = 3_000) -> list[tuple]:
    rng = random.Random(digits)
    scores = (rng.random() for _ in range(count))
    return [
        (model, round(score, digits), float(rng.random() < score**2))
        for score in scores
    ]


def test_metrics_match_mllib_evaluators(spark, at_scale):
    scores_df = make_scores_df(spark, generate_noisy_scores("tied", digits=1))
    actual = metrics.evaluate(scores_df).first()
    assert metrics.classification_metrics(scores_df).first() == actual[:-1]

    predictions_df = scores_df.withColumn(
        "prediction", (col("score") > 0.5).cast("double")
    )
    for name, evaluator in {
        "f1": MulticlassClassificationEvaluator(metricName="f1"),
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        "weighted_precision": MulticlassClassificationEvaluator(
            metricName="weightedPrecision"
        ),
        "weighted_recall": MulticlassClassificationEvaluator(
            metricName="weightedRecall"
        ),
        "churn_f1": MulticlassClassificationEvaluator(
            metricName="fMeasureByLabel", metricLabel=1
        ),
        "auc": BinaryClassificationEvaluator(rawPredictionCol="prediction"),
        "score_auc": BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0),
    }.items():
        assert actual[name] == pytest.approx(evaluator.evaluate(predictions_df)), name


def test_auc_is_null_for_single_class_labels(spark):
    result = metrics.evaluate(
        make_scores_df(spark, [("m", 0.2, 0.0), ("m", 0.9, 0.0)])
    ).first()
    assert (result.auc, result.score_auc, result.churn_f1, result.accuracy) == (
        None,
        None,
        0,
        0.5,
    )


def test_downsampled_roc_is_subset_of_exact_curve_and_preserves_auc(spark, at_scale):
    scores = [
        row
        for digits in (0, 1, 9)
        for row in generate_noisy_scores(f"m{digits}", digits)
    ]
    scores += [("tiny", 0.1, 0.0), ("tiny", 0.9, 1.0), ("one class", 0.5, 1.0)]
    scores_df = make_scores_df(spark, scores)
    auc_by_model = dict(
        metrics.evaluate(scores_df, ["model"]).select("model", "score_auc").collect()
    )
    exact_curve = set(metrics.roc_curve(scores_df, ["model"]).drop("point").collect())
    downsampled_curve = (
        metrics.short_roc_curve(scores_df, ["model"]).orderBy("point").collect()
    )

    assert {row.model for row in downsampled_curve} == set(auc_by_model) - {"one class"}
    for model in ("m0", "m1", "m9", "tiny"):
        _, points, thresholds, fpr, tpr = zip(
            *(row for row in downsampled_curve if row.model == model)
        )
        assert points == tuple(range(201))
        assert list(thresholds[1:]) == sorted(thresholds[1:], reverse=True)
        assert {(model, *point) for point in zip(thresholds, fpr, tpr)} <= exact_curve
        assert (thresholds[0], fpr[-1], tpr[-1]) == (None, 1, 1)
        assert numpy.trapezoid(tpr, fpr) == pytest.approx(auc_by_model[model], abs=0.01)
