"""Evaluation of stored churn scores against the cancellations in the log."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.ml import metrics
from fadeout.sources.dataset import Dataset

_MODEL_KEYS = ["model_name"]


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, F1 and ROC AUCs."""
    return metrics.evaluate(_load_labelled_scores(spark, data_dir), _MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model."""
    return metrics.roc_curve(_load_labelled_scores(spark, data_dir), _MODEL_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 201-point ROC curve per model, small enough to plot regardless of user count."""
    return metrics.short_roc_curve(_load_labelled_scores(spark, data_dir), _MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model."""
    return metrics.pr_curve(_load_labelled_scores(spark, data_dir), _MODEL_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest churn-class F1 for each model."""
    return metrics.best_f1_threshold(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed churn rates in ten equal-width score bins."""
    return metrics.calibration(_load_labelled_scores(spark, data_dir), _MODEL_KEYS)


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains by score decile, for sizing a retention campaign."""
    dataset = Dataset(spark, data_dir)
    user_scores = metrics.max_score_per_user(dataset.read("legacy_scores"), _MODEL_KEYS)
    return metrics.cumulative_gains(
        metrics.label_scores(user_scores, dataset.clean_log()), _MODEL_KEYS
    )


def top_users_at_risk(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the highest-scoring retained users per model and level, for the retention team."""
    dataset = Dataset(spark, data_dir)
    return metrics.users_at_risk(
        dataset.read("legacy_scores"), dataset.clean_log(), _MODEL_KEYS, count
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return metrics.label_scores(dataset.read("legacy_scores"), dataset.clean_log())
