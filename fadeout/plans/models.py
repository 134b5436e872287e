"""Train, tune, explain and apply churn models on the activity log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fadeout.jobs.flow import run_churn_flow
from fadeout.jobs.retraining import run_retraining_job
from fadeout.jobs.scoring import forecast_churn, run_scoring_job
from fadeout.jobs.training import run_training_job
from fadeout.ml import explanation, metrics, selection, splits
from fadeout.ml.models import load_model, save_model, score, train_model
from fadeout.ml.refinement import refine_features
from fadeout.operators.events import clean_events
from fadeout.operators.features import RATIO_FEATURES, with_ratio_features
from fadeout.operators.labels import user_labels
from fadeout.plans.features import CUTOFF, HORIZON, log_features
from fadeout.plans.ingest import ARCHIVE_MAX_PER_TRIGGER
from fadeout.session import materialize
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import EventTable
from fadeout.sources.topics import FolderTopic
from fadeout.sources.workspace import Workspace


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled users 80/20 into training and test sets, and log the set sizes."""
    labels = user_labels(Dataset(spark, data_dir).clean_log())
    labelled_users = labels.select(
        "userid", col("churn_user").cast("double").alias("label")
    )
    users = materialize(splits.split_users(labelled_users))
    splits.split_sizes(users)
    return users


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training set and score all users."""
    return _train_and_score(_build_train_test_split(spark, data_dir), "lr")


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score all users."""
    return _train_and_score(_build_train_test_split(spark, data_dir), "rf")


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score all users."""
    return _train_and_score(_build_train_test_split(spark, data_dir), "gbt")


def compare_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three model families on the same split and compare them on the test set."""
    return selection.compare_models(_build_train_test_split(spark, data_dir))


def tune_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation results for each logistic regression regularization setting."""
    split = _build_train_test_split(spark, data_dir)
    return selection.tune_model(split, "lr").report(split)


def tune_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation results for each random forest tree count and depth."""
    split = _build_train_test_split(spark, data_dir)
    return selection.tune_model(split, "rf").report(split)


def refine_features_and_retrain(
    spark: SparkSession, data_dir: str, target_f1: float = 0.87
) -> DataFrame:
    """Run stepwise feature selection and report each trial.

    Each trial adds a ratio feature or drops a weak one. Reaching ``target_f1`` ends the search.
    """
    split = splits.Split.of(with_ratio_features(log_features(spark, data_dir)))
    return refine_features(split, RATIO_FEATURES, target_f1).report(split)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked logistic regression coefficients with their feature names."""
    split = _build_train_test_split(spark, data_dir)
    return explanation.lr_coefficients(train_model(split, "lr"), split)


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients across L1 and L2 regularization strengths."""
    return explanation.penalty_path(_build_train_test_split(spark, data_dir))


def logistic_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's ROC and precision-recall curves on the training and test sets."""
    split = _build_train_test_split(spark, data_dir)
    predictions = selection.scored_cases(
        train_model(split, "lr"), split.users, by=["is_test"]
    )
    return metrics.operating_points(predictions, ["is_test"])


def churn_risk_reasons(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the logistic model's top churn factors per flagged user, for the retention team."""
    split = _build_train_test_split(spark, data_dir)
    return explanation.churn_reasons(train_model(split, "lr"), split, count)


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the random forest."""
    split = _build_train_test_split(spark, data_dir)
    return explanation.feature_importances(train_model(split, "rf"), split)


def forest_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's signed effect on the random forest's churn probability."""
    split = _build_train_test_split(spark, data_dir)
    return explanation.factor_effects(train_model(split, "rf"), split.users)


def train_and_save_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the log and score the test set with the saved model."""
    workspace = Workspace.scratch(spark)
    model_dir = workspace.path("model")
    training = run_training_job(
        workspace, Dataset(spark, data_dir).path("activity_log"), model_dir
    )
    best_params = training.search.best_setting
    return score(
        load_model(spark, model_dir), training.split.test, ["userid", "label"]
    ).withColumns(
        {
            "num_trees": lit(best_params["numTrees"]),
            "max_depth": lit(best_params["maxDepth"]),
        }
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, max_per_trigger: int = ARCHIVE_MAX_PER_TRIGGER
) -> DataFrame:
    """Save a random forest trained on the log, then run the retraining job with all newer events.

    ``saved_probability`` comes from whichever model the scoring job would load afterwards.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    model_dir = workspace.path("model")
    features = workspace.table("features")
    save_model(
        spark, train_model(_build_train_test_split(spark, data_dir), "rf"), model_dir
    )
    table = EventTable(workspace.table("events")).start_from(
        dataset.read("activity_log")
    )
    table.append(dataset.read("activity_batch"))

    topic = dataset.topic().fitted_to(max_per_trigger, workspace.path("topic"))
    checkpoint = workspace.checkpoint("ingest")
    comparison = run_retraining_job(
        topic, table, checkpoint, features, model_dir, max_per_trigger
    )
    scores = score(load_model(spark, model_dir), features.read())
    return (
        _count_events_per_user(table)
        .join(comparison, "userid")
        .join(
            scores.select("userid", col("probability").alias("saved_probability")),
            "userid",
        )
    )


def score_users_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a random forest trained on the log, then score users on the log plus incoming events."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    model_dir = workspace.path("model")
    split = _build_train_test_split(spark, data_dir)
    save_model(spark, train_model(split, "rf"), model_dir)

    scores = run_scoring_job(
        model_dir, dataset.log_and_arrivals(), workspace.table("scores")
    )
    return scores.join(split.users, "userid", "left").select(
        "userid", col("label").isNull().alias("is_new"), "probability", "prediction"
    )


def forecast_churn_ahead(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF + HORIZON,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Train on cancellations in the ``horizon`` before ``cutoff`` and predict those in the next."""
    return forecast_churn(Dataset(spark, data_dir).clean_log(), cutoff, horizon)


def event_files_to_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the log plus export lines, and return scores and event counts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    table = EventTable(workspace.table("events")).start_from(
        dataset.read("activity_log")
    )
    topic = FolderTopic(spark, workspace.path("topic"))
    lines = dataset.stream("export_lines")
    checkpoint = workspace.checkpoint("ingest")
    scores = run_churn_flow(workspace, lines, topic, table, checkpoint)
    return _count_events_per_user(table).join(scores, "userid")


def _count_events_per_user(table: EventTable) -> DataFrame:
    return (
        clean_events(table.scan()).groupBy("userid").agg(F.count("*").alias("events"))
    )


def _build_train_test_split(spark: SparkSession, data_dir: str) -> splits.Split:
    return splits.Split.of(log_features(spark, data_dir))


def _train_and_score(split: splits.Split, kind: str) -> DataFrame:
    return score(train_model(split, kind), split.users, ["userid", "label", "is_test"])
