"""Live tables, each updated from the topic's stream and returned once the backlog is processed."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.jobs import live
from fadeout.ml.models import save_model, train_model
from fadeout.ml.splits import Split
from fadeout.plans.features import log_features
from fadeout.sources.dataset import Dataset
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.workspace import Workspace
from fadeout.streaming.live import ALERT_FEATURES


def stream_hourly_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming events per event-time hour and page."""
    return _run_streaming_aggregate(spark, data_dir, "hourly_page_counts")


def stream_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest level, last activity and churn flag from the stream."""
    return _run_streaming_aggregate(spark, data_dir, "user_status")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening sessions from the stream, allowing for out-of-order events."""
    return _run_streaming_aggregate(spark, data_dir, "sessions").drop(
        "max_iteminsession", "cancelled"
    )


def stream_approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users and sessions from the stream."""
    return _run_streaming_aggregate(spark, data_dir, "daily_users")


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the log and update it incrementally from the stream."""
    workspace = Workspace.scratch(spark)
    store = _init_feature_store(workspace, data_dir)
    return live.run_live_feature_job(
        workspace, _read_message_stream(spark, data_dir), store
    ).drop("events")


def stream_score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore users as their events arrive, using a random forest trained on the log."""
    workspace = Workspace.scratch(spark)
    store = _init_feature_store(workspace, data_dir)
    model_dir = workspace.path("model")
    split = Split.of(store.features.read().drop("events"))
    save_model(spark, train_model(split, "rf"), model_dir)
    return live.run_live_scoring_job(
        workspace, _read_message_stream(spark, data_dir), store, model_dir
    )


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert per streamed cancellation, enriched with the user's features from the log."""
    workspace = Workspace.scratch(spark)
    features = log_features(spark, data_dir).select("userid", *ALERT_FEATURES)
    history = workspace.table("history").overwrite(features)
    return live.run_alert_job(workspace, _read_message_stream(spark, data_dir), history)


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stream("topic_messages")


def _run_streaming_aggregate(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return live.run_aggregate_job(
        Workspace.scratch(spark), _read_message_stream(spark, data_dir), name
    )


def _init_feature_store(workspace: Workspace, data_dir: str) -> FeatureStore:
    history = Dataset(workspace.spark, data_dir).read("activity_log")
    return FeatureStore(workspace, "live_features").start_from(history)
