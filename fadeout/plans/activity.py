"""User activity by session, day, page and subscription period."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.jobs.reporting import run_report_job
from fadeout.operators import activity
from fadeout.operators.subscriptions import build_level_periods
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import EventTable
from fadeout.sources.workspace import Workspace


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration, play count and cancellation flag of each session."""
    return activity.session_summaries(Dataset(spark, data_dir).clean_log())


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics per user and day that are averaged into the daily features."""
    return activity.daily_activity(Dataset(spark, data_dir).clean_log())


def user_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-by-page matrix of event counts."""
    return activity.page_counts(Dataset(spark, data_dir).clean_log())


def user_page_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean daily visits to every page in the data, not just the defaults."""
    return activity.page_rates(Dataset(spark, data_dir).clean_log())


def subscription_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid subscription periods."""
    return build_level_periods(Dataset(spark, data_dir).clean_log())


def refresh_daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report for the log, then recompute the dates affected by the new batch."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    table = EventTable(workspace.table("events")).start_from(
        dataset.read("activity_log")
    )
    report = workspace.table("daily_report")
    new_events = dataset.read("activity_batch")
    run_report_job(table, report)
    table.append(new_events)
    return run_report_job(table, report, new_events)
