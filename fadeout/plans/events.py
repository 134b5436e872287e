"""Event-level queries on the stored activity log."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import events, labels
from fadeout.schema import CHURN_PAGE, EVENT_COLUMNS
from fadeout.sources.dataset import Dataset


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have both a user ID and a session ID."""
    return events.clean_events(Dataset(spark, data_dir).read("activity_log"))


def events_of_page(
    spark: SparkSession, data_dir: str, page: str = CHURN_PAGE
) -> DataFrame:
    """Return the cleaned events for one page (cancellation confirmations by default)."""
    log = Dataset(spark, data_dir).clean_log()
    return events.filter_events(log, page=page).select(*EVENT_COLUMNS)


def events_of_user(
    spark: SparkSession, data_dir: str, userid: str = "208"
) -> DataFrame:
    """Return one user's full event history with churn flags."""
    log = Dataset(spark, data_dir).clean_log()
    return labels.label_user_events(log.select(*EVENT_COLUMNS), userid)


def preview_events(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary cleaned events as a preview."""
    log = Dataset(spark, data_dir).clean_log()
    return events.preview(log, count, ["ts", "userid", "sessionid", "page", "level"])


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct row of the log with its occurrence count."""
    return events.count_duplicates(Dataset(spark, data_dir).read("activity_log"))


def derive_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp, date, state and device of each cleaned event."""
    derived = events.with_context(
        events.with_event_time(Dataset(spark, data_dir).clean_log())
    )
    return derived.select(
        "userid", "sessionid", "ts", "event_ts", "date", "state", "device"
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add time columns, latest level, tenure and the churn label to each cleaned event."""
    return labels.enrich_events(Dataset(spark, data_dir).clean_log())


def churned_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each cleaned event with its user's point-in-time and overall churn status."""
    log = Dataset(spark, data_dir).clean_log()
    return labels.churned_so_far(log.select("userid", "sessionid", "ts", "page"))


def latest_events(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` most recent cleaned events."""
    return events.latest_events(Dataset(spark, data_dir).clean_log(), count)


def sort_events_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned events, numbered from newest to oldest."""
    return events.latest_events(Dataset(spark, data_dir).clean_log())


def sample_users_for_exploration(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return the full event histories of a reproducible sample of users."""
    return events.sample_users(Dataset(spark, data_dir).clean_log(), fraction, seed)
