"""Streaming jobs. Each incrementally updates a table from a message stream, and returns it."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fadeout.operators import activity
from fadeout.operators.events import clean_events
from fadeout.operators.labels import user_status
from fadeout.operators.messages import parse_messages
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.tables import AppendLog, KeyedTable
from fadeout.sources.topics import OFFSET_COLUMNS
from fadeout.sources.workspace import Workspace
from fadeout.streaming import live
from fadeout.streaming.queries import AVAILABLE_NOW, await_all


class LiveAggregate(NamedTuple):
    """An event aggregation, its output ``keys``, and whether it includes anonymous events."""

    aggregate: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    with_anonymous: bool = False


LIVE_AGGREGATES = {
    "hourly_page_counts": LiveAggregate(
        activity.hourly_page_counts, ["hour_start", "page"], with_anonymous=True
    ),
    "daily_users": LiveAggregate(activity.approx_daily_users, ["date"]),
    "sessions": LiveAggregate(activity.session_summaries, ["userid", "sessionid"]),
    "user_status": LiveAggregate(user_status, ["userid"]),
}


def run_aggregate_job(
    workspace: Workspace,
    messages: DataFrame,
    name: str,
    trigger: str | None = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the aggregate table ``name``, which must be a key of ``LIVE_AGGREGATES``."""
    aggregate, keys, with_anonymous = LIVE_AGGREGATES[name]
    events = parse_messages(messages)
    aggregated_df = aggregate(events if with_anonymous else clean_events(events))
    table = KeyedTable(workspace.table(name), keys)
    await_all(
        live.keep_aggregate(aggregated_df, table, workspace.checkpoint(name), trigger)
    )
    return table.read()


def run_live_feature_job(
    workspace: Workspace,
    messages: DataFrame,
    store: FeatureStore,
    trigger: str | None = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert user features into ``store``, which must first be bootstrapped from event history."""
    checkpoint = workspace.checkpoint(store.name)
    await_all(
        live.upsert_user_features(parse_messages(messages), store, checkpoint, trigger)
    )
    return store.features.read()


def run_live_scoring_job(
    workspace: Workspace,
    messages: DataFrame,
    store: FeatureStore,
    model_folder: str,
    trigger: str | None = AVAILABLE_NOW,
) -> DataFrame:
    """Update ``store`` and the ``live_scores`` table. Use instead of ``run_live_feature_job``.

    The two jobs share a checkpoint, so switching between them does not double-count events.
    """
    events = parse_messages(messages)
    checkpoint = workspace.checkpoint(store.name)
    scores = KeyedTable(workspace.table("live_scores"), ["userid"])
    await_all(
        live.keep_scores(events, store, model_folder, scores, checkpoint, trigger)
    )
    return scores.read()


def run_alert_job(
    workspace: Workspace,
    messages: DataFrame,
    features: DataFrame,
    trigger: str | None = AVAILABLE_NOW,
) -> DataFrame:
    """Append each cancellation to ``alerts``, enriched with the user's stored ``features``."""
    events = parse_messages(messages, keep=OFFSET_COLUMNS)
    checkpoint = workspace.checkpoint("alerts")
    alerts = AppendLog(workspace.table("alerts"))
    await_all(
        live.raise_cancellation_alerts(events, features, alerts, checkpoint, trigger)
    )
    return alerts.read()
