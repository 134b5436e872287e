"""Streaming commands. Their docstrings are used as CLI help text."""

from pyspark.sql import DataFrame

from fadeout.cli.options import (
    Arguments,
    get_event_table,
    get_ingest_checkpoint,
    resolve_model_folder,
)
from fadeout.jobs import intake, live
from fadeout.ml.models import load_model, model_pages
from fadeout.operators.messages import decode_payload, parse_messages
from fadeout.schema import DEFAULT_FEATURE_PAGES
from fadeout.sources.event_table import scan_events
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.files import read_lines
from fadeout.sources.topics import OFFSET_COLUMNS, open_topic
from fadeout.sources.workspace import Workspace
from fadeout.streaming.ingest import run_ingest, subscribe
from fadeout.streaming.queries import await_all, tap_stream


def publish(workspace: Workspace, args: Arguments) -> None:
    """Publish events from export files to a topic, processing each file once."""
    lines = read_lines(workspace.spark, args.files, True, args.max_per_trigger)
    intake.run_publish_job(
        workspace, lines, open_topic(workspace.spark, args.topic), args.trigger
    )


def ingest(workspace: Workspace, args: Arguments) -> None:
    """Stream a topic into the event table."""
    query = run_ingest(
        open_topic(workspace.spark, args.topic),
        get_event_table(workspace, args),
        get_ingest_checkpoint(workspace, args),
        args.trigger,
        start_at=args.start,
        max_per_trigger=args.max_per_trigger,
        reset=args.reset,
    )
    await_all(query)


def tap(workspace: Workspace, args: Arguments) -> None:
    """Print all messages in a topic, or copy them to files."""
    # File sinks resume from a checkpoint in the output folder; the console sink always starts over.
    spark = workspace.spark
    tap_workspace = (
        Workspace(spark, f"{args.path}/_progress")
        if args.path
        else Workspace.scratch(spark)
    )
    messages = _read_messages(tap_workspace, args, "tap")
    if args.raw:
        output_df = decode_payload(messages).select(*OFFSET_COLUMNS, "payload")
    else:
        output_df = parse_messages(messages, OFFSET_COLUMNS)
    await_all(
        tap_stream(
            output_df,
            tap_workspace.checkpoint("tap"),
            args.trigger,
            args.sink,
            args.path,
        )
    )


def validate(workspace: Workspace, args: Arguments) -> None:
    """Store a topic's valid events, and quarantine invalid messages with a rejection reason."""
    intake.run_validation_job(
        workspace, _read_messages(workspace, args, "valid_events"), args.trigger
    )


def deduplicate(workspace: Workspace, args: Arguments) -> None:
    """Deduplicate and store a topic's clean events."""
    messages = _read_messages(workspace, args, "unique_events")
    intake.run_deduplication_job(workspace, messages, args.trigger)


def aggregate(workspace: Workspace, args: Arguments) -> None:
    """Maintain streaming aggregates per hour, day, session or user."""
    messages = _read_messages(workspace, args, args.aggregate)
    live.run_aggregate_job(workspace, messages, args.aggregate, args.trigger)


def follow(workspace: Workspace, args: Arguments) -> None:
    """Update churn features as events arrive. With --rescore, also update scores.

    The first run bootstraps from --history. Events in both the history and the stream count twice.
    """
    model_folder = resolve_model_folder(workspace, args)
    pages = (
        model_pages(load_model(workspace.spark, model_folder))
        if args.rescore
        else DEFAULT_FEATURE_PAGES
    )
    history = scan_events(workspace.spark, args.history)
    store = FeatureStore(workspace, "live_features", pages).start_from(history)
    messages = _read_messages(workspace, args, store.name)
    if args.rescore:
        live.run_live_scoring_job(
            workspace, messages, store, model_folder, args.trigger
        )
    else:
        live.run_live_feature_job(workspace, messages, store, args.trigger)


def alert(workspace: Workspace, args: Arguments) -> None:
    """Record each cancellation as it arrives, enriched with the user's stored features."""
    messages = _read_messages(workspace, args, "alerts")
    live.run_alert_job(
        workspace, messages, workspace.table("features").read(), args.trigger
    )


def _read_messages(workspace: Workspace, args: Arguments, query_name: str) -> DataFrame:
    topic = open_topic(workspace.spark, args.topic)
    return subscribe(
        topic, workspace.checkpoint(query_name), args.start, args.max_per_trigger
    )


_SUBSCRIPTION_OPTIONS = ("--topic", "--start", "--max-per-trigger", "--trigger")
JOBS = {
    publish: ("--files", "--topic", "--max-per-trigger", "--trigger"),
    ingest: (*_SUBSCRIPTION_OPTIONS, "--checkpoint", "--reset"),
    tap: (*_SUBSCRIPTION_OPTIONS, "--raw", "--sink", "--path"),
    validate: _SUBSCRIPTION_OPTIONS,
    deduplicate: _SUBSCRIPTION_OPTIONS,
    aggregate: ("aggregate", *_SUBSCRIPTION_OPTIONS),
    follow: (*_SUBSCRIPTION_OPTIONS, "--history", "--rescore", "--model"),
    alert: _SUBSCRIPTION_OPTIONS,
}
