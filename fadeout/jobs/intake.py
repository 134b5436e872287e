"""Ingestion jobs: publish export files, and validate or deduplicate messages before storage."""

from pyspark.sql import DataFrame

from fadeout.operators.messages import parse_messages
from fadeout.sources.event_table import EventTable
from fadeout.sources.tables import AppendLog
from fadeout.sources.topics import Topic
from fadeout.sources.workspace import Workspace
from fadeout.streaming.ingest import (
    ingest_deduplicated,
    ingest_validated,
    publish_lines,
)
from fadeout.streaming.queries import AVAILABLE_NOW, await_all


def run_publish_job(
    workspace: Workspace,
    lines: DataFrame,
    topic: Topic,
    trigger: str | None = AVAILABLE_NOW,
) -> None:
    """Publish a stream of export ``lines``, routing invalid ones to ``rejected_lines``."""
    rejected_lines = AppendLog(workspace.table("rejected_lines"))
    await_all(
        publish_lines(
            lines, topic, rejected_lines, workspace.checkpoint("publish"), trigger
        )
    )


def run_validation_job(
    workspace: Workspace, messages: DataFrame, trigger: str | None = AVAILABLE_NOW
) -> DataFrame:
    """Route a stream of messages to ``valid_events`` or ``quarantine``, and return the latter."""
    valid_events = EventTable(workspace.table("valid_events"))
    quarantine = AppendLog(workspace.table("quarantine"))
    checkpoint = workspace.checkpoint("valid_events")
    await_all(ingest_validated(messages, valid_events, quarantine, checkpoint, trigger))
    return quarantine.read()


def run_deduplication_job(
    workspace: Workspace, messages: DataFrame, trigger: str | None = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate a message stream's clean events into ``unique_events``, and return that table."""
    table = EventTable(workspace.table("unique_events"))
    checkpoint = workspace.checkpoint("unique_events")
    await_all(ingest_deduplicated(parse_messages(messages), table, checkpoint, trigger))
    return table.scan()
