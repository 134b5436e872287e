"""Ingest events from export files and the topic into storage."""

import functools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from fadeout.jobs.intake import (
    run_deduplication_job,
    run_publish_job,
    run_validation_job,
)
from fadeout.operators.messages import (
    decode_payload,
    encode_events,
    parse_events,
    parse_messages,
)
from fadeout.operators.profiling import compute_arrival_delays
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import EventTable
from fadeout.sources.tables import AppendLog
from fadeout.sources.topics import OFFSET_COLUMNS, FolderTopic
from fadeout.sources.workspace import Workspace
from fadeout.streaming import ingest
from fadeout.streaming.queries import AVAILABLE_NOW, await_all, fan_out, tap_stream

# Below this many messages, fixed overhead dominates a micro-batch's run time.
_MIN_MESSAGES_PER_TRIGGER = 200

# About a gigabyte of archived messages.
ARCHIVE_MAX_PER_TRIGGER = 2_000_000


def publish_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every export line that is a JSON object, and return the topic's messages."""
    workspace = Workspace.scratch(spark)
    topic = FolderTopic(spark, workspace.path("topic"))
    run_publish_job(workspace, Dataset(spark, data_dir).stream("export_lines"), topic)
    return decode_payload(topic.read()).select(
        "headers.file_name",
        col("headers.line_no").cast("long").alias("line_no"),
        "payload",
    )


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each incoming event to JSON and return the payload with its re-parsed fields."""
    messages = encode_events(Dataset(spark, data_dir).read_spread("activity_batch"))
    return parse_events(decode_payload(messages), keep=["payload"])


def ingest_topic_to_table(
    spark: SparkSession, data_dir: str, max_per_trigger: int = ARCHIVE_MAX_PER_TRIGGER
) -> DataFrame:
    """Stream the topic into a new event table, at most ``max_per_trigger`` messages per batch."""
    workspace = Workspace.scratch(spark)
    topic = (
        Dataset(spark, data_dir)
        .topic()
        .fitted_to(max_per_trigger, workspace.path("topic"))
    )
    table = EventTable(workspace.table("events"))
    checkpoint = workspace.checkpoint("ingest")
    await_all(
        ingest.run_ingest(
            topic, table, checkpoint, AVAILABLE_NOW, max_per_trigger=max_per_trigger
        )
    )
    return table.scan()


def stream_bounded_intake(
    spark: SparkSession, data_dir: str, max_per_trigger: int | None = None
) -> DataFrame:
    """Consume the topic in offset order and record each message's micro-batch.

    The batch size defaults to a tenth of the backlog, but at least ``_MIN_MESSAGES_PER_TRIGGER``.
    """
    workspace = Workspace.scratch(spark)
    archive = Dataset(spark, data_dir).topic()
    limit = max_per_trigger or max(
        _MIN_MESSAGES_PER_TRIGGER, math.ceil(archive.read().count() / 10)
    )
    topic = archive.replay_positions(workspace.path("topic"), limit)
    audit_log = AppendLog(workspace.table("intake"))
    checkpoint = workspace.checkpoint("intake")
    messages = topic.stream(max_per_trigger=limit)
    await_all(ingest.audit_intake(messages, audit_log, checkpoint, AVAILABLE_NOW))
    return audit_log.read()


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's valid events and return quarantined messages with rejection reasons."""
    messages = Dataset(spark, data_dir).stream("topic_messages")
    quarantine = run_validation_job(Workspace.scratch(spark), messages)
    return quarantine.select(
        *OFFSET_COLUMNS, "reason", length("value").alias("value_bytes")
    )


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the topic's clean events."""
    messages = Dataset(spark, data_dir).stream("topic_messages")
    return run_deduplication_job(Workspace.scratch(spark), messages).select(
        *EVENT_COLUMNS
    )


def message_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays, which show how far back late data can change daily aggregates."""
    messages = Dataset(spark, data_dir).read_spread("topic_messages")
    return compute_arrival_delays(parse_messages(messages, keep=["msg_time"]))


def stream_tap_payloads(
    spark: SparkSession, data_dir: str, sink: str = "parquet"
) -> DataFrame:
    """Copy the topic's raw, untruncated payloads to Parquet, ORC or JSON files."""
    workspace = Workspace.scratch(spark)
    messages = Dataset(spark, data_dir).stream("topic_messages")
    payloads = decode_payload(messages).select(*OFFSET_COLUMNS, "payload")
    tap_dir = workspace.path("tap")
    await_all(
        tap_stream(payloads, workspace.checkpoint("tap"), AVAILABLE_NOW, sink, tap_dir)
    )
    return spark.read.load(tap_dir, sink, payloads.schema)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out parsed events to the event table and a tap, and count them per sink and page."""
    workspace = Workspace.scratch(spark)
    events = parse_messages(Dataset(spark, data_dir).stream("topic_messages"))
    table = EventTable(workspace.table("events"))
    tap_dir = workspace.path("tap")
    sinks = {
        "table": functools.partial(ingest.ingest_stream, table=table),
        "tap": functools.partial(tap_stream, sink="parquet", path=tap_dir),
    }
    await_all(
        *fan_out(events, sinks, workspace.checkpoint("fan_out"), AVAILABLE_NOW).values()
    )

    table_df = table.scan().select(lit("table").alias("sink"), "page", "ts")
    tap_df = (
        spark.read.schema(events.schema)
        .parquet(tap_dir)
        .select(lit("tap"), "page", "ts")
    )
    return (
        table_df.union(tap_df)
        .groupBy("sink", "page")
        .agg(count("*").alias("events"), F.max("ts").alias("last_ts"))
    )


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming events into a table seeded from the log, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    table = EventTable(Workspace.scratch(spark).table("events"))
    return table.start_from(dataset.read("activity_log")).merge(
        dataset.read("activity_batch")
    )
