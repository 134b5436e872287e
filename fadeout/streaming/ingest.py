"""Streaming jobs that publish events from files to the topic and ingest the topic into storage."""

import hashlib
import itertools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from fadeout.functions.wire import is_json_object, decode_utf8
from fadeout.operators.events import clean_events, to_storage_layout
from fadeout.operators.messages import (
    validate_messages,
    lines_to_messages,
    parse_messages,
)
from fadeout.session import cached
from fadeout.sources.event_table import EventTable
from fadeout.sources.folders import VersionedFolder
from fadeout.sources.tables import AppendLog, MicroBatchId
from fadeout.sources.topics import OFFSET_COLUMNS, FolderTopic, StartingOffsets, Topic
from fadeout.streaming.queries import (
    for_each_micro_batch,
    get_or_init_checkpoint_value,
    start,
    get_writer_id,
)


def run_ingest(
    topic: Topic,
    table: EventTable,
    checkpoint: str,
    trigger: str | None = None,
    *,
    start_at: StartingOffsets = "earliest",
    max_per_trigger: int | None = None,
    reset: bool = False,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Stream a topic into the event table, creating the table if it does not exist.

    Every message is stored exactly once, including malformed ones. ``start_at`` applies to the
    first run only; later runs resume from the checkpoint. ``reset`` rebuilds instead: the table
    and checkpoint both switch to a new, empty version, and the old files are left in place.

    The table and checkpoint are bound to each other. A mismatched pair that would lose or
    duplicate messages, such as one left by a crash during a reset, is rejected until it is reset.
    """
    checkpoint_versions = VersionedFolder(topic.spark, checkpoint)
    table.create(reset)
    if reset or checkpoint_versions.current() is None:
        checkpoint_versions.finish(checkpoint_versions.next())
    current_checkpoint = checkpoint_versions.current()
    _bind_checkpoint_to_table(table, current_checkpoint)
    _register_topic_checkpoint(table, topic, current_checkpoint)
    events = parse_messages(
        subscribe(topic, current_checkpoint, start_at, max_per_trigger)
    )
    return ingest_stream(events, table, current_checkpoint, trigger, after_batch)


def subscribe(
    topic: Topic,
    checkpoint: str,
    start_at: StartingOffsets = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Read the topic as a stream, using the ``start_at`` from the first run of ``checkpoint``."""
    if isinstance(topic, FolderTopic):
        # The Kafka source persists its starting offsets in the checkpoint; a file source does not.
        def resolve_starting_offsets() -> str:
            return json.dumps(topic.end_offsets() if start_at == "latest" else start_at)

        start_at = json.loads(
            get_or_init_checkpoint_value(
                topic.spark, checkpoint, "start-at", resolve_starting_offsets
            )
        )
    return topic.stream(start_at, max_per_trigger)


def ingest_stream(
    events: DataFrame,
    table: EventTable,
    checkpoint: str,
    trigger: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Append each micro-batch of parsed events to its date partitions.

    ``after_batch`` is called with the batch ID once the rows are visible, for example to notify
    another query engine. If it fails, the batch is written again on restart.
    """
    _bind_checkpoint_to_table(table, checkpoint)
    batch_counter = itertools.count()

    def write_batch(batch: DataFrame, micro_batch_id: MicroBatchId) -> None:
        table.append(batch, micro_batch_id, may_be_retry=next(batch_counter) == 0)
        if after_batch is not None:
            after_batch(micro_batch_id.batch_id)

    return for_each_micro_batch(events, write_batch, checkpoint, trigger)


def ingest_to_folder(
    events: DataFrame, folder: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Write parsed events exactly once to a plain Parquet folder, partitioned by ``part_date``."""
    rebalanced_df = to_storage_layout(events).hint("rebalance", "part_date")
    writer = rebalanced_df.writeStream.partitionBy("part_date")
    return start(writer.format("parquet").option("path", folder), checkpoint, trigger)


def ingest_deduplicated(
    events: DataFrame, table: EventTable, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append cleaned events, dropping duplicates no matter how late they arrive.

    Deduplicates against the target table, since a state store would grow without bound.
    """
    _bind_checkpoint_to_table(table, checkpoint)
    return for_each_micro_batch(
        clean_events(events),
        lambda batch, _: table.append_unseen(batch),
        checkpoint,
        trigger,
    )


def ingest_validated(
    messages: DataFrame,
    accepted: EventTable,
    quarantine: AppendLog,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Store valid events, and quarantine invalid messages unchanged, with a ``reason``."""
    is_invalid = col("reason").isNotNull()
    # Only the quarantine needs the raw bytes, which would double the size of the cached batch.
    validated_df = validate_messages(messages).withColumn(
        "value", when(is_invalid, col("value"))
    )
    _bind_checkpoint_to_table(accepted, checkpoint)
    quarantine.create(validated_df.select(*messages.columns, "reason").schema)
    batch_counter = itertools.count()

    def write_batch(batch: DataFrame, micro_batch_id: MicroBatchId) -> None:
        with cached(batch):
            accepted.append(
                batch.filter(~is_invalid), micro_batch_id, next(batch_counter) == 0
            )
            quarantine.append(
                batch.filter(is_invalid).hint("rebalance"), micro_batch_id
            )

    return for_each_micro_batch(validated_df, write_batch, checkpoint, trigger)


def audit_intake(
    messages: DataFrame,
    audit_log: AppendLog,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Record each message's offset with the ``batch_no`` of the micro-batch that read it."""
    offsets_df = messages.select(
        *OFFSET_COLUMNS, lit(None).cast("long").alias("batch_no")
    )
    audit_log.create(offsets_df.schema)

    def record_offsets(batch: DataFrame, micro_batch_id: MicroBatchId) -> None:
        audit_log.append(
            batch.withColumn("batch_no", lit(micro_batch_id.batch_id)), micro_batch_id
        )

    return for_each_micro_batch(offsets_df, record_offsets, checkpoint, trigger)


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    quarantine: AppendLog,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Publish each streamed ``line`` that is a JSON object unchanged, and quarantine the rest.

    The checkpoint tracks processed files, so later runs publish only new ones.
    """
    quarantine.create(lines.schema)

    def publish_batch(batch: DataFrame, micro_batch_id: MicroBatchId) -> None:
        with cached(batch):
            quarantine.append(
                batch.filter(~col("valid")).hint("rebalance"), micro_batch_id
            )
            topic.publish(
                lines_to_messages(batch.filter("valid").drop("valid")),
                str(micro_batch_id),
            )

    validated_df = lines.withColumn("valid", is_json_object(decode_utf8("line")))
    return for_each_micro_batch(validated_df, publish_batch, checkpoint, trigger)


def _bind_checkpoint_to_table(table: EventTable, checkpoint: str) -> None:
    """Create the table if needed and bind the checkpoint to it. Raise if bound to another table."""
    origin = table.create().origin
    if (
        get_or_init_checkpoint_value(
            table.table.spark, checkpoint, "table", lambda: origin
        )
        != origin
    ):
        raise ValueError(
            f"{table.table.name} lacks what the checkpoint {checkpoint} has stored: it is another "
            "table, or was emptied since. Ingest with a reset"
        )


def _register_topic_checkpoint(
    table: EventTable, topic: Topic, checkpoint: str
) -> None:
    """Register the checkpoint for this topic and table. Raise if another is already registered."""
    writer_id = get_writer_id(topic.spark, checkpoint)
    ingest_key = hashlib.sha256(f"{table.origin} {topic.identity}".encode()).hexdigest()
    if (
        get_or_init_checkpoint_value(
            topic.spark, f"{table.table.folder}/ingests", ingest_key, lambda: writer_id
        )
        != writer_id
    ):
        raise ValueError(
            f"{table.table.name} already takes {topic.identity} with another checkpoint. "
            "Use that one, or ingest with a reset"
        )
