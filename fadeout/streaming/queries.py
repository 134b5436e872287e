"""Helpers for starting and awaiting streaming queries.

A ``trigger`` is ``AVAILABLE_NOW`` to process the backlog and stop, an interval such as
"20 seconds", or None to keep running micro-batches as fast as possible.
"""

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fadeout.sources.folders import SharedPath
from fadeout.sources.tables import MicroBatchId

AVAILABLE_NOW = "available-now"

# CSV and plain text are excluded because they alter line breaks, whitespace and empty values.
TAP_SINKS = ("console", "parquet", "orc", "json")

# Starts a query that writes a stream. It is called with the stream, checkpoint= and trigger=.
Sink = Callable[..., StreamingQuery]

logger = logging.getLogger(__name__)


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Start a query, resuming from ``checkpoint`` if it has saved progress."""
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    Failures are logged immediately and do not stop other queries. An interrupt stops all queries.
    """
    running, failures = list(queries), []
    try:
        while running:
            query = running.pop(0)
            try:
                if not query.awaitTermination(1):
                    running.append(query)
            except StreamingQueryException as exc:
                logger.error("Query %s failed: %s", query.id, exc)
                failures.append(exc)
    finally:
        for query in queries:
            query.stop()
    if failures:
        raise failures[0]


def get_or_init_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, initializer: Callable[[], str]
) -> str:
    """Return a value stored with the checkpoint, setting it from ``initializer`` on first use."""
    value_path = SharedPath(spark, checkpoint) / name
    if not value_path.exists():
        value_path.write_text(initializer())
    return value_path.read_text()


def get_writer_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the unique writer ID that namespaces a checkpoint's micro-batches.

    Batch IDs start at 0 in every checkpoint, so a new checkpoint's must not be taken for retries.
    """
    return get_or_init_checkpoint_value(
        spark, checkpoint, "writer", lambda: uuid.uuid4().hex[:12]
    )


def for_each_micro_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatchId], None],
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Call ``handler`` at least once per micro-batch. Only a run's first batch can be a retry."""
    writer_id = get_writer_id(stream.sparkSession, checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, MicroBatchId(writer_id, batch_id))
        logger.info("Finished micro-batch %d of %s", batch_id, checkpoint)

    return start(stream.writeStream.foreachBatch(process_batch), checkpoint, trigger)


def tap_stream(
    stream: DataFrame,
    checkpoint: str,
    trigger: str | None = None,
    sink: str = "console",
    path: str | None = None,
) -> StreamingQuery:
    """Write all rows untruncated: to the console as JSON lines, or to ``sink`` files in ``path``."""
    if sink not in TAP_SINKS or (sink == "console") != (path is None):
        raise ValueError(
            f"The sink must be one of {TAP_SINKS}; all but the first need a path"
        )
    if path is None:
        return start(stream.writeStream.foreachBatch(_print_rows), checkpoint, trigger)
    return start(
        stream.writeStream.format(sink).option("path", path), checkpoint, trigger
    )


def fan_out(
    stream: DataFrame,
    sinks: Mapping[str, Sink],
    checkpoint: str,
    trigger: str | None = None,
) -> dict[str, StreamingQuery]:
    """Write one stream to several sinks, each as an independent query with its own checkpoint."""
    return {
        name: sink(stream, checkpoint=f"{checkpoint}/{name}", trigger=trigger)
        for name, sink in sinks.items()
    }


def _print_rows(batch: DataFrame, _batch_id: int) -> None:
    lines = batch.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in lines.toLocalIterator():
        print(line)
