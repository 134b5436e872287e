"""Topics of keyless messages, backed by Kafka or by a shared directory if there is no broker.

Both accept a DataFrame with a binary ``value`` and an optional string map ``headers``. Both
return a stream of ``msg_partition``, ``msg_offset``, ``msg_time`` and ``value``.
"""

import json
import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    expr,
    lit,
    map_entries,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from fadeout.operators.ordering import with_global_row_number
from fadeout.sources.files import repartition_single_file, read_file_stream
from fadeout.sources.folders import SharedPath

RECORD_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, msg_time timestamp, value binary"
)
OFFSET_COLUMNS = ("msg_partition", "msg_offset")

# "earliest", "latest", or the first offset to read in each partition.
StartingOffsets = str | Mapping[int, int]

_PUBLISHED_BATCH_PATTERN = re.compile(r"segments-(?P<size>\d+)-(?P<delivery>.+)")

# Default limit on the messages read from a broker per micro-batch.
BROKER_MAX_PER_TRIGGER = 200

# Messages per task: the minimum that justifies a separate task, and the maximum allowed.
_MIN_SEGMENT, _MAX_SEGMENT = 5_000, 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs Spark's Kafka connector; ``options`` are passed to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def identity(self) -> str:
        """The canonical topic identifier, independent of connection settings."""
        return f"kafka:{self.name}"

    def read(self) -> DataFrame:
        """Read all retained records as a batch."""
        options = self.reader_options("earliest", None)
        return self.from_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(
        self,
        starting_offsets: StartingOffsets = "earliest",
        max_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream up to ``max_per_trigger`` messages per batch (default ``BROKER_MAX_PER_TRIGGER``)."""
        options = self.reader_options(starting_offsets, max_per_trigger)
        return self.from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish with at-least-once semantics. Kafka cannot deduplicate by ``batch_id``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        self.to_records(messages).write.format("kafka").options(**options).save()

    def reader_options(
        self, starting_offsets: StartingOffsets, max_per_trigger: int | None
    ) -> dict[str, str]:
        offsets = (
            starting_offsets
            if isinstance(starting_offsets, str)
            else json.dumps({self.name: dict(starting_offsets)})
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": offsets,
            # Split a partition with a large backlog across several tasks.
            "maxRecordsPerPartition": str(_MAX_SEGMENT),
            "maxOffsetsPerTrigger": str(max_per_trigger or BROKER_MAX_PER_TRIGGER),
        }
        return {**options, **self.options}

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to ``RECORD_SCHEMA``."""
        return records.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            "value",
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        headers = map_entries("headers").cast("array<struct<key:string,value:binary>>")
        return _with_headers(messages).select("value", headers.alias("headers"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files (*segments*) of at most ``segment_size`` messages each.

    Concurrent writers are not supported. Segments are read oldest first.
    """

    spark: SparkSession
    folder: str
    segment_size: int = _MAX_SEGMENT

    @property
    def identity(self) -> str:
        """The canonical topic identifier: its fully qualified directory path."""
        return str(SharedPath(self.spark, self.folder))

    def fitted_to(self, max_per_trigger: int, replay_folder: str) -> "FolderTopic":
        """Return a topic whose segments fit ``max_per_trigger``, copying the files only if needed."""
        segment_counts = self.read().groupBy("_metadata.file_path").count()
        max_segment_size = segment_counts.agg(F.max("count")).first()[0] or 1
        if max_segment_size <= max_per_trigger:
            return replace(self, segment_size=max_segment_size)
        return self.replay(replay_folder, max_per_trigger)

    def replay(self, folder: str, max_per_trigger: int) -> "FolderTopic":
        """Copy the records into segments sized for ``max_per_trigger``, preserving offsets."""
        replay_topic = self._sized_for(folder, max_per_trigger)
        replay_topic._write(self.read(), "replay")
        return replay_topic

    def replay_positions(self, folder: str, max_per_trigger: int) -> "FolderTopic":
        """Publish only the partition and offset columns, in offset order, one batch at a time."""
        replay_topic = self._sized_for(folder, max_per_trigger)
        num_segments = max_per_trigger // replay_topic.segment_size
        numbered_df = with_global_row_number(
            self.read().select(*OFFSET_COLUMNS), ["msg_offset", "msg_partition"]
        )
        segment = expr(f"(position - 1) div {replay_topic.segment_size}").alias(
            "segment"
        )
        # Store the offsets sorted, so each batch reads only its own segment range.
        numbered_df.select(*OFFSET_COLUMNS, segment).write.parquet(f"{folder}.sorted")
        offsets_df = self.spark.read.parquet(f"{folder}.sorted")
        for first_segment in range(
            0, math.ceil(offsets_df.count() / replay_topic.segment_size), num_segments
        ):
            partition_id = (col("segment") - first_segment).cast("int")
            batch_df = offsets_df.filter(
                col("segment").between(first_segment, first_segment + num_segments - 1)
            )
            replay_topic._write(
                batch_df.repartitionById(num_segments, partition_id).drop("segment"),
                f"replay{first_segment}",
            )
        return replay_topic

    def stream(
        self,
        starting_offsets: StartingOffsets = "earliest",
        max_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream up to ``max_per_trigger`` messages per batch, or up to a byte limit if it is None.

        Starting offsets must be stable across restarts, so "latest" is not supported. Instead,
        pass the offsets that ``end_offsets`` returned when the stream first started.
        """
        if isinstance(starting_offsets, str) and starting_offsets != "earliest":
            raise ValueError(
                f"A folder topic starts at 'earliest' or at offsets, not {starting_offsets!r}"
            )
        num_segments = self._segments_per_trigger(max_per_trigger)
        file_stream = read_file_stream(
            self.spark, self._opened(), "parquet", RECORD_SCHEMA, num_segments
        )
        records = repartition_single_file(file_stream, self.folder)
        if starting_offsets == "earliest" or not starting_offsets:
            return records
        offset_map = create_map(
            *[lit(n).cast("long") for pair in starting_offsets.items() for n in pair]
        )
        return records.filter(
            col("msg_offset") >= zeroifnull(offset_map[col("msg_partition")])
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages atomically, skipping the write if ``batch_id`` is already published."""
        # Each task maps to a topic partition, and each batch gets its own block of offsets.
        block_size = 2**33
        offset = (
            len(self._publications()) * block_size
            + monotonically_increasing_id() % block_size
        )
        records = _with_headers(messages).select(
            spark_partition_id().cast("long").alias("msg_partition"),
            offset.alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "value",
            "headers",
        )
        self._write(records, batch_id or uuid.uuid4().hex)

    def read(self) -> DataFrame:
        """Read all published records, including ``headers``, as a batch."""
        reader = self.spark.read.schema(f"{RECORD_SCHEMA}, headers map<string,string>")
        return reader.parquet(self._opened(), recursiveFileLookup=True)

    def end_offsets(self) -> dict[int, int]:
        """Return each partition's end offset (its last offset plus one)."""
        end_offsets_df = (
            self.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        )
        return dict(end_offsets_df.collect())

    def _opened(self) -> str:
        """Return the topic's path, creating it if needed so readers can start before writers."""
        folder = SharedPath(self.spark, self.folder)
        if not folder.exists():
            folder.mkdir()
        return self.folder

    def _publications(self) -> dict[str, int]:
        """Map each published batch ID to the segment size it was written with."""
        matches = map(
            _PUBLISHED_BATCH_PATTERN.fullmatch,
            SharedPath(self.spark, self.folder).names(),
        )
        return {match["delivery"]: int(match["size"]) for match in matches if match}

    def _segments_per_trigger(self, max_per_trigger: int | None) -> int | None:
        if max_per_trigger is None:
            return None
        max_segment_size = max(self._publications().values(), default=self.segment_size)
        if max_per_trigger < max_segment_size:
            raise ValueError(
                f"The topic's segments hold up to {max_segment_size} messages; allow that many"
            )
        return max_per_trigger // max_segment_size

    def _sized_for(self, folder: str, max_per_trigger: int) -> "FolderTopic":
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, max_per_trigger // _MIN_SEGMENT
        )
        num_segments = max(num_tasks, math.ceil(max_per_trigger / _MAX_SEGMENT))
        return FolderTopic(self.spark, folder, max_per_trigger // num_segments)

    def _write(self, records: DataFrame, batch_id: str) -> None:
        if batch_id in self._publications():
            return
        folder = SharedPath(self.spark, self.folder)
        # Readers ignore names that start with an underscore.
        staging_dir = folder / f"_{uuid.uuid4().hex}"
        records.write.option("maxRecordsPerFile", self.segment_size).parquet(
            str(staging_dir)
        )
        staging_dir.rename(folder / f"segments-{self.segment_size}-{batch_id}")


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``address``: ``kafka://host:port[,host:port]/name`` or a directory path.

    Pass Kafka connector options in the query string, e.g. ``?kafka.security.protocol=SASL_SSL&...``.
    """
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, address)


def _with_headers(messages: DataFrame) -> DataFrame:
    if "headers" in messages.columns:
        return messages
    return messages.withColumn("headers", lit(None).cast("map<string,string>"))
