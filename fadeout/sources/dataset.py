"""Access to a dataset directory, which holds a Parquet snapshot of each pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from fadeout.operators.events import clean_events
from fadeout.schema import EVENT_COLUMNS, EVENT_SCHEMA, STORED_SCHEMA
from fadeout.sources.files import repartition_single_file, read_file_stream
from fadeout.sources.topics import RECORD_SCHEMA, FolderTopic

TABLE_SCHEMAS = {
    "export_lines": "file_name string, line_no bigint, line string",
    "topic_messages": RECORD_SCHEMA,
    "activity_batch": StructType([StructField("batch_id", LongType()), *EVENT_SCHEMA]),
    "activity_log": STORED_SCHEMA,
    "legacy_scores": "userid string, model_name string, score double",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``TABLE_SCHEMAS``.

    Each table is a file or directory named ``<name>.parquet`` in ``folder``.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it across all cores if it is a single file."""
        return repartition_single_file(self.read(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, in micro-batches of whole files."""
        path = self.path(name)
        return repartition_single_file(
            read_file_stream(self.spark, path, "parquet", TABLE_SCHEMAS[name]), path
        )

    def topic(self) -> FolderTopic:
        """Return the archived messages as a topic. To limit batch size, call ``fitted_to`` first."""
        return FolderTopic(self.spark, self.path("topic_messages"))

    def clean_log(self) -> DataFrame:
        """Return the stored events that have a user ID and a session ID."""
        return clean_events(self.read("activity_log"))

    def log_and_arrivals(self) -> DataFrame:
        """Return the union of stored events and parsed incoming events that are not yet stored."""
        stored = self.read("activity_log")
        incoming = self.read("activity_batch")
        return stored.select(*EVENT_COLUMNS).union(incoming.select(*EVENT_COLUMNS))
