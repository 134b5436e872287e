"""The event table: all ingested events, stored as Parquet and partitioned by event date.

The ``delivery`` column, which scans exclude, identifies the micro-batch that wrote each row. A
retried batch appends only the rows missing for its delivery, so writes are idempotent without
overwriting data.
"""

import json
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from fadeout.functions.times import partition_date
from fadeout.operators.events import deduplicate, to_storage_layout, find_new_events
from fadeout.schema import EVENT_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from fadeout.session import cached, materialize, settings
from fadeout.sources.tables import MicroBatchId, VersionedTable


class EventTable:
    """A date-partitioned event table backed by a ``VersionedTable``."""

    def __init__(self, table: VersionedTable):
        self.table = replace(
            table,
            partition_by=("part_date",),
            comment="Listener activity, one row per event",
            properties={"fadeout.day_boundary": "UTC", **table.properties},
        )

    def exists(self) -> bool:
        return self.table.exists()

    @property
    def origin(self) -> str:
        """The table's generation ID, which changes on reset but not on repair."""
        return self.table.note("origin") or "imported"

    def create(self, reset: bool = False) -> "EventTable":
        """Create the table if it does not exist. ``reset`` recreates an existing table empty."""
        if reset or not self.exists():
            schema = StructType([*STORED_SCHEMA, StructField("delivery", StringType())])
            self.table.create(schema, origin=uuid.uuid4().hex)
        return self

    def start_from(self, history: DataFrame) -> "EventTable":
        """Create the table from ``history`` if it does not exist, preserving ``part_date``."""
        if not self.exists():
            rows = history.select(
                *EVENT_COLUMNS, expr("nullif(part_date, '') AS part_date")
            )
            mismatched = rows.filter(~col("part_date").eqNullSafe(partition_date("ts")))
            mismatch_dates = [
                date for (date,) in deduplicate(mismatched, ["part_date"]).collect()
            ]
            metadata = {
                "origin": uuid.uuid4().hex,
                "misfiled": json.dumps(mismatch_dates),
            }
            self.table.overwrite(_rebalance_by_partition(rows), **metadata)
        return self

    def append(
        self,
        events: DataFrame,
        batch_id: MicroBatchId | None = None,
        may_be_retry: bool = True,
    ) -> None:
        """Append events, partitioned by the date of ``ts``.

        Idempotent when ``batch_id`` is given and ``may_be_retry`` is true.
        """
        rows = to_storage_layout(events)
        if batch_id is not None:
            rows = rows.withColumn("delivery", lit(str(batch_id)))
        self._add(rows, may_be_retry and batch_id is not None)

    def append_batches(self, events: DataFrame, writer_id: str) -> None:
        """Idempotently append complete micro-batches, identified by their ``batch_id`` column."""
        tagged = events.withColumn(
            "delivery", concat_ws(".", lit(writer_id), "batch_id")
        )
        self._add(to_storage_layout(tagged, keep=["delivery"]), may_be_retry=True)

    def append_unseen(self, events: DataFrame) -> None:
        """Deduplicate events and append those not already in the table. Idempotent."""
        if not self.table.partition_values():
            # An empty table has no rows to compare against, so the events are read only once.
            self.append(deduplicate(events, EVENT_COLUMNS))
            return
        with cached(events):
            self.append(find_new_events(events, self.scan_around(events)))

    def merge(self, batches: DataFrame) -> DataFrame:
        """Insert events not already in the table, and return them with their ``first_batch_id``."""
        new_events = find_new_events(
            batches, self.scan_around(batches), least=["batch_id"]
        )
        new_events = materialize(
            new_events.withColumnRenamed("batch_id", "first_batch_id")
        )
        self.append(new_events)
        return to_storage_layout(new_events, keep=["first_batch_id"])

    def scan(
        self, dates: tuple[str, str] | None = None, discover: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally filtered to an inclusive ``part_date`` range.

        ``discover`` first registers partitions in that range written outside this catalog.
        """
        if discover:
            self.table.discover_partitions(dates)
        return _filter_by_dates(self.table.read(), dates)

    def scan_around(self, events: DataFrame) -> DataFrame:
        """Read only the partitions that may hold rows with the same event dates as ``events``.

        These are the partitions for those dates, plus any in which ``start_from`` found rows
        whose ``part_date`` does not match their ``ts``.
        """
        dates = {
            date for (date,) in events.select(partition_date("ts")).distinct().collect()
        }
        dates.update(json.loads(self.table.note("misfiled") or "[]"))
        return self.table.read_partitions(dates).select(*STORED_COLUMNS)

    def repair(self, file_bytes: int = 256 * 2**20) -> DataFrame:
        """Correct ``part_date`` and compact the table into files of at most about ``file_bytes``.

        Returns per-partition row counts before and after, and the number of rows moved in and
        out. Stop ingestion first; it can resume from its checkpoint afterwards.
        """
        stored = self.table.read()
        event_date = partition_date("ts")
        counts = materialize(
            stored.groupBy("part_date", event_date.alias("true_date")).count()
        )
        corrected = _rebalance_by_partition(stored.withColumn("part_date", event_date))
        write_conf = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)
        }
        with settings(self.table.spark, write_conf):
            self.table.overwrite(corrected, origin=self.origin)

        num_rows = col("count")
        num_moved = when(~col("part_date").eqNullSafe(col("true_date")), num_rows)
        return self._report(
            counts.select(
                "part_date", num_rows.alias("rows_before"), num_moved.alias("moved_out")
            ),
            counts.select(
                col("true_date").alias("part_date"), num_moved.alias("moved_in")
            ),
        ).select("part_date", "rows_before", "rows_after", "moved_in", "moved_out")

    def reconcile(self, events: DataFrame) -> DataFrame:
        """Make the table match ``events`` exactly, including duplicate counts.

        Returns per-partition row counts before and after, with ``restored`` and ``removed`` counts.
        Missing rows are appended, and only partitions with excess rows are rewritten. Let
        ingestion catch up and stop it first, or it will duplicate the restored rows.
        """
        stored = self.scan(discover=True)
        surplus = col("surplus")
        old_counts = materialize(
            stored.groupBy("part_date").agg(count("*").alias("rows_before"))
        )
        diff = materialize(
            stored.withColumn("surplus", lit(1))
            .union(to_storage_layout(events).withColumn("surplus", lit(-1)))
            .groupBy(*STORED_COLUMNS)
            .agg(F.sum(surplus).alias("surplus"))
            .filter(surplus != 0)
        )
        excess_rows = diff.filter(surplus > 0)
        missing_rows = diff.filter(surplus < 0)
        if dates := {
            date for (date,) in deduplicate(excess_rows, ["part_date"]).collect()
        }:
            partition_rows = self.table.read_partitions(dates).select(*STORED_COLUMNS)
            valid_rows = materialize(
                partition_rows.exceptAll(_replicate_rows(excess_rows))
            )
            self.table.replace_partitions(_rebalance_by_partition(valid_rows))
            for date in dates - {
                date for (date,) in deduplicate(valid_rows, ["part_date"]).collect()
            }:
                self.table.empty_partition(date)
        self.table.append(_rebalance_by_partition(_replicate_rows(missing_rows)))

        change_exprs = (
            "greatest(-surplus, 0) AS restored",
            "greatest(surplus, 0) AS removed",
        )
        return self._report(old_counts, diff.selectExpr("part_date", *change_exprs))

    def _add(self, rows: DataFrame, may_be_retry: bool) -> None:
        if may_be_retry and self.table.partition_values():
            with cached(rows):
                self.table.append(_rebalance_by_partition(self.table.undelivered(rows)))
        else:
            self.table.append(_rebalance_by_partition(rows))

    def _report(self, left_metrics: DataFrame, right_metrics: DataFrame) -> DataFrame:
        """Sum both sets of metrics per ``part_date`` and add the table's current row counts."""
        current_counts = (
            self.scan().groupBy("part_date").agg(count("*").alias("rows_after"))
        )
        metrics = left_metrics.unionByName(right_metrics, True).unionByName(
            current_counts, True
        )
        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]
        ]
        return metrics.groupBy("part_date").agg(*sum_exprs)


def scan_events(
    spark: SparkSession, source: EventTable | str, dates: tuple[str, str] | None = None
) -> DataFrame:
    """Read the current events from an ``EventTable``, a catalog table or a Parquet path."""
    if isinstance(source, EventTable):
        return source.scan(dates, discover=True)
    if "/" in source:
        return _filter_by_dates(spark.read.schema(STORED_SCHEMA).parquet(source), dates)
    spark.catalog.refreshTable(source)
    return _filter_by_dates(spark.table(source), dates)


def _filter_by_dates(events: DataFrame, dates: tuple[str, str] | None) -> DataFrame:
    filtered = (
        events if dates is None else events.filter(col("part_date").between(*dates))
    )
    return filtered.select(*STORED_COLUMNS)


def _rebalance_by_partition(rows: DataFrame) -> DataFrame:
    """Rebalance by ``part_date``; AQE splits skewed partitions and coalesces small ones."""
    if "delivery" not in rows.columns:
        rows = rows.withColumn("delivery", lit(None).cast("string"))
    return rows.hint("rebalance", "part_date")


def _replicate_rows(diff: DataFrame) -> DataFrame:
    """Repeat each row ``abs(surplus)`` times, exploding in chunks as the count may be very large."""
    num_copies, chunk_size = F.abs("surplus"), 10_000
    chunk_start = explode(sequence(lit(1), num_copies, lit(chunk_size)))
    copy_id = explode(
        sequence("first", least(num_copies, col("first") + chunk_size - 1))
    )
    return (
        diff.withColumn("first", chunk_start)
        .withColumn("copy", copy_id)
        .select(*STORED_COLUMNS)
    )
