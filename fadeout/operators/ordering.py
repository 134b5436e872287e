"""Row numbers and running totals over groups of any size.

A window function sorts an entire group in one task. These operators range-partition the data
instead, process each partition independently, then offset it by the preceding partitions' totals.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fadeout.functions import ColumnOrName
from fadeout.session import materialize, get_shuffle_partitions

SLICE_COLUMN = "_slice"


def in_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition ``rows`` and add ``SLICE_COLUMN``, the ID of a task-sized slice of one group.

    Within a group, slice IDs follow ``order_by``, with at most one slice per shuffle partition.
    Range boundaries are resampled on each evaluation, so the result is materialized.
    """
    slice_id = struct(spark_partition_id().alias("_range"), *keys)
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(SLICE_COLUMN, slice_id)
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum ``<name>_so_far`` and a group total ``<name>_total`` per metric.

    ``order_by`` must be unique within a group, so aggregate ties first.
    """
    sliced = in_slices(rows, keys, order_by)
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(SLICE_COLUMN, *keys)
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
        .select(
            SLICE_COLUMN,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_shift")
                for name in metrics
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in metrics],
        )
    )
    slice_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (zeroifnull(f"{name}_shift") + F.sum(metric).over(slice_window)).alias(
            f"{name}_so_far"
        )
        for name, metric in metrics.items()
    ]
    total_columns = [f"{name}_total" for name in metrics]
    return sliced.join(offsets, SLICE_COLUMN).select(
        *rows.columns, *running_sums, *total_columns
    )


def with_next_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``next``: a struct of the ``order_by`` columns of the next row in the group, or null."""
    sliced = in_slices(rows, keys, order_by).withColumn(
        "_range", col(SLICE_COLUMN)["_range"]
    )
    group_key = struct(*keys)
    sort_key = struct(*order_by)
    first_row = F.min(struct(group_key.alias("group"), sort_key.alias("place"))).alias(
        "first"
    )
    # One row per shuffle partition.
    boundary_rows = (
        sliced.groupBy("_range")
        .agg(first_row)
        .select("_range", lead("first").over(Window.orderBy("_range")).alias("_opener"))
    )
    next_in_slice = lead(sort_key).over(
        Window.partitionBy("_range", *keys).orderBy(*order_by)
    )
    next_slice_start = when(col("_opener.group") == group_key, col("_opener.place"))
    return (
        sliced.withColumn("next", next_in_slice)
        .join(broadcast(boundary_rows), "_range")
        .select(*rows.columns, coalesce("next", next_slice_start).alias("next"))
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort all rows with one shuffle and prepend a 1-based ``position`` column."""
    # Break ties by input partition ID so that long runs of equal rows are split across ranges.
    # Pin the partition count, as such rows compress so well that Spark would coalesce the ranges.
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
    )
    indexed = materialize(
        sorted_rows.select(
            *rows.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    # One row per shuffle partition.
    ranges = sorted(indexed.groupBy("_range").agg(F.min("_id"), count("*")).collect())
    starts = itertools.accumulate((row_count for _, _, row_count in ranges), initial=1)
    offsets = {
        range_id: start - first_id
        for (range_id, first_id, _), start in zip(ranges, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    position = col("_id") + expr(f"array({offsets_sql})")[col("_range")]
    return indexed.select(position.alias("position"), *rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based ``position``."""
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        # Up to this threshold, Spark applies the group limit map-side, before the shuffle.
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn("position", position).filter(col("position") <= limit)
    ranked = running_totals(rows, keys, order_by, {"rows": lit(1)})
    position = col("rows_so_far")
    return ranked.filter(position <= limit).select(
        *rows.columns, position.cast("int").alias("position")
    )
