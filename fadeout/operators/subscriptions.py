"""Subscription periods reconstructed from the subscription level on each event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lag,
    lead,
    max_by,
    min_by,
    when,
)

from fadeout.functions.times import epoch_day
from fadeout.operators.joins import join_lookup
from fadeout.operators.ordering import SLICE_COLUMN, in_slices
from fadeout.session import materialize

_EVENT_ORDER = ("ts", "iteminsession", "level")


def build_level_periods(events: DataFrame) -> DataFrame:
    """Return one row per user and run of consecutive cleaned events with the same level.

    A period ends (``to_ts``) when the next begins. Long histories are partitioned into slices;
    runs are detected within each slice, then merged where they span a slice boundary.
    """
    runs = materialize(
        _aggregate_runs_per_slice(
            in_slices(_collapse_single_level_days(events), ["userid"], _EVENT_ORDER)
        )
    )
    next_start = lead("from_ts").over(Window.partitionBy(SLICE_COLUMN).orderBy("run"))
    return (
        runs.join(_compute_slice_boundaries(runs), SLICE_COLUMN)
        .withColumn("to_ts", coalesce(next_start, "next_slice_ts"))
        .groupBy(
            "userid",
            (col("shift") + col("run")).cast("int").alias("period_no"),
            "level",
        )
        .agg(
            F.min("from_ts").alias("from_ts"),
            when(every(col("to_ts").isNotNull()), F.max("to_ts")).alias("to_ts"),
            F.sum("events").alias("events"),
        )
    )


def _collapse_single_level_days(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into rows with an event ``count``, preserving the order of levels.

    Level changes are rare. Each user-day with a single level collapses to one row, so only
    events from days with multiple levels need to be shuffled and sorted.
    """
    valid_events = events.dropna(subset=["ts", "level"]).select(
        "userid", epoch_day("ts").alias("day"), *_EVENT_ORDER
    )
    daily_levels = materialize(
        valid_events.groupBy("userid", "day", "level")
        .agg(F.min("ts").alias("ts"), count("*").alias("count"))
        .withColumn("mixed", count("*").over(Window.partitionBy("userid", "day")) > 1)
    )
    mixed_days = daily_levels.filter("mixed").select("userid", "day").distinct()
    mixed_day_events = join_lookup(valid_events, mixed_days, ["userid", "day"], "inner")
    single_level_days = daily_levels.filter(~col("mixed")).select(
        "userid", "ts", "level", "count"
    )
    return (
        mixed_day_events.groupBy("userid", *_EVENT_ORDER)
        .count()
        .unionByName(single_level_days, allowMissingColumns=True)
    )


def _aggregate_runs_per_slice(sliced_events: DataFrame) -> DataFrame:
    """Return one row per run of the same level, numbered from 1 within each slice."""
    slice_window = Window.partitionBy(SLICE_COLUMN).orderBy(*_EVENT_ORDER)
    is_run_start = ~col("level").eqNullSafe(lag("level").over(slice_window))
    return (
        sliced_events.withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(slice_window))
        .groupBy(SLICE_COLUMN, "userid", "run", "level")
        .agg(F.min("ts").alias("from_ts"), F.sum("count").alias("events"))
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return each slice's run-to-period number offset (``shift``) and the next slice's start."""
    slices = runs.groupBy(SLICE_COLUMN, "userid").agg(
        F.max("run").alias("runs"),
        F.min("from_ts").alias("first_ts"),
        min_by("level", "run").alias("first_level"),
        max_by("level", "run").alias("last_level"),
    )
    user_window = Window.partitionBy("userid").orderBy(SLICE_COLUMN)
    continues_previous_run = col("first_level").eqNullSafe(
        lag("last_level").over(user_window)
    )
    return slices.withColumn(
        "opened", col("runs") - continues_previous_run.cast("int")
    ).select(
        SLICE_COLUMN,
        (F.sum("opened").over(user_window) - col("runs")).alias("shift"),
        lead("first_ts").over(user_window).alias("next_slice_ts"),
    )
