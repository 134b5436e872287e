"""Churn labels and cancellation times. All functions expect clean events.

A user has churned once they confirm a cancellation, even if they return later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, struct, when

from fadeout.functions.events import churn_flag, intraday_sort_key, is_page
from fadeout.functions.times import elapsed, epoch_day
from fadeout.operators.events import fill_zero, filter_events, with_event_time
from fadeout.operators.joins import join_user_columns
from fadeout.schema import CHURN_PAGE


def user_labels(events: DataFrame) -> DataFrame:
    """Return one row per user, with ``churn_user`` set to 1 or 0."""
    return events.groupBy("userid").agg(F.max(churn_flag()).alias("churn_user"))


def user_status(events: DataFrame) -> DataFrame:
    """Return each user's event count, last activity, latest level and churn flag.

    Supports streaming input. Ties on ``ts`` are broken by the later item in the session, then by
    the greater level, so the result does not depend on arrival order.
    """
    activity = events.select(
        "userid",
        "level",
        epoch_day("ts").alias("day"),
        intraday_sort_key().alias("moment"),
        lit(1).alias("events"),
        col("ts").alias("last_event"),
        churn_flag().alias("churn_user"),
    )
    agg_exprs = [
        F.sum("events").alias("events"),
        F.max("last_event").alias("last_event"),
    ]
    churn_user = F.max("churn_user").alias("churn_user")
    if not events.isStreaming:
        # Aggregating strings requires a sort, so first hash-aggregate by user, day and level.
        max_sort_key = F.max("moment").alias("moment")
        activity = activity.groupBy("userid", "day", "level").agg(
            *agg_exprs, churn_user, max_sort_key
        )
    last_level = F.max(struct("day", "moment", "level"))["level"].alias("last_level")
    return activity.groupBy("userid").agg(*agg_exprs, last_level, churn_user)


def cancellations(events: DataFrame) -> DataFrame:
    """Return each churner's first cancellation time and whether any cancellation lacks a ``ts``."""
    return (
        events.filter(is_page(CHURN_PAGE))
        .groupBy("userid")
        .agg(
            F.min("ts").alias("cancelled_at"),
            bool_or(col("ts").isNull()).alias("cancelled_untimed"),
        )
    )


def label_churn(events: DataFrame) -> DataFrame:
    """Add ``churned`` (1 on cancellations) and ``churn_user`` (1 on all of a churner's events)."""
    churners = cancellations(events).select("userid", lit(1).alias("churn_user"))
    flagged = events.withColumn("churned", churn_flag())
    return fill_zero(join_user_columns(flagged, churners), ["churn_user"])


def label_user_events(events: DataFrame, userid: str) -> DataFrame:
    """Like ``label_churn`` for one user. The single label row is broadcast without a size check."""
    user_events = filter_events(events, userid=userid).withColumn(
        "churned", churn_flag()
    )
    return user_events.join(broadcast(user_labels(user_events)), "userid").select(
        *user_events.columns, "churn_user"
    )


def churned_so_far(events: DataFrame) -> DataFrame:
    """Add the ``label_churn`` columns and ``churned_so_far``: 1 from the first cancellation onward.

    Events with a null timestamp count as the earliest. Comparing each event with the user's first
    cancellation gives the cumulative flag without a per-user sort.
    """
    has_churned = col("cancelled_untimed") | (col("ts") >= col("cancelled_at"))
    return join_user_columns(events, cancellations(events)).select(
        *events.columns,
        churn_flag().alias("churned"),
        when(has_churned, 1).otherwise(0).alias("churned_so_far"),
        col("cancelled_untimed").isNotNull().cast("int").alias("churn_user"),
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Add time columns and the user's latest level, last activity, tenure and churn flag.

    Tenure starts at each row's own ``registration``. ``location`` is dropped, as no model uses it.
    """
    timestamped = with_event_time(events.drop("location"))
    return join_user_columns(
        timestamped, user_status(events), events_per_user="events"
    ).select(
        *timestamped.columns,
        "last_level",
        "last_event",
        elapsed("registration", "last_event", "days").alias("registered_days"),
        "churn_user",
    )
