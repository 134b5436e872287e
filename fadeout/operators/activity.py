"""Activity aggregates by session, day, hour and page. Inputs are cleaned events unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, zeroifnull

from fadeout.functions.events import churn_flag, count_page_events, has_user
from fadeout.functions.sketches import approx_distinct, digest
from fadeout.functions.times import elapsed, epoch_day, event_date, hour_start
from fadeout.operators.pages import is_feature_page, build_matrix_column_names
from fadeout.schema import (
    ADVERT_PAGE,
    CANCEL_PAGE,
    CHURN_PAGE,
    SONG_PAGE,
    DEFAULT_FEATURE_PAGES,
)


def session_summaries(events: DataFrame) -> DataFrame:
    """Return one row per user and session, without splitting at midnight or inactivity gaps.

    Uses a single aggregation, so it also supports streaming.
    """
    return events.groupBy("userid", "sessionid").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        elapsed(F.min("ts"), F.max("ts"), "seconds").alias("duration_seconds"),
        count("*").alias("events"),
        count_page_events(SONG_PAGE).alias("songs"),
        F.max("iteminsession").alias("max_iteminsession"),
        F.max(churn_flag()).alias("cancelled"),
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity per user and UTC date. A session that crosses midnight counts on both days."""
    sessions = events.groupBy(
        "userid", event_date("ts").alias("date"), "sessionid"
    ).agg(
        count("*").alias("events"),
        count_page_events(SONG_PAGE).alias("songs"),
        F.max("iteminsession").alias("peak_item"),
        elapsed(F.min("ts"), F.max("ts"), "seconds").alias("seconds"),
    )
    return sessions.groupBy("userid", "date").agg(
        F.sum("events").alias("events"),
        F.sum("songs").alias("songs"),
        count("*").alias("sessions"),
        zeroifnull(F.max("peak_item")).alias("max_iteminsession"),
        avg("seconds").alias("avg_sess_dur"),
    )


def daily_report(events: DataFrame) -> DataFrame:
    """Compute exact service-wide metrics per UTC date and subscription level.

    Rolling up from sessions to users to days gives three distinct counts in a single pass.
    """
    totals = [
        F.sum(name).alias(name)
        for name in ("events", "songs", "adverts", "song_seconds")
    ]
    sessions = (
        events.filter(col("ts").isNotNull())
        .groupBy(event_date("ts").alias("date"), "level", "userid", "sessionid")
        .agg(
            count("*").alias("events"),
            count_page_events(SONG_PAGE).alias("songs"),
            count_page_events(ADVERT_PAGE).alias("adverts"),
            zeroifnull(F.sum("length")).alias("song_seconds"),
            F.max(churn_flag()).alias("cancelled"),
        )
    )
    users = sessions.groupBy("date", "level", "userid").agg(
        *totals, count("*").alias("sessions"), F.max("cancelled").alias("cancelled")
    )
    return users.groupBy("date", "level").agg(
        F.sum("events").alias("events"),
        count("*").alias("active_users"),
        F.sum("sessions").alias("sessions"),
        F.sum("songs").alias("songs"),
        F.sum("adverts").alias("adverts"),
        F.sum("cancelled").alias("cancelling_users"),
        F.sum("song_seconds").alias("song_seconds"),
    )


def approx_daily_users(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and sessions per UTC date. Supports streaming."""
    digests = events.filter(col("ts").isNotNull()).select(
        event_date("ts").alias("date"),
        digest("userid").alias("user_digest"),
        digest("userid", "sessionid").alias("session_digest"),
    )
    return digests.groupBy("date").agg(
        count("*").alias("events"),
        approx_distinct("user_digest").alias("approx_users"),
        approx_distinct("session_digest").alias("approx_sessions"),
    )


def hourly_page_counts(events: DataFrame) -> DataFrame:
    """Count all events, including anonymous ones, per UTC hour and page. Supports streaming."""
    return (
        events.filter(col("ts").isNotNull())
        .groupBy(hour_start("ts").alias("hour_start"), "page")
        .agg(
            count("*").alias("events"), count_if(~has_user()).alias("anonymous_events")
        )
    )


def page_counts(
    events: DataFrame, pages: Sequence[str] = DEFAULT_FEATURE_PAGES
) -> DataFrame:
    """Count events per user for each of ``pages``, plus ``cancel``, ``churn`` and ``other_pages``."""
    page_columns = {
        **build_matrix_column_names(pages),
        CANCEL_PAGE: "cancel",
        CHURN_PAGE: "churn",
    }
    other_page_count = count("*") - count_if(col("page").isin(*page_columns))
    return events.groupBy("userid").agg(
        *[count_page_events(page).alias(name) for page, name in page_columns.items()],
        other_page_count.alias("other_pages"),
    )


def page_rates(events: DataFrame) -> DataFrame:
    """Compute average daily event counts, with one row per user and visited page.

    ``avg_daily`` averages over the days the page was visited, and ``avg_daily_zero_filled``
    over all of the user's active days. The output is in long format, so no page list is needed.
    """
    dated_events = events.select("userid", "page", epoch_day("ts").alias("day"))
    active_days = (
        dated_events.select("userid", "day")
        .distinct()
        .groupBy("userid")
        .agg(count("*").alias("days"))
    )
    visits = (
        dated_events.filter(is_feature_page())
        .groupBy("userid", "page", "day")
        .count()
        .groupBy("userid", "page")
        .agg(F.sum("count").alias("events"), count("*").alias("page_days"))
    )
    # The join is safe from skew: each user has at most one row per page.
    return visits.join(active_days, "userid").select(
        *visits.columns,
        (col("events") / col("page_days")).alias("avg_daily"),
        (col("events") / col("days")).alias("avg_daily_zero_filled"),
    )
