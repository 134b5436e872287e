"""Per-user churn features. All functions take clean events and give one row per user.

``user_features`` builds the whole table from one scan. It goes through ``session_days`` and
``user_totals``, whose rows can be merged, so new events extend them without a rescan of old ones.
The single features are there for looking at one of them without paying for the rest.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fadeout.functions.events import churn_flag, count_page_events, intraday_sort_key
from fadeout.functions.numbers import ratio_or_zero
from fadeout.functions.times import elapsed, epoch_day
from fadeout.operators.activity import daily_activity
from fadeout.operators.events import filter_by_period
from fadeout.operators.labels import cancellations, user_status
from fadeout.operators.pages import build_page_column_names
from fadeout.schema import OUTCOME_PAGES, STORED_COLUMNS, DEFAULT_FEATURE_PAGES

# How the summary's figures combine, from rows to sessions, to days, to users.
_MERGE_AGGREGATES = {
    "events": "sum",
    "last_ts": "max",
    "peak_item": "max",
    "registration": "min",
    "length_sum": "sum",
    "length_count": "sum",
    "churned": "max",
}
_LATEST_VALUE_COLUMNS = ("dated_level", "dated_gender")

# Candidate features for refining a model: each is the first column divided by the second.
RATIO_FEATURES = {
    "adverts_per_song": ("avg_daily_rolladvert", "avg_daily_nextsong"),
    "dislikes_per_like": ("avg_daily_thumbsdown", "avg_daily_thumbsup"),
    "dislikes_per_song": ("avg_daily_thumbsdown", "avg_daily_nextsong"),
    "errors_per_song": ("avg_daily_error", "avg_daily_nextsong"),
    "likes_per_song": ("avg_daily_thumbsup", "avg_daily_nextsong"),
    "songs_per_session": ("avg_daily_nextsong", "avg_daily_sess_cnt"),
}


def user_features(
    events: DataFrame,
    pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
    zero_fill: bool = False,
) -> DataFrame:
    """The feature table: gender, latest level, tenure, ``label`` and the daily averages.

    ``avg_daily_<page>`` is the mean count over the days on which the page was used, or with
    ``zero_fill`` over all active days. The features describe a history up to its very end, the
    cancellation included; ``features_as_of`` gives those that were known beforehand.
    """
    totals = user_totals(summarise_session_days(events, pages), pages)
    return features_from_totals(totals, pages, zero_fill).drop("events")


def summarise_session_days(
    events: DataFrame, pages: Sequence[str] = DEFAULT_FEATURE_PAGES
) -> DataFrame:
    """Summarise events per user, UTC day and session. Summaries of several batches just add up.

    Level and gender are keys rather than values. That leaves only numbers to aggregate, which
    keeps the pass over the events in a hash aggregation instead of a sort.
    """
    keys = ["userid", epoch_day("ts").alias("day"), "sessionid", "level", "gender"]
    return events.groupBy(*keys).agg(
        count("*").alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(intraday_sort_key()).alias("last_moment"),
        F.max("iteminsession").alias("peak_item"),
        F.min("registration").alias("registration"),
        F.sum("length").alias("length_sum"),
        count("length").alias("length_count"),
        F.max(churn_flag()).alias("churned"),
        *[
            count_page_events(page).alias(f"on_{name}")
            for page, name in _page_column_names(pages).items()
        ],
    )


def user_totals(
    summary: DataFrame,
    pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll rows of ``session_days`` up to sums and extremes over each user's days."""
    counts = [f"`on_{name}`" for name in _page_column_names(pages).values()]
    merges = _MERGE_AGGREGATES | dict.fromkeys(counts, "sum")
    merged = [
        expr(f"{merge}({column}) AS {column}") for column, merge in merges.items()
    ]
    latest = [F.max(column).alias(column) for column in _LATEST_VALUE_COLUMNS]

    known_gender = when(
        col("gender").isNotNull(), struct("day", "last_moment", "gender")
    )
    sessions = summary.groupBy("userid", *by, "day", "sessionid").agg(
        *merged,
        F.min("first_ts").alias("first_ts"),
        F.max(struct("day", "last_moment", "level")).alias("dated_level"),
        F.max(known_gender).alias("dated_gender"),
    )
    days = sessions.groupBy("userid", *by, "day").agg(
        *merged,
        *latest,
        count("*").alias("sessions"),
        avg(elapsed("first_ts", "last_ts", "seconds")).alias("session_seconds"),
    )
    return days.groupBy("userid", *by).agg(
        *merged,
        *latest,
        count("*").alias("days"),
        F.sum("peak_item").alias("daily_peaks"),
        F.sum("sessions").alias("sessions"),
        F.sum("session_seconds").alias("session_seconds"),
        count("session_seconds").alias("timed_days"),
        *[
            expr(f"count_if(`on_{name}` > 0) AS `days_{name}`")
            for name in _page_column_names(pages).values()
        ],
    )


def merge_totals(totals: DataFrame, sign: str | None = None) -> DataFrame:
    """One row of ``user_totals`` per user. Rows whose column ``sign`` is -1 are subtracted."""
    merges = _MERGE_AGGREGATES | dict.fromkeys(_LATEST_VALUE_COLUMNS, "max")

    def merged(name: str) -> Column:
        merge = merges.get(name, "sum")
        factor = f"* {sign}" if sign and merge == "sum" else ""
        return expr(f"{merge}(`{name}` {factor}) AS `{name}`")

    figures = [name for name in totals.columns if name not in ("userid", sign)]
    return totals.groupBy("userid").agg(*map(merged, figures))


def features_from_totals(
    totals: DataFrame,
    pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
    zero_fill: bool = False,
) -> DataFrame:
    """The feature table, plus each user's ``events``, from their row of ``user_totals``."""

    def page_rate(name: str) -> Column:
        days = "days" if zero_fill else f"`days_{name}`"
        return expr(
            f"coalesce(try_divide(`on_{name}`, {days}), 0) AS `avg_daily_{name}`"
        )

    return totals.select(
        "userid",
        "dated_gender.gender",
        col("dated_level.level").alias("last_level"),
        elapsed("registration", "last_ts", "days").alias("registered_days"),
        col("churned").cast("double").alias("label"),
        ratio_or_zero("length_sum", "length_count").alias("avg_length"),
        ratio_or_zero("daily_peaks", "days").alias("avg_daily_session"),
        try_divide("sessions", "days").alias("avg_daily_sess_cnt"),
        try_divide("session_seconds", "timed_days").alias("avg_daily_sess_dur"),
        *map(page_rate, _page_column_names(pages).values()),
        "events",
    )


def add_page_rate_metadata(features: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Note in the metadata of each page rate, which Parquet keeps, the ``page`` that it is for."""
    page_of = {
        f"avg_daily_{name}": {"page": page}
        for page, name in _page_column_names(pages).items()
    }
    return features.select(
        [col(name).alias(name, metadata=page_of.get(name)) for name in features.columns]
    )


def flatten_page_rates(features: DataFrame) -> DataFrame:
    """One row per user and labelled page rate: its ``page``, ``column_name`` and ``value``."""
    rates = [field for field in features.schema if "page" in field.metadata]
    cells = [
        struct(lit(rate.metadata["page"]), lit(rate.name), rate.name) for rate in rates
    ]
    cell = "struct<page:string, column_name:string, value:double>"
    listed = array(*[each.cast(cell) for each in cells]).cast(f"array<{cell}>")
    others = [field.name for field in features.schema if field not in rates]
    return features.select(*others, inline(listed))


def features_as_of(
    events: DataFrame,
    cutoff: datetime,
    horizon: timedelta,
    pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
) -> DataFrame:
    """Features from before ``cutoff``, for the users who had not cancelled by then.

    ``label`` says who cancelled within the ``horizon`` that followed. It is the only column
    that later events can change.
    """
    remaining = user_features(filter_by_period(events, end=cutoff), pages).filter(
        col("label") == 0
    )
    leavers = cancellations(filter_by_period(events, cutoff, cutoff + horizon))
    return (
        remaining.join(leavers, "userid", "left")
        .withColumn("label", col("cancelled_at").isNotNull().cast("double"))
        .select(*remaining.columns)
    )


def with_ratio_features(features: DataFrame) -> DataFrame:
    """Add the ``RATIO_FEATURES``, which describe how people listen rather than how much."""
    ratios = {name: ratio_or_zero(*columns) for name, columns in RATIO_FEATURES.items()}
    return features.withColumns(ratios)


def select_model_columns(enriched: DataFrame) -> DataFrame:
    """Keep the per-user columns of enriched events, with ``churn_user`` renamed to ``label``."""
    per_event = [name for name in STORED_COLUMNS if name not in ("userid", "gender")]
    per_user = enriched.drop(*per_event, "event_ts", "date", "last_event", "churned")
    return per_user.withColumnRenamed("churn_user", "label")


def last_event(events: DataFrame) -> DataFrame:
    """``last_event``: the time of the user's newest event."""
    return events.groupBy("userid").agg(F.max("ts").alias("last_event"))


def registered_days(events: DataFrame) -> DataFrame:
    """``registered_days``: whole days from the earliest sign-up time to the newest event."""
    tenure = elapsed(F.min("registration"), F.max("ts"), "days")
    return events.groupBy("userid").agg(tenure.alias("registered_days"))


def last_level(events: DataFrame) -> DataFrame:
    """``last_level``: the subscription level on the user's newest event."""
    return user_status(events).select("userid", "last_level")


def mean_song_length(events: DataFrame) -> DataFrame:
    """``avg_length``: the mean duration of the songs played, or 0 without any."""
    return events.groupBy("userid").agg(zeroifnull(avg("length")).alias("avg_length"))


def daily_peak_items(events: DataFrame) -> DataFrame:
    """``avg_daily_session``: the mean over active days of the day's highest ``iteminsession``."""
    return _daily_average(events, col("max_iteminsession"), "avg_daily_session")


def daily_session_count(events: DataFrame, compat: bool = False) -> DataFrame:
    """``avg_daily_sess_cnt``: the mean number of sessions on an active day.

    ``compat`` gives a constant 1.0, for older models that were trained on that placeholder.
    """
    return _daily_average(
        events, lit(1) if compat else col("sessions"), "avg_daily_sess_cnt"
    )


def daily_session_duration(events: DataFrame) -> DataFrame:
    """``avg_daily_sess_dur``: the mean over active days of the mean session length in seconds."""
    return _daily_average(events, col("avg_sess_dur"), "avg_daily_sess_dur")


def daily_page_rates(
    events: DataFrame,
    pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
    zero_fill: bool = False,
) -> DataFrame:
    """The ``avg_daily_<page>`` columns of ``user_features``."""
    columns = [f"avg_daily_{name}" for name in _page_column_names(pages).values()]
    return user_features(events, pages, zero_fill).select("userid", *columns)


def _daily_average(events: DataFrame, figure: Column, name: str) -> DataFrame:
    return daily_activity(events).groupBy("userid").agg(avg(figure).alias(name))


def _page_column_names(pages: Sequence[str]) -> dict[str, str]:
    if set(pages) & set(OUTCOME_PAGES):
        raise ValueError(f"{OUTCOME_PAGES} give the label away and cannot be features")
    return build_page_column_names(pages)
