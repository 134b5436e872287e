"""Cohort analysis of churned and retained users. Inputs are cleaned events unless noted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    floor,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fadeout.functions.events import churn_flag, is_page
from fadeout.functions.times import elapsed, month_start
from fadeout.operators.activity import page_counts
from fadeout.operators.distributions import box_stats, exact_quantiles, unpivot_columns
from fadeout.operators.events import CONTEXT_SOURCES, fill_zero, with_context
from fadeout.operators.joins import join_user_columns
from fadeout.operators.labels import cancellations, user_labels
from fadeout.operators.pages import build_matrix_column_names
from fadeout.schema import CHURN_PAGE, DEFAULT_FEATURE_PAGES
from fadeout.session import materialize, create_small_df

# Standard cohort reports, mapped to the two columns that each one groups users by.
COHORT_REPORTS = {
    "level_churn": ("level", "churn_user"),
    "gender_level": ("gender", "level"),
    "device_level": ("device", "level"),
    "state_churn": ("state", "churn_user"),
}
CHURN_CLASSES = {"retained": 0, "churned": 1}
ENGAGEMENT_MEASURES = ("registered_days", "sessionid_count", "avg_iteminsession")


def churn_rate(events: DataFrame) -> DataFrame:
    """Return a single row with the user count, churned user count and churn rate."""
    return user_labels(events).agg(*_churn_aggregates(col("churn_user") == 1))


def cohort_members(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of ``userid`` and ``keys`` in the events.

    Keys can be event columns, ``state``, ``device`` or ``churn_user``. Events are pre-aggregated,
    so string parsing and the label join run per cohort member rather than per event.
    """
    event_keys = [key for key in keys if key != "churn_user"]
    source_columns = dict.fromkeys(CONTEXT_SOURCES.get(key, key) for key in event_keys)
    aggregated = events.groupBy("userid", *source_columns).agg(
        F.max(churn_flag()).alias("churned")
    )
    cohorts = with_context(aggregated).groupBy("userid", *event_keys)
    members = cohorts.agg(F.max("churned").alias("churned"))
    if "churn_user" in keys:
        members = materialize(members)
        churners = members.filter("churned = 1").select(
            "userid", lit(1).alias("churn_user")
        )
        members = fill_zero(
            join_user_columns(members, churners.distinct()), ["churn_user"]
        )
    return members.select("userid", *keys)


def count_users_by(events: DataFrame, *keys: str) -> DataFrame:
    """Return the exact number of distinct ``users`` per combination of ``keys``.

    Keys use event-level values, so a user who changed level counts under both levels.
    """
    return cohort_members(events, keys).groupBy(*keys).agg(count("*").alias("users"))


def approx_count_users_by(
    events: DataFrame, *keys: str, rsd: float = 0.02
) -> DataFrame:
    """Count events and estimate distinct users, grouped by event columns, ``state`` or ``device``.

    Unlike ``count_users_by``, this shuffles one small sketch per cohort instead of its user IDs.
    """
    approx_users = greatest(approx_count_distinct("userid", rsd), lit(1))
    cohorts = with_context(events).groupBy(*keys)
    return cohorts.agg(count("*").alias("events"), approx_users.alias("approx_users"))


def cohort_reports(
    events: DataFrame, reports: Mapping[str, tuple[str, str]] = COHORT_REPORTS
) -> DataFrame:
    """Compute multiple ``count_users_by`` reports in a single pass, with keys cast to strings."""
    keys = sorted({key for pair in reports.values() for key in pair})
    report_structs = [
        struct(
            lit(report).alias("report"),
            col(first_key).cast("string").alias("first_key"),
            col(second_key).cast("string").alias("second_key"),
        )
        for report, (first_key, second_key) in reports.items()
    ]
    return (
        cohort_members(events, keys)
        .select("userid", inline(array(*report_structs)))
        .groupBy("report", "first_key", "second_key")
        .agg(count_distinct("userid").alias("users"))
    )


def cohort_crosstab(
    counts: DataFrame,
    index_col: str,
    pivot_col: str,
    pivot_values: Mapping[str, object],
) -> DataFrame:
    """Pivot a ``count_users_by`` result on ``pivot_col``, with one row per ``index_col`` value.

    ``pivot_values`` maps each output column name to its pivot value. Cells with no users are null.
    """
    agg_exprs = [
        F.sum(when(col(pivot_col) == value, col("users"))).alias(name)
        for name, value in pivot_values.items()
    ]
    return counts.groupBy(index_col).agg(*agg_exprs)


def user_engagement(events: DataFrame) -> DataFrame:
    """Compute each user's churn flag, mean tenure, session count and mean ``iteminsession``.

    Tenure runs from each event's ``registration`` to the user's last event, averaged over events.
    """
    sessions = materialize(
        events.groupBy("userid", "sessionid", "registration").agg(
            count("*").alias("events"),
            F.max("ts").alias("last_ts"),
            F.max(churn_flag()).alias("churned"),
            F.sum(col("iteminsession").cast("double")).alias("item_sum"),
            count("iteminsession").alias("item_count"),
        )
    )
    last_events = sessions.groupBy("userid").agg(F.max("last_ts").alias("last_event"))
    tenure = elapsed("registration", "last_event", "days").cast("double")
    weight = when(tenure.isNotNull(), col("events"))
    return (
        join_user_columns(sessions, last_events)
        .groupBy("userid")
        .agg(
            F.max("churned").alias("churn_user"),
            (F.sum(tenure * weight) / F.sum(weight)).alias("registered_days"),
            count_distinct("sessionid").alias("sessionid_count"),
            try_divide(F.sum("item_sum"), F.sum("item_count")).alias(
                "avg_iteminsession"
            ),
        )
    )


def page_use_box_stats(
    events: DataFrame, pages: Sequence[str] = DEFAULT_FEATURE_PAGES
) -> DataFrame:
    """Compute box plot statistics of per-user event counts, by page and churn class."""
    page_structs = [
        struct(lit(page).alias("page"), col(name).cast("double").alias("value"))
        for page, name in build_matrix_column_names(pages).items()
    ]
    churn_user = (col("churn") > 0).cast("int").alias("churn_user")
    values = page_counts(events, pages).select(churn_user, inline(array(*page_structs)))
    return box_stats(values, ["page", "churn_user"]).withColumnRenamed("count", "users")


def compare_features_by_churn(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, mean and median of feature table columns for each churn class."""
    values = unpivot_columns(features, columns, ["label"], "feature")
    summary = exact_quantiles(values, ["feature", "label"], {"median": 0.5})
    agg_exprs = []
    for name, label in CHURN_CLASSES.items():
        in_class = col("label") == label
        agg_exprs += [
            zeroifnull(F.max(when(in_class, col("count")))).alias(f"{name}_users"),
            F.max(when(in_class, col("mean"))).alias(f"{name}_mean"),
            F.max(when(in_class, col("median"))).alias(f"{name}_median"),
        ]
    # Ensure that all-null features still get an output row.
    all_features = create_small_df(
        features.sparkSession,
        ({"feature": column} for column in columns),
        "feature string",
    )
    return (
        summary.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*agg_exprs)
    )


def churn_by_bands(
    features: DataFrame, bin_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Compute the churn rate of a feature table, grouped by fixed-width bins of its columns.

    ``bin_specs`` maps an output name to a column and bin width. Bins are labeled by their lower edge.
    """
    edges = [
        (floor(col(column) / width) * width).try_cast("int").alias(name)
        for name, (column, width) in bin_specs.items()
    ]
    return features.groupBy(*edges).agg(*_churn_aggregates(col("label") == 1))


def monthly_churn(events: DataFrame) -> DataFrame:
    """Count active users and first cancellations per signup month and activity month."""
    user_months = events.groupBy("userid", month_start("ts").alias("month")).agg(
        F.min("registration").alias("registration"),
        bool_or(is_page(CHURN_PAGE)).alias("cancelled"),
    )
    # Each window partition has one row per month, regardless of the user's event count.
    user_window = Window.partitionBy("userid")
    signup_month = month_start(F.min("registration").over(user_window))
    churn_month = F.min(when(col("cancelled"), col("month"))).over(user_window)
    return (
        user_months.select(
            date_format(signup_month, "yyyy-MM").alias("signup_month"),
            date_format("month", "yyyy-MM").alias("activity_month"),
            (col("month") == churn_month).alias("churned"),
        )
        .filter(col("activity_month").isNotNull())
        .groupBy("signup_month", "activity_month")
        .agg(*_churn_aggregates(col("churned")))
        .withColumnRenamed("users", "active_users")
    )


def pages_before_cancellation(events: DataFrame, days: int = 7) -> DataFrame:
    """Count events and users per page and day over the ``days`` before a user's first cancellation."""
    first_cancellations = cancellations(events).select("userid", "cancelled_at")
    days_before = elapsed("ts", "cancelled_at", "days")
    return (
        join_user_columns(
            events.select("userid", "ts", "page"), first_cancellations, "inner"
        )
        .filter((col("ts") < col("cancelled_at")) & (days_before < days))
        .groupBy(days_before.alias("days_before"), "page")
        .agg(count("*").alias("events"), count_distinct("userid").alias("users"))
    )


def _churn_aggregates(churned: Column) -> list[Column]:
    return [
        count("*").alias("users"),
        count_if(churned).alias("churned_users"),
        try_divide(count_if(churned), count("*")).alias("churn_rate"),
    ]
