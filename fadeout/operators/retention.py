"""Retention and cancellation analysis. All functions expect cleaned events.

Timestamps are validated with ``plausible_ts_or_null``: a value in seconds rather than
milliseconds would extend a user's history back to 1970.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    exp,
    greatest,
    lit,
    log1p,
    try_subtract,
    when,
)

from fadeout.functions.events import churn_flag, is_page
from fadeout.functions.times import DAY_MS, elapsed, month_start, plausible_ts_or_null
from fadeout.operators.ordering import running_totals
from fadeout.schema import CANCEL_PAGE, CHURN_PAGE


def compute_retention_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier retention estimate for each tenure day with a cancellation.

    A naive churn rate by tenure is biased, because most users signed up before the log begins
    (left truncation) and are still active when it ends (right censoring). A user is therefore
    ``at_risk`` only from their first event to their first cancellation or last event.

    Users without a valid tenure are excluded: those with no registration time or no timestamped
    event, churned users with no timestamped cancellation, and users who leave a day or more
    before their registration time.
    """
    counts_by_tenure = (
        _compute_observed_tenures(events)
        .unpivot(["churned"], ["entered", "left"], "edge", "tenure_days")
        .groupBy("tenure_days")
        .agg(
            count_if(col("edge") == "entered").alias("entered"),
            count_if(col("edge") == "left").alias("left"),
            count_if((col("edge") == "left") & col("churned")).alias("churned_users"),
        )
    )
    net_entries = {"present": col("entered") - col("left")}
    at_risk = col("present_so_far") + col("left")
    hazards = (
        running_totals(counts_by_tenure, [], ["tenure_days"], net_entries)
        .filter(col("churned_users") > 0)
        .select("tenure_days", at_risk.alias("at_risk"), "churned_users")
        .withColumn("hazard", col("churned_users") / col("at_risk"))
    )
    # Compute the cumulative product as a sum of logs. Spark returns null for log(0), so use -inf.
    log_survival = coalesce(log1p(-col("hazard")), lit(float("-inf")))
    survival = running_totals(hazards, [], ["tenure_days"], {"log_stay": log_survival})
    return survival.select(
        *hazards.columns, exp("log_stay_so_far").alias("retained_share")
    )


def compute_cancellation_funnel(events: DataFrame, grace_days: int = 1) -> DataFrame:
    """Count users who started cancelling, confirmed and returned, by month of first funnel step.

    A user has returned if they have an event more than ``grace_days`` after their first
    timestamped confirmation. The month is null for users with no timestamped funnel step.
    """
    ts = plausible_ts_or_null("ts")
    is_funnel_step = is_page(CANCEL_PAGE) | is_page(CHURN_PAGE)
    users = events.groupBy("userid").agg(
        bool_or(is_funnel_step).alias("started"),
        F.max(churn_flag()).alias("confirmed"),
        F.min(when(is_funnel_step, ts)).alias("started_at"),
        F.min(when(is_page(CHURN_PAGE), ts)).alias("cancelled_at"),
        F.max(ts).alias("last_event"),
    )
    has_returned = try_subtract("last_event", "cancelled_at") > grace_days * DAY_MS
    return (
        users.filter("started")
        .groupBy(date_format(month_start("started_at"), "yyyy-MM").alias("month"))
        .agg(
            count("*").alias("started_users"),
            F.sum("confirmed").alias("confirmed_users"),
            count_if(has_returned).alias("returned_users"),
        )
    )


def _compute_observed_tenures(events: DataFrame) -> DataFrame:
    """Return each user's tenure days at entry (``entered``) and exit (``left``), and churn flag."""
    ts = plausible_ts_or_null("ts")
    users = events.groupBy("userid").agg(
        F.min(plausible_ts_or_null("registration")).alias("registration"),
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
        F.min(when(is_page(CHURN_PAGE), ts)).alias("cancelled_at"),
        (F.max(churn_flag()) == 1).alias("churned"),
    )
    ended_at = when(col("churned"), col("cancelled_at")).otherwise(col("last_event"))
    tenures = users.select(
        greatest(elapsed("registration", "first_event", "days"), lit(0)).alias(
            "entered"
        ),
        elapsed("registration", ended_at, "days").alias("left"),
        "churned",
    )
    return tenures.filter(col("left") >= 0)
