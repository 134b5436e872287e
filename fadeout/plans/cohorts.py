"""Cohort analyses comparing churned and retained users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fadeout.operators import cohorts, distributions, journeys, retention
from fadeout.sources.dataset import Dataset


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, churned user count and churn rate."""
    return cohorts.churn_rate(Dataset(spark, data_dir).clean_log())


def explore_churn_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by subscription level, gender, device, state and churn label."""
    return cohorts.cohort_reports(Dataset(spark, data_dir).clean_log())


def device_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate users by device and subscription level (free, paid or other)."""
    level = when(col("level").isin("free", "paid"), col("level")).otherwise("other")
    log = Dataset(spark, data_dir).clean_log().withColumn("level", level)
    counts = cohorts.count_users_by(log, "device", "level")
    columns = {name: name for name in ("free", "paid", "other")}
    return cohorts.cohort_crosstab(counts, "device", "level", columns)


def state_churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and churned users by state."""
    counts = cohorts.count_users_by(
        Dataset(spark, data_dir).clean_log(), "state", "churn_user"
    )
    return cohorts.cohort_crosstab(counts, "state", "churn_user", cohorts.CHURN_CLASSES)


def approx_cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count by state, device and level."""
    return cohorts.approx_count_users_by(
        Dataset(spark, data_dir).clean_log(), "state", "device", "level"
    )


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's tenure, session count, mean position in a session and churn label."""
    return cohorts.user_engagement(Dataset(spark, data_dir).clean_log())


def engagement_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the engagement measures for churned and retained users."""
    users = user_engagement(spark, data_dir)
    values = distributions.unpivot_columns(
        users, cohorts.ENGAGEMENT_MEASURES, ["churn_user"], "measure"
    )
    histograms = distributions.histogram(values, ["measure", "churn_user"])
    return histograms.withColumnRenamed("count", "users")


def page_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of page visits per user for churned and retained users."""
    return cohorts.page_use_box_stats(Dataset(spark, data_dir).clean_log())


def monthly_churn_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active and churned users by sign-up month."""
    return cohorts.monthly_churn(Dataset(spark, data_dir).clean_log())


def pages_before_cancellation(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count daily page visits over the ``days`` days before each user's first cancellation."""
    return cohorts.pages_before_cancellation(Dataset(spark, data_dir).clean_log(), days)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retention by days since sign-up, treating still-active users as censored."""
    return retention.compute_retention_curve(Dataset(spark, data_dir).clean_log())


def cancellation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who started cancelling, confirmed and later returned, by month."""
    return retention.compute_cancellation_funnel(Dataset(spark, data_dir).clean_log())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and session exits for churned and retained users."""
    return journeys.page_transitions(Dataset(spark, data_dir).clean_log())
