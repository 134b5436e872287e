"""Column-level data profiling of the activity log."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import distributions, profiling
from fadeout.operators.labels import label_churn
from fadeout.schema import EVENT_COLUMNS, MEASURE_COLUMNS
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import scan_events


def profile_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, missing values, summary statistics and cardinality per column."""
    events = scan_events(spark, Dataset(spark, data_dir).path("activity_log"))
    return profiling.profile_events(events)


def categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column."""
    return profiling.compute_value_counts(Dataset(spark, data_dir).clean_log())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each event column."""
    return profiling.estimate_cardinalities(
        Dataset(spark, data_dir).clean_log(), EVENT_COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the numeric event columns, for churned and for retained users."""
    labelled_events = label_churn(Dataset(spark, data_dir).clean_log())
    return distributions.approx_quantiles(
        labelled_events, MEASURE_COLUMNS, ["churn_user"]
    )
