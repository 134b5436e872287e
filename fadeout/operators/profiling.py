"""Data profiling: summary statistics for a table's columns and partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    stddev_samp,
    struct,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from fadeout.functions.events import has_user, is_clean
from fadeout.functions.sketches import approx_distinct, digest
from fadeout.functions.times import event_date
from fadeout.operators.events import count_duplicates
from fadeout.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS
from fadeout.session import create_small_df

_STATISTICS = {
    "mean": avg,
    "stddev": stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}


def count_rows(rows: DataFrame) -> DataFrame:
    """Return a single row with the row count in ``total_rows``."""
    return rows.agg(count("*").alias("total_rows"))


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Count nulls and empty strings per column. Whitespace and NaN do not count as missing."""
    metrics = {
        field.name: {"total_rows": count("*"), "missing": count_if(_is_missing(field))}
        for field in rows.schema
    }
    return _aggregate_per_column(rows, metrics)


def summarize_numeric_columns(
    rows: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the non-null count, mean, sample standard deviation, min and max per column."""
    metrics = {
        name: {"filled": count(name), **_build_stat_exprs(col(name))}
        for name in columns
    }
    return _aggregate_per_column(rows, metrics)


def compute_value_counts(
    rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count ``events`` per distinct value of each categorical column, including null."""
    return (
        rows.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("events"))
    )


def estimate_cardinalities(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null and approximate distinct counts per column, without shuffling input rows."""
    metrics = {
        name: {"filled": count(name), "approx_distinct": approx_distinct(name)}
        for name in columns
    }
    return _aggregate_per_column(
        rows.select(*[digest(name).alias(name) for name in columns]), metrics
    )


def profile_partitions(events: DataFrame) -> DataFrame:
    """Count rows, distinct rows and users per ``part_date``, exposing any duplicate rows."""
    return (
        count_duplicates(events)
        .groupBy("part_date")
        .agg(
            F.sum("copies").alias("events"),
            count("*").alias("distinct_events"),
            count_distinct(when(has_user(), col("userid"))).alias("users"),
        )
    )


def count_page_events_by_partition(events: DataFrame) -> DataFrame:
    """Count ``events`` per ``part_date`` and page."""
    return events.groupBy("part_date", "page").agg(count("*").alias("events"))


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Count ``messages`` by the UTC date of ``msg_time`` and arrival delay in calendar days.

    ``days_late`` is the number of daily partitions between the event date and the arrival date.
    It is null when ``ts`` is null.
    """
    arrival_date = event_date(unix_millis("msg_time"))
    days_late = datediff(arrival_date, event_date("ts"))
    delays = events.groupBy(
        arrival_date.alias("arrival_date"), days_late.alias("days_late")
    )
    return delays.agg(count("*").alias("messages"))


def profile_events(events: DataFrame) -> DataFrame:
    """Profile missing values in all events, and statistics and category counts in clean events."""
    flagged = events.withColumn("clean", is_clean())
    metrics = {}
    for field in events.drop(*CATEGORY_COLUMNS).schema:
        clean_value = when(col("clean"), col(field.name))
        metrics[field.name] = {
            "total_rows": count("*"),
            "missing": count_if(_is_missing(field)),
            "clean_rows": count_if("clean"),
            "clean_values": count(clean_value),
            **_build_stat_exprs(clean_value if field.name in MEASURE_COLUMNS else None),
        }
    category_stats = _profile_categories(flagged)
    return _aggregate_per_column(flagged, metrics).unionByName(
        category_stats, allowMissingColumns=True
    )


def _profile_categories(flagged: DataFrame) -> DataFrame:
    """Derive all categorical column metrics from value counts, so the columns are scanned once."""
    unpivoted = flagged.unpivot(
        ["clean"], list(CATEGORY_COLUMNS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value", "clean").count()
    # Placeholders ensure one output row per column, even for an empty table.
    placeholder_rows = ({"column_name": name} for name in CATEGORY_COLUMNS)
    placeholders = create_small_df(
        flagged.sparkSession, placeholder_rows, "column_name string"
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("count")).alias("total_rows"),
            count_rows_where(_is_missing(value_counts.schema["value"])).alias(
                "missing"
            ),
            count_rows_where(col("clean")).alias("clean_rows"),
            count_rows_where(col("clean") & col("value").isNotNull()).alias(
                "clean_values"
            ),
            count_if("clean").alias("categories"),
        )
    )


def _aggregate_per_column(
    rows: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the aggregates of all columns in one pass and return one row per column."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            *[exprs[name].alias(name) for name in exprs]
        )
        for column, exprs in metrics.items()
    ]
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _is_missing(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return value.isNull() | (value == "")
    return value.isNull()


def _build_stat_exprs(value: Column | None) -> dict[str, Column]:
    if value is None:
        return dict.fromkeys(_STATISTICS, lit(None).cast("double"))
    return {
        name: agg_func(value).cast("double") for name, agg_func in _STATISTICS.items()
    }
