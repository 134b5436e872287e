"""Tests that compare approximate aggregates, samples and previews with exact results."""

import math
from collections import Counter

import numpy
import pytest

from fadeout.operators.events import sample_users
from fadeout.operators.profiling import estimate_cardinalities
from fadeout.plans import cohorts, events, live, profiles
from fadeout.plans import common_sql as sql
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources.dataset import Dataset
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, query))))


def test_approx_column_cardinalities_are_within_tolerance(spark, data_dir):
    counts_sql = sql.union_all(
        f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM {sql.CLEAN_LOG}"
        for name in EVENT_COLUMNS
    )
    expected = [
        (name, non_null_count, pytest.approx(distinct_count, rel=0.03))
        for name, non_null_count, distinct_count in sorted(
            query_exact_rows(data_dir, counts_sql)
        )
    ]
    assert (
        collect_sorted_rows(profiles.approx_column_cardinality(spark, data_dir))
        == expected
    )


def test_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    df = spark.range(0, 200_000, 1, 1)
    baseline = estimate_cardinalities(df, ["id"]).first()
    with_duplicates = estimate_cardinalities(
        df.union(df).repartition(7), ["id"]
    ).first()
    assert (
        baseline.approx_distinct
        == with_duplicates.approx_distinct
        == pytest.approx(200_000, rel=0.03)
    )


def test_approx_cohort_sizes_are_within_tolerance(spark, data_dir):
    counts_sql = f"""SELECT state, device, level, count(*), count(DISTINCT userid)
                 FROM {sql.LABELLED_LOG} GROUP BY ALL ORDER BY ALL"""
    expected = [
        (*cohort, pytest.approx(user_count, rel=0.1, abs=3))
        for *cohort, user_count in query_exact_rows(data_dir, counts_sql)
    ]
    assert collect_sorted_rows(cohorts.approx_cohort_users(spark, data_dir)) == expected


def test_approx_daily_users_and_sessions_are_within_tolerance(spark, data_dir):
    counts_sql = f"""SELECT {sql.DATE}, count(*), count(DISTINCT userid),
                        count(DISTINCT (userid, sessionid))
                 FROM {sql.clean(sql.TOPIC_EVENTS)} WHERE ts IS NOT NULL
                 GROUP BY ALL ORDER BY ALL"""
    expected = [
        (
            date,
            row_count,
            pytest.approx(user_count, rel=0.03),
            pytest.approx(session_count, rel=0.03),
        )
        for date, row_count, user_count, session_count in query_exact_rows(
            data_dir, counts_sql
        )
    ]
    assert (
        collect_sorted_rows(live.stream_approx_daily_users(spark, data_dir)) == expected
    )


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    log_pdf = run_sql(data_dir, f"SELECT * FROM {sql.LABELLED_LOG}").to_pandas()
    quantiles = profiles.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * 5 * log_pdf.churn_user.nunique()
    for row in quantiles:
        values = (
            log_pdf[log_pdf.churn_user == row.churn_user][row.column_name]
            .dropna()
            .to_numpy(float)
        )
        assert row.filled == len(values) and row.value in values
        assert 100 * numpy.mean(values < row.value) <= row.percent + 1
        assert 100 * numpy.mean(values <= row.value) >= row.percent - 1


def test_user_sample_keeps_all_events_per_user_and_ignores_row_order(spark, data_dir):
    log_df = Dataset(spark, data_dir).clean_log()
    full_counts = dict(log_df.groupBy("userid").count().collect())
    sample_df = events.sample_users_for_exploration(spark, data_dir)
    sample_counts = dict(sample_df.groupBy("userid").count().collect())

    assert sample_counts.items() <= full_counts.items()
    assert abs(len(sample_counts) - len(full_counts) / 10) <= 1 + 1.2 * math.sqrt(
        len(full_counts)
    )
    resampled_df = sample_users(
        log_df.union(log_df).select("userid").repartition(3), 0.1, 42
    )
    assert {
        userid for (userid,) in resampled_df.distinct().collect()
    } == sample_counts.keys()


def test_preview_returns_subset_of_clean_events(spark, data_dir):
    preview_df = events.preview_events(spark, data_dir)
    clean_counts = Counter(
        collect_sorted_rows(Dataset(spark, data_dir).clean_log(), *preview_df.columns)
    )
    preview_counts = Counter(collect_sorted_rows(preview_df))
    assert preview_counts <= clean_counts and preview_counts.total() == min(
        10, clean_counts.total()
    )
