"""Tests for retention by tenure and feature drift, against hand-computed or numpy results."""

from datetime import UTC, datetime

import numpy
import pytest

from fadeout.ml.drift import feature_drift
from fadeout.operators.retention import (
    compute_cancellation_funnel,
    compute_retention_curve,
)
from fadeout.plans import common_sql as sql
from fadeout.plans.features import weekly_feature_drift
from fadeout.session import create_small_df
from tests.awkward import write_dataset
from tests.support import (
    CHURN_PAGE,
    DAY,
    at,
    make_event,
    make_events_df,
    collect_sorted_rows,
    run_sql,
)

REGISTRATION_TS = at("2024-01-01")


def history(
    userid: str, pages_by_day: dict[int, str], registration=REGISTRATION_TS
) -> list[dict]:
    return [
        make_event(
            userid=userid,
            ts=REGISTRATION_TS + day * DAY,
            page=page,
            registration=registration,
        )
        for day, page in pages_by_day.items()
    ]


def convert_ts_to_seconds(events: list[dict]) -> list[dict]:
    return [{**event, "ts": event["ts"] // 1000} for event in events]


def test_users_are_at_risk_only_while_observed(spark, at_scale):
    events = [
        *history("leaves early, returns", {0: "Home", 2: CHURN_PAGE, 30: "Home"}),
        *history("falls silent", {0: "Home", 3: "Home"}),
        *history("leaves late", {1: "Home", 9: CHURN_PAGE}),
        *history("seen late", {4: "Home", 5: CHURN_PAGE}),
        *history("seen last", {20: "Home", 21: CHURN_PAGE}),
        *history("no sign-up time", {2: CHURN_PAGE}, registration=None),
        *history(
            "signs up afterwards",
            {2: CHURN_PAGE},
            registration=REGISTRATION_TS + 50 * DAY,
        ),
    ]
    assert collect_sorted_rows(
        compute_retention_curve(make_events_df(spark, events))
    ) == [
        (2, 3, 1, pytest.approx(1 / 3), pytest.approx(2 / 3)),
        (5, 2, 1, 0.5, pytest.approx(1 / 3)),
        (9, 1, 1, 1.0, 0.0),
        (21, 1, 1, 1.0, 0.0),
    ]


def test_timestamps_in_seconds_do_not_put_users_at_risk_early(spark):
    events = [
        *history("leaves at once", {0: CHURN_PAGE}),
        *history("seen late", {30: "Home", 40: CHURN_PAGE}),
        *convert_ts_to_seconds(history("seen late", {35: CHURN_PAGE})),
        *history("leaves at no known time", {0: "Home", 50: "Home"}),
        *convert_ts_to_seconds(history("leaves at no known time", {20: CHURN_PAGE})),
    ]
    curve = compute_retention_curve(make_events_df(spark, events))
    assert collect_sorted_rows(curve, "tenure_days", "at_risk", "churned_users") == [
        (0, 1, 1),
        (40, 1, 1),
    ]


def test_funnel_counts_each_user_once_per_step_reached(spark):
    events = [
        *history("thinks again", {1: "Cancel", 40: "Home"}),
        *history("leaves", {1: "Cancel", 40: CHURN_PAGE, 41: "Home"}),
        *history("returns", {35: CHURN_PAGE, 37: "Home", 38: CHURN_PAGE}),
        *history("stays", {1: "Home"}),
        *convert_ts_to_seconds(history("wrong unit", {1: CHURN_PAGE})),
        make_event(userid="untimed", ts=None, page=CHURN_PAGE),
    ]
    funnel = compute_cancellation_funnel(make_events_df(spark, events))
    assert collect_sorted_rows(funnel) == [
        ("2024-01", 2, 1, 0),
        ("2024-02", 1, 1, 1),
        (None, 2, 2, 0),
    ]


def population_stability_index(
    baseline: numpy.ndarray, current: numpy.ndarray
) -> float:
    edges = numpy.quantile(baseline, numpy.arange(1, 10) / 10)
    counts = numpy.array(
        [
            numpy.bincount(edges.searchsorted(values), minlength=10)
            for values in (baseline, current)
        ]
    )
    smoothed = counts[:, counts.any(axis=0)] + 0.5
    baseline_dist, current_dist = smoothed / smoothed.sum(axis=1, keepdims=True)
    return (
        (current_dist - baseline_dist) * numpy.log(current_dist / baseline_dist)
    ).sum()


def test_psi_is_high_only_for_shifted_feature(spark, at_scale):
    rng = numpy.random.default_rng(5)
    baseline, current = (
        {
            "moved": rng.normal(shift, 1, size),
            "steady": rng.poisson(0.5, size).astype(float),
            "constant": numpy.ones(size),
        }
        for shift, size in [(0, 600), (1, 450)]
    )
    schema = "moved double, steady double, constant double, new double"

    def make_features_df(values: dict, extra_row: dict):
        rows = [dict(zip(values, row)) for row in zip(*values.values())]
        return create_small_df(spark, [*rows, extra_row], schema)

    result = feature_drift(
        make_features_df(baseline, {}),
        make_features_df(current, {"new": 2.0}),
        [*baseline, "new"],
    )
    drift = {row.feature: row for row in result.collect()}
    for name in baseline:
        means = baseline[name].mean(), current[name].mean()
        psi = population_stability_index(baseline[name], current[name])
        assert drift[name][1:] == pytest.approx((600, 450, *means, psi))
    assert drift["moved"].psi > 0.25 and drift["steady"].psi < 0.1
    assert drift["new"][1:] == (0, 1, None, 2.0, None)


def test_weekly_drift_counts_users_in_baseline_and_current_weeks(spark, awkward_dir):
    def count_users_between(start: str, end: str) -> int:
        query = f"""SELECT DISTINCT userid FROM {sql.clean(sql.LOG_AND_ARRIVALS)}
                    WHERE ts >= {at(start)} AND ts < {at(end)}"""
        return run_sql(awkward_dir, query).num_rows

    drift = weekly_feature_drift(spark, awkward_dir, datetime(2025, 1, 1, tzinfo=UTC))
    row = drift.filter("feature = 'avg_length'").first()
    assert row.baseline_users == count_users_between("2024-12-25", "2025-01-01") > 0
    assert row.current_users == count_users_between("2025-01-01", "2025-01-08") > 0


@pytest.mark.parametrize("shift", [0, 94])
def test_latest_week_is_inferred_from_data_ignoring_outliers(spark, tmp_path, shift):
    user_counts_by_day = {-1: 9, 0: 2, 6: 3, 7: 4, 13: 5, 400: 1}
    log = [
        event
        for day, user_count in user_counts_by_day.items()
        for user in range(user_count)
        for event in history(f"{day}.{user}", {day + shift: "Home"})
    ]
    drift = weekly_feature_drift(spark, write_dataset(tmp_path, {"activity_log": log}))
    assert (
        collect_sorted_rows(drift, "baseline_users", "current_users") == [(5, 9)] * 20
    )
