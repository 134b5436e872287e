"""Tests for plans on a synthetic four-user event log, against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from fadeout.plans import cohorts, evaluation, events, features, ingest
from tests.awkward import write_dataset
from tests.support import CHURN_PAGE, as_json, at, make_event, collect_sorted_rows

USERS = {
    "a": {
        "useragent": "M (Mac)",
        "location": "X, NA",
        "registration": at("2024-09-20"),
    },
    "b": {
        "useragent": "M (Mac)",
        "location": "Y, NB",
        "registration": at("2024-09-25"),
    },
    "c": {
        "useragent": "M (Tab; 2)",
        "location": "X, NA",
        "registration": at("2024-11-01"),
    },
    "d": {"useragent": "plain", "location": "nowhere", "registration": None},
}
LOG = [
    ("a", "2024-11-29", 1, 0, "free", "Home"),
    ("a", "2024-11-30T12:00", 1, 1, "free", "Roll Advert"),
    ("a", "2024-11-30T12:00", 1, 1, "free", "Roll Advert"),
    ("a", "2024-12-01", 1, 2, "paid", CHURN_PAGE),
    ("a", "2024-12-02", 2, 0, "free", "Home"),
    ("b", "2024-11-30", 1, 0, "free", "Home"),
    ("b", "2024-12-01", 1, 4, "free", "Home"),
    ("c", "2024-11-11", 1, 3, "paid", CHURN_PAGE),
    ("d", "2024-11-05", 1, None, None, "Home"),
]
# User a was scored twice, one scoring attempt for d failed, and z is not in the log.
SCORES = [
    ("a", 0.95),
    ("a", 0.91),
    ("b", 0.6),
    ("c", 0.6),
    ("d", 0.1),
    ("d", -1.0),
    ("z", 1.0),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    log = [
        make_event(
            ts=at(time), sessionid=session, iteminsession=item, level=level, page=page
        )
        | {"userid": user, **USERS[user]}
        for user, time, session, item, level, page in LOG
    ]
    metadata = {
        "msg_partition": 0,
        "msg_time": datetime(2024, 12, 1, 0, 30, tzinfo=UTC),
    }
    payloads = [*(as_json(event).encode() for event in log[:4]), None]
    tables = {
        "activity_log": log,
        "legacy_scores": [
            {"userid": u, "model_name": "m", "score": s} for u, s in SCORES
        ],
        "topic_messages": [
            {**metadata, "msg_offset": n, "value": v} for n, v in enumerate(payloads)
        ],
    }
    data_dir = write_dataset(tmp_path_factory.mktemp("worked"), tables)
    return lambda plan: plan(spark, data_dir)


def test_campaign_gains_deduplicates_scored_users(run):
    gains = run(evaluation.campaign_gains).filter("percent IN (20, 50, 100)")
    assert collect_sorted_rows(
        gains, "percent", "contacted", "churners_reached", "lift"
    ) == [
        (20, 1, 1.0, 2.0),
        (50, 2, 1.5, 1.5),
        (100, 4, 2.0, 1.0),
    ]


def test_calibration(run):
    assert collect_sorted_rows(
        run(evaluation.score_calibration).drop("model_name")
    ) == [
        pytest.approx((1, 1, 0.1, 0.0, 0.01)),
        pytest.approx((6, 2, 0.6, 0.5, 0.26)),
        pytest.approx((9, 2, 0.93, 1.0, 0.0053)),
    ]


def test_best_f1_threshold(run):
    assert collect_sorted_rows(run(evaluation.best_f1_threshold)) == [
        ("m", 0.6, 3, 1, 0, 6 / 7)
    ]


def test_top_users_at_risk_excludes_churned_users(run):
    expected = [("m", "free", 1, "b", 0.6), ("m", None, 1, "d", 0.1)]
    assert collect_sorted_rows(run(evaluation.top_users_at_risk)) == expected


def test_churned_so_far(run):
    user_events = run(events.churned_so_far).filter("userid = 'a'")
    flags = [
        row[1:]
        for row in collect_sorted_rows(
            user_events, "ts", "churned", "churned_so_far", "churn_user"
        )
    ]
    assert flags == [(0, 0, 1)] * 3 + [(1, 1, 1), (0, 1, 1)]


def test_engagement(run):
    assert sorted(run(cohorts.user_engagement).collect()) == [
        ("a", 1, 73.0, 2, 0.8),
        ("b", 0, 67.0, 1, 2.0),
        ("c", 1, 10.0, 1, 3.0),
        ("d", 0, None, 1, None),
    ]


def test_monthly_churn(run):
    assert collect_sorted_rows(run(cohorts.monthly_churn_by_signup_cohort)) == [
        ("2024-09", "2024-11", 2, 0, 0.0),
        ("2024-09", "2024-12", 2, 1, 0.5),
        ("2024-11", "2024-11", 1, 1, 1.0),
        (None, "2024-11", 1, 0, 0.0),
    ]


def test_pages_before_cancellation(run):
    expected = [(0, "Roll Advert", 2, 1), (2, "Home", 1, 1)]
    assert collect_sorted_rows(run(cohorts.pages_before_cancellation)) == expected


def test_page_transitions(run, at_scale):
    assert collect_sorted_rows(run(cohorts.page_transitions)) == [
        (0, "Home", "Home", 1, 1, 1 / 3),
        (0, "Home", None, 2, 2, 2 / 3),
        (1, CHURN_PAGE, None, 2, 2, 1.0),
        (1, "Home", "Roll Advert", 1, 1, 0.5),
        (1, "Home", None, 1, 1, 0.5),
        (1, "Roll Advert", CHURN_PAGE, 1, 1, 1.0),
    ]


def test_churn_by_tenure_and_adverts(run):
    assert collect_sorted_rows(run(features.churn_by_tenure_and_adverts)) == [
        (0, 0, 1, 1, 1.0),
        (60, 0, 1, 0, 0.0),
        (60, 2, 1, 1, 1.0),
        (None, 0, 1, 0, 0.0),
    ]


def test_category_indexes(run):
    pages = run(features.index_categories).filter("column_name = 'page'")
    expected = [(0, "Home", 5), (1, CHURN_PAGE, 2), (2, "Roll Advert", 2)]
    assert collect_sorted_rows(pages, "category_index", "value", "events") == expected


def test_crosstabs(run):
    expected_devices = [
        ("Mac)", 2, 1, None),
        ("Tab", None, 1, None),
        (None, None, None, 1),
    ]
    assert collect_sorted_rows(run(cohorts.device_level_crosstab)) == expected_devices
    expected_states = [(" NA", None, 2), (" NB", 1, None), (None, 1, None)]
    assert collect_sorted_rows(run(cohorts.state_churn_crosstab)) == expected_states


def test_arrival_delays(run):
    expected = [
        (date(2024, 12, 1), *row) for row in [(0, 1), (1, 2), (2, 1), (None, 1)]
    ]
    assert collect_sorted_rows(run(ingest.message_arrival_delays)) == expected
