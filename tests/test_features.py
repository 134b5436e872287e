"""Tests for churn features, using a small event log with hand-computed expected values."""

import functools
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import xxhash64

from fadeout.operators import features
from fadeout.operators.events import clean_events
from fadeout.operators.labels import enrich_events
from fadeout.operators.pages import discover_pages, build_page_column_names
from fadeout.plans.features import build_all_pages_feature_table
from fadeout.plans.features_sql import ALL_PAGE_RATES
from fadeout.session import settings
from fadeout.sources.dataset import Dataset
from tests.support import (
    CHURN_PAGE,
    DAY,
    SECOND,
    assert_same_rows,
    at,
    make_event,
    make_events_df,
    collect_sorted_rows,
    run_sql,
)

START = at("2018-10-01")
REGISTRATION_TIMES = {"1": START - round(10.75 * DAY), "2": START - 2 * DAY}
COLUMNS = ("ts", "userid", "sessionid", "page", "iteminsession", "level", "length")
LOG = [
    (36_000, "1", 10, "NextSong", 0, "free", 200.0),
    (36_200, "1", 10, "NextSong", 1, "free", 100.0),
    (36_300, "1", 10, "Thumbs Up", 2, "free", None),
    (86_100, "1", 11, "NextSong", 0, "free", 300.0),
    (86_520, "1", 11, "NextSong", 1, "paid", 200.0),
    (86_640, "1", 11, "Home", 4, "paid", None),
    (40_000, "2", 10, "Home", 0, "paid", None),
    (40_060, "2", 10, "Cancel", 1, "paid", None),
    (40_060, "2", 10, CHURN_PAGE, 2, "free", None),
    (50_000, "3", 30, "Home", None, "free", None),
    (50_000, "4", 40, "Home", None, "free", None),
    (100, "", 50, "Home", 0, "free", None),
    (200, None, 51, "Home", 0, "free", None),
    (300, "1", None, "Home", 0, "free", None),
]
PAGES = ("Home", "NextSong", "Thumbs Up")


@pytest.fixture
def log(spark):
    rows = [dict(zip(COLUMNS, values)) for values in LOG]
    for row in rows:
        row.update(
            ts=START + row["ts"] * SECOND,
            registration=REGISTRATION_TIMES.get(row["userid"], START),
        )
    return clean_events(make_events_df(spark, rows))


def test_user_features_match_hand_computed_values(log):
    assert collect_sorted_rows(features.user_features(log, PAGES)) == [
        ("1", None, "paid", 11, 0.0, 200.0, 3.0, 1.5, 135.0, 1.0, 2.0, 1.0),
        ("2", None, "free", 2, 1.0, 0.0, 2.0, 1.0, 60.0, 1.0, 0.0, 0.0),
        ("3", None, "free", 0, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0),
        ("4", None, "free", 0, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0),
    ]


def test_zero_fill_averages_pages_over_all_active_days(log):
    assert collect_sorted_rows(features.daily_page_rates(log, PAGES, zero_fill=True))[
        0
    ] == ("1", 0.5, 2.0, 0.5)


def test_session_count_is_constant_in_compat_mode(log):
    counts_df = features.daily_session_count(log, compat=True)
    assert collect_sorted_rows(counts_df) == [(user, 1.0) for user in "1234"]


def test_user_features_match_joined_individual_features(spark, awkward_dir):
    events_df = Dataset(spark, awkward_dir).clean_log()
    feature_builders = [
        features.last_level,
        features.registered_days,
        features.mean_song_length,
        features.daily_peak_items,
        features.daily_session_count,
        features.daily_session_duration,
        features.daily_page_rates,
    ]
    feature_dfs = (build(events_df) for build in feature_builders)
    joined_df = functools.reduce(lambda acc, df: acc.join(df, "userid"), feature_dfs)
    assert_same_rows(
        features.user_features(events_df).drop("gender", "label"), joined_df
    )


def test_merged_partial_aggregates_match_full_computation(spark, awkward_dir):
    events_df = Dataset(spark, awkward_dir).clean_log()
    in_first_split = xxhash64("ts", "page") < 0
    partials = [
        features.summarise_session_days(events_df.filter(cond))
        for cond in (in_first_split, ~in_first_split)
    ]
    totals_df = features.user_totals(partials[0].union(partials[1]))
    merged_df = features.features_from_totals(totals_df).drop("events")
    assert_same_rows(merged_df, features.user_features(events_df.repartition(5)))


def test_post_cutoff_events_affect_only_the_label(spark):
    cutoff = at("2024-12-01")
    users = ("at cutoff", "at end", "stays", "gone")
    past_events = [make_event(userid=user, ts=cutoff - 1) for user in users]
    past_events.append(make_event(userid="gone", ts=cutoff - 1, page=CHURN_PAGE))
    future_events = [
        make_event(userid="at cutoff", ts=cutoff, page=CHURN_PAGE),
        make_event(userid="at end", ts=cutoff + DAY, page=CHURN_PAGE),
        make_event(userid="stays", ts=None, page=CHURN_PAGE),
        make_event(userid="newcomer", ts=cutoff),
    ]

    def build_snapshot(events):
        cutoff_dt = datetime(2024, 12, 1, tzinfo=UTC)
        return features.features_as_of(
            make_events_df(spark, events), cutoff_dt, timedelta(days=1), PAGES
        )

    actual_df = build_snapshot(past_events + future_events)
    assert collect_sorted_rows(actual_df, "userid", "label") == [
        ("at cutoff", 1),
        ("at end", 0),
        ("stays", 0),
    ]
    assert collect_sorted_rows(actual_df.drop("label")) == collect_sorted_rows(
        build_snapshot(past_events).drop("label")
    )


def test_cutoff_must_be_timezone_aware(log):
    with pytest.raises(ValueError, match="time zone"):
        features.features_as_of(log, datetime(2024, 12, 1), timedelta(days=1))


def test_cancellation_pages_cannot_be_features(log):
    assert discover_pages(log) == list(PAGES)
    with pytest.raises(ValueError, match="label"):
        features.user_features(log, ["Home", CHURN_PAGE])


def test_discover_pages_raises_when_pivot_limit_is_exceeded(spark, log):
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(ValueError):
        discover_pages(log)


def test_colliding_and_reserved_page_names_get_unique_columns(spark):
    pages = [
        "Home",
        "Home ",
        "nextsong",
        "",
        "Session",
        "Gift Card v2.0",
        "it's `odd`",
        "♪",
        "é",
    ]
    column_names = build_page_column_names(pages)
    assert (column_names["Home"], column_names["Gift Card v2.0"]) == (
        "home",
        "giftcardv20",
    )
    assert (
        column_names["nextsong"]
        == build_page_column_names(["nextsong"])["nextsong"]
        != "nextsong"
    )

    events = [
        make_event(page=page)
        for count, page in enumerate(pages, 1)
        for _ in range(count)
    ]
    features_df = features.user_features(make_events_df(spark, events), pages)
    rate_columns = [f"avg_daily_{name}" for name in column_names.values()]
    assert len(set(features_df.columns)) == len(features_df.columns)
    assert collect_sorted_rows(features_df, *rate_columns) == [
        tuple(range(1, len(pages) + 1))
    ]


def test_model_columns_exclude_pii_and_event_level_fields(log):
    columns = features.select_model_columns(enrich_events(log)).columns
    assert columns == ["userid", "gender", "last_level", "registered_days", "label"]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_wide_table_has_one_column_per_discovered_page(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    page_rates_df = build_all_pages_feature_table(spark, data_dir)
    assert_same_rows(
        page_rates_df.drop("column_name"), run_sql(data_dir, ALL_PAGE_RATES)
    )
    column_names = dict(
        page_rates_df.select("page", "column_name").distinct().collect()
    )
    assert len(set(column_names.values())) == len(column_names)
    assert not column_names or (column_names["Home"], column_names[""]) == (
        "avg_daily_home",
        "avg_daily_",
    )
