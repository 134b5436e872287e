"""Tests that every deterministic plan exactly matches its DuckDB reference query."""

import pytest

from fadeout.plans import (
    activity,
    activity_sql,
    cohorts,
    cohorts_sql,
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
)
from tests.support import assert_same_rows, pair_plans_with_sql, run_sql

pytestmark = pytest.mark.parametrize(
    "plan, statement",
    [
        *pair_plans_with_sql(events, events_sql),
        *pair_plans_with_sql(profiles, profiles_sql),
        *pair_plans_with_sql(activity, activity_sql),
        *pair_plans_with_sql(cohorts, cohorts_sql),
        *pair_plans_with_sql(features, features_sql),
        *pair_plans_with_sql(models, models_sql),
        *pair_plans_with_sql(evaluation, evaluation_sql),
        *pair_plans_with_sql(ingest, ingest_sql),
        *pair_plans_with_sql(live, live_sql),
    ],
)


def test_matches_sql_on_sample_data(spark, sample_dir, plan, statement):
    assert_same_rows(plan(spark, sample_dir), run_sql(sample_dir, statement))


def test_matches_sql_on_edge_case_data_with_large_scale_plans(
    spark, awkward_dir, at_scale, plan, statement
):
    assert_same_rows(plan(spark, awkward_dir), run_sql(awkward_dir, statement))


def test_matches_sql_on_empty_tables(spark, empty_dir, plan, statement):
    assert_same_rows(plan(spark, empty_dir), run_sql(empty_dir, statement))
