"""Tests for physical plan properties that affect performance on a large event log."""

import re

import pytest

from fadeout.plans import cohorts, evaluation, events, features
from fadeout.session import materialize, settings
from tests.support import get_physical_plan


def test_feature_table_uses_one_pruned_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(features.log_features(spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "useragent" not in scanned_columns and "artist" not in scanned_columns
    assert "Join" not in plan and "Window" not in plan and "Python" not in plan


def test_feature_table_partially_aggregates_before_every_shuffle(spark, sample_dir):
    nodes = get_physical_plan(features.log_features(spark, sample_dir)).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
    assert "HashAggregate" in shuffle_inputs[-1]


def test_user_lookup_uses_predicate_pushdown(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(events.events_of_user(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(userid,208\)", plan)


@pytest.mark.parametrize(
    "plan", [events.enrich_events, events.churned_so_far, cohorts.explore_churn_cohorts]
)
def test_per_user_plans_use_salted_join_instead_of_window(
    spark, sample_dir, at_scale, plan
):
    physical_plan = get_physical_plan(plan(spark, sample_dir))
    assert "Window" not in physical_plan
    assert re.search(r"SortMergeJoin \[.*_salt", physical_plan)


def test_enrich_events_scans_log_twice_without_broadcast(
    spark, sample_dir, at_scale, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("fadeout.operators.joins.materialize", materialize_spy)
    plans.append(get_physical_plan(events.enrich_events(spark, sample_dir)))
    assert "".join(plans).count("FileScan") == 2


def test_approx_roc_curve_avoids_global_sort(spark, sample_dir, monkeypatch):
    monkeypatch.delattr("fadeout.ml.metrics.running_totals")
    assert "rangepartitioning" not in get_physical_plan(
        evaluation.approx_roc_curve(spark, sample_dir)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        events.latest_events(spark, sample_dir)
    )
    at_risk_plan = get_physical_plan(evaluation.top_users_at_risk(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", at_risk_plan)
