"""End-to-end tests for the model plans on sample data."""

import json
from datetime import UTC, datetime, timedelta

import numpy
import pytest

from fadeout.jobs.scoring import forecast_churn
from fadeout.ml.splits import split_users
from fadeout.operators.features import RATIO_FEATURES
from fadeout.plans import common_sql as sql
from fadeout.plans import ingest, live, models
from fadeout.plans.models_sql import SPLIT_USERS
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources.dataset import Dataset
from tests.support import assert_same_rows, at, collect_sorted_rows, run_sql


def roc_auc(rows) -> float:
    """Compute ROC AUC as the fraction of churned/retained pairs ranked correctly (ties count half)."""
    churned = [row.probability for row in rows if row.label == 1]
    retained = [row.probability for row in rows if row.label == 0]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in churned for neg in retained
    )
    return concordant_pairs / (len(churned) * len(retained))


def weighted_f1(tp: int, fp: int, fn: int, tn: int) -> float:
    churned_f1, retained_f1 = (
        2 * correct / (2 * correct + fp + fn) for correct in (tp, tn)
    )
    return (churned_f1 * (tp + fn) + retained_f1 * (tn + fp)) / (tp + fp + fn + tn)


def assert_valid_scores(scores_df) -> None:
    for probability, prediction in collect_sorted_rows(
        scores_df, "probability", "prediction"
    ):
        assert 0 <= probability <= 1 and prediction == (probability > 0.5)


def expected_user_counts_and_labels(
    data_dir: str, new_events_sql: str, having: str = "true"
):
    """Return each user's event count and label over the activity log and ``new_events_sql``."""
    all_events_sql = f"""(SELECT {sql.FIELDS}, false AS is_later FROM activity_log
                UNION ALL SELECT {sql.FIELDS}, true FROM {new_events_sql})"""
    return run_sql(
        data_dir,
        f"""SELECT userid, count(*) AS events, max({sql.CHURNED})::DOUBLE AS label,
                   bool_and(is_later) AS is_new
            FROM {sql.clean(all_events_sql)} GROUP BY userid HAVING {having}""",
    )


@pytest.mark.parametrize(
    "plan",
    [
        models.train_logistic_model,
        models.train_forest_model,
        models.train_boosted_model,
    ],
)
def test_trained_model_scores_every_user(spark, sample_dir, plan):
    scores_df = plan(spark, sample_dir)
    assert_same_rows(
        scores_df.select("userid", "label", "is_test"), run_sql(sample_dir, SPLIT_USERS)
    )
    assert_valid_scores(scores_df)
    assert roc_auc(scores_df.where("is_test").collect()) > 0.55


def test_model_curves_match_roc_auc_for_each_split(spark, sample_dir):
    curves = models.logistic_model_curves(spark, sample_dir).orderBy("point").collect()
    scores = models.train_logistic_model(spark, sample_dir).collect()
    for is_test in (False, True):
        points = [row for row in curves if row.is_test == is_test]
        users = [row for row in scores if row.is_test == is_test]
        auc = numpy.trapezoid([row.tpr for row in points], [row.fpr for row in points])
        assert auc == pytest.approx(roc_auc(users))
        assert points[-1].precision == pytest.approx(
            numpy.mean([row.label for row in users])
        )


def test_logistic_tuning_covers_full_param_grid(spark, sample_dir):
    report_df = models.tune_logistic_model(spark, sample_dir)
    param_grid = collect_sorted_rows(report_df, "reg_param", "elastic_net_param")
    assert param_grid == [
        (reg_param, l1_ratio) for reg_param in (0, 0.01, 0.1) for l1_ratio in (0, 1)
    ]
    assert collect_sorted_rows(report_df.where("is_best"), "cv_f1") == [
        max(collect_sorted_rows(report_df, "cv_f1"))
    ]


def test_forest_tuning_covers_full_param_grid_and_tests_only_best_model(
    spark, sample_dir
):
    report_df = models.tune_forest_model(spark, sample_dir)
    assert collect_sorted_rows(report_df, "num_trees", "max_depth") == [
        (20, 10),
        (20, 20),
        (75, 10),
        (75, 20),
    ]
    (best,) = report_df.where("is_best").collect()
    assert 0 < min(collect_sorted_rows(report_df, "cv_f1"))[0] and (best.cv_f1,) == max(
        collect_sorted_rows(report_df, "cv_f1")
    )
    non_best_metrics = collect_sorted_rows(
        report_df.where("NOT is_best"), "tp", "fp", "fn", "tn", "test_f1"
    )
    assert set(non_best_metrics) == {(None,) * 5}

    users = run_sql(sample_dir, SPLIT_USERS).to_pandas()
    expected_counts = (
        (~users.is_test).sum(),
        users.is_test.sum(),
        users.label[users.is_test].sum(),
    )
    assert set(
        collect_sorted_rows(report_df, "train_users", "test_users", "test_churned")
    ) == {expected_counts}
    assert (
        best.tp + best.fp + best.fn + best.tn,
        best.tp + best.fn,
    ) == expected_counts[1:]
    assert best.test_f1 == pytest.approx(
        weighted_f1(best.tp, best.fp, best.fn, best.tn)
    )


def test_retraining_promotes_new_model_only_if_f1_improves(spark, sample_dir):
    result_df = models.retrain_and_promote_model(spark, sample_dir)
    new_events_sql = f"(FROM activity_batch UNION ALL BY NAME SELECT {sql.FIELDS} FROM {sql.TOPIC_EVENTS})"
    all_users_df = spark.createDataFrame(
        expected_user_counts_and_labels(sample_dir, new_events_sql)
    ).drop("is_new")
    test_users_df = split_users(all_users_df).where("is_test").drop("is_test")
    assert_same_rows(result_df.select("userid", "events", "label"), test_users_df)

    rows = result_df.collect()
    ((old_f1, new_f1, promoted),) = {
        (row.old_f1, row.new_f1, row.promoted) for row in rows
    }
    for version, f1 in (("old", old_f1), ("new", new_f1)):
        prediction_label_pairs = [
            (row[f"{version}_probability"] > 0.5, row.label) for row in rows
        ]
        assert f1 == pytest.approx(
            weighted_f1(
                *map(prediction_label_pairs.count, [(1, 1), (1, 0), (0, 1), (0, 0)])
            )
        )
    assert promoted == (new_f1 > old_f1)
    expected_column = "new_probability" if promoted else "old_probability"
    assert all(row.saved_probability == row[expected_column] for row in rows)


def test_training_job_scores_test_users_with_saved_model(spark, sample_dir):
    scores_df = models.train_and_save_churn_model(spark, sample_dir)
    test_users = run_sql(
        sample_dir, f"SELECT userid, label FROM ({SPLIT_USERS}) WHERE is_test"
    )
    assert_same_rows(scores_df.select("userid", "label"), test_users)
    assert_valid_scores(scores_df)
    assert roc_auc(scores_df.collect()) > 0.55
    ((num_trees, max_depth),) = set(
        collect_sorted_rows(scores_df, "num_trees", "max_depth")
    )
    assert num_trees in (20, 75) and max_depth in (10, 20)


def test_refinement_accepts_only_improvements(spark, sample_dir):
    trials = models.refine_features_and_retrain(spark, sample_dir).collect()
    accepted = [row for row in trials if row.accepted]
    assert [row.cv_f1 for row in accepted] == sorted({row.cv_f1 for row in accepted})
    assert [row for row in trials if row.is_final] == accepted[-1:]
    assert accepted[-1].cv_f1 == max(row.cv_f1 for row in trials)
    assert {
        row.feature for row in trials if row.action == "add"
    } <= RATIO_FEATURES.keys()


def test_batch_scoring_covers_retained_users(spark, sample_dir):
    scores_df = models.score_users_with_saved_model(spark, sample_dir)
    retained_users = expected_user_counts_and_labels(
        sample_dir, "activity_batch", having="label = 0"
    )
    assert_same_rows(
        scores_df.select("userid", "is_new"),
        retained_users.select(["userid", "is_new"]),
    )
    assert_valid_scores(scores_df)

    inactive_users_df = scores_df.join(
        Dataset(spark, sample_dir).read("activity_batch"), "userid", "left_anti"
    )
    baseline_scores = collect_sorted_rows(
        models.train_forest_model(spark, sample_dir), "userid", "probability"
    )
    assert (
        set()
        < set(collect_sorted_rows(inactive_users_df, "userid", "probability"))
        < set(baseline_scores)
    )


def test_stream_scoring_covers_users_with_streamed_events(spark, awkward_dir):
    scores_df = live.stream_score_users(spark, awkward_dir)
    stream_users = expected_user_counts_and_labels(
        awkward_dir, sql.TOPIC_EVENTS, having="bool_or(is_later)"
    )
    assert_same_rows(
        scores_df.select("userid", "events", "label"),
        stream_users.drop_columns("is_new"),
    )
    assert_valid_scores(scores_df)


def test_end_to_end_pipeline_scores_users_from_log_and_event_files(spark, awkward_dir):
    scores_df = models.event_files_to_churn_scores(spark, awkward_dir)
    all_users = expected_user_counts_and_labels(awkward_dir, sql.EXPORT_EVENTS)
    assert_same_rows(
        scores_df.select("userid", "events", "label"), all_users.drop_columns("is_new")
    )
    assert_valid_scores(scores_df)


def test_forecast_beats_random_baseline_without_data_leakage(spark, large_sample_dir):
    forecast_df = models.forecast_churn_ahead(spark, large_sample_dir)
    assert roc_auc(forecast_df.collect()) > 0.6

    pre_cutoff_df = (
        Dataset(spark, large_sample_dir).clean_log().where(f"ts < {at('2024-12-15')}")
    )
    pre_cutoff_forecast_df = forecast_churn(
        pre_cutoff_df, datetime(2024, 12, 15, tzinfo=UTC), timedelta(days=14)
    )
    assert_same_rows(pre_cutoff_forecast_df.drop("label"), forecast_df.drop("label"))


def test_encoded_batch_events_round_trip(spark, awkward_dir):
    encoded_df = ingest.encode_event_messages(spark, awkward_dir)
    batch_events = run_sql(awkward_dir, f"SELECT {sql.FIELDS} FROM activity_batch")
    assert_same_rows(encoded_df.drop("payload"), batch_events)
    for payload, *fields in collect_sorted_rows(encoded_df, "payload", *EVENT_COLUMNS):
        assert list(json.loads(payload).values()) == fields
