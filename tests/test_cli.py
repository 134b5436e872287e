"""End-to-end tests for typical CLI workflows."""

import gzip

import pytest

from fadeout.cli import main
from fadeout.ml.models import save_model, train_model
from fadeout.ml.splits import Split
from fadeout.operators.features import user_features
from fadeout.plans.models import forecast_churn_ahead
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import EventTable
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.folders import VersionedFolder
from fadeout.sources.tables import KeyedTable
from fadeout.sources.topics import FolderTopic
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CHURN_PAGE,
    as_json,
    assert_same_rows,
    make_event,
    make_events_df,
    make_messages_df,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, workspace):
    def run_job(job: str, *options: str) -> None:
        common_args = [
            "--workspace",
            workspace.folder,
            "--table-prefix",
            workspace.prefix,
        ]
        main([job, *common_args, *options], spark)

    return run_job


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines = "\n".join(map(as_json, generate_edge_case_tables()["activity_log"]))
    (export_dir / "first.json.gz").write_bytes(gzip.compress(lines.encode()))
    return export_dir


def test_jobs_run_in_sequence(run, spark, workspace, exports, capsys):
    stream_args = ["--topic", workspace.path("topic"), "--trigger", "available-now"]
    run("publish", "--files", str(exports), *stream_args)
    run("ingest", *stream_args)
    run("repair")
    table = EventTable(workspace.table("events"))
    assert table.scan().count() == len(generate_edge_case_tables()["activity_log"])

    run("profile", "--dates", "20241201", "20241231")
    assert "iteminsession" in capsys.readouterr().out

    run("report")
    report_table = f"{workspace.prefix}daily_report"
    full_report_rows = collect_sorted_rows(
        spark.table(report_table), "date", "level", "events"
    )
    run("report", "--dates", "20241201", "20241201")
    assert (
        collect_sorted_rows(spark.table(report_table), "date", "level", "events")
        == full_report_rows
    )

    run("features", "--all-pages")
    columns = workspace.table("features").read().columns
    assert sum(name.startswith("avg_daily_home") for name in columns) == 2


def test_flow_rerun_ingests_only_new_files(run, workspace, exports):
    flow_args = ["--files", str(exports), "--topic", workspace.path("topic")]
    run("flow", *flow_args)
    (exports / "second.json").write_text(as_json(make_event(userid="newcomer")))
    run("flow", *flow_args)
    events_df = EventTable(workspace.table("events")).scan()
    assert events_df.count() == len(generate_edge_case_tables()["activity_log"]) + 1

    scores_table = workspace.table("scores")
    active_scores = collect_sorted_rows(
        scores_table.read().filter("label = 0"), "userid", "probability", "prediction"
    )
    assert "newcomer" in [userid for userid, *_ in active_scores]
    run("score")
    assert collect_sorted_rows(scores_table.read()) == active_scores


def test_streaming_job_outputs_are_consistent(
    run, spark, workspace, exports, awkward_dir
):
    def read_table(name: str):
        return spark.table(workspace.prefix + name)

    log_path = Dataset(spark, awkward_dir).path("activity_log")
    stream_args = ["--topic", workspace.path("topic"), "--trigger", "available-now"]
    run("publish", "--files", str(exports), *stream_args)
    run("features", "--events", log_path)
    for job in (["validate"], ["deduplicate"], ["aggregate", "user_status"], ["alert"]):
        run(*job, *stream_args)

    valid_df = read_table("valid_events").drop("delivery")
    assert valid_df.count() + read_table("quarantine").count() == len(
        generate_edge_case_tables()["activity_log"]
    )
    assert_same_rows(read_table("unique_events").drop("delivery"), valid_df.distinct())
    assert (
        read_table("alerts").count()
        == valid_df.filter(valid_df.page == CHURN_PAGE).count()
        > 0
    )
    counts = collect_sorted_rows(valid_df.groupBy("userid").count())
    assert collect_sorted_rows(read_table("user_status"), "userid", "events") == counts


def test_follow_with_rescore_resumes_from_previous_run(
    run, spark, workspace, exports, empty_dir
):
    stream_args = ["--topic", workspace.path("topic"), "--trigger", "available-now"]
    history_args = ["--history", Dataset(spark, empty_dir).path("activity_log")]
    run("flow", "--files", str(exports), *stream_args[:2])
    run("follow", *history_args, *stream_args)
    live_features_df = FeatureStore(workspace, "live_features").features.read()
    assert_same_rows(
        live_features_df.drop("events"), workspace.table("features").read()
    )
    (event_count,) = live_features_df.filter("userid = '208'").select("events").first()

    (exports / "second.json").write_text(as_json(make_event(userid="208")))
    run("publish", "--files", str(exports), *stream_args)
    run("follow", "--rescore", *history_args, *stream_args)
    scores = KeyedTable(workspace.table("live_scores"), ["userid"]).read()
    assert collect_sorted_rows(scores, "userid", "events") == [("208", event_count + 1)]


def test_stores_analyses_and_lists_superseded_locations(
    run, spark, workspace, awkward_dir, capsys
):
    events_args = ["--events", Dataset(spark, awkward_dir).path("activity_log")]
    run("analyse", "cohorts.explore_churn_cohorts", "--data", awkward_dir)
    run("cohorts", *events_args)
    cohorts_table = workspace.table("cohorts")
    assert_same_rows(
        cohorts_table.read(), workspace.table("explore_churn_cohorts").read()
    )

    run("forecast", "--cutoff", "2024-12-15", *events_args)
    assert_same_rows(
        workspace.table("forecast").read(), forecast_churn_ahead(spark, awkward_dir)
    )

    run("compare", *events_args)
    assert "|gbt" in capsys.readouterr().out

    previous_location = cohorts_table.location
    run("cohorts", *events_args)
    capsys.readouterr()
    run("retired")
    assert capsys.readouterr().out.splitlines() == [previous_location]


def test_ingest_tap_and_reconcile_with_custom_table_name(run, spark, workspace, capsys):
    FolderTopic(spark, workspace.path("topic")).publish(
        make_messages_df(spark, [make_event()] * 30)
    )
    source_args = ["--topic", workspace.path("topic")]
    trigger_args = ["--trigger", "available-now"]
    run(
        "ingest",
        *source_args,
        *trigger_args,
        "--table",
        "plays",
        "--checkpoint",
        workspace.path("progress"),
    )
    table = EventTable(workspace.table("plays"))
    assert (
        VersionedFolder(spark, workspace.path("progress")).current()
        and table.scan().count() == 30
    )

    for _ in range(2):
        run(
            "tap",
            *source_args,
            *trigger_args,
            "--sink",
            "json",
            "--path",
            workspace.path("copy"),
        )
    assert spark.read.json(workspace.path("copy")).count() == 30

    table.append(make_events_df(spark, [make_event()]))
    run("reconcile", *source_args, "--table", "plays")
    assert "|31 " in capsys.readouterr().out and table.scan().count() == 30


def test_retrain_replaces_model_only_when_improved(run, spark, workspace):
    retained_events = [make_event(userid=str(i), length=1.0) for i in range(40)]
    churn_events = [
        make_event(userid=str(i), length=9.0, page=CHURN_PAGE) for i in range(40, 80)
    ]
    FolderTopic(spark, workspace.path("topic")).publish(
        make_messages_df(spark, retained_events + churn_events)
    )
    baseline_model = train_model(
        Split.of(user_features(make_events_df(spark, retained_events)))
    )
    model_versions = [save_model(spark, baseline_model, workspace.path("model"))]
    for _ in range(2):
        run("retrain", "--topic", workspace.path("topic"))
        model_versions.append(VersionedFolder(spark, workspace.path("model")).current())
    assert model_versions[0] != model_versions[1] == model_versions[2]
