"""Batch commands over stored events. Their docstrings are used as CLI help text."""

from datetime import timedelta

from pyspark.sql import DataFrame

from fadeout.cli import options
from fadeout.cli.options import Arguments
from fadeout.jobs.features import run_feature_job
from fadeout.jobs.flow import run_churn_flow
from fadeout.jobs.reporting import run_report_job
from fadeout.jobs.retraining import run_retraining_job
from fadeout.jobs.scoring import forecast_churn, run_scoring_job
from fadeout.jobs.training import run_training_job
from fadeout.ml.selection import compare_models
from fadeout.ml.splits import Split
from fadeout.operators.cohorts import cohort_reports
from fadeout.operators.events import clean_events
from fadeout.operators.features import user_features
from fadeout.operators.messages import parse_messages
from fadeout.operators.profiling import profile_events
from fadeout.session import materialize
from fadeout.sources.event_table import scan_events
from fadeout.sources.files import read_lines
from fadeout.sources.topics import open_topic
from fadeout.sources.workspace import Workspace


def repair(workspace: Workspace, args: Arguments) -> None:
    """Move events to their correct date partition and compact small files. Stop ingestion first."""
    repair_report = options.get_event_table(workspace, args).repair(
        args.file_megabytes * 2**20
    )
    _print_report(repair_report.orderBy("part_date"))


def reconcile(workspace: Workspace, args: Arguments) -> None:
    """Reconcile the event table with the topic, restoring missing rows and deleting extra ones.

    Rows absent from the topic are deleted, including those it no longer retains. Let ingestion
    catch up, then stop it before running this command.
    """
    expected_events = parse_messages(open_topic(workspace.spark, args.topic).read())
    _print_report(
        options.get_event_table(workspace, args)
        .reconcile(expected_events)
        .orderBy("part_date")
    )


def profile(workspace: Workspace, args: Arguments) -> None:
    """Print missing values, statistics and category counts for the event table."""
    source = options.resolve_event_source(workspace, args)
    _print_report(profile_events(scan_events(workspace.spark, source, args.dates)))


def cohorts(workspace: Workspace, args: Arguments) -> None:
    """Count users by level, gender, device, state and churn."""
    events = clean_events(options.read_stored_events(workspace, args))
    workspace.table("cohorts").overwrite(cohort_reports(events))


def report(workspace: Workspace, args: Arguments) -> None:
    """Write the daily report. With --dates, recompute only the days found in those partitions."""
    source = options.resolve_event_source(workspace, args)
    new_events = (
        scan_events(workspace.spark, source, args.dates) if args.dates else None
    )
    events = options.read_stored_events(workspace, args) if args.events else source
    run_report_job(events, workspace.table("daily_report"), new_events)


def features(workspace: Workspace, args: Arguments) -> None:
    """Overwrite the feature table."""
    source = options.resolve_event_source(workspace, args)
    target = workspace.table(args.feature_table)
    run_feature_job(source, target, options.discover_feature_pages(workspace, args))


def compare(workspace: Workspace, args: Arguments) -> None:
    """Compare logistic regression, random forest and boosted trees on the same test set."""
    pages = options.discover_feature_pages(workspace, args)
    features_df = user_features(
        clean_events(options.read_stored_events(workspace, args)), pages
    )
    _print_report(compare_models(Split.of(features_df, pages)))


def train(workspace: Workspace, args: Arguments) -> None:
    """Tune, evaluate, explain and save the random forest churn model."""
    source = options.resolve_event_source(workspace, args)
    pages = options.discover_feature_pages(workspace, args)
    _print_report(
        run_training_job(
            workspace, source, options.resolve_model_folder(workspace, args), pages
        ).report
    )


def retrain(workspace: Workspace, args: Arguments) -> None:
    """Ingest the topic backlog, retrain the model, and promote it if it beats the saved one."""
    run_retraining_job(
        open_topic(workspace.spark, args.topic),
        options.get_event_table(workspace, args),
        options.get_ingest_checkpoint(workspace, args),
        workspace.table(args.feature_table),
        options.resolve_model_folder(workspace, args),
        args.max_per_trigger,
    )


def score(workspace: Workspace, args: Arguments) -> None:
    """Score all non-churned users with the saved model."""
    model_folder = options.resolve_model_folder(workspace, args)
    events = options.read_stored_events(workspace, args)
    run_scoring_job(model_folder, events, workspace.table("scores"))


def forecast(workspace: Workspace, args: Arguments) -> None:
    """Predict churn in the days after --cutoff, training on the days before it."""
    events = clean_events(options.read_stored_events(workspace, args))
    horizon = timedelta(days=args.horizon_days)
    workspace.table("forecast").overwrite(forecast_churn(events, args.cutoff, horizon))


def flow(workspace: Workspace, args: Arguments) -> None:
    """Run the end-to-end pipeline from export files to churn scores."""
    lines = read_lines(workspace.spark, args.files, streaming=True)
    topic = open_topic(workspace.spark, args.topic)
    table = options.get_event_table(workspace, args)
    run_churn_flow(
        workspace, lines, topic, table, options.get_ingest_checkpoint(workspace, args)
    )


def analyse(workspace: Workspace, args: Arguments) -> None:
    """Run a predefined analysis on a dataset folder, and save it to a table of the same name."""
    result = args.plan(workspace.spark, args.data)
    workspace.table(args.plan.__name__).overwrite(result).show(truncate=False)


def retired(workspace: Workspace, args: Arguments) -> None:
    """List the folders of superseded table versions, which are never deleted automatically."""
    for folder in workspace.retired_folders():
        print(folder)


def _print_report(report_df: DataFrame) -> None:
    materialized_df = materialize(report_df)
    materialized_df.show(materialized_df.count(), truncate=False)


JOBS = {
    repair: ("--file-megabytes",),
    reconcile: ("--topic",),
    profile: ("--events", "--dates"),
    cohorts: ("--events",),
    report: ("--events", "--dates"),
    features: ("--events", "--all-pages", "--feature-table"),
    compare: ("--events", "--all-pages"),
    train: ("--events", "--all-pages", "--model"),
    retrain: (
        "--topic",
        "--checkpoint",
        "--max-per-trigger",
        "--feature-table",
        "--model",
    ),
    score: ("--events", "--model"),
    forecast: ("--events", "--cutoff", "--horizon-days"),
    flow: ("--files", "--topic", "--checkpoint"),
    analyse: ("plan", "--data"),
    retired: (),
}
