"""End-to-end churn pipeline: export files, topic, event table, features, model and scores."""

from pyspark.sql import DataFrame

from fadeout.jobs.features import run_feature_job
from fadeout.jobs.intake import run_publish_job
from fadeout.ml.models import load_model, save_model, score, train_model
from fadeout.ml.splits import Split
from fadeout.sources.event_table import EventTable
from fadeout.sources.topics import Topic
from fadeout.sources.workspace import Workspace
from fadeout.streaming.ingest import run_ingest
from fadeout.streaming.queries import AVAILABLE_NOW, await_all


def run_churn_flow(
    workspace: Workspace,
    lines: DataFrame,
    topic: Topic,
    event_table: EventTable,
    checkpoint: str,
) -> DataFrame:
    """Run the full pipeline on a stream of export ``lines``, and return the ``scores`` table.

    Both streams are checkpointed (ingestion uses ``checkpoint``), so later runs append only events
    from new files. The features, model and scores are rebuilt on every run.
    """
    run_publish_job(workspace, lines, topic)
    await_all(run_ingest(topic, event_table, checkpoint, AVAILABLE_NOW))

    split = Split.of(run_feature_job(event_table, workspace.table("features")))
    save_model(workspace.spark, train_model(split, "rf"), workspace.path("model"))
    model = load_model(workspace.spark, workspace.path("model"))
    scores = score(model, split.users, ["userid", "label", "is_test"])
    return workspace.table("scores").overwrite(scores)
