"""Periodic job: ingest the topic backlog, retrain the random forest, and keep the better model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fadeout.jobs.features import run_feature_job
from fadeout.ml.metrics import classification_metrics
from fadeout.ml.models import load_model, model_pages, save_model, score, train_model
from fadeout.ml.splits import Split
from fadeout.session import materialize
from fadeout.sources.event_table import EventTable
from fadeout.sources.tables import VersionedTable
from fadeout.sources.topics import Topic
from fadeout.streaming.ingest import run_ingest
from fadeout.streaming.queries import AVAILABLE_NOW, await_all

logger = logging.getLogger(__name__)


def run_retraining_job(
    topic: Topic,
    event_table: EventTable,
    checkpoint: str,
    feature_table: VersionedTable,
    model_folder: str,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Retrain on the full event history, and promote the new model if its test set F1 is higher.

    Returns each test user's ``label`` and both models' probabilities, along with both F1 scores
    and a ``promoted`` flag. The new model uses the same page features as the old one.
    """
    old_model = load_model(topic.spark, model_folder)
    await_all(
        run_ingest(
            topic,
            event_table,
            checkpoint,
            AVAILABLE_NOW,
            max_per_trigger=max_per_trigger,
        )
    )
    pages = model_pages(old_model)
    split = Split.of(run_feature_job(event_table, feature_table, pages), pages)
    new_model = train_model(split, "rf")

    old_scores = score(old_model, split.test, split.test.columns).drop("prediction")
    old_scores = old_scores.withColumnRenamed("probability", "old_probability")
    combined_scores = score(
        new_model, old_scores, ["userid", "label", "old_probability"]
    ).drop("prediction")
    scores = materialize(
        combined_scores.withColumnRenamed("probability", "new_probability")
    )
    f1 = {}
    for version in ("old", "new"):
        predictions = scores.withColumnRenamed(f"{version}_probability", "score")
        metrics = classification_metrics(predictions).first()
        logger.info("The %s model on the test users: %s", version, metrics.asDict())
        f1[version] = metrics.f1

    promoted = f1["new"] is not None and f1["new"] > f1["old"]
    if promoted:
        logger.info(
            "Promoted the new model as %s",
            save_model(topic.spark, new_model, model_folder),
        )
    else:
        logger.info("Kept the old model")
    f1_columns = {
        f"{version}_f1": lit(value).cast("double") for version, value in f1.items()
    }
    return scores.withColumns(f1_columns | {"promoted": lit(promoted)})
