"""Batch jobs for churn scoring and forecasting."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fadeout.ml.models import load_model, model_pages, score, train_model
from fadeout.ml.splits import Split
from fadeout.operators.events import clean_events
from fadeout.operators.features import features_as_of, user_features
from fadeout.sources.tables import VersionedTable


def run_scoring_job(
    model_folder: str, events: DataFrame, target: VersionedTable
) -> DataFrame:
    """Overwrite ``target`` with a score for each non-churned user, without retraining."""
    model = load_model(events.sparkSession, model_folder)
    features = user_features(clean_events(events), model_pages(model))
    return target.overwrite(score(model, features.filter(col("label") == 0)))


def forecast_churn(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict churn within ``horizon`` of ``cutoff``, without using data from after the cutoff.

    The random forest is trained on the period ending at the cutoff. ``label`` is the actual
    outcome, to the extent the clean ``events`` cover it, so the forecast can be backtested.
    """
    training_split = Split.of(
        features_as_of(events, cutoff - horizon, horizon), train=1.0
    )
    cutoff_features = features_as_of(events, cutoff, horizon)
    return score(
        train_model(training_split, "rf"), cutoff_features, ["userid", "label"]
    )
