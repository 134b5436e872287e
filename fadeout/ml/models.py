"""Training, scoring and persistence for churn models.

A model is a ``PipelineModel`` of an encoder and a classifier. It takes feature table rows and
stores the page list used to build those features, so scoring needs no extra configuration.
"""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, zeroifnull

from fadeout.ml.encoding import FeatureEncoder
from fadeout.ml.forests import StoredForest, split_estimator, store_part
from fadeout.ml.metrics import THRESHOLD
from fadeout.ml.splits import SEED, Split
from fadeout.session import get_app_setting, get_shared_dir
from fadeout.sources.folders import SharedPath, VersionedFolder

Setting = TypeVar("Setting")
Result = TypeVar("Result")

# Default limits on concurrent fits. Each fit holds its model in driver memory, and forests
# deeper than ``SHALLOW_DEPTH`` are large.
PARALLEL_FITS = 12
PARALLEL_DEEP_FITS = 3
SHALLOW_DEPTH = 10

# Supported classifiers and their default hyperparameters. ``cacheNodeIds`` does not affect results;
# it avoids sending the partially built trees to every task at each level.
CLASSIFIERS = {
    "lr": partial(LogisticRegression, family="binomial", maxIter=100),
    "rf": partial(
        RandomForestClassifier, numTrees=20, maxDepth=5, seed=SEED, cacheNodeIds=True
    ),
    "gbt": partial(GBTClassifier, maxIter=20, maxDepth=5, stepSize=0.1, seed=SEED),
}


def build_classifier(kind: str, **params) -> Estimator:
    """Build an unfitted classifier from ``CLASSIFIERS``, passing ``params`` through to MLlib."""
    if kind not in CLASSIFIERS:
        raise ValueError(f"kind must be one of {', '.join(CLASSIFIERS)}, not {kind!r}")
    return CLASSIFIERS[kind](**params)


def train_model(split: Split, kind: str = "rf", **params) -> PipelineModel:
    """Fit logistic regression ("lr"), a random forest ("rf") or gradient-boosted trees ("gbt").

    A large forest is trained as sub-forests, persisted in a new folder under ``spark.checkpoint.dir``.
    """
    spark = split.train.sparkSession
    estimators = split_estimator(
        spark, build_classifier(kind, **params), split.sizes["train_users"]
    )
    if len(estimators) == 1:
        return PipelineModel([split.encoder, estimators[0].fit(split.train)])
    folder = (
        SharedPath(spark, get_shared_dir(spark)) / f"forest_{uuid.uuid4().hex[:12]}"
    )
    fit_and_store = partial(store_part, rows=split.train, folder=folder)
    stored_parts = fit_in_parallel(spark, fit_and_store, estimators, PARALLEL_DEEP_FITS)
    return PipelineModel([split.encoder, StoredForest(folder, stored_parts)])


def fit_in_parallel(
    spark: SparkSession,
    fit: Callable[[Setting], Result],
    settings: Sequence[Setting],
    parallelism: int = PARALLEL_FITS,
) -> list[Result]:
    """Run one fit per setting concurrently, since a single fit leaves the cluster idle between passes.

    The ``spark.fadeout.parallelFits`` config overrides ``parallelism``.
    """
    with ThreadPoolExecutor(
        get_app_setting(spark, "parallelFits") or parallelism
    ) as pool:
        # Each wrapper gets its own copy of the caller's local properties, because Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]


def score(
    model: PipelineModel, features: DataFrame, keep: Sequence[str] = ("userid",)
) -> DataFrame:
    """Return each row's ``keep`` columns, churn ``probability`` and 0/1 ``prediction``."""
    # A forest trained without churners has no probability entry for the positive class.
    probability = zeroifnull(get(vector_to_array("probability"), 1))
    scored = model.transform(features).select(*keep, probability.alias("probability"))
    return scored.withColumn(
        "prediction", (col("probability") > THRESHOLD).cast("double")
    )


def model_pages(model: PipelineModel) -> list[str]:
    """Return the pages that a feature table must cover to be scored by ``model``."""
    return model.stages[0].pages


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save the model as the folder's next version, and return that version's path.

    A version contains ``encoder.json``, with the page list, and ``classifier`` in MLlib format.
    A model trained as sub-forests is saved under ``forest`` instead, each in MLlib format.
    Scoring jobs continue to load the previous version until this one is complete.
    """
    versions = VersionedFolder(spark, folder)
    version_path = versions.next()
    encoder, *stages = model.stages
    (SharedPath(spark, version_path) / "encoder.json").write_text(encoder.to_json())
    if isinstance(model.stages[-1], StoredForest):
        model.stages[-1].save(SharedPath(spark, version_path) / "forest")
    else:
        PipelineModel(stages).write().session(spark).save(f"{version_path}/classifier")
    versions.finish(version_path)
    return version_path


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest complete model version from ``folder``."""
    version_path = VersionedFolder(spark, folder).current()
    if version_path is None:
        raise FileNotFoundError(f"No model has been saved under {folder}")
    encoder = FeatureEncoder.from_json(
        (SharedPath(spark, version_path) / "encoder.json").read_text()
    )
    if (forest_path := SharedPath(spark, version_path) / "forest").exists():
        return PipelineModel([encoder, StoredForest.load(forest_path)])
    stages = (
        PipelineModel.read().session(spark).load(f"{version_path}/classifier").stages
    )
    return PipelineModel([encoder, *stages])
