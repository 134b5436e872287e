"""Train and score random forests that are too large for one process, a few trees at a time.

MLlib holds every node of a forest in the process that fits it, and deep trees grow with the number
of training rows. Trees are independent, so a forest can be split into sub-forests (parts) that are
each trained on all rows. Summing their votes gives the votes of the full forest.
"""

import functools
import gc
import json
import math
import random
from collections.abc import Callable, Sequence

import numpy
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from fadeout.session import materialize, get_app_setting
from fadeout.sources.folders import SharedPath


class StoredForest(Transformer):
    """A fitted forest whose sub-forests are stored in ``folder`` in MLlib's native format.

    ``parts`` holds each sub-forest's metadata: its directory ``name``, its number of ``trees`` and
    its feature ``importances``.
    """

    def __init__(self, folder: SharedPath, parts: Sequence[dict]):
        super().__init__()
        self.folder = folder
        self.parts = list(parts)
        weighted_importances = sum(
            numpy.multiply(part["importances"], part["trees"]) for part in parts
        )
        self.featureImportances = DenseVector(
            weighted_importances / (weighted_importances.sum() or 1)
        )

    @classmethod
    def load(cls, folder: SharedPath) -> "StoredForest":
        return cls(folder, json.loads((folder / "parts.json").read_text()))

    def save(self, folder: SharedPath) -> None:
        for part in self.parts:
            (self.folder / part["name"]).copy(folder / part["name"])
        (folder / "parts.json").write_text(json.dumps(self.parts, indent=2))

    def _transform(self, rows: DataFrame) -> DataFrame:
        reader = RandomForestClassificationModel.read().session(rows.sparkSession)
        paths = [str(self.folder / part["name"]) for part in self.parts]
        return predict_with_parts(
            [functools.partial(reader.load, path) for path in paths], rows
        )


def split_estimator(
    spark: SparkSession, estimator: Estimator, training_rows: int
) -> list[Estimator]:
    """Split a large random forest into sub-forest estimators. Other estimators are not split.

    Each has as many trees as are guaranteed to fit within ``spark.fadeout.leavesPerFit`` leaves,
    with a minimum of one tree.
    """
    if not isinstance(estimator, RandomForestClassifier):
        return [estimator]
    num_trees = estimator.getNumTrees()
    max_leaves = min(2 ** estimator.getMaxDepth(), training_rows)
    num_parts = math.ceil(
        num_trees / max(get_app_setting(spark, "leavesPerFit") // max_leaves, 1)
    )
    if num_parts <= 1:
        return [estimator]
    # "auto" resolves to "sqrt" for a forest, but to all features for a single-tree sub-forest.
    strategy = estimator.getFeatureSubsetStrategy().lower().replace("auto", "sqrt")
    seeds = random.Random(estimator.getSeed()).sample(range(2**31), num_parts)
    return [
        estimator.copy().setParams(
            numTrees=len(range(i, num_trees, num_parts)),
            seed=seed,
            featureSubsetStrategy=strategy,
        )
        for i, seed in enumerate(seeds)
    ]


def store_part(
    part: RandomForestClassifier, rows: DataFrame, folder: SharedPath
) -> dict:
    """Fit a sub-forest, save it to ``folder`` and return only its ``StoredForest`` metadata."""
    name = f"trees_{part.getSeed()}"
    model = part.fit(rows)
    model.write().session(rows.sparkSession).save(str(folder / name))
    importances = model.featureImportances.toArray().tolist()
    del model
    _release_trees()
    return {"name": name, "trees": part.getNumTrees(), "importances": importances}


def predict_with_parts(
    model_factories: Sequence[Callable[[], Transformer]], rows: DataFrame
) -> DataFrame:
    """Add a model's ``rawPrediction``, ``probability`` and ``prediction`` to ``rows``.

    Each of ``model_factories`` fits or loads one part of the model. If there are several, their
    votes are computed eagerly, and each part is released before the next is created.
    """
    if len(model_factories) == 1:
        return model_factories[0]().transform(rows)
    rows_with_id = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    part_votes = []
    for i, factory in enumerate(model_factories):
        part_votes.append(_votes(factory(), rows_with_id).withColumn("_part", lit(i)))
        _release_trees()
    # Sum in a fixed order so that floating-point results are deterministic.
    ordered_votes = sort_array(collect_list(struct("_part", "_votes")))["_votes"]
    votes_by_row = (
        functools.reduce(DataFrame.union, part_votes)
        .groupBy("_row")
        .agg(ordered_votes.alias("_all"))
    )
    totals = votes_by_row.select("_row", _sum_of_arrays(col("_all")).alias("_votes"))

    votes = col("_votes")
    vote_sum = aggregate(votes, lit(0.0), lambda acc, vote: acc + vote)
    outputs = {
        "rawPrediction": array_to_vector(votes),
        "probability": array_to_vector(transform(votes, lambda vote: vote / vote_sum)),
        "prediction": (array_position(votes, array_max(votes)) - 1).cast("double"),
    }
    return rows_with_id.join(totals, "_row").withColumns(outputs).drop("_row", "_votes")


def _votes(
    forest: RandomForestClassificationModel, rows_with_id: DataFrame
) -> DataFrame:
    votes = vector_to_array(col(forest.getRawPredictionCol()))
    return materialize(
        forest.transform(rows_with_id).select("_row", votes.alias("_votes"))
    )


def _sum_of_arrays(arrays: Column) -> Column:
    def add_elementwise(acc: Column, array: Column) -> Column:
        return zip_with(acc, array, lambda left, right: left + right)

    return aggregate(F.slice(arrays, 2, size(arrays)), arrays[0], add_elementwise)


def _release_trees() -> None:
    """Force garbage collection, as reference cycles in Python's JVM handles keep models alive."""
    gc.collect()
