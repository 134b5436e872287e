"""Reproducible train/test splits of users."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, rand

from fadeout.functions.numbers import md5_bucket
from fadeout.ml.encoding import FeatureEncoder
from fadeout.schema import DEFAULT_FEATURE_PAGES
from fadeout.session import materialize, get_app_setting

SEED = 42

logger = logging.getLogger(__name__)


def split_users(
    users: DataFrame, train: float = 0.8, seed: int = SEED, method: str = "hash"
) -> DataFrame:
    """Add ``is_test`` to a table with one row per user.

    "hash" assigns users by a seeded hash of their ID, so assignments are stable as the log grows.
    "random" samples per row and materializes the result, since recomputing it could change the split.
    """
    if method == "hash":
        return users.withColumn(
            "is_test", md5_bucket("userid", seed) >= round(train * 100)
        )
    if method == "random":
        return materialize(users.withColumn("is_test", rand(seed) >= train))
    raise ValueError(f"method must be 'hash' or 'random', not {method!r}")


def split_sizes(users: DataFrame) -> dict[str, int]:
    """Count ``train_users``, ``test_users`` and ``test_churned``, and log the split sizes."""
    is_test = col("is_test")
    sizes = users.agg(
        count_if(~is_test).alias("train_users"),
        count_if(is_test).alias("test_users"),
        count_if(is_test & (col("label") == 1)).alias("test_churned"),
    ).first()
    logger.info(
        "Split into %d training and %d test users", sizes.train_users, sizes.test_users
    )
    return sizes.asDict()


@dataclass(frozen=True)
class Split:
    """A train/test split of a feature table, reusable across fits and free of test-set leakage.

    ``users`` holds all users' features and ``is_test``. ``train`` holds the training users' ``userid``,
    ``label`` and ``features`` vector. Both are materialized, so fitting never rereads events.
    """

    users: DataFrame
    train: DataFrame
    encoder: FeatureEncoder
    sizes: dict[str, int]

    @classmethod
    def of(
        cls,
        features: DataFrame,
        pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
        train: float = 0.8,
        seed: int = SEED,
        method: str = "hash",
    ) -> "Split":
        """Split a feature table built for ``pages`` and encode the training set.

        The training set has ``spark.fadeout.trainingPartitions`` partitions, by default one per core.
        Forests sample per partition, so set this config to get the same model on any cluster size.
        """
        spark = features.sparkSession
        num_partitions = (
            get_app_setting(spark, "trainingPartitions")
            or spark.sparkContext.defaultParallelism
        )
        users = materialize(split_users(features, train, seed, method))
        sizes = split_sizes(users)
        if not sizes["train_users"]:
            raise ValueError("There are no training users to fit a model on")
        training_users = users.filter(~col("is_test"))
        encoder = FeatureEncoder.fit(training_users, pages)
        # Forests sample by row position, so repartition and sort to be independent of input order.
        vectors = (
            encoder.transform(training_users)
            .select("userid", "label", "features")
            .repartition(num_partitions, "userid")
            .sortWithinPartitions("userid")
        )
        return cls(users, materialize(vectors), encoder, sizes)

    @property
    def test(self) -> DataFrame:
        """The feature rows of the test users."""
        return self.users.filter("is_test")
