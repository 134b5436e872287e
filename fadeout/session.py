"""Spark session setup, configuration helpers and shared storage for intermediate results."""

import re
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs create checkpoints continuously, so Spark must clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch rebuilds and recompiles its plans; these two settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless overridden by the cluster configuration or spark-submit.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Lets AQE use a shuffled hash join when user partitions are small, to avoid sorting events.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}

# Defaults for the library's own settings, configured as ``spark.fadeout.<name>``.
_APP_DEFAULTS = {
    "maxBytesPerTrigger": 16 * 2**30,
    "trainingPartitions": None,
    "parallelFits": None,
    "leavesPerFit": 2**20,
    "maxCategoryValues": 100_000,
    "keepVersions": None,
}


def build_session(job_name: str) -> SparkSession:
    """Build a session for a command-line job. Master and resources are left to spark-submit."""
    builder = SparkSession.builder.appName(f"fadeout {job_name}")
    spark = builder.config(map=JOB_SETTINGS).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fadeout-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_app_setting(spark: SparkSession, name: str) -> int | None:
    """Return ``spark.fadeout.<name>`` as an integer, or its default if unset."""
    value = spark.conf.get(f"spark.fadeout.{name}", None)
    return _APP_DEFAULTS[name] if value is None else int(value)


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as "10MB" into bytes."""
    setting = spark.conf.get(key).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative when disabled."""
    return get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small report DataFrame from dicts. Missing keys become nulls."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
