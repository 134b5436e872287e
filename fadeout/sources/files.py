"""File readers, mainly for the service's event exports in plain or compressed JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fadeout.functions.wire import is_blank, decode_utf8
from fadeout.operators.messages import parse_events
from fadeout.session import get_setting_bytes, get_app_setting
from fadeout.sources.folders import SharedPath

# A bare carriage return is whitespace in JSON, so it must not be treated as a line separator.
_TEXT_OPTIONS = {"lineSep": "\n"}

# Extensions of non-splittable compressed files, and their approximate compression ratio for JSON.
_UNSPLITTABLE_FILE_PATTERN = r"\.(deflate|gz|lz4|snappy|zst)$"
_COMPRESSION_RATIO = 10


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Stream each file under ``path`` once, in micro-batches of whole files.

    Without ``max_files_per_trigger``, batch size is limited by ``spark.fadeout.maxBytesPerTrigger``.
    """
    # By default Spark skips files a week older than the newest one, which would lose a backfill.
    options |= {"maxFileAge": "36500d", "recursiveFileLookup": True}
    if max_files_per_trigger is None:
        options["maxBytesPerTrigger"] = get_app_setting(spark, "maxBytesPerTrigger")
    else:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    if SharedPath(spark, path).is_file():
        # Spark can only stream a single file if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, file_format, schema, **options)


def repartition_single_file(rows: DataFrame, path: str) -> DataFrame:
    """Repartition ``rows`` across all cores if ``path`` is a single small Parquet file.

    Such a file has few row groups, so the shuffle pays off before costly per-row work like parsing.
    """
    spark = rows.sparkSession
    file = SharedPath(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    if file.is_file() and file.size() <= _get_max_partition_bytes(spark):
        return rows.repartition(parallelism)
    return rows


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the text files under ``path`` into ``file_name`` and ``line`` columns.

    A non-splittable file is decompressed by a single task. If its estimated uncompressed size
    exceeds the maximum partition size, its lines are repartitioned to parallelise downstream work.
    """
    if streaming:
        text_df = read_file_stream(
            spark, path, "text", "value string", max_files_per_trigger, **_TEXT_OPTIONS
        )
    else:
        text_df = spark.read.text(path, recursiveFileLookup=True, **_TEXT_OPTIONS)
    name = col("_metadata.file_name")
    size = col("_metadata.file_size")
    is_oversized = name.rlike(_UNSPLITTABLE_FILE_PATTERN) & (
        size > _get_max_partition_bytes(spark) // _COMPRESSION_RATIO
    )
    # Spark applies metadata filters during file listing, so each file is still read only once.
    oversized_df, remaining_df = (
        text_df.filter(condition).select(name, col("value").alias("line"))
        for condition in (is_oversized, ~is_oversized)
    )
    return remaining_df.union(
        oversized_df.repartition(spark.sparkContext.defaultParallelism)
    )


def read_events_json(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse each non-blank line as an event, using the same fixed schema as topic messages."""
    lines = read_lines(spark, path, streaming, max_files_per_trigger)
    return parse_events(
        lines.filter(~is_blank("line")).select(decode_utf8("line").alias("payload"))
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
