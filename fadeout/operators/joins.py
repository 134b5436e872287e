"""Many-to-one joins that handle skewed join keys."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from fadeout.session import get_broadcast_threshold, materialize, get_shuffle_partitions

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_FIELD_BYTES = 16

# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
# Buckets are hash-partitioned, so they must be small to keep the partitions balanced.
_SALT_BUCKETS_PER_PARTITION = 16

# Fraction of rows sampled to detect hot keys when no per-key counts are provided.
_SKEW_SAMPLE_FRACTION = 0.01


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have at most one row per join key.

    The lookup is eagerly materialized and broadcast if its measured size fits the session's
    threshold. Otherwise both sides are shuffled, with hot keys salted across multiple tasks.
    The join is null-safe. ``how`` is ``left``, or ``inner`` to keep only matched rows.

    ``rows_per_key`` names a lookup column holding each key's row count. Without it, hot keys are
    estimated from a sample of the key columns. The counts affect only the plan, not the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return _null_safe_join(rows, broadcast(lookup), keys, how)
    if rows_per_key:
        key_counts = lookup.select(*keys, col(rows_per_key).alias("_rows"))
    else:
        sampled_keys = rows.select(*keys).sample(_SKEW_SAMPLE_FRACTION, seed=0)
        key_counts = materialize(
            sampled_keys.groupBy(*keys).agg(count("*").alias("_rows"))
        )
    return _salted_join(rows, lookup, _find_hot_keys(key_counts), keys, how)


def join_user_columns(
    events: DataFrame,
    user_lookup: DataFrame,
    how: str = "left",
    events_per_user: str | None = None,
) -> DataFrame:
    """Join per-user columns onto events by ``userid``, without duplicating events."""
    return join_lookup(events, user_lookup, ["userid"], how, events_per_user)


def join_user_history(events: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """Apply ``join_user_columns`` and add ``has_history``, which is true for matched users."""
    flagged_lookup = user_lookup.select(lit(True).alias("has_history"), "*")
    return join_user_columns(events, flagged_lookup).fillna({"has_history": False})


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the measured, uncompressed size of ``rows`` fits the broadcast threshold."""
    row_bytes = lit(_FIELD_BYTES * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_threshold(rows.sparkSession)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    condition = functools.reduce(operator.and_, key_conditions)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys whose ``_rows`` exceed one salt bucket, with bucket counts in ``_pieces``.

    Each hot key holds more than 1/n of the rows, where n is the target bucket count for the whole
    shuffle. There are therefore fewer than n hot keys, regardless of data size.
    """
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
    bucket_size = (
        total_rows
        // (
            get_shuffle_partitions(key_counts.sparkSession)
            * _SALT_BUCKETS_PER_PARTITION
        )
        + 1
    )
    num_buckets = ceil(col("_rows") / bucket_size).cast("int")
    return (
        key_counts.filter(col("_rows") > bucket_size)
        .withColumn("_pieces", num_buckets)
        .drop("_rows")
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    broadcast_hot_keys = broadcast(hot_keys)
    num_buckets = coalesce("_pieces", lit(1))
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_rows = _null_safe_join(rows, broadcast_hot_keys, keys, "left").select(
        *rows.columns, (spark_partition_id() % num_buckets).alias("_salt")
    )
    salted_lookup = _null_safe_join(lookup, broadcast_hot_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return _null_safe_join(salted_rows, salted_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )
