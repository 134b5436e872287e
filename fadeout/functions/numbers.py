"""Numeric helpers: deterministic hash-based sampling, and arithmetic that never raises."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    try_divide,
    when,
    xxhash64,
)

from fadeout.functions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def md5_bucket(key: ColumnOrName, seed: int) -> Column:
    """Hash the key and seed to a bucket from 0 to 99, reproducible on any system with MD5."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % 100


def seeded_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), independent across salts."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / 2.0**53
