"""Approximate aggregates that use a fixed amount of memory regardless of data size."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

# A sketch retains 2**14 hashes: exact up to that cardinality, with about 0.8% error above it.
_LG_NOMINAL_ENTRIES = 14


def digest(column: str, *other_columns: str) -> Column:
    """Return a 64-bit hash of one or more columns, or null if ``column`` is null."""
    return when(col(column).isNotNull(), xxhash64(column, *other_columns))


def approx_distinct(digest_column: str) -> Column:
    """Estimate the distinct count of a column of ``digest`` hashes.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the
    estimate. Compute the digests in a preceding select: Spark generates code for projections,
    but evaluates a sketch's argument in interpreted mode.
    """
    return theta_sketch_estimate(theta_sketch_agg(digest_column, _LG_NOMINAL_ENTRIES))
