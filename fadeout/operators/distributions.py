"""Distributed statistics for histograms, box plots and correlation matrices.

Most functions take the long format returned by ``unpivot_columns``: key columns and a ``value``.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fadeout.operators.joins import join_lookup
from fadeout.operators.ordering import running_totals
from fadeout.session import materialize, create_small_df


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``id_cols``, ``variable_col`` and ``value``, dropping null values."""
    values = [col(column).cast("double").alias(column) for column in columns]
    return rows.unpivot(list(id_cols), values, variable_col, "value").filter(
        col("value").isNotNull()
    )


def histogram(values: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins spanning that group's range.

    The last bin includes its upper edge, and empty bins are kept. The range of a constant
    group is padded by 0.5 on each side.
    """
    counts = materialize(_value_counts(values, keys))
    low, high = F.min("value"), F.max("value")
    padding = when(low == high, 0.5).otherwise(0.0)
    ranges = counts.groupBy(*keys).agg(
        (low - padding).alias("low"), (high + padding).alias("high")
    )

    value_range = col("high") - col("low")
    bin_index = least(
        floor(bins * (col("value") - col("low")) / value_range), lit(bins - 1)
    )
    bin_counts = [
        F.sum(when(bin_index == i, col("count")).otherwise(0)) for i in range(bins)
    ]

    def bin_edge(index: Column) -> Column:
        return when(index < bins, col("low") + index * value_range / bins).otherwise(
            col("high")
        )

    return (
        join_lookup(counts, ranges, keys)
        .groupBy(*keys, "low", "high")
        .agg(array(*bin_counts).alias("counts"))
        .select("*", posexplode("counts").alias("bin", "count"))
        .select(
            *keys,
            "bin",
            bin_edge(col("bin")).alias("bin_start"),
            bin_edge(col("bin") + 1).alias("bin_end"),
            "count",
        )
    )


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and named quantiles, using linear interpolation.

    Spark's exact ``percentile`` keeps all of a group's values in one task's memory. This ranks
    them across the cluster instead.
    """
    return _quantiles_from_counts(_value_counts(values, keys), keys, quantiles)


def discrete_percentiles(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``count`` and nearest-rank percentile ``value`` for each ``percent``."""
    ranked = running_totals(
        _value_counts(values, keys), keys, ["value"], {"count": col("count")}
    )
    rank = expr("(percent * count_total + 99) div 100")
    return (
        ranked.withColumn("percent", explode(lit(list(percents))))
        .filter(
            rank.between(col("count_so_far") - col("count") + 1, col("count_so_far"))
        )
        .select(*keys, "percent", col("count_total").alias("count"), "value")
    )


def box_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``count``, exact quartiles and whiskers (furthest values within 1.5 IQR)."""
    counts = materialize(_value_counts(values, keys))
    quartiles = _quantiles_from_counts(
        counts, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = 1.5 * (q3 - q1)
    return (
        join_lookup(counts, quartiles.drop("count", "mean"), keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(least(q1, when(value >= q1 - max_whisker_length, value))).alias(
                "whisker_low"
            ),
            F.max(greatest(q3, when(value <= q3 + max_whisker_length, value))).alias(
                "whisker_high"
            ),
        )
    )


def approx_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles per column and group, with relative rank error at most 1/``accuracy``."""
    probabilities = [percent / 100 for percent in percents]
    sketches = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("filled"),
            percentile_approx(
                col(column).cast("double"), probabilities, accuracy
            ).alias("values"),
        )
        for column in columns
    ]
    percent = lit(list(percents))[col("place")]
    return (
        rows.groupBy(*by)
        .agg(array(*sketches).alias("sketches"))
        .select(*by, inline("sketches"))
        .select("*", posexplode("values").alias("place", "value"))
        .select("column_name", *by, percent.alias("percent"), "filled", "value")
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the ``count`` rows where both columns are non-null.

    The result is null if either column is constant on those rows. Each task partially aggregates
    its rows to one set of moments per column pair, so only those moments are shuffled.
    """
    names = sorted(columns)
    values = array(*[col(name).cast("double") for name in names])
    remaining_values = F.slice("values", col("first") + 2, len(names))
    a, b = col("a"), col("b")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    pair_stats = (
        rows.select(values.alias("values"))
        .select("values", posexplode("values").alias("first", "a"))
        .select("first", "a", posexplode(remaining_values).alias("gap", "b"))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy("first", (col("first") + col("gap") + 1).alias("second"))
        .agg(
            count("*").alias("count"),
            when(has_variance & (F.abs(pearson) < 2), clamped).alias("correlation"),
        )
    )
    pairs = create_small_df(
        rows.sparkSession,
        (
            {"first": i, "second": j, "feature_a": names[i], "feature_b": names[j]}
            for i, j in itertools.combinations(range(len(names)), 2)
        ),
        "first int, second int, feature_a string, feature_b string",
    )
    return pairs.join(pair_stats, ["first", "second"], "left").select(
        "feature_a", "feature_b", zeroifnull("count").alias("count"), "correlation"
    )


def _value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "value").count()


def _quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    ranked = running_totals(counts, keys, ["value"], {"count": col("count")})
    first_rank = col("count_so_far") - col("count")
    last_rank = col("count_so_far") - 1

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(rank.between(first_rank, last_rank), col("value")))

    def quantile(probability: float) -> Column:
        rank = probability * (col("count_total") - 1)
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        interpolated = lower + (upper - lower) * F.max(rank - floor(rank))
        return when(lower == upper, lower).otherwise(interpolated)

    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean"),
        *[quantile(probability).alias(name) for name, probability in quantiles.items()],
    )
