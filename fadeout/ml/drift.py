"""Feature drift detection between current users and a model's training baseline."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, log, try_divide, when

from fadeout.functions.times import epoch_day, plausible_ts_or_null
from fadeout.operators.distributions import exact_quantiles, unpivot_columns
from fadeout.operators.joins import join_lookup
from fadeout.session import materialize

_PERIODS = ("baseline", "current")


def end_of_activity(events: DataFrame) -> datetime:
    """Return the midnight after the latest active UTC day, or the Unix epoch if there is none.

    An active day has at least 10% of the peak daily user count, and more than one user unless no
    day does. This keeps a few outlier timestamps in the future from shifting the result.
    """
    user_days = events.select(
        epoch_day(plausible_ts_or_null("ts")).alias("day"), "userid"
    ).dropna()
    daily_users = materialize(
        user_days.groupBy("day").agg(count_distinct("userid").alias("users"))
    )
    peak_users = daily_users.agg(F.max("users")).first()[0] or 0
    active_days = daily_users.filter(
        col("users") >= max(peak_users / 10, min(peak_users, 2))
    )
    return datetime.fromtimestamp(0, UTC) + timedelta(
        active_days.agg(F.max("day") + 1).first()[0] or 0
    )


def feature_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute user counts, means and the population stability index (PSI) per numeric feature.

    ``psi`` compares the two distributions over the baseline's quantile ``bins``. By convention,
    below 0.1 is stable and above 0.25 calls for retraining. It is null if a table has no values.
    """
    tagged = [
        df.select(*columns, lit(period).alias("period"))
        for period, df in zip(_PERIODS, (baseline, current))
    ]
    values = unpivot_columns(
        materialize(DataFrame.union(*tagged)), columns, ["period"], "feature"
    )
    quantiles = {f"edge_{i}": i / bins for i in range(1, bins)}
    edges = exact_quantiles(
        values.filter(col("period") == "baseline"), ["feature"], quantiles
    )
    bin_index = sum((col(edge) < col("value")).cast("int") for edge in quantiles)

    period_values = {
        period: when(col("period") == period, col("value")) for period in _PERIODS
    }
    binned = (
        join_lookup(values, edges.select("feature", *quantiles), ["feature"])
        .groupBy("feature", bin_index.alias("bin"))
        .agg(
            *[
                F.count(value).alias(f"{period}_users")
                for period, value in period_values.items()
            ],
            *[
                F.sum(value).alias(f"{period}_sum")
                for period, value in period_values.items()
            ],
        )
    )
    baseline_share, current_share = (
        _smoothed_share(f"{period}_users") for period in _PERIODS
    )
    user_counts = {period: F.sum(f"{period}_users") for period in _PERIODS}
    means = {
        period: try_divide(F.sum(f"{period}_sum"), user_counts[period])
        for period in _PERIODS
    }
    return (
        binned.withColumn(
            "shift",
            (current_share - baseline_share) * log(current_share / baseline_share),
        )
        .groupBy("feature")
        .agg(
            *[count.alias(f"{period}_users") for period, count in user_counts.items()],
            *[mean.alias(f"{period}_mean") for period, mean in means.items()],
            when(least(*user_counts.values()) > 0, F.sum("shift")).alias("psi"),
        )
    )


def _smoothed_share(count_col: str) -> Column:
    """Return each bin's share of its feature's users, adding 0.5 per bin to avoid zeros."""
    smoothed = col(count_col) + 0.5
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))
