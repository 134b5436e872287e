"""Tests for data profiling and distribution statistics, using numpy as a reference."""

import math

import numpy
import pytest
from pyspark.sql.functions import col, lit

from fadeout.operators import distributions, profiling
from fadeout.operators.features import last_event
from fadeout.session import create_small_df
from tests.support import make_event, make_events_df, collect_sorted_rows


def test_counts_and_summaries_exclude_only_missing_values(spark):
    events = make_events_df(
        spark,
        [
            make_event(ts=1, artist="", length=math.nan),
            make_event(ts=4, artist=" ", iteminsession=7),
            make_event(ts=None, artist=None, userid="2"),
        ],
    )
    assert collect_sorted_rows(profiling.count_rows(events)) == [(3,)]
    assert collect_sorted_rows(last_event(events)) == [("1", 4), ("2", None)]
    missing_counts = profiling.count_missing_values(
        events.select("artist", "length", "ts")
    )
    assert collect_sorted_rows(missing_counts) == [
        ("artist", 3, 2),
        ("length", 3, 2),
        ("ts", 3, 1),
    ]
    assert collect_sorted_rows(
        profiling.summarize_numeric_columns(
            events, ["iteminsession", "registration", "ts"]
        )
    ) == [
        ("iteminsession", 1, 7, None, 7, 7),
        ("registration", 0, None, None, None, None),
        ("ts", 2, 2.5, pytest.approx(numpy.std([1, 4], ddof=1)), 1, 4),
    ]


@pytest.fixture(scope="module")
def groups() -> dict[str | None, numpy.ndarray]:
    rng = numpy.random.default_rng(2)
    return {
        "spread": rng.normal(size=500),
        "mostly one value": numpy.append(numpy.zeros(300), rng.exponential(size=150)),
        None: numpy.array([3.0]),
    }


@pytest.fixture
def values(spark, groups):
    rows = (
        {"key": key, "value": value} for key, group in groups.items() for value in group
    )
    return create_small_df(spark, rows, "key string, value double")


def test_quantiles_are_exact_across_partitions(values, groups, at_scale):
    probabilities = {"least": 0.0, "third": 1 / 3, "high": 0.9, "greatest": 1.0}
    result = distributions.exact_quantiles(values, ["key"], probabilities).collect()
    assert {key: stats for key, *stats in result} == {
        key: pytest.approx(
            [
                len(group),
                group.mean(),
                *numpy.quantile(group, [*probabilities.values()]),
            ]
        )
        for key, group in groups.items()
    }


def test_histogram_counts_and_edges_match_numpy(values, groups):
    result = distributions.histogram(values, ["key"], bins=7).orderBy("bin").collect()
    for key, group in groups.items():
        counts, edges = numpy.histogram(group, bins=7)
        bins = [row for row in result if row.key == key]
        assert [row["count"] for row in bins] == list(counts)
        assert [bins[0].bin_start, *(row.bin_end for row in bins)] == pytest.approx(
            edges
        )


def test_constant_column_correlation_is_null_across_partitions(spark):
    columns = {"constant": lit(0.1), "falling": 1e12 - col("id")}
    df = spark.range(0, 1_000, 1, 7).withColumns(columns)
    assert collect_sorted_rows(distributions.correlations(df, df.columns)) == [
        ("constant", "falling", 1_000, None),
        ("constant", "id", 1_000, None),
        ("falling", "id", 1_000, pytest.approx(-1)),
    ]
