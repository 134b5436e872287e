"""Tests for skew-resistant join and ordering operators against plain Python reference results."""

import itertools
import random

import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from fadeout.operators.joins import join_lookup, fits_broadcast
from fadeout.operators.ordering import (
    SLICE_COLUMN,
    in_slices,
    with_global_row_number,
    running_totals,
    top_per_group,
)
from fadeout.operators.subscriptions import build_level_periods
from fadeout.session import settings, create_small_df
from tests.support import (
    make_event,
    make_events_df,
    get_physical_plan,
    collect_sorted_rows,
)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share one hot key and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 10 != 1, (row_id % 997).cast("string")
    )
    return spark.range(0, 20_000, 1, 32).select(key.alias("key"))


@pytest.mark.parametrize(
    "threshold, strategy", [("10MB", "BroadcastHash"), ("64b", "SortMerge")]
)
@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_matches_dict_lookup(spark, skewed, how, threshold, strategy):
    lookup = {"hot": 1, "5": 2, None: 3, "unused": 4}
    lookup_df = create_small_df(
        spark, ({"key": k, "n": n} for k, n in lookup.items()), "key string, n int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_lookup(skewed, lookup_df, ["key"], how)
        assert f"{strategy}Join" in get_physical_plan(joined_df)
        expected = [
            (k, lookup.get(k))
            for (k,) in collect_sorted_rows(skewed)
            if how == "left" or k in lookup
        ]
        assert collect_sorted_rows(joined_df) == expected


def test_shuffle_join_distributes_hot_key_across_partitions(skewed, at_scale):
    lookup_df = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_share(join_lookup(skewed, lookup_df, ["key"], "inner")) < 0.25
    )


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    assert fits_broadcast(spark.range(10_000))
    assert not fits_broadcast(
        spark.range(3).select(repeat(lit("x"), 5_000_000).alias("text"))
    )


def test_running_totals_continue_across_slices(spark, at_scale):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["big"] * 6 + ["small", None]),
            "place": position,
            "n": rng.randrange(9),
        }
        for position in range(400)
    ]
    df = create_small_df(spark, rows, "key string, place int, n int")
    slices_df = (
        in_slices(df, ["key"], ["place"])
        .filter("key = 'big'")
        .select(SLICE_COLUMN)
        .distinct()
    )
    assert slices_df.count() > 3

    totals = running_totals(df, ["key"], [desc("place")], {"n": col("n")}).collect()
    assert len(totals) == len(rows)
    for row in totals:
        group = [other for other in rows if other["key"] == row.key]
        assert row.n_total == sum(other["n"] for other in group)
        assert row.n_so_far == sum(
            other["n"] for other in group if other["place"] >= row.place
        )


def test_global_row_number_distributes_duplicates_across_partitions(skewed, at_scale):
    numbered_df = with_global_row_number(skewed, [asc_nulls_last("key")])
    assert collect_sorted_rows(numbered_df) == [
        (i, key) for i, (key,) in enumerate(collect_sorted_rows(skewed), 1)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_range_partitions_of_duplicate_rows_are_not_coalesced(skewed):
    assert largest_partition_share(with_global_row_number(skewed, ["key"])) < 0.25


@pytest.mark.parametrize("count", [3, 1_200])
def test_top_per_group_with_small_and_large_limits(spark, count):
    df = spark.range(3_000).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], [desc("id")], count)
    expected = [
        (key, n + 1, 2_998 + key - 2 * n) for key in (0, 1) for n in range(count)
    ]
    assert collect_sorted_rows(top_df, "key", "position", "id") == expected


def test_level_periods_are_merged_across_slices(spark, at_scale):
    run_lengths = [1, 150, 2, 1, 60, 1, 1, 90]
    level_runs = list(zip(itertools.cycle(["free", "paid"]), run_lengths))
    history = [level for level, length in level_runs for _ in range(length)]
    events = [make_event(ts=ts, level=level) for ts, level in enumerate(history)]
    events += [make_event(ts=None, level="paid"), make_event(ts=70, level=None)]

    starts = list(itertools.accumulate(run_lengths[:-1], initial=0))
    expected = [
        ("1", period_number, level, start, end, length)
        for period_number, (level, length), start, end in zip(
            itertools.count(1), level_runs, starts, [*starts[1:], None]
        )
    ]
    assert (
        collect_sorted_rows(build_level_periods(make_events_df(spark, events)))
        == expected
    )
