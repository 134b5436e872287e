"""Edge-case tests for column expressions."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from fadeout.functions import events, numbers, times
from fadeout.session import create_small_df
from tests.support import CHURN_PAGE, DAY, at, collect_sorted_rows


def apply_to_values(spark, function, data_type: str, values) -> dict:
    df = create_small_df(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )
    return dict(
        collect_sorted_rows(df.select("value", function("value").alias("result")))
    )


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            times.partition_date,
            {
                at("2018-12-31"): "20181231",
                at("2025-01-01") - 1: "20241231",
                -1: "19691231",
            },
        ),
        (times.event_date, {0: date(1970, 1, 1), -DAY: date(1969, 12, 31)}),
        (times.month_start, {at("2024-03-01") - 1: date(2024, 2, 1)}),
        (
            times.event_time,
            {
                1999: datetime(1970, 1, 1, 0, 0, 1),
                -1: datetime(1969, 12, 31, 23, 59, 59),
            },
        ),
        (times.hour_start, {at("2024-11-05T10:59:59"): datetime(2024, 11, 5, 10)}),
    ],
)
def test_datetime_functions_use_utc_and_return_null_when_out_of_range(
    spark, function, expected
):
    expected = {**expected, None: None, 2**63 - 1: None, -(2**63): None}
    assert apply_to_values(spark, function, "bigint", expected) == expected


def test_elapsed_days_truncate_toward_zero_without_overflow(spark):
    expected = {DAY - 1: 0, DAY: 0, DAY + 1: 1, 2 - DAY: 0, 1 - DAY: -1}
    expected |= {-(2**63): None, 2**62: None}
    days = apply_to_values(
        spark, lambda end: times.elapsed(lit(1), end, "days"), "bigint", expected
    )
    assert days == expected


def test_elapsed_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="unit"):
        times.elapsed("a", "b", "weeks")


def test_device_extracts_first_token_in_parentheses(spark):
    expected = {
        "M/5 (compatible; Old 9)": "compatible",
        "M ( ;Tab; C)": "Tab",
        "M (Box) G": "Box)",
        "M (Box(more)": "Box",
        "M ((Box)": None,
        "M (; ;": None,
        "x" * 100_000 + "(Late;": "Late",
        "fetch/8": None,
        "": None,
        None: None,
    }
    assert apply_to_values(spark, events.device, "string", expected) == expected


def test_location_state_extracts_second_comma_separated_field(spark):
    expected = {
        "a, B-C": " B-C",
        "a,": "",
        "a, b, c": " b",
        "a": None,
        "": None,
        None: None,
    }
    assert apply_to_values(spark, events.location_state, "string", expected) == expected
    trimmed = apply_to_values(
        spark, lambda c: events.location_state(c, trim=True), "string", ["a, B"]
    )
    assert trimmed == {"a, B": "B"}


def test_churn_flag_requires_exact_confirmation_page_match(spark):
    expected = {CHURN_PAGE: 1, CHURN_PAGE.lower(): 0, "Cancel": 0, None: 0}
    assert apply_to_values(spark, events.churn_flag, "string", expected) == expected


def test_md5_bucket_matches_hashlib(spark):
    expected = {
        key: int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) % 100
        for key in ("1", " 1", "é", "208")
    }
    buckets = apply_to_values(
        spark, lambda key: numbers.md5_bucket(key, 7), "string", expected
    )
    assert buckets == expected
