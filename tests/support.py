"""Helpers for building small inputs and comparing results."""

import datetime
import json
import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fadeout.schema import EVENT_SCHEMA, WIRE_TYPES
from fadeout.session import create_small_df

SECOND, HOUR, DAY = 1_000, 3_600_000, 86_400_000
CHURN_PAGE = "Cancellation Confirmation"


def at(iso_timestamp: str) -> int:
    """Convert an ISO date or datetime, interpreted as UTC, to epoch milliseconds."""
    parsed = datetime.datetime.fromisoformat(iso_timestamp).replace(tzinfo=datetime.UTC)
    return round(parsed.timestamp() * 1000)


def make_event(**fields) -> dict:
    """Build a valid event, with ``fields`` overriding the defaults."""
    return {
        "ts": at("2024-11-05T12:00"),
        "userid": "1",
        "sessionid": 1,
        "page": "Home",
        **fields,
    }


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    table = pyarrow.Table.from_pylist(list(events), to_arrow_schema(EVENT_SCHEMA))
    return spark.createDataFrame(table, EVENT_SCHEMA)


def as_json(fields: dict) -> str:
    """Serialize an event to the service's JSON wire format."""
    return json.dumps(
        {key: fields[key.lower()] for key in WIRE_TYPES if key.lower() in fields}
    )


def make_messages_df(
    spark: SparkSession, values: Iterable[dict | bytes | None]
) -> DataFrame:
    """Build a single-partition DataFrame of messages from events or raw bytes."""
    encoded = (
        as_json(value).encode() if isinstance(value, dict) else value
        for value in values
    )
    return create_small_df(
        spark, ({"value": value} for value in encoded), "value binary"
    ).coalesce(1)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pyarrow.Table:
    """Run a DuckDB query over the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pyarrow.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def pair_plans_with_sql(plans_module: ModuleType, sql_module: ModuleType) -> Iterator:
    """Yield pytest parameters pairing each SQL query with the plan of the same name."""
    for name, query in vars(sql_module).items():
        if name[0].isupper() and hasattr(plans_module, name.lower()):
            yield pytest.param(
                getattr(plans_module, name.lower()), query, id=name.lower()
            )


def _normalize_type(data_type: pyarrow.DataType) -> pyarrow.DataType:
    return (
        pyarrow.timestamp("us") if pyarrow.types.is_timestamp(data_type) else data_type
    )


def _normalize_schema(table: pyarrow.Table) -> list[tuple]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    # Sort by float columns last so that rounding cannot change how rows are paired.
    fields = sorted(
        table.schema, key=lambda field: pyarrow.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in sorted_table
            )
        )
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
