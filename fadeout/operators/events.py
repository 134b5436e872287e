"""Filter, order and deduplicate events."""

import functools
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from fadeout.functions import ColumnOrName
from fadeout.functions.events import device, is_clean, location_state, is_page
from fadeout.functions.numbers import seeded_uniform
from fadeout.functions.times import (
    DAY_MS,
    epoch_day,
    epoch_millis,
    event_date,
    event_time,
    partition_date,
)
from fadeout.operators.joins import join_lookup, fits_broadcast
from fadeout.operators.ordering import with_global_row_number
from fadeout.schema import EVENT_COLUMNS, EVENT_SCHEMA
from fadeout.session import materialize

# Source event column for each column added by ``with_context``.
CONTEXT_SOURCES = {"state": "location", "device": "useragent"}

# Maximum number of days to select with a pushed-down predicate. Above this, a join is used.
_MAX_DAYS_IN_FILTER = 100

# The duplicate Bloom filter has at most 2 ** 20 64-bit words. Each row sets four bits in one word.
_FILTER_ADDRESS_BITS, _FILTER_BITS_PER_ROW = 20, 4

_TIE_BREAKERS = ("userid", "sessionid", "iteminsession", "page", "level")


def clean_events(events: DataFrame) -> DataFrame:
    """Keep the events that belong to a user and a session."""
    return events.filter(is_clean())


def filter_events(
    events: DataFrame, page: str | None = None, userid: str | None = None
) -> DataFrame:
    """Filter events by exact match on page, user ID, or both."""
    if page is not None:
        events = events.filter(is_page(page))
    if userid is not None:
        events = events.filter(col("userid") == userid)
    return events


def filter_by_period(
    events: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep the events from ``start`` (inclusive) to ``end`` (exclusive)."""
    if start is not None:
        events = events.filter(col("ts") >= epoch_millis(start))
    if end is not None:
        events = events.filter(col("ts") < epoch_millis(end))
    return events


def to_storage_layout(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast columns by name to the event table schema and derive ``part_date`` from ``ts``."""
    cast_columns = [
        F.expr(f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}")
        for field in EVENT_SCHEMA
    ]
    return events.select(*cast_columns, partition_date("ts").alias("part_date"), *keep)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, in whole seconds, and its UTC ``date``."""
    return events.withColumns({"event_ts": event_time("ts"), "date": event_date("ts")})


def with_context(events: DataFrame) -> DataFrame:
    """Add ``state`` and ``device``, skipping either one if its source column is missing."""
    context = {"state": location_state(), "device": device()}
    return events.withColumns(
        {
            name: expr
            for name, expr in context.items()
            if CONTEXT_SOURCES[name] in events.columns
        }
    )


def fill_zero(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls in numeric columns with 0, leaving string columns unchanged."""
    return rows.fillna(0, None if columns is None else list(columns))


def preview(
    rows: DataFrame,
    limit: int = 10,
    columns: Sequence[str] | None = None,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return up to ``limit`` rows. Without ``order_by``, the scan stops once it has enough."""
    ordered = rows.orderBy(*order_by) if order_by else rows
    return ordered.select(*(columns or rows.columns)).limit(limit)


def latest_events(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the key columns and ``position`` of the latest ``limit`` events (all by default)."""
    order_by = [desc_nulls_last("ts"), *map(asc_nulls_last, _TIE_BREAKERS)]
    event_keys = events.select("ts", *_TIE_BREAKERS)
    if limit is None:
        return with_global_row_number(event_keys, order_by)
    position = row_number().over(Window.orderBy(*order_by))
    return (
        event_keys.orderBy(*order_by)
        .limit(limit)
        .select(position.alias("position"), "*")
    )


def sample_users(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all events for a deterministic random ``fraction`` of users, without a shuffle."""
    return events.filter(seeded_uniform("userid", seed, "sample") < fraction)


def deduplicate(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return distinct rows, or distinct combinations of ``columns``. Nulls compare equal."""
    return rows.select(*(columns or rows.columns)).distinct()


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``.

    A bounded-size Bloom filter is built from the row hashes that occur more than once. Rows that
    miss the filter are unique and skip the shuffle. The rest are compared on all columns, so hash
    collisions and filter saturation do not affect the result. ``rows`` is scanned three times and
    must be deterministic.
    """
    row_hash = col("_digest")
    hashed = rows.withColumn("_digest", xxhash64(*rows.columns))
    duplicate_hashes = hashed.groupBy(row_hash).count().filter(col("count") > 1)
    word_index, mask = _bloom_filter_position(row_hash)
    bloom = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )

    probed = hashed.join(broadcast(bloom), word_index == col("_word"), "left")
    bloom_hit = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    unique = probed.filter(~bloom_hit).select(
        *rows.columns, lit(1).cast("long").alias("copies")
    )
    return unique.union(probed.filter(bloom_hit).groupBy(*rows.columns).count())


def _bloom_filter_position(row_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for ``row_hash``."""
    offsets = [
        shiftright(row_hash, 6 * n).bitwiseAND(63) for n in range(_FILTER_BITS_PER_ROW)
    ]
    one = lit(1).cast("long")
    masks = [call_function("shiftleft", one, offset.cast("int")) for offset in offsets]
    word_index = shiftrightunsigned(row_hash, 64 - _FILTER_ADDRESS_BITS)
    return word_index, functools.reduce(Column.bitwiseOR, masks)


def filter_to_arrival_days(events: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``events`` to the UTC days in ``incoming``. A null ``ts`` counts as its own day.

    Days are converted to ``ts`` range predicates so Parquet can skip row groups. This also
    finds events stored under the wrong ``part_date``.
    """
    days = incoming.select(epoch_day("ts").alias("_day")).distinct()
    day_values = [day for (day,) in days.take(_MAX_DAYS_IN_FILTER + 1)]
    if len(day_values) > _MAX_DAYS_IN_FILTER:
        events_with_day = events.withColumn("_day", epoch_day("ts"))
        return join_lookup(events_with_day, days, ["_day"], "inner").drop("_day")
    predicate = col("ts").isNull() if None in day_values else lit(False)
    for min_ts, max_ts in _time_ranges(day for day in day_values if day is not None):
        predicate |= col("ts").between(min_ts, max_ts)
    return events.filter(predicate)


def _time_ranges(days: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Yield inclusive ``ts`` bounds for each run of consecutive days."""
    day_set = set(days)
    start_days = sorted(day for day in day_set if day - 1 not in day_set)
    end_days = sorted(day for day in day_set if day + 1 not in day_set)
    for start_day, end_day in zip(start_days, end_days):
        yield max(start_day * DAY_MS, -(2**63)), min(
            (end_day + 1) * DAY_MS - 1, 2**63 - 1
        )


def find_new_events(
    incoming: DataFrame, stored: DataFrame, least: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``incoming`` events not in ``stored``, comparing all 18 fields.

    Each column in ``least`` takes its minimum across the event's duplicates. Both inputs go
    through a single aggregation, which combines duplicates map-side before the shuffle.
    """
    candidates = _find_duplicate_candidates(stored, incoming).select(
        *EVENT_COLUMNS, lit(True).alias("_held")
    )
    return (
        incoming.select(*EVENT_COLUMNS, *least, lit(False).alias("_held"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            bool_or("_held").alias("_held"),
            *[F.min(name).alias(name) for name in least],
        )
        .filter(~col("_held"))
        .drop("_held")
    )


def _find_duplicate_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``stored`` events whose timestamp, user and session hash matches an incoming event.

    If the incoming hashes are too large to broadcast, they are first reduced to those present on
    both sides. The wide stored rows are shuffled only if that set is still too large.
    """
    key_hash = xxhash64("ts", "userid", "sessionid").alias("_digest")
    hashes = materialize(incoming.select(key_hash).distinct())
    if fits_broadcast(hashes):
        return stored.select("*", key_hash).join(
            broadcast(hashes), "_digest", "left_semi"
        )
    shared_hashes = hashes.join(stored.select(key_hash).distinct(), "_digest")
    return join_lookup(
        stored.select("*", key_hash), shared_hashes, ["_digest"], "inner"
    )
