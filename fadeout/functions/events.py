"""Column expressions for an event's user, location and device attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    pmod,
    regexp_extract_all,
    shiftleft,
    split,
    zeroifnull,
)

from fadeout.functions import ColumnOrName, as_column, quoted
from fadeout.functions.times import DAY_MS
from fadeout.schema import CHURN_PAGE

# Match the first token after the first "(". Whitespace and ";" delimit tokens; "(" ends the search.
_DEVICE_PATTERN = r"^[^(]*+\([\s;]*+([^\s;(]+)"


def has_user() -> Column:
    """Return true if ``userid`` is neither null nor empty. Whitespace-only ids count as valid."""
    return col("userid").isNotNull() & (col("userid") != "")


def is_clean() -> Column:
    """Return true if the event has both a user id and a session id."""
    return has_user() & col("sessionid").isNotNull()


def is_page(page: str) -> Column:
    """Return true if the event's page exactly matches ``page``."""
    return col("page") == page


def count_page_events(page: str) -> Column:
    """Count events on ``page``. Unlike ``count_if``, skips the aggregate update for other rows."""
    return expr(f"count(*) FILTER (WHERE page = {quoted(page)})")


def churn_flag(page: ColumnOrName = "page") -> Column:
    """Return 1 for an event that completes a cancellation, otherwise 0."""
    return as_column(page).eqNullSafe(CHURN_PAGE).cast("int")


def location_state(location: ColumnOrName = "location", trim: bool = False) -> Column:
    """Extract the state codes after the first comma, keeping the leading space unless ``trim``."""
    state = get(split(location, ",", 3), 1)
    return F.trim(state) if trim else state


def device(useragent: ColumnOrName = "useragent") -> Column:
    """Extract the first platform token in the user agent's parentheses, or null if absent."""
    return get(regexp_extract_all(useragent, lit(_DEVICE_PATTERN), 1), 0)


def intraday_sort_key() -> Column:
    """Return a packed key that sorts a day's events by time, then ``iteminsession``, nulls first.

    The millisecond of the day uses 27 bits, and the item index, offset to be positive, uses 33.
    """
    item_index = zeroifnull(col("iteminsession").cast("long") + (2**31 + 1))
    return shiftleft(zeroifnull(pmod("ts", lit(DAY_MS))), 33) + item_index
