"""Discover feature pages and map them to column names."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fadeout.schema import OUTCOME_PAGES, DEFAULT_FEATURE_PAGES

# Names reserved for other "avg_daily_" features and for other page matrix columns.
_RESERVED_FEATURE_NAMES = ("session", "sess_cnt", "sess_dur")
_RESERVED_MATRIX_NAMES = ("", "userid", "cancel", "churn", "other_pages")


def is_feature_page() -> Column:
    """Match pages usable as churn features, excluding nulls and the cancellation pages."""
    return ~col("page").isin(*OUTCOME_PAGES)


def discover_pages(events: DataFrame) -> list[str]:
    """Return the distinct feature pages in ``events``, sorted.

    Each page becomes a column, so Spark's limit on pivot values applies. Above that limit, use
    the long-format output of ``activity.page_rates``.
    """
    max_pages = int(events.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    page_rows = (
        events.filter(is_feature_page()).select("page").distinct().take(max_pages + 1)
    )
    if len(page_rows) > max_pages:
        raise ValueError(
            f"More than {max_pages} different pages; name the ones to use as columns"
        )
    return sorted(page for (page,) in page_rows)


def build_page_column_names(
    pages: Sequence[str],
    separator: str = "",
    reserved: Sequence[str] = _RESERVED_FEATURE_NAMES,
) -> dict[str, str]:
    """Map each page to a lowercase column name, joining its words with ``separator``.

    If a name collides with another page's (e.g. 'Home ' and 'Home') or is ``reserved``, a hash of
    the original page string is appended. Default feature pages always keep the base name.
    """
    base_names = {
        page: separator.join(re.findall(r"\w+", page)).lower()
        for page in (*DEFAULT_FEATURE_PAGES, *pages)
    }
    name_counts = Counter(name.upper() for name in (*base_names.values(), *reserved))

    def resolve_name(page: str) -> str:
        if page in DEFAULT_FEATURE_PAGES or name_counts[base_names[page].upper()] == 1:
            return base_names[page]
        return f"{base_names[page]}_{hashlib.sha256(page.encode()).hexdigest()[:8]}"

    return {page: resolve_name(page) for page in pages}


def build_matrix_column_names(pages: Sequence[str]) -> dict[str, str]:
    """Map each page to its column name in the user-by-page matrix."""
    return build_page_column_names(pages, "_", _RESERVED_MATRIX_NAMES)
