"""DuckDB reference queries for ``plans.activity``."""

from fadeout.plans import common_sql as sql
from fadeout.schema import DEFAULT_FEATURE_PAGES

_COUNTED_PAGES = {
    **{
        page: page.lower().replace(" ", "_")
        for page in (*DEFAULT_FEATURE_PAGES, "Cancel")
    },
    "Cancellation Confirmation": "churn",
}
_PAGE_COUNTS = ", ".join(
    f"count(*) FILTER (page = '{page}') AS {name}"
    for page, name in _COUNTED_PAGES.items()
)

USER_SESSIONS = f"""
SELECT userid, sessionid, min(ts) AS start_ts, max(ts) AS end_ts,
       (max(ts) - min(ts)) / 1000 AS duration_seconds, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS songs, max(iteminsession) AS max_iteminsession,
       max({sql.CHURNED}) AS cancelled
FROM {sql.CLEAN_LOG} GROUP BY ALL
"""

USER_DAILY_ACTIVITY = f"SELECT * FROM {sql.aggregate_user_days(sql.CLEAN_LOG)}"

USER_PAGE_COUNTS = f"""
SELECT userid, {_PAGE_COUNTS},
       count(*) FILTER (page IS NULL OR page NOT IN {tuple(_COUNTED_PAGES)}) AS other_pages
FROM {sql.CLEAN_LOG} GROUP BY userid
"""

USER_PAGE_RATES = f"""
WITH dated AS (
    SELECT userid, page, [{sql.DATE}] AS day,
           count(DISTINCT day) OVER (PARTITION BY userid) AS active_days
    FROM {sql.CLEAN_LOG})
SELECT userid, page, count(*) AS events, count(DISTINCT day) AS page_days,
       events / page_days AS avg_daily, events / max(active_days) AS avg_daily_zero_filled
FROM dated WHERE page NOT IN ('Cancel', 'Cancellation Confirmation') GROUP BY userid, page
"""

SUBSCRIPTION_LEVEL_HISTORY = f"""
WITH numbered AS (
    SELECT userid, ts, level, row_number() OVER (
               PARTITION BY userid ORDER BY ts, iteminsession NULLS FIRST, level) AS place
    FROM {sql.CLEAN_LOG} WHERE ts IS NOT NULL AND level IS NOT NULL),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY userid, level ORDER BY place) AS island
    FROM numbered)
SELECT userid, (row_number() OVER periods)::INT AS period_no, level, min(ts) AS from_ts,
       lead(min(ts)) OVER periods AS to_ts, count(*) AS events
FROM islands GROUP BY userid, level, island
WINDOW periods AS (PARTITION BY userid ORDER BY min(place))
"""

REFRESH_DAILY_ACTIVITY_REPORT = f"""
SELECT {sql.DATE} AS date, level, count(*) AS events, count(DISTINCT userid) AS active_users,
       count(DISTINCT (userid, sessionid)) AS sessions,
       count(*) FILTER (page = 'NextSong') AS songs,
       count(*) FILTER (page = 'Roll Advert') AS adverts,
       count(DISTINCT userid) FILTER ({sql.CHURNED} = 1) AS cancelling_users,
       coalesce(sum(length), 0) AS song_seconds
FROM {sql.clean(sql.LOG_AND_ARRIVALS)} WHERE ts IS NOT NULL GROUP BY ALL
"""
