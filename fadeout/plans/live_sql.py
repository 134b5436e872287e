"""DuckDB SQL equivalents of the final tables produced by ``plans.live``."""

from fadeout.plans import common_sql as sql

_CLEAN_STREAM = sql.clean(sql.TOPIC_EVENTS)
_LOG_AND_STREAM = f"(SELECT {sql.FIELDS} FROM {sql.CLEAN_LOG} UNION ALL SELECT {sql.FIELDS} FROM {_CLEAN_STREAM})"

STREAM_HOURLY_PAGE_COUNTS = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, page, count(*) AS events,
       count(*) FILTER (coalesce(userid, '') = '') AS anonymous_events
FROM {sql.TOPIC_EVENTS} WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_USER_STATUS = f"""
SELECT userid, count(*) AS events, max(ts) AS last_event, {sql.LAST_LEVEL} AS last_level,
       max({sql.CHURNED}) AS churn_user
FROM {_CLEAN_STREAM} GROUP BY userid
"""

STREAM_USER_SESSIONS = f"""
SELECT userid, sessionid, min(ts) AS start_ts, max(ts) AS end_ts,
       (max(ts) - min(ts)) / 1000 AS duration_seconds, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS songs
FROM {_CLEAN_STREAM} GROUP BY ALL
"""

STREAM_FEATURE_TABLE = f"SELECT * FROM {sql.features(_LOG_AND_STREAM)}"

STREAM_CANCELLATION_ALERTS = f"""
SELECT msg_partition, msg_offset, userid, ts, label IS NOT NULL AS has_history, last_level,
       registered_days, avg_daily_rolladvert, avg_daily_thumbsdown
FROM {_CLEAN_STREAM} LEFT JOIN {sql.LOG_FEATURES} USING (userid) WHERE {sql.CHURNED} = 1
"""
