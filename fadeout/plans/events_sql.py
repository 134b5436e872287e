"""DuckDB reference queries for ``plans.events``."""

from fadeout.plans import common_sql as sql

CLEAN_EVENTS = f"SELECT * FROM {sql.CLEAN_LOG}"

EVENTS_OF_PAGE = f"""
SELECT {sql.FIELDS} FROM {sql.CLEAN_LOG} WHERE page = 'Cancellation Confirmation'
"""

EVENTS_OF_USER = f"""
SELECT {sql.FIELDS}, churned, churn_user FROM {sql.LABELLED_LOG} WHERE userid = '208'
"""

DEDUPLICATE_EVENTS = "SELECT *, count(*) AS copies FROM activity_log GROUP BY ALL"

DERIVE_EVENT_CONTEXT = f"""
SELECT userid, sessionid, ts, {sql.EVENT_TS} AS event_ts, {sql.DATE} AS date, state, device
FROM {sql.LABELLED_LOG}
"""

ENRICH_EVENTS = f"""
SELECT events.* EXCLUDE (location), {sql.EVENT_TS} AS event_ts, {sql.DATE} AS date,
       last_level, last_event,
       {sql.days_between("registration", "last_event")} AS registered_days, churn_user
FROM {sql.CLEAN_LOG} AS events
JOIN (SELECT userid, {sql.LAST_LEVEL} AS last_level, max(ts) AS last_event,
             max({sql.CHURNED}) AS churn_user
      FROM {sql.CLEAN_LOG} GROUP BY userid) USING (userid)
"""

CHURNED_SO_FAR = f"""
SELECT userid, sessionid, ts, page, churned,
       max(churned) OVER (PARTITION BY userid ORDER BY ts NULLS FIRST) AS churned_so_far,
       churn_user
FROM {sql.LABELLED_LOG}
"""

SORT_EVENTS_NEWEST_FIRST = f"""
SELECT row_number() OVER (
           ORDER BY ts DESC NULLS LAST, userid, sessionid, iteminsession NULLS LAST,
                    page NULLS LAST, level NULLS LAST) AS position,
       ts, userid, sessionid, iteminsession, page, level
FROM {sql.CLEAN_LOG}
"""

LATEST_EVENTS = f"""
SELECT * REPLACE (position::INT AS position) FROM ({SORT_EVENTS_NEWEST_FIRST}) WHERE position <= 100
"""
