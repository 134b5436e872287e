"""DuckDB reference queries for ``plans.cohorts``."""

from fadeout.plans import common_sql as sql
from fadeout.schema import DEFAULT_FEATURE_PAGES

CHURN_RATE = f"""
SELECT count(DISTINCT userid) AS users,
       count(DISTINCT userid) FILTER (churned = 1) AS churned_users,
       churned_users / nullif(users, 0) AS churn_rate
FROM {sql.LABELLED_LOG}
"""

EXPLORE_CHURN_COHORTS = sql.union_all(
    f"""SELECT '{report}' AS report, {first_key}::TEXT AS first_key, {second_key}::TEXT AS second_key,
               count(DISTINCT userid) AS users
        FROM {sql.LABELLED_LOG} GROUP BY ALL"""
    for report, first_key, second_key in [
        ("level_churn", "level", "churn_user"),
        ("gender_level", "gender", "level"),
        ("device_level", "device", "level"),
        ("state_churn", "state", "churn_user"),
    ]
)

DEVICE_LEVEL_CROSSTAB = f"""
SELECT device,
       nullif(count(DISTINCT userid) FILTER (level = 'free'), 0) AS free,
       nullif(count(DISTINCT userid) FILTER (level = 'paid'), 0) AS paid,
       nullif(count(DISTINCT userid) FILTER (level IS NULL OR level NOT IN ('free', 'paid')), 0)
           AS other
FROM {sql.LABELLED_LOG} GROUP BY device
"""

STATE_CHURN_CROSSTAB = f"""
SELECT state,
       nullif(count(DISTINCT userid) FILTER (churn_user = 0), 0) AS retained,
       nullif(count(DISTINCT userid) FILTER (churn_user = 1), 0) AS churned
FROM {sql.LABELLED_LOG} GROUP BY state
"""

USER_ENGAGEMENT = f"""
SELECT userid, churn_user,
       avg({sql.days_between("registration", "last_event")}) AS registered_days,
       count(DISTINCT sessionid) AS sessionid_count, avg(iteminsession) AS avg_iteminsession
FROM (SELECT *, max(ts) OVER (PARTITION BY userid) AS last_event FROM {sql.LABELLED_LOG})
GROUP BY ALL
"""

ENGAGEMENT_HISTOGRAMS = f"""
WITH measured AS (
    UNPIVOT ({USER_ENGAGEMENT})
    ON registered_days, sessionid_count::DOUBLE, avg_iteminsession INTO NAME measure VALUE value),
bins AS (
    SELECT measure, churn_user, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi, unnest(range(10))::INT AS bin
    FROM measured GROUP BY measure, churn_user)
SELECT measure, churn_user, bin, lo + bin * (hi - lo) / 10 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_end,
       count(*) FILTER (least(floor(10 * (value - lo) / (hi - lo)), 9) = bin) AS users
FROM bins JOIN measured USING (measure, churn_user) GROUP BY ALL
"""

PAGE_COUNT_BOX_STATS = f"""
WITH counts AS (
    SELECT page, churn_user, coalesce(visits, 0) AS visits
    FROM (SELECT DISTINCT userid, churn_user, unnest({list(DEFAULT_FEATURE_PAGES)}) AS page
          FROM {sql.LABELLED_LOG})
    LEFT JOIN (SELECT userid, page, count(*) AS visits FROM {sql.CLEAN_LOG} GROUP BY ALL)
    USING (userid, page)),
quartiles AS (
    SELECT page, churn_user, count(*) AS users, quantile_cont(visits, 0.25) AS q1,
           quantile_cont(visits, 0.5) AS median, quantile_cont(visits, 0.75) AS q3
    FROM counts GROUP BY ALL)
SELECT page, churn_user, users, q1, median, q3,
       least(q1, min(visits) FILTER (visits >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(visits) FILTER (visits <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM quartiles JOIN counts USING (page, churn_user) GROUP BY page, churn_user, users, q1, median, q3
"""

MONTHLY_CHURN_BY_SIGNUP_COHORT = f"""
WITH months AS (
    SELECT userid, strftime(epoch_ms(ts), '%Y-%m') AS activity_month,
           strftime(epoch_ms(min(registration) OVER history), '%Y-%m') AS signup_month,
           strftime(epoch_ms(min(ts) FILTER (churned = 1) OVER history), '%Y-%m') AS churn_month
    FROM {sql.LABELLED_LOG} WINDOW history AS (PARTITION BY userid))
SELECT signup_month, activity_month, count(DISTINCT userid) AS active_users,
       count(DISTINCT userid) FILTER (churn_month = activity_month) AS churned_users,
       churned_users / active_users AS churn_rate
FROM months WHERE activity_month IS NOT NULL GROUP BY signup_month, activity_month
"""

PAGES_BEFORE_CANCELLATION = f"""
SELECT {sql.days_between("ts", "cancelled_at")} AS days_before, page, count(*) AS events,
       count(DISTINCT userid) AS users
FROM (SELECT *, min(ts) FILTER (churned = 1) OVER (PARTITION BY userid) AS cancelled_at
      FROM {sql.LABELLED_LOG})
WHERE ts < cancelled_at AND days_before < 7 GROUP BY ALL
"""

_VALID_TIMESTAMP_LOG = f"""(
    SELECT * REPLACE (if(ts >= 1e11, ts, NULL) AS ts,
                      if(registration >= 1e11, registration, NULL) AS registration)
    FROM {sql.LABELLED_LOG})"""

RETENTION_CURVE = f"""
WITH users AS (
    SELECT min(registration) AS registration, min(ts) AS first_event,
           min(ts) FILTER (churned = 1) AS cancelled_at,
           if(max(churned) = 1, cancelled_at, max(ts)) AS ended_at
    FROM {_VALID_TIMESTAMP_LOG} GROUP BY userid),
spans AS (
    SELECT {sql.days_between("registration", "first_event")} AS first_day, cancelled_at,
           {sql.days_between("registration", "ended_at")} AS last_day
    FROM users),
hazards AS (
    SELECT tenure_days, count(*) AS at_risk, churned_users, churned_users / at_risk AS hazard
    FROM (SELECT last_day AS tenure_days, count(*) AS churned_users FROM spans
          WHERE cancelled_at IS NOT NULL AND last_day >= 0 GROUP BY ALL)
    JOIN spans ON tenure_days BETWEEN first_day AND last_day GROUP BY tenure_days, churned_users)
SELECT *, product(1 - hazard) OVER (ORDER BY tenure_days) AS retained_share FROM hazards
"""

CANCELLATION_FUNNEL = f"""
SELECT strftime(epoch_ms(started_at), '%Y-%m') AS month, count(DISTINCT userid) AS started_users,
       count(DISTINCT userid) FILTER (churn_user = 1) AS confirmed_users,
       count(DISTINCT userid) FILTER (ts > cancelled_at + 86400000) AS returned_users
FROM (SELECT *, min(ts) FILTER (churned = 1) OVER history AS cancelled_at,
             min(ts) FILTER (churned = 1 OR page = 'Cancel') OVER history AS started_at
      FROM {_VALID_TIMESTAMP_LOG} WINDOW history AS (PARTITION BY userid)
      QUALIFY bool_or(churned = 1 OR page = 'Cancel') OVER history)
GROUP BY ALL
"""

PAGE_TRANSITIONS = f"""
WITH moves AS (
    SELECT churn_user, userid, page AS from_page, lead(page) OVER (
               PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, page
           ) AS to_page
    FROM (SELECT DISTINCT churn_user, userid, sessionid, ts, iteminsession, page
          FROM {sql.LABELLED_LOG} WHERE ts IS NOT NULL AND page IS NOT NULL))
SELECT churn_user, from_page, to_page, count(*) AS transitions, count(DISTINCT userid) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY churn_user, from_page) AS share
FROM moves GROUP BY churn_user, from_page, to_page
"""
