"""DuckDB SQL equivalents of ``plans.features``."""

from fadeout.plans import common_sql as sql

_CUTOFF = "epoch_ms(TIMESTAMP '2024-12-01')"
_HORIZON_END = "epoch_ms(TIMESTAMP '2024-12-15')"


def _unpivot_features(columns: tuple[str, ...]) -> str:
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return f"""(SELECT userid, label, unnest({list(columns)}) AS feature,
                       unnest([{values}]) AS value
                FROM {sql.LOG_FEATURES})"""


def _encode_feature_vectors(features: str) -> str:
    """Build SQL that encodes ``features`` into vector slots, using the layout fitted on the log."""
    numeric_exprs = ", ".join(
        f"coalesce({name}, 0)::DOUBLE" for name in sql.NUMERIC_FEATURES
    )
    return f"""
    WITH categories AS (
        SELECT unnest([1, 2]) AS place, unnest(['gender', 'last_level']) AS name,
               unnest([gender, last_level]) AS raw, coalesce(nullif(raw, ''), 'unknown') AS category
        FROM {sql.LOG_FEATURES}),
    layout AS (
        SELECT place, name || '=' || category AS feature, category,
               row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, category) AS rank
        FROM categories GROUP BY place, name, category
        QUALIFY rank < count(*) OVER (PARTITION BY place)
        UNION ALL
        SELECT 3, unnest(names), NULL, generate_subscripts(names, 1)
        FROM (SELECT {list(sql.NUMERIC_FEATURES)} AS names)),
    slots AS (SELECT *, (row_number() OVER (ORDER BY place, rank) - 1)::INT AS slot FROM layout)
    SELECT userid, label, own.slot, own.feature,
           if(own.place = 3, [{numeric_exprs}][own.rank],
              (coalesce(nullif([gender, last_level][own.place], ''), 'unknown') = own.category)::INT
           ) AS value
    FROM (SELECT *, unnest((SELECT list(slots) FROM slots)) AS own FROM {features})"""


BUILD_FEATURE_TABLE = f"SELECT * FROM {sql.LOG_FEATURES}"

FEATURES_AS_OF_CUTOFF = f"""
SELECT * REPLACE (
    (userid IN (SELECT userid FROM {sql.CLEAN_LOG}
                WHERE {sql.CHURNED} = 1 AND ts >= {_CUTOFF} AND ts < {_HORIZON_END})
    )::DOUBLE AS label)
FROM {sql.features(f"(SELECT * FROM {sql.CLEAN_LOG} WHERE ts < {_CUTOFF})")} WHERE label = 0
"""

ATTACH_USER_FEATURES = f"""
SELECT batch_id, ts, userid, sessionid, page, label IS NOT NULL AS has_history, last_level,
       registered_days, avg_length, avg_daily_session, avg_daily_sess_cnt, avg_daily_sess_dur, label
FROM activity_batch LEFT JOIN {sql.LOG_FEATURES} USING (userid)
"""

FEATURE_MISSING_COUNTS = f"WITH features AS {sql.LOG_FEATURES} " + sql.union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS users,
               count(*) FILTER (coalesce({column}::TEXT, '') = '') AS missing
        FROM features"""
    for column in ("gender", "last_level", "label", *sql.NUMERIC_FEATURES)
)

FEATURE_CORRELATIONS = f"""
WITH long AS {_unpivot_features(("label", *sql.NUMERIC_FEATURES))},
names AS (SELECT unnest({["label", *sql.NUMERIC_FEATURES]}) AS name),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS users,
           corr(a.value, b.value) AS correlation
    FROM long AS a JOIN long AS b USING (userid)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL)
SELECT feature_a, feature_b, coalesce(users, 0) AS users,
       if(isfinite(correlation), correlation, NULL) AS correlation
FROM (SELECT a.name AS feature_a, b.name AS feature_b
      FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN measured USING (feature_a, feature_b)
"""

CHURN_FACTOR_COMPARISON = f"""
SELECT feature,
       count(value) FILTER (label = 0) AS retained_users,
       avg(value) FILTER (label = 0) AS retained_mean,
       median(value) FILTER (label = 0) AS retained_median,
       count(value) FILTER (label = 1) AS churned_users,
       avg(value) FILTER (label = 1) AS churned_mean,
       median(value) FILTER (label = 1) AS churned_median
FROM (SELECT unnest({list(sql.NUMERIC_FEATURES)}) AS feature)
LEFT JOIN {_unpivot_features(sql.NUMERIC_FEATURES)} USING (feature) GROUP BY feature
"""

CHURN_BY_TENURE_AND_ADVERTS = f"""
SELECT (floor(registered_days / 30) * 30)::INT AS tenure_from,
       floor(avg_daily_rolladvert)::INT AS adverts_from, count(*) AS users,
       sum(label)::BIGINT AS churned_users, avg(label) AS churn_rate
FROM {sql.LOG_FEATURES} GROUP BY ALL
"""

INDEX_CATEGORIES = sql.union_all(
    f"""SELECT '{column}' AS column_name, {column} AS value, count(*) AS events,
               (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS category_index
        FROM {sql.CLEAN_LOG} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in ("page", "level", "gender", "location", "useragent", "artist", "song")
)

BUILD_TRAINING_TABLE = _encode_feature_vectors(sql.LOG_FEATURES)

ENCODE_WITH_SAVED_ENCODER = f"""
SELECT * EXCLUDE (label) FROM ({_encode_feature_vectors(sql.features(sql.clean("activity_batch")))})
"""

ALL_PAGE_RATES = f"""
WITH rates AS (
    SELECT userid, page, avg(visits) AS value
    FROM (SELECT userid, page, {sql.DATE}, count(*) AS visits FROM {sql.CLEAN_LOG}
          WHERE page NOT IN ('Cancel', 'Cancellation Confirmation') GROUP BY ALL)
    GROUP BY ALL)
SELECT * REPLACE (coalesce(value, 0) AS value)
FROM (SELECT * EXCLUDE ({", ".join(sql.PAGE_RATES.values())}),
             unnest((SELECT list(DISTINCT page) FROM rates)) AS page
      FROM {sql.LOG_FEATURES})
LEFT JOIN rates USING (userid, page)
"""
