"""DuckDB reference queries for ``plans.evaluation``."""

from fadeout.plans import common_sql as sql

_LABELLED_SCORES = f"""(
    SELECT model_name, userid, score, positive FROM legacy_scores
    JOIN (SELECT userid, max({sql.CHURNED}) = 1 AS positive FROM {sql.CLEAN_LOG} GROUP BY userid)
    USING (userid) WHERE score BETWEEN 0 AND 1)"""

_THRESHOLDS = f"""(
    SELECT DISTINCT model_name, score AS threshold, dense_rank() OVER flagged AS point,
           count(*) FILTER (positive) OVER flagged AS tp,
           count(*) FILTER (NOT positive) OVER flagged AS fp,
           count(*) FILTER (positive) OVER model AS positives,
           count(*) FILTER (NOT positive) OVER model AS negatives
    FROM {_LABELLED_SCORES}
    WINDOW model AS (PARTITION BY model_name),
           flagged AS (PARTITION BY model_name ORDER BY score DESC))"""

EVALUATE_SCORES = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM {_LABELLED_SCORES}),
counts AS (
    SELECT model_name,
           count(*) FILTER (score > 0.5 AND positive) AS tp,
           count(*) FILTER (score > 0.5 AND NOT positive) AS fp,
           count(*) FILTER (score <= 0.5 AND positive) AS fn,
           count(*) FILTER (score <= 0.5 AND NOT positive) AS tn,
           sum(mean_rank) FILTER (positive) AS rank_sum, avg(positive::INT) AS share
    FROM ranked GROUP BY model_name),
classes AS (
    SELECT *,
           coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
           coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS churn_f1,
           coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS retained_f1
    FROM counts)
SELECT model_name, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       share * p1 + (1 - share) * p0 AS weighted_precision,
       share * r1 + (1 - share) * r0 AS weighted_recall,
       share * churn_f1 + (1 - share) * retained_f1 AS f1, churn_f1,
       if(share IN (0, 1), NULL, (r1 + r0) / 2) AS auc,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS score_auc
FROM classes
"""

ROC_CURVE = f"""
SELECT model_name, point, threshold, fp / nullif(negatives, 0) AS fpr,
       tp / nullif(positives, 0) AS tpr
FROM {_THRESHOLDS}
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM {_LABELLED_SCORES}
"""

PRECISION_RECALL_CURVE = f"""
SELECT model_name, point, threshold, tp / nullif(positives, 0) AS recall,
       tp / (tp + fp) AS precision
FROM {_THRESHOLDS}
UNION ALL
SELECT model_name, 0, NULL, 0, tp / (tp + fp) FROM {_THRESHOLDS} WHERE point = 1
"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold, tp, fp, positives - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS churn_f1
FROM {_THRESHOLDS}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY churn_f1 DESC, threshold DESC) = 1
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(score * 10), 9)::INT AS bin, count(*) AS cases,
       avg(score) AS mean_score, avg(positive::INT) AS churn_rate,
       avg(if(positive, 1 - score, score) ^ 2) AS brier
FROM {_LABELLED_SCORES} GROUP BY ALL
"""

CAMPAIGN_GAINS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS place,
           avg(positive::INT) OVER (PARTITION BY model_name, score) AS chance,
           count(*) OVER (PARTITION BY model_name) AS cases,
           count(*) FILTER (positive) OVER (PARTITION BY model_name) AS churners
    FROM (SELECT model_name, userid, positive, max(score) AS score FROM {_LABELLED_SCORES} GROUP BY ALL))
SELECT model_name, "percent", count(*) AS contacted, min(score) AS threshold,
       sum(chance) AS churners_reached, sum(chance) / nullif(max(churners), 0) AS recall,
       avg(chance) / nullif(max(churners) / max(cases), 0) AS lift
FROM (SELECT *, unnest(range(10, 101, 10))::INT AS "percent" FROM ranked)
WHERE 100 * (place - 1) < "percent" * cases GROUP BY model_name, "percent"
"""

TOP_USERS_AT_RISK = f"""
SELECT model_name, last_level,
       (row_number() OVER (PARTITION BY model_name, last_level ORDER BY max(score) DESC, userid)
       )::INT AS position, userid, max(score) AS score
FROM legacy_scores
JOIN (SELECT userid, {sql.LAST_LEVEL} AS last_level FROM {sql.CLEAN_LOG}
      GROUP BY userid HAVING max({sql.CHURNED}) = 0) USING (userid)
WHERE score BETWEEN 0 AND 1 GROUP BY model_name, last_level, userid QUALIFY position <= 100
"""
