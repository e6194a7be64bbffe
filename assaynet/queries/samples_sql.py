"""DuckDB SQL equivalents of the queries in :mod:`assaynet.queries.samples`."""

from assaynet.queries.inputs_sql import (
    UNNEST_THRESHOLDS,
    LABEL,
    OBJECTIVE,
    SENSITIVITY,
    SPECIFICITY,
    confusion_counts,
    message_scoring_ctes,
)

_LATEST_SCORES = f"""
{message_scoring_ctes("['current']")},
latest AS (
    SELECT DISTINCT ON (sample_id) sample_id, message_id, site_id, measured_at, score
    FROM messages JOIN outputs ON id = message_id
    ORDER BY sample_id, measured_at DESC NULLS LAST, message_id DESC
)
"""

SCALED_RANGE = """
WITH readings AS (
    SELECT site_id, date_trunc('month', received_at)::DATE AS month, unnest(range(30)) AS pos,
           unnest(features) AS x
    FROM (SELECT DISTINCT ON (message_id) * FROM incoming_samples WHERE len(features) = 30)
),
cells AS (
    SELECT site_id, month, (x - lo) / if(hi = lo, 1, hi - lo) AS cell
    FROM readings JOIN model_scalers USING (pos) WHERE model_name = 'current' AND isfinite(x)
)
SELECT site_id, month, count(*) AS n_cells, min(cell) AS scaled_min, max(cell) AS scaled_max,
       count(*) FILTER (cell < 0) AS n_below, count(*) FILTER (cell > 1) AS n_above
FROM cells GROUP BY ALL
"""

MODEL_SWAP_IMPACT = f"""
WITH RECURSIVE {message_scoring_ctes("['current', 'candidate']")},
compared AS (
    SELECT site_id, a.score > 0.4::DOUBLE AS was, b.score > 0.4::DOUBLE AS would_be,
           abs(a.score - b.score) AS gap
    FROM messages
    JOIN outputs a ON a.id = message_id AND a.model_name = 'current'
    JOIN outputs b ON b.id = message_id AND b.model_name = 'candidate'
)
SELECT site_id, count(*) AS n_messages,
       count(*) FILTER (was AND would_be) AS both_positive,
       count(*) FILTER (NOT was AND NOT would_be) AS both_negative,
       count(*) FILTER (was AND NOT would_be) AS only_current,
       count(*) FILTER (NOT was AND would_be) AS only_candidate, avg(gap) AS mean_gap
FROM compared GROUP BY site_id
"""

_CONFIRMED = f"""
confirmed AS (
    SELECT DISTINCT ON (sample_id) sample_id, {LABEL} AS label
    FROM diagnosis_reports WHERE diagnosis IN ('B', 'M')
    ORDER BY sample_id, reported_at DESC, report_id DESC
)
"""

EVALUATE_CONFIRMED_SAMPLES = f"""
WITH RECURSIVE {_LATEST_SCORES}, {_CONFIRMED}
SELECT *, {SENSITIVITY} AS sensitivity, {SPECIFICITY} AS specificity
FROM (SELECT site_id, count(*) AS n_samples, count(*) - count(label) AS n_pending,
             {confusion_counts()}
      FROM latest LEFT JOIN confirmed USING (sample_id) GROUP BY site_id)
"""

SITE_THRESHOLDS = f"""
WITH RECURSIVE {_LATEST_SCORES}, {_CONFIRMED},
tried AS (
    SELECT site_id, label, score, {UNNEST_THRESHOLDS} FROM latest LEFT JOIN confirmed USING (sample_id)
),
common AS (
    SELECT coalesce(first(threshold ORDER BY {OBJECTIVE} DESC, pos) FILTER ({OBJECTIVE} > 0), 0.5)
               AS common_threshold
    FROM (SELECT pos, threshold, {confusion_counts("threshold")} FROM tried GROUP BY pos, threshold)
),
trials AS (
    SELECT *, {OBJECTIVE} AS objective, least(tp + fn, fp + tn) < 10 AS uses_common
    FROM (SELECT site_id, pos, threshold, {confusion_counts("threshold")}
          FROM tried GROUP BY site_id, pos, threshold), common
)
SELECT site_id, tp + fn AS n_positive, fp + tn AS n_negative, common_threshold, uses_common,
       threshold, tp, fp, fn, tn, objective,
       max(objective) FILTER (threshold = common_threshold) OVER (PARTITION BY site_id)
           AS common_objective
FROM trials
QUALIFY threshold = if(uses_common, common_threshold,
    first(if(objective > 0, threshold, 0.5))
        OVER (PARTITION BY site_id ORDER BY objective DESC, pos))
"""

UPSERT_SAMPLE_SCORES = f"""
WITH RECURSIVE {_LATEST_SCORES}
SELECT sample_id, message_id, measured_at, score, (score > 0.4::DOUBLE)::INT AS prediction
FROM latest
"""
