"""DuckDB SQL equivalents of the queries in :mod:`assaynet.queries.scores`."""

from assaynet.queries.inputs_sql import (
    CORRECT_SHARE,
    UNNEST_THRESHOLDS,
    LOG_LOSS,
    OBJECTIVE,
    OUTCOME,
    RATES,
    SENSITIVITY,
    SPECIFICITY,
    confusion_counts,
    finite,
)

_PREDICTION = "CASE WHEN score BETWEEN 0 AND 1 THEN (score > 0.4::DOUBLE)::INT END"
_CLASS_WEIGHT = f"coalesce({finite('r.class_weight')}, 2)"

# ``logged`` keeps all rows and nulls the label of invalid ones; ``used`` keeps only valid rows.
_USED = f"""
logged AS (
    SELECT * REPLACE (CASE WHEN label IN (0, 1) AND score BETWEEN 0 AND 1 THEN label END AS label),
           date_trunc('month', scored_at)::DATE AS month, {_PREDICTION} AS prediction
    FROM score_log
),
used AS (SELECT * FROM logged WHERE label IS NOT NULL)
"""

THRESHOLD_DECISION = (
    f"SELECT sample_id, run_id, score, {_PREDICTION} AS prediction FROM score_log"
)

TAG_OUTCOMES = f"""
SELECT sample_id, run_id, scored_at, {_PREDICTION} AS prediction,
       CASE prediction WHEN 0 THEN 'Benign' WHEN 1 THEN 'Malignant' END AS predicted_name,
       CASE label WHEN 0 THEN 'Benign' WHEN 1 THEN 'Malignant' END AS actual_name,
       {OUTCOME} AS outcome
FROM score_log
"""

CONFUSION_MATRIX = (
    f"WITH {_USED} SELECT site_id, {confusion_counts()} FROM used GROUP BY site_id"
)

ACCURACY = f"""
WITH {_USED}
SELECT site_id, month, count(*) AS n_rows, avg((prediction = label)::INT) AS accuracy
FROM used GROUP BY ALL
"""

BINARY_LOG_LOSS = f"""
WITH {_USED}
SELECT run_id, month, count(label) AS n_rows, avg({LOG_LOSS}) AS loss FROM logged GROUP BY ALL
"""

WEIGHTED_LOG_LOSS = f"""
WITH {_USED},
weighted AS (
    SELECT run_id, label, {LOG_LOSS} AS row_loss, {_CLASS_WEIGHT} AS class_weight
    FROM used LEFT JOIN training_runs r USING (run_id)
)
SELECT run_id, count(*) AS n_rows, class_weight, avg(row_loss) AS loss,
       avg(row_loss * if(label = 1, class_weight, 1)) AS weighted_loss
FROM weighted GROUP BY run_id, class_weight
"""

DIAGNOSTIC_RATES = f"""
WITH {_USED}
SELECT *, {RATES} FROM (SELECT run_id, site_id, {confusion_counts()} FROM used GROUP BY ALL)
"""

EVALUATION_REPORT = f"""
WITH {_USED}
SELECT run_id, n_rows, n_skipped, tp, fp, fn, tn, {CORRECT_SHARE} AS accuracy, loss, {RATES}
FROM (SELECT run_id, count(label) AS n_rows, count(*) - count(label) AS n_skipped,
             avg({LOG_LOSS}) AS loss, {confusion_counts()}
      FROM logged GROUP BY run_id)
"""

QUALITY_GATES = f"""
WITH {_USED}
SELECT run_id, month, n_rows, tp, fn, {SENSITIVITY} AS sensitivity, fn > 5 AS too_many_misses,
       sensitivity < 0.8::DOUBLE AS low_sensitivity,
       NOT (too_many_misses OR low_sensitivity) AS passed
FROM (SELECT run_id, month, count(*) AS n_rows, {confusion_counts()} FROM used GROUP BY ALL)
"""

PREDICTION_PREVIEW = f"""
WITH {_USED}
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY scored_at, sample_id, score, label))::INT
           AS example,
       sample_id, score, label, prediction, {OUTCOME} AS outcome
FROM used QUALIFY example <= 50
"""

PREVIEW_SUMMARY = f"""
SELECT run_id, count(*) AS n_shown, count(*) FILTER (outcome = 'correct') AS n_correct,
       count(*) FILTER (outcome = 'false_negative') AS false_negatives,
       count(*) FILTER (outcome = 'false_positive') AS false_positives,
       n_correct / n_shown AS correct_share
FROM ({PREDICTION_PREVIEW}) GROUP BY run_id
"""

WORST_ERRORS = f"""
WITH {_USED},
errors AS (
    SELECT run_id, {OUTCOME} AS outcome, sample_id, max(if(label = 1, -score, score)) AS badness
    FROM used WHERE label <> prediction GROUP BY ALL
)
SELECT run_id, outcome,
       (row_number() OVER (PARTITION BY run_id, outcome ORDER BY badness DESC, sample_id))::INT
           AS place,
       sample_id, abs(badness) AS score
FROM errors QUALIFY place <= 10
"""

CLASS_WEIGHT_EFFECT = f"""
WITH {_USED}
SELECT {_CLASS_WEIGHT} AS class_weight, count(*) AS n_runs, avg({SENSITIVITY}) AS mean_sensitivity,
       avg({SPECIFICITY}) AS mean_specificity,
       count(*) FILTER ({SENSITIVITY} < 0.8::DOUBLE) AS n_low_sensitivity
FROM (SELECT run_id, {confusion_counts()} FROM used GROUP BY run_id)
JOIN training_runs r USING (run_id)
WHERE tp + fn > 0 AND tn + fp > 0 GROUP BY 1
"""

THRESHOLD_SWEEP = f"""
WITH {_USED}
SELECT *, {CORRECT_SHARE} AS accuracy, {RATES}, {OBJECTIVE} AS objective
FROM (SELECT run_id, pos, threshold, {confusion_counts("threshold")}
      FROM (SELECT *, {UNNEST_THRESHOLDS} FROM used) GROUP BY ALL)
"""

BEST_THRESHOLD = f"""
SELECT run_id, threshold, is_fallback, objective, tp, fp, fn, tn
FROM (SELECT *, max(objective) OVER (PARTITION BY run_id) = 0 AS is_fallback
      FROM ({THRESHOLD_SWEEP}))
WHERE NOT is_fallback OR threshold = 0.5
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY objective DESC, pos) = 1
"""

THRESHOLD_BACKTEST = f"""
WITH {_USED},
monthly AS (
    SELECT *, {OBJECTIVE} AS objective
    FROM (SELECT run_id, month, pos, threshold, count(*) AS n_rows, {confusion_counts("threshold")}
          FROM (SELECT *, {UNNEST_THRESHOLDS} FROM used) GROUP BY ALL)
),
past AS (
    SELECT m.run_id, m.month, m.pos, m.threshold, sum(e.tp)::BIGINT AS tp, sum(e.fp)::BIGINT AS fp,
           sum(e.fn)::BIGINT AS fn, sum(e.tn)::BIGINT AS tn
    FROM monthly m JOIN monthly e ON e.run_id = m.run_id AND e.pos = m.pos AND e.month < m.month
    GROUP BY ALL
),
chosen AS (
    SELECT run_id, month, threshold AS tuned FROM past WHERE {OBJECTIVE} > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, month ORDER BY {OBJECTIVE} DESC, pos) = 1
)
SELECT run_id, month, n_rows, coalesce(tuned, 0.5) AS threshold,
       max(objective) FILTER (monthly.threshold = coalesce(tuned, 0.5)) AS tuned_objective,
       max(objective) FILTER (monthly.threshold = 0.4::DOUBLE) AS default_objective
FROM monthly LEFT JOIN chosen USING (run_id, month) GROUP BY run_id, month, n_rows, tuned
"""

_POINTS = f"""
{_USED},
tallies AS (
    SELECT run_id, score AS threshold,
           count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM (SELECT run_id, score, label FROM used UNION ALL SELECT DISTINCT run_id, 0, NULL FROM used)
    GROUP BY ALL
),
counts AS (
    SELECT run_id, row_number() OVER below - 1 AS pos, threshold,
           (sum(p) OVER whole - sum(p) OVER below)::BIGINT AS tp,
           (sum(n) OVER whole - sum(n) OVER below)::BIGINT AS fp,
           (sum(p) OVER below)::BIGINT AS fn, (sum(n) OVER below)::BIGINT AS tn
    FROM tallies
    WINDOW whole AS (PARTITION BY run_id), below AS (PARTITION BY run_id ORDER BY threshold)
),
points AS (SELECT *, {SENSITIVITY} AS sensitivity, {SPECIFICITY} AS specificity FROM counts)
"""

ROC_CURVE = f"""
WITH {_POINTS}
SELECT *, {OBJECTIVE} AS objective,
       row_number() OVER (PARTITION BY run_id ORDER BY {OBJECTIVE} DESC, pos) = 1 AS is_best
FROM points
"""

# Compute AUC with the Mann-Whitney rank-sum formula; tied scores get their mean rank.
ROC_AUC = f"""
WITH {_USED},
ranked AS (
    SELECT run_id, label, rank() OVER (PARTITION BY run_id ORDER BY score)
           + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mean_rank
    FROM used
)
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_id
"""

THRESHOLD_FOR_SENSITIVITY = f"""
WITH {_POINTS},
highest AS (
    SELECT * EXCLUDE (pos) FROM points WHERE sensitivity >= 0.8::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) = 1
)
SELECT * FROM (SELECT DISTINCT run_id FROM used WHERE label = 1) LEFT JOIN highest USING (run_id)
"""

SCORE_CALIBRATION = f"""
WITH banded AS (
    SELECT run_id, label, score, coalesce({finite("class_weight")}, 2) AS weight,
           len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[],
                           lambda edge: score > edge))::INT AS band
    FROM score_log LEFT JOIN training_runs USING (run_id)
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1
),
bands AS (
    SELECT run_id, band, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_malignant,
           avg(label) AS malignant_rate, avg(score) AS mean_score, max(weight) AS class_weight,
           avg(score / (score + weight * (1 - score))) FILTER (weight > 0) AS mean_corrected_score
    FROM banded GROUP BY run_id, band
)
SELECT *, sum(n_rows * abs(mean_score - malignant_rate)) OVER run / sum(n_rows) OVER run
              AS calibration_error
FROM bands WINDOW run AS (PARTITION BY run_id)
"""
